"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators import join_skewed
from macropanel.runtime import Store, materialize


def connected_components(edges: DataFrame, store: Store = materialize) -> DataFrame:
    """Return one edge from each node to the minimum node ID in its component.

    Input edges must point from `doc_id` to a smaller `linked_id`. The minimum node itself has no
    output row. Each iteration connects a node's smaller neighbors to the smallest of them, then
    redirects every edge to its target's smallest neighbor. A chain converges in a logarithmic number
    of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    `store` materializes each iteration's edges to shared storage.
    """
    edges = store(edges.select("doc_id", "linked_id").distinct())
    while not _is_star_forest(edges):
        min_neighbors = edges.groupBy("doc_id").agg(F.min("linked_id").alias("least"))
        star_edges = edges.join(min_neighbors, "doc_id").selectExpr(
            "if(linked_id = least, doc_id, linked_id) AS doc_id", "least AS linked_id"
        )
        next_hops = join_skewed(
            star_edges,
            min_neighbors.withColumnRenamed("doc_id", "linked_id"),
            ["linked_id"],
            "left",
        )
        edges = store(
            next_hops.selectExpr(
                "doc_id", "coalesce(least, linked_id) AS linked_id"
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, linked_id, false) AS (node, is_larger)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_larger") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
