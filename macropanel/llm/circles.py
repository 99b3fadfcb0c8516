"""Find connected components by exact Jaccard similarity within candidate groups of any size.

Each group, identified by the `circle` column, is partitioned into tiles of bounded size. A task
compares a tile's full shingle sets pairwise and emits only enough edges to connect similar documents.
A multi-tile group is resolved if this yields a single component, as with a cluster of near-duplicates.

If the members outside the largest component fit in one tile, they are compared with all other members,
at a cost linear in the group's size. Otherwise, as with pages that share a template or with two similar
clusters, the cost would be superlinear, so `prefix_filter` first splits them into narrower groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.batches import BatchColumns, map_groups
from macropanel.llm.components import connected_components
from macropanel.llm.minmax_hash import shingle_sets
from macropanel.llm.prefix_filter import find_prefix_candidate_groups
from macropanel.operators import join_skewed
from macropanel.runtime import Store

SHINGLES_PER_PRODUCT = 8_192


class CandidateGroupVerifier:
    """Verifies candidate pairs using their full shingle sets. `texts` holds the documents in any candidate group."""

    def __init__(
        self, texts: DataFrame, shingle_words: int, threshold: Fraction, store: Store
    ):
        self._texts = texts
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._store = store

    def components(self, members: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Return the `connected_components` of `known_edges` and the verified edges within candidate groups.

        `members` has the columns `circle` (the ID of the group's first member), `doc_id` and `load`
        (the document's share of a tile's capacity).
        """
        tile_counts = members.groupBy("circle").agg(
            F.ceil(F.sum("load")).alias("tiles")
        )
        large_groups = self._store(tile_counts.filter("tiles > 1"))
        with_counts = join_skewed(members, large_groups, ["circle"], "left").fillna(
            1, "tiles"
        )
        # Replicate each group's first member to all of its tiles so their components can connect.
        parts_sql = "if(doc_id = circle, sequence(0, tiles - 1), array(pmod(xxhash64(circle, doc_id), tiles)))"
        tiled = with_counts.withColumn("part", F.explode(F.expr(parts_sql))).withColumn(
            "tile", F.xxhash64("circle", "part")
        )
        components = connected_components(
            self._links(tiled).union(known_edges), self._store
        )
        if large_groups.isEmpty():
            return components

        labeled = with_counts.filter("tiles > 1").join(components, "doc_id", "left")
        labeled = labeled.selectExpr(
            "circle", "doc_id", "load", "coalesce(linked_id, doc_id) AS component"
        )
        unresolved = self._unsettled(self._store(labeled))
        if unresolved.isEmpty():
            return components
        cross_component_tiles = _build_cross_component_tiles(
            self._narrowed(unresolved), self._store
        )
        return connected_components(
            self._links(cross_component_tiles).union(components), self._store
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of groups that still have multiple components.

        `is_crowded` flags groups whose members outside the largest component exceed one tile's capacity.
        """
        component_loads = members.groupBy("circle", "component").agg(
            F.sum("load").alias("load")
        )
        group_stats = component_loads.groupBy("circle").agg(
            F.count("*").alias("components"),
            (F.sum("load") - F.max("load") > 1).alias("is_crowded"),
        )
        unresolved_groups = self._store(
            group_stats.filter("components > 1").drop("components")
        )
        return self._store(join_skewed(members, unresolved_groups, ["circle"]))

    def _narrowed(self, members: DataFrame) -> DataFrame:
        """Regroup `is_crowded` members with `find_prefix_candidate_groups` and set `is_host` on all others."""
        small_group_members = (
            members.filter("NOT is_crowded")
            .drop("is_crowded")
            .withColumn("is_host", F.lit(True))
        )
        to_regroup = members.filter("is_crowded").select("doc_id", "component", "load")
        if to_regroup.isEmpty():
            return small_group_members
        to_regroup = self._store(to_regroup.distinct())
        docs = self._texts.join(to_regroup.drop("load"), "doc_id")
        regrouped = find_prefix_candidate_groups(
            docs, self._shingle_words, self._threshold, self._store
        ).join(to_regroup, "doc_id")
        # Both kinds of group are keyed by a member's ID, so hash the new keys to avoid collisions.
        return self._store(
            small_group_members.unionByName(
                regrouped.withColumn("circle", F.xxhash64("circle"))
            )
        )

    def _links(self, tiled: DataFrame) -> DataFrame:
        shingle_words = self._shingle_words
        threshold = self._threshold

        def find_tile_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[BatchColumns]:
            doc_ids, doc_shingles = [], []
            for batch in batches:
                doc_ids += batch["doc_id"].to_pylist()
                doc_shingles += shingle_sets(batch["text"], shingle_words)
            yield _spanning_links(np.array(doc_ids), doc_shingles, threshold)

        with_texts = tiled.select("doc_id", "tile").join(self._texts, "doc_id")
        return map_groups(
            with_texts, "tile", find_tile_edges, "doc_id long, linked_id long"
        )


def _build_cross_component_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Build tiles that pair each host (`is_host`) with every member of its group in a different component.

    Each group needs two blocked cross joins, keyed by `meeting`. One pairs hosts in the largest component
    with non-hosts outside it, and the other pairs the remaining hosts with all members. A tile combines
    one block of hosts with one block from the other (guest) side.
    """
    host_loads = (
        members.filter("is_host")
        .groupBy("circle", "component")
        .agg(F.sum("load").alias("load"))
    )
    largest = host_loads.groupBy("circle").agg(
        F.max_by("component", F.struct("load", "component")).alias("largest")
    )
    roles_sql = """stack(3, is_host, component = largest, true,
                        NOT is_host AND component != largest, true, false,
                        true, false, false) AS (takes_part, at_largest, receives)"""
    assignments = (
        join_skewed(members, store(largest), ["circle"])
        .selectExpr("circle", "doc_id", "load", roles_sql)
        .filter("takes_part")
        .selectExpr(
            "doc_id", "load", "receives", "xxhash64(circle, at_largest) AS meeting"
        )
    )
    block_counts = assignments.groupBy("meeting").agg(
        F.expr("ceil(sum(load) FILTER (WHERE receives)) AS host_blocks"),
        F.expr("ceil(sum(load) FILTER (WHERE NOT receives)) AS guest_blocks"),
    )
    block_pairs = join_skewed(
        assignments, store(block_counts.dropna()), ["meeting"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), if(receives, host_blocks, guest_blocks)) AS block",
        "explode(sequence(0, if(receives, guest_blocks, host_blocks) - 1)) AS partner",
    )
    tile_sql = "if(receives, xxhash64(meeting, block, partner), xxhash64(meeting, partner, block)) AS tile"
    return block_pairs.selectExpr("doc_id", tile_sql).distinct()


def _spanning_links(
    doc_ids: np.ndarray, doc_shingles: list[np.ndarray], threshold: Fraction
) -> BatchColumns:
    """Return an edge from each document to the minimum ID in its component within the tile, omitting self-loops."""
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    overlaps = _intersection_sizes(doc_shingles, sizes)
    union_sizes = sizes[:, None] + sizes - overlaps
    is_similar = (overlaps > 0) & (
        threshold.denominator * overlaps >= threshold.numerator * union_sizes
    )
    min_ids = doc_ids
    while (
        (next_min_ids := np.where(is_similar, min_ids, min_ids[:, None]).min(axis=1))
        < min_ids
    ).any():
        min_ids = next_min_ids
    return [doc_ids[min_ids < doc_ids], min_ids[min_ids < doc_ids]]


def _intersection_sizes(
    doc_shingles: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of documents and shared shingles."""
    shingles = np.concatenate(doc_shingles)
    order = np.argsort(shingles)
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    row_indices = np.repeat(np.arange(len(doc_shingles)), sizes)[order[is_shared]]
    col_indices = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(doc_shingles), len(doc_shingles)), np.int64)
    num_cols = col_indices.max(initial=-1) + 1
    for start in range(0, num_cols, SHINGLES_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(col_indices, [start, start + SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(doc_shingles), min(num_cols - start, SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
