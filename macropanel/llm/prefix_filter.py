"""Lossless prefix filtering to regroup documents that LSH cannot separate, such as pages sharing a template.

Shingles are ordered globally, rarest first. The overlap of two sets cannot exceed the number of shingles
remaining in either from their first common shingle onward. A matching pair must therefore share a shingle in
both prefixes, which exclude the frequent template shingles, and the later it appears, the smaller the other set
must be (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.batches import BatchColumns, map_batches
from macropanel.llm.hashing import row_sums
from macropanel.llm.minmax_hash import shingle_sets
from macropanel.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from macropanel.operators import join_skewed
from macropanel.runtime import Store

# Indexed sets are bucketed by size in steps of this factor, so one short text cannot add candidates for all the others.
SIZE_STEP = 1.02

# The digest distinguishes the shingle sets of a doc id that has multiple texts.
_POSTINGS_SCHEMA = "shingle long, least long, greatest long, sets array<struct<doc_id long, digest long, size long>>"


def find_prefix_candidate_groups(
    docs: DataFrame, shingle_words: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Return candidate groups as `circle`, `doc_id` and `is_host`, given documents with `text` and a known `component`.

    Any two documents from different components that meet the threshold share a group, with the smaller
    set on the indexed side (`is_host`). Indexed sets of similar size that share a prefix shingle form
    a bucket, and buckets with the same lowest doc id form a group (`circle`).
    """
    prefixes = store(
        _select_prefix_shingles(
            store(_build_postings(docs, shingle_words)), threshold, store
        )
    )
    buckets = (
        prefixes.filter("reach >= size")
        .groupBy("shingle", F.col("size_class").alias("hosted_class"))
        .agg(
            F.min("doc_id").alias("circle"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    return (
        join_skewed(prefixes, store(buckets), ["shingle"])
        .filter("least_size <= least(size, reach) AND size <= most_reach")
        .groupBy("circle", "doc_id")
        .agg(F.expr("bool_or(reach >= size AND size_class = hosted_class) AS is_host"))
    )


def _build_postings(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct shingle per batch, with the `sets` containing it and their min and max component.

    This way, template shingles are counted and joined once per batch rather than once per document.
    """

    def index_batch(batch: pa.RecordBatch) -> BatchColumns:
        sets = shingle_sets(batch["text"], shingle_words)
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        digests = row_sums(shingles, offsets).view(np.int64)
        set_metadata = pa.StructArray.from_arrays(
            [batch["doc_id"], digests, np.diff(offsets)], ["doc_id", "digest", "size"]
        )
        order = np.argsort(shingles)
        row_indices = offsets_to_row_indices(offsets)[order]
        runs = run_offsets(shingles[order])
        components = batch["component"].to_numpy()[row_indices]
        component_bounds = [
            ufunc.reduceat(components, runs[:-1]) for ufunc in (np.minimum, np.maximum)
        ]
        return [
            shingles[order[runs[:-1]]].view(np.int64),
            *component_bounds,
            as_lists(set_metadata.take(row_indices), runs),
        ]

    return map_batches(docs, index_batch, _POSTINGS_SCHEMA)


def _select_prefix_shingles(
    postings: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a matching set.

    `reach` is the maximum size of a match first found at that shingle. Shingles that occur in only one
    component are treated as the rarest and omitted, since they cannot link it to another component.
    """
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.sum(F.size("sets")).alias("holders"),
            (F.min("least") < F.max("greatest")).alias("is_contested"),
        )
        .filter("is_contested")
        .drop("is_contested")
    )
    frequency_window = Window.partitionBy("doc_id", "digest").orderBy(
        F.desc("holders"), "shingle"
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        join_skewed(postings, store(shared_shingles), ["shingle"])
        .select("shingle", "holders", F.inline("sets"))
        .withColumn("remaining", F.dense_rank().over(frequency_window).cast("bigint"))
        .filter(f"{denominator} * remaining >= {numerator} * size")
        .select(
            "doc_id",
            "shingle",
            "size",
            F.floor(F.log(SIZE_STEP, "size")).alias("size_class"),
            F.expr(
                f"{numerator + denominator} * remaining div {numerator} - size AS reach"
            ),
        )
    )
