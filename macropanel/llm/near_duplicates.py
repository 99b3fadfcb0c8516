"""Near-duplicate detection based on shingle set similarity.

1. Documents with identical sets are linked directly, and only the one with the lowest id is processed further.
2. Min-max signatures assign the remaining documents to LSH buckets. Buckets with the same lowest id are merged
   into a candidate group (`circle`), so every candidate pair shares a group without being compared once per band.
3. The `circles` module verifies each group's links against the full sets and computes connected components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.names import as_columns
from macropanel.llm.batches import BatchColumns, select_id_and_text, map_batches
from macropanel.llm.circles import CandidateGroupVerifier
from macropanel.llm.minmax_hash import LshBanding, shingle_sets
from macropanel.llm.ragged import as_lists, lengths_to_offsets
from macropanel.operators import join_skewed
from macropanel.runtime import Store, materialize, temporary_tables

# A task compares about this many short documents at a time, or this many shingles of long ones.
DOCS_PER_TILE = 128
SHINGLES_PER_TILE = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    rows_per_band: int = 6,
    miss_probability: float = 1e-5,
    docs_per_tile: int = DOCS_PER_TILE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row of `doc_id` and `text`.

    Two documents are linked if the Jaccard similarity of their `shingle_sets` is at least `threshold`.
    There are no false positives. A pair exactly at the threshold is missed with `miss_probability`, and
    more similar pairs far less often. `component_id` is the lowest id in the connected component, and
    that document is kept.

    Texts with no words are never linked. Neither are rows with a null id, which get a null component
    and are kept. Rows that share an id are treated as one document, with the links of all their texts.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    texts = select_id_and_text(docs)
    banding = LshBanding.for_threshold(threshold, rows_per_band, miss_probability)
    with temporary_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, shingle_words, banding))
        exact_links, unique_sketches = _collapse_exact_duplicates(
            sketches.filter("doc_id IS NOT NULL AND n_shingles > 0"), store
        )
        members = store(_build_candidate_groups(unique_sketches, docs_per_tile, store))
        candidates = store(
            texts.join(members.select("doc_id"), "doc_id", "left_semi").distinct()
        )
        verifier = CandidateGroupVerifier(
            candidates,
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            store,
        )
        return materialize(
            sketches.join(
                verifier.components(members, exact_links), "doc_id", "left"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(linked_id, doc_id) AS component_id",
                "linked_id IS NULL AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` keeps with `options`, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, **options).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(
        *as_columns(docs.columns)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: LshBanding
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> BatchColumns:
        sets = shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        buckets = banding.buckets([shingles for shingles in sets if len(shingles)])
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [
            batch["doc_id"],
            sizes,
            digests,
            as_lists(buckets.ravel(), lengths_to_offsets(banding.bands * (sizes > 0))),
        ]

    return map_batches(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _collapse_exact_duplicates(
    sketches: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return links from duplicates to the lowest id with the same shingle set, and the sketches of those lowest ids."""
    by_digest = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("linked_id"), F.max("doc_id").alias("last")
    )
    joined = join_skewed(
        sketches,
        store(by_digest.filter("linked_id < last").drop("last")),
        ["digest"],
        "left",
    )
    is_duplicate = F.coalesce(F.col("linked_id") < F.col("doc_id"), F.lit(False))
    return joined.filter(is_duplicate).select("doc_id", "linked_id"), store(
        joined.filter(~is_duplicate).drop("digest")
    )


def _build_candidate_groups(
    sketches: DataFrame, docs_per_tile: int, store: Store
) -> DataFrame:
    """Return group memberships: `circle` (the group id), `doc_id` and `load` (the document's fraction of a tile)."""
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("circle"), F.max("doc_id").alias("last")
    )
    shared_buckets = store(buckets.filter("circle < last").drop("last"))
    members = (
        join_skewed(doc_buckets, shared_buckets, ["bucket"])
        .select("circle", "doc_id")
        .distinct()
    )
    load = F.greatest(F.max("n_shingles") / SHINGLES_PER_TILE, F.lit(1 / docs_per_tile))
    return members.join(sketches.groupBy("doc_id").agg(load.alias("load")), "doc_id")
