"""Index of the candidate blocks in earlier documents to factorize each document against.

The corpus serves as its own reference, split into overlapping blocks so that every word window is fully
contained in one. A block can yield a long factor (match) only if it shares a window with the document, and
only the first block containing that window is needed. Three progressively finer passes find these blocks:

1. A window's minimizer (`anchor`) is the minimum hash of its short word n-grams. Adjacent windows usually
   share a minimizer and are grouped into a chunk. Chunks whose minimizer occurs in no other document are dropped.
2. Identical chunks are matched to their first occurrence.
3. First occurrences that share a minimizer but differ in content are compared window by window.

Identical windows have the same minimizer, so no matches are lost. Each pass takes a minimum per key, which
Spark partially aggregates before the shuffle, so a passage shared by millions of documents does not overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.batches import BatchColumns, map_batches
from macropanel.llm.hashing import combine, hash_windows, row_sums
from macropanel.llm.ragged import reduce_windows, concat_ranges, run_offsets
from macropanel.llm.words import WORD_PATTERN, WordSpans
from macropanel.operators import join_skewed
from macropanel.runtime import Store, materialize, temporary_tables

WINDOWS_PER_BLOCK = 192


def find_reference_blocks(texts: DataFrame, width: int) -> DataFrame:
    """For each `doc_id` sharing `width` consecutive words with a lower id, return the `blocks` covering all such matches.

    A block is a struct of `source_id` (its document), `source_start` (the position of its first word) and `words`.
    `texts` is joined on `doc_id` twice, so it should be bucketed by that column.
    """
    with temporary_tables(texts.sparkSession) as store:
        chunks = store(_hash_chunks(texts, width))
        minimizers = chunks.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            (F.min("hash") < F.max("hash")).alias("varies"),
        )
        shared_chunks = store(
            join_skewed(
                chunks,
                store(minimizers.filter("is_shared").drop("is_shared")),
                ["anchor"],
            )
        )

        chunk_matches = store(
            _with_first_occurrence(shared_chunks, ["anchor", "hash"], store)
        )
        to_refine = chunk_matches.filter(
            "varies AND (source_id IS NULL OR (doc_id = source_id AND start = source_start))"
        )
        windows = store(_hash_chunk_windows(texts, to_refine, width))
        matches = chunk_matches.unionByName(
            _with_first_occurrence(windows, ["hash"], store), allowMissingColumns=True
        )
        block_refs = matches.filter("source_id < doc_id").selectExpr(
            "doc_id",
            "source_id",
            f"""explode(sequence(source_start div {WINDOWS_PER_BLOCK},
                                 (source_start + coalesce(windows, 1) - 1) div {WINDOWS_PER_BLOCK})) AS block""",
        )
        return materialize(_fetch_blocks(store(block_refs.distinct()), texts, width))


def _hash_chunks(texts: DataFrame, width: int) -> DataFrame:
    """Return each chunk's minimizer (`anchor`), `hash`, `start` and number of `windows`."""
    ngram_size = max(width // 3, 1)

    def split_into_chunks(batch: pa.RecordBatch) -> BatchColumns:
        words = WordSpans.of(batch["text"])
        starts = words.window_starts(width)
        minimizers = reduce_windows(
            hash_windows(words.hashes, ngram_size), width - ngram_size + 1, np.minimum
        )[starts]
        offsets = run_offsets(combine(minimizers, words.texts[starts]))
        chunk_starts = starts[offsets[:-1]]
        row_indices = words.texts[chunk_starts]
        return [
            batch["doc_id"].take(row_indices),
            minimizers[offsets[:-1]].view(np.int64),
            row_sums(hash_windows(words.hashes, width)[starts], offsets).view(np.int64),
            chunk_starts - words.offsets[row_indices],
            np.diff(offsets),
        ]

    return map_batches(
        texts,
        split_into_chunks,
        "doc_id long, anchor long, hash long, start int, windows int",
    )


def _hash_chunk_windows(texts: DataFrame, chunks: DataFrame, width: int) -> DataFrame:
    """Return the `hash` and `start` of each window in `chunks`."""

    def explode_windows(batch: pa.RecordBatch) -> BatchColumns:
        words = WordSpans.of(batch["text"])
        row_indices = batch["stretches"].value_parent_indices().to_numpy()
        starts, counts = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        # When a doc id has multiple texts, a chunk from one may extend past the end of another.
        counts = np.clip(words.counts[row_indices] - width + 1 - starts, 0, counts)
        hashes = hash_windows(words.hashes, width)[
            concat_ranges(words.offsets[row_indices] + starts, counts)
        ]
        return [
            batch["doc_id"].take(np.repeat(row_indices, counts)),
            hashes.view(np.int64),
            concat_ranges(starts, counts),
        ]

    chunks_by_doc = chunks.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "windows")).alias("stretches")
    )
    return map_batches(
        texts.join(chunks_by_doc, "doc_id"),
        explode_windows,
        "doc_id long, hash long, start int",
    )


def _with_first_occurrence(
    occurrences: DataFrame, keys: Sequence[str], store: Store
) -> DataFrame:
    """Add each key's first occurrence as `source_id` and `source_start`, or nulls if it occurs in only one document."""
    first_occurrences = (
        occurrences.groupBy(*keys)
        .agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.max("doc_id").alias("last"),
        )
        .filter("first.doc_id < last")
        .selectExpr(*keys, "first.doc_id AS source_id", "first.start AS source_start")
    )
    return join_skewed(occurrences, store(first_occurrences), keys, "left")


def _fetch_blocks(block_refs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Extract each referenced block from its source once, then join it to every document that references it."""
    refs_by_source = block_refs.groupBy("source_id").agg(
        F.collect_set("block").alias("wanted")
    )
    block_words = F.slice(
        "words", F.col("source_start") + 1, WINDOWS_PER_BLOCK + width - 1
    )
    blocks = (
        texts.withColumnRenamed("doc_id", "source_id")
        .join(refs_by_source, "source_id")
        .select(
            "source_id",
            "wanted",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select("source_id", F.explode("wanted").alias("block"), "words")
        .withColumn("source_start", F.col("block") * WINDOWS_PER_BLOCK)
        .withColumn("words", F.array_join(block_words, " "))
    )
    doc_blocks = join_skewed(block_refs, blocks, ["source_id", "block"])
    block = F.struct("source_id", "source_start", "words")
    return doc_blocks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(block)).alias("blocks")
    )
