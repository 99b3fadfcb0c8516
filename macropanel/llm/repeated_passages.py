"""Passage-level deduplication: remove long passages that already appear in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.names import as_columns, exclude_names
from macropanel.llm.batches import BatchColumns, text_or_empty, with_batch_columns
from macropanel.llm.lempel_ziv import find_long_factors
from macropanel.llm.reference_blocks import find_reference_blocks
from macropanel.llm.words import WordSpans
from macropanel.runtime import materialize_bucketed

_FACTOR_SCHEMA = (
    "struct<start: long, length: long, source_id: long, source_start: long>"
)
_RESULT_COLUMN_TYPES = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "factors": f"array<{_FACTOR_SCHEMA}>",
}
_END_OF_BLOCK = -1


def remove_repeated_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also appears in a document with a smaller `doc_id`.

    Each document is factorized by exact word match against the blocks that the index retrieves from
    earlier documents, and its long factors are removed. Matching uses the original texts, so the first
    occurrence is kept, as are repeats within a document. Whitespace between retained words is preserved.

    Other columns pass through. Adds `n_words` (before removal), `n_removed` and `factors`, which holds
    each match's `start` and `length` in words along with its `source_id` and `source_start`.
    Null text becomes empty. Rows with a null ID are neither deduplicated nor used as sources. Rows that
    share an ID are processed independently and are not matched against each other.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    passthrough_columns = exclude_names(docs.columns, _RESULT_COLUMN_TYPES)
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty(),
        F.struct(*as_columns(passthrough_columns)).alias("row"),
    )
    # Bucket by doc_id so the texts are shuffled only once, even though three joins use them.
    bucketed_df = materialize_bucketed(input_df.filter("doc_id IS NOT NULL"), "doc_id")
    with_blocks_df = bucketed_df.join(
        find_reference_blocks(bucketed_df.drop("row"), min_words), "doc_id", "left"
    )
    deduplicated_df = with_batch_columns(
        with_blocks_df.unionByName(
            input_df.filter("doc_id IS NULL"), allowMissingColumns=True
        ),
        lambda texts, reference_blocks: _remove_batch_passages(
            texts, reference_blocks, min_words
        ),
        ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
        ),
        [F.col("text"), F.col("blocks")],
    )
    return deduplicated_df.select("row.*", *_RESULT_COLUMN_TYPES).select(
        *as_columns(docs.columns + exclude_names(_RESULT_COLUMN_TYPES, docs.columns))
    )


def _remove_batch_passages(
    texts: pa.Array, reference_blocks: pa.Array, min_words: int
) -> BatchColumns:
    words = WordSpans.of(texts)
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    factors = [[] for _ in output_texts]
    for row in pc.indices_nonzero(reference_blocks.is_valid()).to_pylist():
        factors[row] = _factorize_document(
            output_texts[row].split(), reference_blocks[row].values, min_words
        )
        if factors[row]:
            keep_mask = np.ones(words.counts[row], bool)
            for start, length, *_ in factors[row]:
                keep_mask[start : start + length] = False
            output_texts[row], removed_counts[row] = _join_kept_words(
                words, words.offsets[row], keep_mask
            ), np.sum(~keep_mask)
    return [
        pa.array(output_texts, pa.large_binary()),
        words.counts,
        removed_counts,
        factors,
    ]


def _factorize_document(
    doc_words: list[bytes], blocks: pa.StructArray, min_words: int
) -> list[tuple[int, int, int, int]]:
    """Return a document's long factors as `(start, length, source_id, source_start)` tuples."""
    source_ids, source_starts, block_texts = blocks.flatten()
    block_words = pc.split_pattern(block_texts.cast(pa.binary()), " ")
    all_words = pa.concat_arrays(
        [pa.array(doc_words, pa.binary()), block_words.flatten()]
    )
    symbols = all_words.dictionary_encode().indices.to_numpy()
    offsets = block_words.offsets.to_numpy()
    reference = np.insert(symbols[len(doc_words) :], offsets[1:], _END_OF_BLOCK)
    block_starts = offsets + np.arange(len(offsets))

    factors = []
    for start, length, reference_start in find_long_factors(
        symbols[: len(doc_words)], reference, min_words
    ):
        block_index = (
            int(np.searchsorted(block_starts, reference_start, side="right")) - 1
        )
        source_start = (
            source_starts[block_index].as_py()
            + reference_start
            - int(block_starts[block_index])
        )
        factors.append((start, length, source_ids[block_index].as_py(), source_start))
    return factors


def _join_kept_words(
    words: WordSpans, word_offset: int, keep_mask: np.ndarray
) -> bytes:
    """Concatenate the runs of retained words, preserving the whitespace after every run but the last."""
    run_boundaries = word_offset + np.flatnonzero(
        np.diff(keep_mask, prepend=False, append=False)
    )
    run_starts = run_boundaries[::2]
    run_stops = run_boundaries[1::2]
    byte_ends = np.append(words.starts[run_stops[:-1]], words.ends[run_stops[-1:] - 1])
    return b"".join(
        words.data[start:end].tobytes()
        for start, end in zip(words.starts[run_starts], byte_ends)
    )
