"""Count tokens per document without encoding the documents.

Merges never cross pre-token boundaries, so a document's token count is the sum of frequency times
piece count over its distinct pre-tokens. Each pre-token's piece count is computed once for the whole
corpus and joined to the frequencies. Word frequencies are heavily skewed, so the join is split in
two: a bounded lookup table of common pre-tokens is broadcast, and only the rest are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.batches import BatchColumns, select_id_and_text, map_batches
from macropanel.llm.byte_bpe import ByteBpe, load_byte_bpe
from macropanel.llm.ragged import as_lists, lengths_to_offsets, offsets_to_row_indices
from macropanel.llm.vocabularies import broadcast_vocabulary
from macropanel.operators import join_skewed
from macropanel.runtime import materialize, temporary_tables

# These only control whether a pre-token is broadcast or shuffled; they never affect the counts.
SAMPLED_DOCS = 10_000
COMMON_PRE_TOKENS = 400_000
MAX_COMMON_BYTES = 32

_FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pre_token binary, frequency int>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Count the byte-level BPE tokens in `text` and return `doc_id`, `n_bytes` and `n_tokens` per row.

    BOS and EOS tokens are not counted, so null or empty text has 0 tokens. Rows with a null or
    duplicate ID are counted independently.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs).withColumn("n_bytes", F.octet_length("text"))
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    common_counts = spark.sparkContext.broadcast(
        _common_piece_counts(texts_df, vocabulary, common_pre_tokens)
    )

    def compute_frequencies(batch: pa.RecordBatch) -> BatchColumns:
        tokenizer = load_byte_bpe(vocabulary.value)
        return [
            batch["doc_id"],
            batch["n_bytes"],
            *_count_common_tokens(batch["text"], tokenizer, common_counts.value),
        ]

    with temporary_tables(spark) as save_temp_table:
        frequencies_df = save_temp_table(
            map_batches(texts_df, compute_frequencies, _FREQUENCIES_SCHEMA).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_df = frequencies_df.select("row", F.inline("rare"))
        piece_counts_df = save_temp_table(
            _with_piece_counts(rare_df.select("pre_token").distinct(), vocabulary)
        )
        rare_totals_df = (
            join_skewed(rare_df, piece_counts_df, ["pre_token"])
            .groupBy("row")
            .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
        )
        n_tokens = (F.col("common_tokens") + F.zeroifnull("rare_tokens")).alias(
            "n_tokens"
        )
        return materialize(
            frequencies_df.join(rare_totals_df, "row", "left").select(
                "doc_id", "n_bytes", n_tokens
            )
        )


def _with_piece_counts(
    pre_tokens_df: DataFrame, vocabulary: Broadcast[bytes]
) -> DataFrame:
    def count_pieces(batch: pa.RecordBatch) -> BatchColumns:
        return [
            batch["pre_token"],
            load_byte_bpe(vocabulary.value).count_pieces(batch["pre_token"]),
        ]

    return map_batches(pre_tokens_df, count_pieces, "pre_token binary, pieces int")


def _common_piece_counts(
    texts_df: DataFrame, vocabulary: Broadcast[bytes], top_k: int
) -> dict[bytes, int]:
    """Return piece counts for the `top_k` most frequent short pre-tokens in a sample."""

    def count_pre_tokens(batch: pa.RecordBatch) -> BatchColumns:
        pre_tokens, _ = load_byte_bpe(vocabulary.value).pre_tokens(batch["text"])
        return pre_tokens.value_counts().flatten()

    sample_df = texts_df.select("text").sample(
        SAMPLED_DOCS / max(texts_df.count(), SAMPLED_DOCS), seed=0
    )
    most_frequent_df = (
        map_batches(sample_df, count_pre_tokens, "pre_token binary, times long")
        .filter(F.octet_length("pre_token") <= MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"))
        .limit(top_k)
    )
    repartitioned_df = most_frequent_df.select("pre_token").repartition(
        texts_df.sparkSession.sparkContext.defaultParallelism
    )
    return dict(
        zip(
            *(
                column.to_numpy().tolist()
                for column in _with_piece_counts(repartitioned_df, vocabulary)
                .toArrow()
                .columns
            )
        )
    )


def _count_common_tokens(
    texts: pa.Array, tokenizer: ByteBpe, common_counts: Mapping[bytes, int]
) -> BatchColumns:
    """Return each text's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    pre_tokens, offsets = tokenizer.pre_tokens(texts)
    encoded = pre_tokens.dictionary_encode()
    packed_pairs, frequencies = np.unique(
        offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    row_indices = packed_pairs >> 32
    codes = packed_pairs & 0xFFFFFFFF

    unique_pre_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    piece_counts = np.fromiter(
        map(common_counts.get, unique_pre_tokens, repeat(0)),
        np.int64,
        len(unique_pre_tokens),
    )[codes]
    is_rare = piece_counts == 0
    rare_frequencies = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[is_rare]), frequencies[is_rare]],
        ["pre_token", "frequency"],
    )
    return [
        np.bincount(row_indices, frequencies * piece_counts, len(texts)).astype(
            np.int64
        ),
        as_lists(
            rare_frequencies,
            lengths_to_offsets(np.bincount(row_indices[is_rare], minlength=len(texts))),
        ),
    ]
