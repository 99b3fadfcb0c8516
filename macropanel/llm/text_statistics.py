"""Character, word, line and repetition counts for text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from macropanel.llm.batches import BatchColumns, with_batch_columns
from macropanel.llm.hashing import combine, hash_windows
from macropanel.llm.ragged import flat_bytes, row_counts
from macropanel.llm.words import WHITE_SPACE, WordSpans, byte_set, apply_byte_table

REPEAT_WINDOW = 8

# Byte mask for each statistic. A multi-byte character is counted once, by its leading byte.
_COUNTED_BYTES = {
    "word_chars": ~WHITE_SPACE & (np.arange(256) & 0xC0 != 0x80),
    "n_symbols": byte_set("#*$%&|<>"),
    "n_capitals": byte_set(string.ascii_uppercase),
    "n_digits": byte_set(string.digits),
    "n_punctuation": byte_set(string.punctuation),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Compute the `STATISTICS` columns from `text`. All are 0 for null or empty text.

    `word_chars` counts the code points in words, `n_lines` the non-blank lines, and `n_dup_lines`
    the non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    any n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    return with_batch_columns(
        docs, _count, ", ".join(f"{name} long" for name in STATISTICS)
    )


def _count(texts: pa.Array) -> BatchColumns:
    words, (data, byte_offsets) = WordSpans.of(texts), flat_bytes(texts)
    # Salt each hash with its row index so that words only match within the same text.
    hashes = combine(words.hashes, words.texts)
    window_starts = words.window_starts(REPEAT_WINDOW)
    repeated_starts = window_starts[
        pd.Index(hash_windows(hashes, REPEAT_WINDOW)[window_starts]).duplicated(
            keep=False
        )
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return [
        words.counts,
        *(
            row_counts(apply_byte_table(table, data), byte_offsets)
            for table in _COUNTED_BYTES.values()
        ),
        *zip(*map(_line_counts, texts.cast(pa.large_binary()).to_pylist())),
        words.counts - row_counts(pd.Index(hashes).duplicated(), words.offsets),
        row_counts(is_repeated, words.offsets),
    ]


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))
