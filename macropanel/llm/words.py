"""Represent the words in a batch of texts as byte spans, to avoid creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from macropanel.llm.hashing import hash_spans
from macropanel.llm.ragged import flat_bytes, offsets_to_row_indices, concat_ranges


def byte_set(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def apply_byte_table(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for a table of 256 one-byte entries, several times faster than NumPy indexing."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


WHITE_SPACE = byte_set(string.whitespace)
# The same word definition as a regex, for use with built-in Spark functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class WordSpans:
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains the words in `[offsets[t], offsets[t + 1])`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> WordSpans:
        """Split texts into maximal runs of non-separator bytes. Separators default to ASCII whitespace."""
        data, byte_offsets = flat_bytes(texts)
        is_word_byte = apply_byte_table(~separators, data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, byte_offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))
