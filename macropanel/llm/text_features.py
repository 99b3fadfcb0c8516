"""Feature hashing for text, based on terms, prefix stems and word shapes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from macropanel.llm.hashing import combine, leading_bytes, mix64
from macropanel.llm.words import WHITE_SPACE, WordSpans, byte_set

# Wide enough that a rare word is very unlikely to collide with a weighted feature.
HASH_BITS = 40
STEM_BYTES = (4, 6)

_TERM_DELIMITERS = WHITE_SPACE | byte_set(string.punctuation)
# Word shape classes: uppercase letters map to "A", digits to "0", and lowercase or non-ASCII bytes to "a".
_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse COO matrix sorted by row: text `texts[i]` has value `values[i]` for feature `keys[i]`."""

    texts: np.ndarray
    keys: np.ndarray
    values: np.ndarray


def extract_hashed_features(
    texts: pa.Array, vocabulary: pd.Index | None = None
) -> SparseFeatures:
    """Return the square root of each feature's per-word frequency, so values do not grow with text length.

    Keys are hashes. If a `vocabulary` of hashes is given, keys are indices into it and other features are dropped.
    """
    words = WordSpans.of(texts)
    terms = WordSpans.of(pc.utf8_lower(texts), _TERM_DELIMITERS)
    feature_groups = [
        (terms.texts, hashes) for hashes in (terms.hashes, *_hash_stems(terms))
    ] + [(words.texts, _word_shapes(words))]
    packed_pairs = []
    for row_indices, hashes in feature_groups:
        keys = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
        if vocabulary is not None:
            keys = vocabulary.get_indexer(keys)
        packed_pairs.append((row_indices << HASH_BITS | keys)[keys >= 0])
    unique_pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    row_indices = unique_pairs >> HASH_BITS
    lengths = np.maximum(words.counts, terms.counts)[row_indices]
    return SparseFeatures(
        row_indices,
        unique_pairs & ((1 << HASH_BITS) - 1),
        np.sqrt(counts / lengths).astype(np.float32),
    )


def _hash_stems(terms: WordSpans) -> list[np.ndarray]:
    lengths = terms.ends - terms.starts
    return [
        combine(
            mix64(leading_bytes(terms.data, terms.starts, lengths.clip(max=size))), size
        )
        for size in STEM_BYTES
    ]


def _word_shapes(words: WordSpans) -> np.ndarray:
    """Hash the shape classes of each word's first, middle and last byte, plus whether it repeats the previous word."""
    shapes = np.zeros(len(words.starts), np.int64)
    shapes[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.texts[1:] == words.texts[:-1]
    )
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPES[words.data[positions]]
    return mix64(shapes)
