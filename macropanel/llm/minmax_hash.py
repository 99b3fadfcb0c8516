"""Shingle sets and their min-max hash signatures.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased samples per
permutation. They are drawn without replacement, so their mean also has lower variance than the
mean of two minima (Ji, Li, Yan, Tian and Zhang, "Min-Max Hash for Jaccard Similarity", 2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macropanel.llm.hashing import combine, hash_windows, mix64
from macropanel.llm.ragged import lengths_to_offsets, run_offsets
from macropanel.llm.words import WordSpans


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle of all its words. A text with no words yields none.
    """
    words = WordSpans.of(pc.ascii_lower(texts))
    window_hashes = hash_windows(words.hashes, width)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < width:
            sets.append(hash_windows(words.hashes[start:stop], stop - start))
        else:
            sorted_hashes = np.sort(window_hashes[start : stop - width + 1])
            sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
    return sets


def compute_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return one row per set: its minimum under each permutation, followed by its maxima. Sets must be non-empty."""
    signatures = np.empty((2, n_permutations, len(sets)), np.uint32)
    if sets:
        elements = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
        permuted = np.empty_like(elements)
        # An odd multiplier permutes the 32-bit integers. That is sufficient because the elements are already hashes.
        for i, multiplier in enumerate(
            mix64(np.arange(n_permutations)).astype(np.uint32) | 1
        ):
            np.multiply(elements, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=signatures[0, i])
            np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(2 * n_permutations, len(sets)).T


@dataclass(frozen=True)
class LshBanding:
    """LSH banding scheme: two sets are a candidate pair if all `rows` values match in at least one band.

    `bands` must be even. Half hold minima and half hold maxima, so the values within a band are independent.
    """

    rows: int
    bands: int

    @classmethod
    def for_threshold(
        cls, threshold: float, rows: int, miss_probability: float
    ) -> LshBanding:
        """Choose the fewest bands whose false negative rate at `threshold` is at most `miss_probability`."""
        min_bands = (
            math.log(miss_probability) / math.log1p(-(threshold**rows))
            if threshold < 1
            else 1
        )
        return cls(rows, 2 * math.ceil(min_bands / 2))

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, containing its bucket key for each band."""
        signatures = compute_signatures(sets, self.rows * self.bands // 2).reshape(
            len(sets), self.bands, self.rows
        )
        keys = mix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = combine(keys, signatures[:, :, row])
        return keys.view(np.int64)
