"""Relative Lempel-Ziv (RLZ) parsing: factorizes a sequence into its longest matches against a reference."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Factor(NamedTuple):
    """A match of `length` symbols at offset `start` in the document and offset `source` in the reference."""

    start: int
    length: int
    source: int


def find_long_factors(
    document: np.ndarray, reference: np.ndarray, min_length: int
) -> Iterator[Factor]:
    """Yield factors of at least `min_length` symbols that together cover every match of that length.

    The parse is greedy: it takes the longest match at the current position and resumes at its end,
    skipping literals where no long match starts. On its own, this would miss a match that straddles
    the end of a factor and has too few symbols beyond it. Each boundary is therefore checked, and the
    parse backtracks to the last long match that crosses it.

    The reference must end with a sentinel symbol that does not occur in the document.
    """
    index = _SuffixIndex(document, reference, min_length)
    starts, end = index.long_match_starts, 0
    while len(starts) and starts[-1] + min_length > end:
        next_idx = int(np.searchsorted(starts, end, side="right"))
        crosses_boundary = next_idx > 0 and starts[next_idx - 1] + min_length > end
        factor = index.longest_match(
            int(starts[next_idx - 1 if crosses_boundary else next_idx])
        )
        yield factor
        end = factor.start + factor.length


class _SuffixIndex:
    """A suffix array of the reference, built by prefix doubling, with the document's suffixes ranked jointly."""

    def __init__(self, document: np.ndarray, reference: np.ndarray, min_length: int):
        self._document = document
        self._reference = reference
        ref_length = len(reference)
        ranks = np.unique(np.concatenate([reference, document]), return_inverse=True)[1]
        prefix_length = 1
        while prefix_length < min_length:
            step = min(prefix_length, min_length - prefix_length)
            ranks = _extend_ranks(ranks, step)
            prefix_length = prefix_length + step
        in_reference = np.bincount(ranks[:ref_length], minlength=len(ranks)) > 0
        self.long_match_starts = np.flatnonzero(in_reference[ranks[ref_length:]])

        while np.bincount(ranks[:ref_length]).max() > 1:
            ranks = _extend_ranks(ranks, prefix_length)
            prefix_length = 2 * prefix_length
        self._suffixes = np.argsort(ranks[:ref_length])
        self._suffix_ranks = ranks[self._suffixes]
        self._document_ranks = ranks[ref_length:]

    def longest_match(self, start: int) -> Factor:
        """Find the longest match at `start`. Only the suffix's neighbours in sort order need to be checked."""
        insertion_point = int(
            np.searchsorted(self._suffix_ranks, self._document_ranks[start])
        )
        matches = [
            Factor(
                start,
                _common_prefix_length(self._document[start:], self._reference[source:]),
                source,
            )
            for source in self._suffixes[
                max(insertion_point - 1, 0) : insertion_point + 1
            ].tolist()
        ]
        return max(matches, key=lambda match: (match.length, -match.source))


def _extend_ranks(ranks: np.ndarray, step: int) -> np.ndarray:
    """Re-rank the suffixes using prefixes that are `step` symbols longer."""
    keys = ranks << 32
    keys[:-step] += ranks[step:] + 1
    return np.unique(keys, return_inverse=True)[1]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time linear in that length."""
    limit, scan_length = min(len(left), len(right)), 0
    while scan_length < limit:
        scan_length = min(4 * scan_length + 256, limit)
        if len(mismatches := np.flatnonzero(left[:scan_length] != right[:scan_length])):
            return int(mismatches[0])
    return limit
