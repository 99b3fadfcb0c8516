"""SentencePiece's BPE merge queue, with dropout.

The priority queue holds every pair of adjacent symbols that forms a vocabulary piece. The highest-scoring
pair is popped and merged, with ties going to the leftmost, and the new symbol's two pairs are enqueued.
With dropout, a keyed hash may skip the candidate instead, which discards it permanently (Provilkov,
Emelianenko and Voita, "BPE-Dropout", 2020).

Merges stay within character runs, which are mostly words. Short runs are processed together, one
candidate per run in each vectorized step. That is quadratic in the run length, so long runs use a
heap instead. Both implementations produce the same pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from macropanel.llm.hashing import mix64
from macropanel.llm.ragged import places

MERGED_SYMBOL = -1
VECTORIZED_WIDTHS = (4, 8, 16, 64)

_POSITION_BITS = 6
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of merged pieces and ranks for symbol pairs. `scores` is indexed by id; higher scores merge first."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self.pieces = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        self.factors = mix64(np.arange(len(scores))) | np.uint64(1)
        self._pairs = pd.Index(list(self.pieces), np.int64)
        self._results = np.array([*self.pieces.values(), -1])

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or -1 if the pair cannot be merged."""
        return self._results[self._pairs.get_indexer(left << 32 | right)]


class MergeQueue:
    """Merges `symbols` in place, storing each piece at its first position and `MERGED_SYMBOL` at the rest.

    `keys` holds a keyed hash for each position. A candidate is skipped if its position's key,
    multiplied by its piece's factor, falls in the lowest `dropout` fraction of the 64-bit range.
    """

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self._table = table
        self._symbols = symbols
        self._keys = keys
        self._skip_below = int(dropout * 2**64)
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1)
        self._candidates = np.empty_like(symbols)

    def work_off(self, run_offsets: np.ndarray) -> None:
        """Apply merges within each run until its queue is empty."""
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        prev_width = 1
        for width in VECTORIZED_WIDTHS:
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._side_by_side(starts[in_bucket], lengths[in_bucket], width)
            prev_width = width
        for run in np.flatnonzero(lengths > prev_width):
            self._by_heap(slice(run_offsets[run], run_offsets[run + 1]))

    def _side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge short runs together. Each has a column of per-position priorities whose minimum is its best candidate."""
        symbols, ends = self._symbols, starts + lengths
        priorities = np.full((width, len(starts)), _NO_MERGE, np.int32)

        def enqueue(runs: np.ndarray, left: np.ndarray) -> None:
            pieces = self._candidates[left] = self._table.joined(
                symbols[left], symbols[self._next[left]]
            )
            pos = left - starts[runs]
            priorities[pos, runs] = np.where(
                pieces < 0, _NO_MERGE, self._table.ranks[pieces] << _POSITION_BITS | pos
            )

        runs = np.repeat(np.arange(len(starts)), lengths - 1)
        enqueue(runs, starts[runs] + places(lengths - 1))
        while len(
            runs := np.flatnonzero((best := priorities.min(axis=0)) != _NO_MERGE)
        ):
            pos = best[runs] % (1 << _POSITION_BITS)
            priorities[pos, runs] = _NO_MERGE
            left = starts[runs] + pos
            accepted = np.flatnonzero(
                self._keys[left] * self._table.factors[self._candidates[left]]
                >= self._skip_below
            )
            runs, left = runs[accepted], left[accepted]

            right = self._next[left]
            symbols[left], symbols[right] = self._candidates[left], MERGED_SYMBOL
            priorities[right - starts[runs], runs] = _NO_MERGE
            next_pos = self._next[left] = self._next[right]
            with_next = np.flatnonzero(next_pos < ends[runs])
            with_prev = np.flatnonzero(left > starts[runs])
            self._previous[next_pos[with_next]] = left[with_next]
            enqueue(
                np.append(runs[with_next], runs[with_prev]),
                np.append(left[with_next], self._previous[left[with_prev]]),
            )

    def _by_heap(self, run: slice) -> None:
        table = self._table
        symbols = self._symbols[run].tolist()
        keys = self._keys[run].tolist()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap: list[tuple[int, int, int]] = []

        def get_candidate(left: int) -> int | None:
            has_pair = left >= 0 and next_pos[left] < len(symbols)
            return (
                table.pieces.get(symbols[left] << 32 | symbols[next_pos[left]])
                if has_pair
                else None
            )

        def enqueue(left: int) -> None:
            if (piece := get_candidate(left)) is not None:
                heapq.heappush(heap, (table.ranks.item(piece), left, piece))

        for left in range(len(symbols)):
            enqueue(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if (
                get_candidate(left) == piece
                and keys[left] * table.factors.item(piece) % 2**64 >= self._skip_below
            ):
                right = next_pos[left]
                symbols[left], symbols[right] = piece, MERGED_SYMBOL
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                enqueue(prev_pos[left])
                enqueue(left)
        self._symbols[run] = symbols
