"""Vectorized 64-bit hash functions that are deterministic across machines and runs."""

from __future__ import annotations

import numpy as np

from macropanel.llm.ragged import reduce_windows, lengths_to_offsets, places

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine existing hashes with values element-wise. The result is order-sensitive."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * places(chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    hashes = combine(
        mix64(remaining),
        leading_bytes(data, np.repeat(starts, chunk_counts) + chunk_offsets, remaining),
    )
    return row_sums(hashes, lengths_to_offsets(chunk_counts))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes."""
    return reduce_windows(hashes, window_size, combine)


def row_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row modulo 2^64, giving an order-independent hash of its elements."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
