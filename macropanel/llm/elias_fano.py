"""Elias-Fano encoding: stores n sorted integers up to u in about n * (2 + log2(u / n)) bits, with random access.

The low bits of the values are packed contiguously. The high bits are stored in unary, as a bit
vector in which value `i` sets bit `high + i`. Decoding a value requires selecting the `i`-th set bit,
so the position of every `SELECT_STEP`-th set bit is stored as a 32-bit sample.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SELECT_STEP = 256
# The bit vector uses fewer than three bits per value, and its positions must fit in 32 bits.
MAX_VALUES = 1 << 30

# Header fields: value count, low bits per value, and bit vector length in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of unsigned 64-bit integers."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, sorted array of integers."""
        values = np.asarray(values, np.uint64)
        if not 0 < len(values) <= MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(f"Expected 1 to {MAX_VALUES} values in ascending order.")
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little"
        )[:, :width]
        positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        high_bits = np.zeros(positions[-1] + 1, bool)
        high_bits[positions] = True
        lows, highs = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            len(values), width, lows, highs, positions[::SELECT_STEP].astype("<u4")
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize a sequence written by `write`, without reading past its end."""
        count, width, high_bytes = _HEADER.unpack(
            _read_array(stream, "u1", _HEADER.size)
        )
        lows = _read_array(stream, "u1", -(-count * width // 8))
        highs = _read_array(stream, "u1", high_bytes)
        return cls(
            count,
            width,
            lows,
            highs,
            _read_array(stream, "<u4", -(-count // SELECT_STEP)),
        )

    def write(self, stream: BinaryIO) -> None:
        """Serialize the header, low bits, bit vector and sampled positions."""
        stream.write(_HEADER.pack(self.count, self.low_width, len(self.highs)))
        for section in (self.lows, self.highs, self.samples):
            stream.write(section.tobytes())

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices `[start, stop)`, scanning from the nearest preceding sample."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(
                f"There are no values {start} to {stop} among {self.count}."
            )
        start_bit = int(self.samples[start // SELECT_STEP])
        stop_sample = -(-stop // SELECT_STEP)
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = (
            start_bit
            + np.flatnonzero(_bits(self.highs, start_bit, stop_bit))[
                start % SELECT_STEP :
            ][: stop - start]
        )
        highs = (positions - np.arange(start, stop)).astype(np.uint64)

        width = self.low_width
        low_bits = _bits(self.lows, start * width, stop * width).reshape(
            stop - start, width
        )
        return highs << np.uint64(width) | (
            low_bits << np.arange(width, dtype=np.uint64)
        ).sum(axis=1, dtype=np.uint64)


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]


def _read_array(stream: BinaryIO, dtype: str, count: int) -> np.ndarray:
    """Read `count` items of `dtype`, raising ValueError if the stream is truncated."""
    return np.frombuffer(stream.read(count * np.dtype(dtype).itemsize), dtype, count)
