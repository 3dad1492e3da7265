"""Elias-Fano coding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value."""

from functools import cached_property

import numpy as np

HEADER_BYTES = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sequence as a header (length, low-bit width), low bits and unary-coded high bits."""
    values = np.ascontiguousarray(values, "<i8")
    max_value = int(values[-1]) if len(values) else 0
    width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), 1, width, bitorder="little"
    )
    high_bits = np.zeros(len(values) + (max_value >> width) + 1, bool)
    high_bits[(values >> width) + np.arange(len(values))] = True
    return np.concatenate(
        [
            np.array([len(values), width], "<i8").view(np.uint8),
            np.packbits(low_bits, bitorder="little"),
            np.packbits(high_bits, bitorder="little"),
            np.zeros(8, np.uint8),
        ]
    )


class EliasFano:
    """Vectorized random access and successor search over an encoded sequence.

    Values must be less than 2 ** 56. Low bits are read directly from the buffer. Only the select
    indexes over the high bits are built in memory, on first use.
    """

    def __init__(self, data: np.ndarray):
        self._count, self._width = data[:HEADER_BYTES].view("<i8").tolist()
        body = data[HEADER_BYTES:]
        self._eights = np.ndarray(len(body) - 7, "<i8", body, strides=(1,))
        self._high = body[(self._count * self._width + 7) // 8 :]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._buckets[positions].astype(np.int64) << self._width | self._low(
            positions
        )

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or the length if there is none."""
        bucket = np.minimum(values >> self._width, len(self._bucket_starts) - 2)
        positions = self._bucket_starts[bucket].astype(np.int64)
        bucket_ends = self._bucket_starts[bucket + 1]
        active = np.flatnonzero(positions < bucket_ends)
        lo = positions[active]
        hi = bucket_ends[active]
        targets = values[active] & (1 << self._width) - 1
        while len(active):
            mid = (lo + hi) >> 1
            is_less = self._low(mid) < targets
            lo = np.where(is_less, mid + 1, lo)
            hi = np.where(is_less, hi, mid)
            positions[active] = lo
            pending = np.flatnonzero(lo < hi)
            active = active[pending]
            lo = lo[pending]
            hi = hi[pending]
            targets = targets[pending]
        return positions

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (
            self._eights[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )

    def _select(self, bit: int) -> np.ndarray:
        """For each occurrence of `bit` in the high bits, count the opposite bits before it."""
        positions = np.flatnonzero(np.unpackbits(self._high, bitorder="little") == bit)
        return (positions - np.arange(len(positions))).astype(np.uint32)

    @cached_property
    def _buckets(self) -> np.ndarray:
        return self._select(1)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.insert(self._select(0), 0, 0)
