"""Elias-Fano coded sorted numbers, searched in bulk.

The high part of each number is written in unary, as a one for each number and
a zero after each value of the high part; the low parts stand bit by bit in a row.
The arrays are plain, so they can be mapped from files.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
MOST_LOW_BITS = 57  # a low part lies within eight bytes, wherever it begins in the first
PACKED_AT_ONCE = 1 << 16


class EliasFano:
    """``header`` (first number, count, bits of the low part, greatest high part), ``low``, ``high``, ``zeros``."""

    FIELDS = ("header", "low", "high", "zeros")

    def __init__(self, header: np.ndarray, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.header, self.low, self.high, self.zeros = header, low, high, zeros
        self.first, self.size, self.width, self.top = (int(x) for x in header)
        self.windows = np.ndarray((len(low) - 7,), dtype="<u8", buffer=low, strides=(1,))  # the eight bytes from each byte on

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        """``numbers``: at least one, unsigned 64-bit, strictly increasing."""
        relative = numbers - numbers[0]
        width = min(max(int(relative[-1]) // len(numbers), 1).bit_length() - 1, MOST_LOW_BITS)
        high = (relative >> U64(width)).astype(np.int64)
        ends = np.cumsum(np.bincount(high)) + np.arange(high[-1] + 1)
        bits = np.ones(-(-(int(ends[-1]) + 1) // 64) * 64, dtype=np.uint8)
        bits[ends] = 0
        words = np.packbits(bits, bitorder="little").view(U64)
        zeros = np.cumsum(64 - np.bitwise_count(words).astype(np.int64))
        low = relative.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-width // 8)]
        parts = [
            np.packbits(np.unpackbits(low[k : k + PACKED_AT_ONCE], axis=1, bitorder="little")[:, :width].ravel(), bitorder="little")
            for k in range(0, len(low), PACKED_AT_ONCE)
        ]
        header = np.array([numbers[0], len(numbers), width, high[-1]], dtype=U64)
        return cls(header, np.concatenate([*parts, np.zeros(8, dtype=np.uint8)]), words, zeros)

    def _zero(self, count: np.ndarray) -> np.ndarray:
        """Where the zero with ``count`` zeros before it stands."""
        word = np.searchsorted(self.zeros, count, side="right")
        left = count - np.where(word > 0, self.zeros[np.maximum(word, 1) - 1], 0)
        bits, place = ~self.high[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & U64((1 << half) - 1)).astype(np.int64)
            up = left >= below
            left = left - below * up
            bits = np.where(up, bits >> U64(half), bits)
            place = place + half * up
        return place

    def _ones(self, place: np.ndarray) -> np.ndarray:
        """How many ones follow from each ``place`` on, up to 56; so many bits are in the eight bytes from there in any case."""
        data = self.high.view(np.uint8)
        windows = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
        byte = np.minimum(place >> 3, len(windows) - 1)
        zeros = ~(windows[byte] >> (place - 8 * byte).astype(U64))
        return np.minimum(np.bitwise_count((zeros & -zeros) - U64(1)), 56).astype(np.int64)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.width
        return self.windows[bit >> 3] >> (bit & 7).astype(U64) & U64((1 << self.width) - 1)

    def decode(self) -> np.ndarray:
        """All numbers, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[: self.size]
        high = (ones - np.arange(self.size)).astype(U64)
        return (high << U64(self.width) | self._low(np.arange(self.size))) + U64(self.first)

    def successor(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per number, the place of the first one not below it, and whether they are equal."""
        relative = np.where(asked > U64(self.first), asked - U64(self.first), U64(0))
        high = relative >> U64(self.width)
        beyond = high > U64(self.top)
        bucket = np.minimum(high, U64(self.top)).astype(np.int64)
        begin = np.where(bucket > 0, self._zero(np.maximum(bucket, 1) - 1) + 1, 0)
        start, ones = begin - bucket, self._ones(begin)
        end, many = start + ones, np.flatnonzero(ones == 56)
        end[many] = self._zero(bucket[many]) - bucket[many]
        low, stop = relative & U64((1 << self.width) - 1), end.copy()
        start[beyond] = end[beyond] = stop[beyond] = self.size
        open_ = np.flatnonzero(start < stop)
        while len(open_):
            middle = (start[open_] + stop[open_]) >> 1
            below = self._low(middle) < low[open_]
            start[open_[below]] = middle[below] + 1
            stop[open_[~below]] = middle[~below]
            open_ = open_[start[open_] < stop[open_]]
        equal = np.zeros(len(asked), dtype=bool)
        inside = np.flatnonzero((start < end) & (asked >= U64(self.first)))
        equal[inside] = self._low(start[inside]) == low[inside]
        return start, equal
