"""Elias-Fano coding of rising sequences, with reads of many places at once.

A value's high bits are kept as steps in a bit string (one 1 per value, one 0
per increase), its low bits packed beside it: about two bits more per value
than the logarithm of the mean gap.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _pack(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(bits) // 64) * 64 + 128, np.uint8)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view(np.uint64)


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the ``rank``-th set bit; ``before`` counts those ahead of each word."""
    if 8 * len(rank) > 64 * len(words):
        # Many reads: listing every set bit once is cheaper than a search for each.
        return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))[rank]
    at = np.searchsorted(before, rank, "right") - 1
    word, left, place = words[at], (rank - before[at]).astype(np.uint64), np.zeros(len(rank), np.uint64)
    for step in (32, 16, 8, 4, 2, 1):
        width = np.uint64(step)
        ones = np.bitwise_count(word & ((_ONE << width) - _ONE)).astype(np.uint64)
        skip = left >= ones
        left -= np.where(skip, ones, np.uint64(0))
        shift = np.where(skip, width, np.uint64(0))
        word, place = word >> shift, place + shift
    return at * 64 + place.astype(np.int64)


class EliasFano:
    """A non-falling sequence of non-negative integers; its arrays may lie in mapped memory."""

    FIELDS = ("low", "high", "ones_before", "zeros_before")

    def __init__(self, size: int, low_bits: int, arrays: list[np.ndarray]) -> None:
        self.size, self.low_bits = size, low_bits
        self.low, self.high, self.ones_before, self.zeros_before = arrays

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        size = len(values)
        universe = int(values[-1]) + 1 if size else 1
        low_bits = max(0, (universe // max(size, 1)).bit_length() - 1)
        steps = (values >> low_bits) + np.arange(size)
        high = np.zeros((universe >> low_bits) + size + 2, np.uint8)
        high[steps] = 1
        low = np.empty((size, low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = (values >> bit) & 1
        packed = _pack(high)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
        return cls(size, low_bits, [_pack(low.ravel()), packed, ones, np.arange(len(packed)) * 64 - ones])

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.low_bits
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        value = self.low[word] >> shift | (self.low[word + 1] << (np.uint64(63) - shift)) << _ONE
        return (value & ((_ONE << np.uint64(self.low_bits)) - _ONE)).astype(np.int64)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        return (_select(self.high, self.ones_before, index) - index << self.low_bits) | self._low(index)

    def successor(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, the place of the first one not below it, and whether they are equal.

        Values must not exceed the sequence's last one.
        """
        high, low = value >> self.low_bits, value & ((1 << self.low_bits) - 1)
        zeros = ~self.high
        start = np.where(high > 0, _select(zeros, self.zeros_before, np.maximum(high - 1, 0)) - high + 1, 0)
        end = _select(zeros, self.zeros_before, high) - high
        # Low bits rise among equal high bits: halve each range until the place is found.
        place, last = start, end.copy()
        open_ = np.flatnonzero(place < last)
        while len(open_):
            middle = (place[open_] + last[open_]) >> 1
            below = self._low(middle) < low[open_]
            place[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
            open_ = open_[place[open_] < last[open_]]
        equal = place < end
        equal[equal] = self._low(place[equal]) == low[equal]
        return place, equal
