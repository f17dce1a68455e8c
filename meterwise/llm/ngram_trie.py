"""A compact trie of counted n-grams.

The children of an n-gram are a range given by rising pointers, and their words
rise within that range; both are Elias-Fano coded.  Each whole n-gram has its
probability, quantised.  A trie is written to an unnamed file and mapped, so
the system can drop and reload its pages.
"""

from __future__ import annotations

import mmap
import tempfile
from dataclasses import dataclass

import numpy as np

from meterwise.llm.elias_fano import EliasFano

STEP = 1 / 4096


def quantised(shares: np.ndarray) -> np.ndarray:
    """Probabilities above 1e-15 as negative base-10 logarithms in steps of 1/4096."""
    return np.clip(np.rint(-np.log10(shares) / STEP), 0, 65_534).astype(np.uint16)


def _mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The same arrays in the mapped memory of one unnamed file."""
    with tempfile.TemporaryFile() as file:
        places = []
        for array in arrays:
            file.seek(-(-file.tell() // 8) * 8)
            places.append(file.tell())
            file.write(np.ascontiguousarray(array).data)
        file.write(bytes(8))
        file.flush()
        memory = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return [np.frombuffer(memory, a.dtype, len(a), at) if len(a) else a for a, at in zip(arrays, places, strict=True)]


@dataclass
class Level:
    """The n-grams of one length: the range of children of every shorter one, and their last words."""

    starts: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, parent: np.ndarray, word: np.ndarray, parents: int) -> Level:
        """From the children's parents and words, both in rising order."""
        starts = np.searchsorted(parent, np.arange(parents + 1))
        # Each range goes on from the last word of the range before, so the whole level rises.
        ends = np.unique(starts[1:][starts[1:] > starts[:-1]]) - 1
        base = np.concatenate([[0], np.cumsum(word[ends] + 1)])[np.searchsorted(ends, np.arange(len(word)))]
        return cls(EliasFano.of(starts), EliasFano.of(base + word + 1))

    def find(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Places of the children ``word`` of ``parent``; -1 where there is none, or no parent."""
        found = np.full(len(parent), -1)
        some = np.flatnonzero(parent >= 0)
        low, high = self.starts.get(parent[some]), self.starts.get(parent[some] + 1)
        filled = low < high
        some, low, high = some[filled], low[filled], high[filled]
        target = np.where(low > 0, self.words.get(np.maximum(low - 1, 0)), 0) + word[some] + 1
        inside = np.flatnonzero(target <= self.words.get(np.array([self.words.size - 1])))
        place, equal = self.words.successor(target[inside])
        equal &= place < high[inside]
        found[some[inside[equal]]] = place[equal]
        return found


def _first_of_runs(parent: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Marks each pair that differs from the one before it."""
    new = np.ones(len(word), bool)
    new[1:] = (parent[1:] != parent[:-1]) | (word[1:] != word[:-1])
    return new


@dataclass
class NgramTrie:
    """Levels from the second word on (the first one is its own place), and the whole n-grams' probabilities."""

    levels: list[Level]
    probability: np.ndarray

    @classmethod
    def of(cls, columns: list[np.ndarray], shares: np.ndarray, words: int) -> NgramTrie:
        """From distinct n-grams in rising order, one column of word numbers below ``words`` per position."""
        levels, parent, parents = [], columns[0], words
        for column in columns[1:]:
            new = _first_of_runs(parent, column)
            levels.append(Level.of(parent[new], column[new], parents))
            parent, parents = np.cumsum(new) - 1, int(new.sum())
        coded = [sequence for level in levels for sequence in (level.starts, level.words)]
        arrays = _mapped([getattr(s, f) for s in coded for f in EliasFano.FIELDS] + [quantised(shares)])
        size = len(EliasFano.FIELDS)
        coded = [EliasFano(s.size, s.low_bits, arrays[size * i : size * (i + 1)]) for i, s in enumerate(coded)]
        return cls([Level(*pair) for pair in zip(coded[::2], coded[1::2], strict=True)], arrays[-1])

    def find(self, columns: list[np.ndarray]) -> np.ndarray:
        """The place of each n-gram's probability; -1 for those that were not counted.

        N-grams in rising order are found faster, as shared beginnings are searched once.
        """
        place = columns[0]
        if not len(self.probability):
            return np.full(len(place), -1)
        for level, column in zip(self.levels, columns[1:], strict=True):
            new = _first_of_runs(place, column)
            place = level.find(place[new], column[new])[np.cumsum(new) - 1]
        return place
