"""A compressed full-text index over sequences of words.

The text is stored as its Burrows-Wheeler transform in a wavelet matrix: one
packed bit vector per bit of the word numbers, with a running count for every
64 bits.  Backward search extends matches to the left, one word at a time, for
any number of matches at once.
"""

from __future__ import annotations

import numpy as np

#: Positions of one index at most: three numbers of this size fit in 64 bits.
MOST_WORDS = 1 << 20


class Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])
        self.ones = int(np.count_nonzero(bits))

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).view(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts how often a value occurs before a position of ``values``."""

    def __init__(self, values: np.ndarray, highest: int):
        self.size = len(values)
        self.levels = []
        for shift in reversed(range(max(1, highest.bit_length()))):
            bits = (values >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits)))
            values = np.concatenate([values[~bits], values[bits]])
        self.start = np.zeros(highest + 1, np.int64)  # where the last level holds each value
        edge = np.flatnonzero(np.diff(values, prepend=-1))
        self.start[values[edge]] = edge

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before ``at``."""
        for shift, bits in self.levels:
            ones = bits.rank(at)
            at = np.where(value >> shift & 1, ones + (self.size - bits.ones), at - ones)
        return at - self.start[value]


def _ranks(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ascending order of their pair, and each position's rank (equal pairs alike)."""
    keys = np.sort(first << 40 | second << 20 | np.arange(len(first)))
    order = keys & (MOST_WORDS - 1)
    keys >>= 20
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)
    return order, ranks


class FmIndex:
    """Index of ``codes`` (32 bits) for finding sequences of ``length`` words (9 to 16).

    Its rows are the positions of the text, read in a circle, in the order of
    the ``length`` words from there on; no longer match is ever asked for.
    """

    def __init__(self, codes: np.ndarray, length: int):
        _, ranks = _ranks(codes >> 16, codes & 0xFFFF)
        self.numbers = ranks
        for by in (1, 2, 4):
            _, ranks = _ranks(ranks, np.roll(ranks, -by))
        shorter = _ranks(ranks, np.roll(ranks, 9 - length))[1]
        self.rows, self.sequence = _ranks(ranks, np.roll(ranks, 8 - length))
        self.text = WaveletMatrix(self.numbers[self.rows - 1], int(self.numbers.max()))
        self.first = np.append(0, np.cumsum(np.bincount(self.numbers)))
        shorter = shorter[self.rows]
        self._group = np.cumsum(np.diff(shorter, prepend=shorter[0]) != 0)
        self._edges = np.append(
            np.flatnonzero(np.diff(shorter, prepend=-1)), len(codes))

    def extend(self, number: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Matches, as first row and end, after putting a word in front of each."""
        both = self.text.rank(np.concatenate([number, number]), rows.reshape(-1))
        return self.first[number] + both.reshape(2, -1)

    def shorten(self, rows: np.ndarray) -> np.ndarray:
        """Matches of ``length`` words after dropping their last word."""
        group = self._group[rows[0]]
        return np.stack([self._edges[group], self._edges[group + 1]])
