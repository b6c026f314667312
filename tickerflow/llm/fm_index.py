"""A compressed full-text index over sequences of numbers: suffix order, wavelet matrix and backward search."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.uint32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        every = np.arange(int(symbols.max(initial=0)) + 1)
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # Where each symbol's occurrences begin after the last level.
        self.first = self._follow(every, np.zeros_like(every))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones.ones(at)
            at = np.where(symbol >> bit & 1, zeros + before, at - before)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbol, at) - self.first[symbol]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by the ``depth`` or more symbols that start there, by doubling."""
    rank = text.astype(np.int64)
    length = 1
    while True:
        following = np.zeros_like(rank)
        following[:-length] = rank[length:] + 1
        key = rank * (int(following.max(initial=0)) + 1) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        length *= 2
        if length >= depth or length >= len(text) or rank[order[-1]] == len(text) - 1:
            return order


class FMIndex:
    """Index of a symbol sequence; finds all places of many patterns at once, from their last symbol to their first."""

    def __init__(self, text: np.ndarray, depth: int):
        self.order = suffix_order(text, depth + 1)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last = WaveletMatrix(text[self.order - 1], max(1, int(text.max()).bit_length()))

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the patterns with ``symbol`` put in front."""
        both = self.last.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.tile(self.below[symbol], 2)
        return both[:len(low)], both[len(low):]

    def repeats(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the runs of ``length`` symbols at ``starts`` occur more than once, with their suffix ranges.

        A run that occurs once is dropped as soon as a part of it does, after a few steps mostly.
        """
        last = text[starts + length - 1]
        low, high = self.below[last], self.below[last + 1]
        alive = np.flatnonzero(high - low > 1)
        low, high = low[alive], high[alive]
        for step in range(length - 2, -1, -1):
            low, high = self.extend(low, high, text[starts[alive] + step])
            several = high - low > 1
            alive, low, high = alive[several], low[several], high[several]
        return alive, low, high
