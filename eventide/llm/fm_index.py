"""FM-index over sequences of whole numbers: count and locate many patterns at once.

The index holds the Burrows-Wheeler transform of a text in a wavelet matrix. A pattern is
searched from its last symbol to its first, which narrows the range of suffixes that start
with it. Positions are kept for some suffixes only; the others walk backwards to one.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length compared."""
    _, rank = np.unique(symbols, return_inverse=True)
    size, length = len(symbols), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: max(0, size - length)] = rank[length:] + 1
        keys = rank.astype(np.int64) * (size + 1) + following
        order = np.argsort(keys, kind="stable")
        fresh = np.empty(size, np.int64)
        fresh[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank = fresh
        if size < 2 or rank[order[-1]] == size - 1:
            return order
        length *= 2


class FMIndex:
    """Index of the runs of ``symbols`` (1 and up) between separators (0); the last symbol is one.

    Patterns have no separator, so no match crosses one.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        size = len(symbols)
        breaks = symbols == 0
        # Each separator sorts on its own, so no comparison of suffixes goes beyond a run.
        unique = symbols.astype(np.int64) + int(breaks.sum())
        unique[breaks] = np.arange(int(breaks.sum()))
        suffixes = sort_suffixes(unique)
        bwt = symbols[suffixes - 1]
        self.size = size
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.bits))])
        self.bwt = bwt
        self.ones, self.zeros = [], []
        level = bwt
        for bit in range(self.bits - 1, -1, -1):
            on = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(on)]))
            self.zeros.append(size - int(on.sum()))
            level = np.concatenate([level[on == 0], level[on == 1]])
        # A suffix at the start of a run has a separator before it and no way back, so it keeps its position.
        self.kept = (suffixes % sample == 0) | (bwt == 0)
        self.position = np.where(self.kept, suffixes, 0)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``end`` entries of the transform."""
        low, high = np.zeros_like(end), end
        for level, bit in enumerate(range(self.bits - 1, -1, -1)):
            on = ((symbol >> bit) & 1).astype(bool)
            ones, zeros = self.ones[level], self.zeros[level]
            low = np.where(on, zeros + ones[low], low - ones[low])
            high = np.where(on, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the rows of ``patterns`` that occur: their numbers and ranges of suffixes."""
        # Symbols beyond the text's greatest have no place in its tables.
        found = np.flatnonzero(patterns.max(axis=1, initial=0) < 1 << self.bits)
        low, high = np.zeros(len(found), np.int64), np.full(len(found), self.size, np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[found, column]
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
            some = low < high
            found, low, high = found[some], low[some], high[some]
        return found, low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions of all suffixes in the ranges, and the number of the range of each."""
        counts = high - low
        owner = np.repeat(np.arange(len(low)), counts)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        steps = np.zeros(len(at), np.int64)
        while (away := np.flatnonzero(~self.kept[at])).size:
            symbol = self.bwt[at[away]]
            at[away] = self.before[symbol] + self.rank(symbol, at[away])
            steps[away] += 1
        return self.position[at] + steps, owner
