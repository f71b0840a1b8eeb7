"""An FM-index over integer symbols: count and locate many patterns at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions, and each run start, keeps its place in the text.
SAMPLE_STEP = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Symbol 0 ends a run and sorts by position, so no comparison goes past it.
    Prefix doubling: each round sorts by twice as many symbols.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = symbols.astype(np.int64) + ends.sum()
    rank[ends] = np.arange(ends.sum())
    step = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-step] = rank[step:] + 1
        order = np.lexsort((ahead, rank))
        new = np.ones(n, np.int64)
        new[0] = 0
        new[1:] = (rank[order][1:] != rank[order][:-1]) | (ahead[order][1:] != ahead[order][:-1])
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1 or 2 * step >= n:
            return order
        step *= 2


class WaveletRanks:
    """Counts of a symbol before a position, from one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FMIndex:
    """Index of runs of symbols from 1 up to ``largest``, each run ended by a 0."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix; the text ends with 0
        self.ranks = WaveletRanks(self.last, max(1, int(largest).bit_length()))
        self.below = np.append(0, np.cumsum(np.bincount(symbols, minlength=largest + 1)))
        self.sampled = (order % SAMPLE_STEP == 0) | (self.last == 0)
        self.places = np.where(self.sampled, order, -1)
        self.size = len(symbols)

    def count(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of the patterns, one right-aligned row each."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        width = patterns.shape[1]
        for back in range(width):
            live = np.flatnonzero((lengths > back) & (high > low))
            symbol = patterns[live, width - 1 - back]
            low[live] = self.below[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.below[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix row: walk back to the next sampled one."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1), 0
        while (open_ := np.flatnonzero(found < 0)).size:
            at = rows[open_]
            found[open_] = np.where(self.sampled[at], self.places[at] + steps, -1)
            symbol = self.last[at]
            rows[open_] = np.where(self.sampled[at], at, self.below[symbol] + self.ranks.rank(symbol, at))
            steps += 1
        return found
