"""An FM-index over a sequence of word numbers, built and searched with numpy.

Symbol 0 parts runs of words and is never searched. All patterns are searched
at once, one word from the right per step.
"""

from __future__ import annotations

import numpy as np

# Every so many positions keep their place in the sequence; the others walk back to one.
SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    Each separator counts as a symbol of its own, ordered by position, so the
    comparison ends at the next separator.
    """
    n = len(symbols)
    breaks = np.cumsum(symbols == 0)
    rank = np.where(symbols == 0, breaks - 1, symbols.astype(np.int64) + breaks[-1])
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-length or n] = rank[length:] + 1
        key = rank * (max(int(rank.max()), n) + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == n - 1:
            return order
        length *= 2


class WaveletTree:
    """Rank and access on a sequence of small numbers, one bit vector per binary digit.

    At each level the sequence is ordered by the digits seen so far, so a
    number's positions are followed by counting set bits.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for shift in reversed(range(max(int(symbols.max()), 1).bit_length())):
            bit = (symbols >> shift & 1).astype(bool)
            ones = np.append(0, np.cumsum(bit))
            self.levels.append((shift, bit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before position ``end``."""
        start = np.zeros_like(end)
        for shift, _, ones, zeros in self.levels:
            up = (symbol >> shift & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at positions ``at``."""
        symbol = np.zeros_like(at)
        for _, bit, ones, zeros in self.levels:
            up = bit[at]
            symbol = symbol * 2 + up
            at = np.where(up, zeros + ones[at], at - ones[at])
        return symbol


class FMIndex:
    """Finds every occurrence of word patterns in ``symbols``, which must start with a separator."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        before = symbols[order - 1]  # the last symbol stands before the first
        self.first = np.append(0, np.cumsum(np.bincount(symbols)))
        self.tree = WaveletTree(before)
        # The walk back never crosses a separator: positions right after one are kept too.
        self.kept = (order % SAMPLE == 0) | (before == 0)
        self.place = order[self.kept]
        self.kept_before = np.append(0, np.cumsum(self.kept))

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(pattern, position)`` of all occurrences.

        ``patterns`` holds one pattern per row, aligned to the right; words
        that the sequence lacks have to be numbers above all of its symbols.
        """
        live = np.arange(len(patterns))
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.first[-1])
        for step in range(patterns.shape[1]):
            word = patterns[live, -1 - step]
            more = lengths[live] > step
            known = word < len(self.first) - 1
            word = np.where(known, word, 0)
            low[live] = np.where(more, self.first[word] + self.tree.rank(word, low[live]), low[live])
            high[live] = np.where(more, self.first[word] + self.tree.rank(word, high[live]), high[live])
            high[live] = np.where(more & ~known, low[live], high[live])
            live = live[high[live] > low[live]]
        found = (high - low)[live]
        pattern = np.repeat(live, found)
        at = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low[live], found)
        return pattern, self._locate(at)

    def _locate(self, at: np.ndarray) -> np.ndarray:
        place, steps = np.empty(len(at), np.int64), 0
        walking = np.arange(len(at))
        while len(walking):
            known = self.kept[at]
            place[walking[known]] = self.place[self.kept_before[at[known]]] + steps
            walking, at = walking[~known], at[~known]
            word = self.tree.access(at)
            at = self.first[word] + self.tree.rank(word, at)
            steps += 1
        return place
