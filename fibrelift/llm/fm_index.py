"""An FM-index over word numbers, searched for many phrases at once.

The text is a sequence of runs; 0 ends each run and no phrase contains it. Every 0 counts as a letter of its
own, so suffixes differ at the end of their run at the latest and sorting takes few doublings, however much
of the text is repeated.
"""

from __future__ import annotations

import numpy as np

#: Every so many places of a run one suffix position is kept; the others are reached by walking left.
SAMPLE = 8


class WaveletMatrix:
    """Ranks of any symbol in a sequence: one bit vector for each bit of a symbol, highest first."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the occurrences of each symbol before ``at`` end in the sorted order of the last level."""
        for bit, before, zeros in self.levels:
            ones = before[at]
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before ``at``."""
        return self.place(symbols, at) - self.place(symbols, np.zeros_like(at))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length that the ranks cover."""
    ends = text == 0
    n, n_ends = len(text), int(ends.sum())
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + n_ends)
    length = 1
    while True:
        beyond = np.zeros(n, dtype=np.int64)
        beyond[:-length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + beyond
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[-1] == n - 1 or length >= n:
            return order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        length *= 2


class FmIndex:
    """``text``: word numbers from 1 with a 0 after each run."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last.astype(np.int64), max(1, int(n_symbols).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        starts = np.concatenate([[True], text[:-1] == 0])
        kept = starts | (np.arange(len(text)) % SAMPLE == 0)
        self.kept = kept[order]
        self.kept_before = np.cumsum(self.kept) - 1
        self.positions = order[self.kept]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the phrase and the place in the text of every occurrence.

        ``phrases`` has one row for each phrase, filled up with 0.
        """
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.last), dtype=np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            going = back <= lengths[which]
            word = phrases[which, np.maximum(lengths[which] - back, 0)]
            first = self.smaller[word]
            low = np.where(going, first + self.ranks.rank(word, low), low)
            high = np.where(going, first + self.ranks.rank(word, high), high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        steps, going = np.zeros(len(rows), dtype=np.int64), np.flatnonzero(~self.kept[rows])
        rows = rows.copy()
        while len(going):
            word = self.last[rows[going]].astype(np.int64)
            rows[going] = self.smaller[word] + self.ranks.rank(word, rows[going])
            steps[going] += 1
            going = going[~self.kept[rows[going]]]
        return self.positions[self.kept_before[rows]] + steps
