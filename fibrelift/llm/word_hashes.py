"""Words of many texts at once: their places and hashes as numpy arrays.

The texts of an Arrow column lie one after another in one buffer. Word limits are found by comparing that
buffer with itself shifted by one byte, and hashes are differences of a running polynomial sum, so no Python
object is made for a word. Bytes are enough: all separators are ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes looked at together; arrays of this length stay in a core's cache.
BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the 64-bit number."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def row_runs(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Runs of rows whose texts have ``most_bytes`` together; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield at, to
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and where each text starts; the end of the last one follows."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts) or not pc.sum(pc.binary_length(texts)).as_py():
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    limits = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[limits[0]:limits[-1]], limits - limits[0]


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between the given bytes of ``data``; they may overlap."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(taken))


class Words(NamedTuple):
    """``hashes`` and byte limits of all words; the words of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class WordHasher:
    """Splits texts into words of the bytes that ``is_word`` marks, by default with A-Z lower-cased.

    Words also end between a byte that ``left`` marks and one that ``right`` marks, in either order.
    """

    def __init__(self, is_word: np.ndarray, lower: bool = True, left: np.ndarray | None = None, right: np.ndarray | None = None):
        self.is_word, self.left, self.right = is_word, left, right
        codes = np.arange(256)
        if lower:
            codes[65:91] += 32
        self.values = mixed(codes.astype(np.uint64) + _U(_BASE))
        self.up = _powers(_BASE, BLOCK)
        self.down = _powers(pow(_BASE, -1, 1 << 64), BLOCK)

    def _grow(self, n: int) -> None:
        if n > len(self.up):
            self.up, self.down = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 1 << 64), 2 * n)

    def __call__(self, texts: pa.Array) -> Words:
        """NULL has no words."""
        data, limits = text_bytes(texts)
        if not len(data):
            none = np.zeros(0, dtype=np.int64)
            return Words(none.astype(np.uint64), none, none, limits)
        parts = []
        at = 0
        while at < len(data):
            to = self._end(data, limits, at)
            parts.append(self._block(data[at:to], limits[np.searchsorted(limits, at):np.searchsorted(limits, to)] - at, at))
            at = to
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
        return Words(hashes, starts, ends, np.searchsorted(starts, limits))

    def _end(self, data: np.ndarray, limits: np.ndarray, at: int) -> int:
        """Where a block from ``at`` may end without cutting a word."""
        to = at + BLOCK
        while to < len(data):
            gap = np.flatnonzero(~self.is_word[data[to:to + BLOCK]])
            if len(gap):
                return to + int(gap[0])
            to += BLOCK
        return len(data)

    def _block(self, data: np.ndarray, cuts: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word = self.is_word[data]
        before = np.concatenate([[False], word[:-1]])
        before[cuts] = False
        after = np.concatenate([word[1:], [False]])
        after[cuts[cuts > 0] - 1] = False
        if self.left is not None:
            left, right = self.left[data], self.right[data]
            apart = (left[:-1] & right[1:]) | (right[:-1] & left[1:])
            before[1:] &= ~apart
            after[:-1] &= ~apart
        starts, last = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after)
        self._grow(len(data))
        values = self.values[data] * self.up[:len(data)]
        total = np.cumsum(values, dtype=np.uint64)
        return mixed((total[last] - total[starts] + values[starts]) * self.down[starts]), starts + at, last + 1 + at


def bytes_except(separators: str) -> np.ndarray:
    """Marks all bytes but the ASCII characters of ``separators``."""
    marked = np.ones(256, dtype=bool)
    marked[[ord(c) for c in separators]] = False
    return marked


#: Whitespace splits words.
SPACED = bytes_except(" \t\n\x0b\x0c\r")
#: Only digits, letters and non-ASCII characters belong to words.
LETTERS = bytes_except("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
