"""Places in a text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate


def touching(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a span (start, end) shares a character with any of ``spans``."""
    ordered = sorted(spans)
    starts, furthest = [s for s, _ in ordered], list(accumulate((e for _, e in ordered), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and furthest[before - 1] > start

    return test


def byte_places(text: str, places: Iterable[int]) -> dict[int, int]:
    """The UTF-8 byte at which each of the given characters starts; one pass over the text."""
    out, at, total = {}, 0, 0
    for place in sorted(set(places)):
        total += len(text[at:place].encode("utf-8", "surrogatepass"))
        out[place], at = total, place
    return out
