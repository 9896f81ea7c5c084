"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a stretch of words with smallest period q (words q apart are the same) that is long enough, holds the
period often enough and can't be extended.

1. In a run every word occurs as often as the period does. A word that is rarer within its segment belongs to no
   run, so it splits the segment. That makes words rarer in the parts, which are split again until nothing changes.
2. Segments that are left are compared with themselves, shifted by a lag. Only lags at which some window
   of up to twice their length comes again can be periods: where a run starts, its first window of at least q
   words comes again after exactly q.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibrelift.llm.frames import with_results
from fibrelift.llm.word_hashes import SPACED, WordHasher, mixed, row_runs

#: The fewest words of a run, and how often it holds its period at least.
LEAST_WORDS, LEAST_REPEATS = 24, 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_U = np.uint64
_WORDS = WordHasher(SPACED, lower=False)
_FACTOR = _U(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def repetitive_segments(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least_words: int = LEAST_WORDS,
                        least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int]]:
    """Starts and ends of the segments left when words that are too rare within their segment have split it."""
    done: list[tuple[int, int]] = []
    while True:
        long = ends - starts >= least_words
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return sorted(done)
        sizes = ends - starts
        owner = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        _, number, counts = np.unique(mixed(words[at] + owner.astype(_U) * _FACTOR), return_inverse=True, return_counts=True)
        often = counts[number] >= least_repeats
        stable = np.bincount(owner, weights=~often) == 0
        done.extend(zip(starts[stable].tolist(), ends[stable].tolist()))
        left = np.flatnonzero(often & ~stable[owner])
        at, owner = at[left], owner[left]
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        starts, ends = at[first], at[np.append(first[1:], len(at)) - 1] + 1 if len(at) else at


def _lags(words: np.ndarray, longest: int) -> np.ndarray:
    """All lags up to ``longest`` that may be the period of a run, in ascending order."""
    found, size, windows = [], 1, words
    while True:
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        steps = np.diff(order)[same]
        found.append(steps[(steps > size // 2) & (steps <= min(size, longest))])
        if size >= longest:
            return np.unique(np.concatenate(found))
        windows = mixed(windows[:-size] * _FACTOR + windows[size:])
        size *= 2


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs within a segment, by start, then period."""
    runs: list[tuple[int, int, int]] = []
    for lag in _lags(words, len(words) // least_repeats).tolist():
        edges = np.diff(np.concatenate([[False], words[lag:] == words[:-lag], [False]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + lag
        long = ends - starts >= max(least_words, least_repeats * lag)
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            # Inside a run of a smaller period, the lag is a multiple of that period.
            if not any(s <= start and end <= s + n for s, n, _ in runs):
                runs.append((start, end - start, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def with_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``; these replace columns of the same name.

    ``runs`` has start (number of the first word, from 0), length and period in words, by start, then period.
    ``collapsed`` is the text without the words that repeat a run's first period, with single spaces. A NULL text
    has no words, no runs and an empty collapsed text. ``least_repeats`` must be at least 3.
    """
    if least_repeats < 3:
        raise ValueError("a run holds its period at least three times")
    place = docs.columns.index(text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts = pc.struct_field(whole["row"], [place])
            for a, b in row_runs(texts):
                some = texts.slice(a, b - a)
                words = _WORDS(some)
                first = words.first
                runs: list[list[tuple[int, int, int]]] = [[] for _ in some]
                for start, end in repetitive_segments(words.hashes, first[:-1], first[1:], least_words, least_repeats):
                    row = int(np.searchsorted(first, start, side="right")) - 1
                    runs[row].extend((s + start - int(first[row]), n, q) for s, n, q in find_runs(words.hashes[start:end], least_words, least_repeats))
                collapsed = []
                for value, found in zip(some, runs):
                    own = (value.as_py() or "").encode().split()
                    if found:
                        dropped = np.zeros(len(own), dtype=bool)
                        for s, n, q in found:
                            dropped[s + q:s + n] = True
                        own = [own[i] for i in np.flatnonzero(~dropped)]
                    collapsed.append(b" ".join(own).decode())
                yield pa.RecordBatch.from_arrays(
                    [whole["row"].slice(a, b - a), pa.array(np.diff(first)), pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], _RUNS),
                     pa.array(collapsed, pa.string())], names=["row", "n_words", "runs", "collapsed"])

    packed = docs.select(F.struct("*").alias("row"))
    results = StructType.fromDDL(f"n_words bigint, runs {RUNS}, collapsed string")
    found = packed.mapInArrow(find, StructType(packed.schema.fields + results.fields))
    return found.select(*with_results("row", docs, {name: F.col(name) for name in ("n_words", "runs", "collapsed")}))


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first. NULL without runs."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs, the strongest run, and checksums of all runs and of the collapsed text, for each document."""
    found = with_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
