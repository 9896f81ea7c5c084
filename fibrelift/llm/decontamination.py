"""Benchmark decontamination: test passages found in training documents by an FM-index for each shard.

A window is ten consecutive words of a test item; an item with fewer words is one window. Each shard of
documents gets an index over its words, all windows are searched in it together from their last word
backwards, and the places found are merged into the spans to remove.

Words that no test item has cannot lie in a window. So the index of a shard holds only the stretches of test
words that are long enough for some window, which is most of the text or little of it, depending on the test set.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm.fm_index import FmIndex
from fibrelift.llm.frames import read_table, with_results
from fibrelift.llm.word_hashes import LETTERS, WordHasher, row_runs

WINDOW = 10
#: Characters of test items searched together. A larger test set is taken in blocks of this size.
BLOCK_CHARS = 20_000_000

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Phrases(NamedTuple):
    """The windows of a block of test items, as numbers of its words (from 1, in order of hash)."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    window_items: list[list[int]]
    item_ids: list[str | None]


def _phrases(ids: list[str | None], texts: list[str | None]) -> Phrases | None:
    words = WordHasher(LETTERS)(pa.array(texts, pa.string()))
    if not len(words.hashes):
        return None
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    names = {name: i for i, name in enumerate(dict.fromkeys(ids))}
    owners: dict[bytes, set[int]] = {}
    for item, a, b in zip(ids, words.first, words.first[1:]):
        length = min(WINDOW, b - a)
        for at in range(a, b - length + 1 if length else a):
            window = np.zeros(WINDOW, dtype=np.int64)
            window[:length] = numbers[at:at + length] + 1
            owners.setdefault(window.tobytes(), set()).add(names[item])
    windows = np.frombuffer(b"".join(owners), dtype=np.int64).reshape(-1, WINDOW)
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), [sorted(x) for x in owners.values()], list(names))


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Phrases]:
    """The test set, block by block, so that the driver never holds more than one."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield _phrases(ids, texts)
            ids, texts, size = [], [], 0
    yield _phrases(ids, texts)


def _stretches(numbers: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks the words in stretches of test words within a document, ``shortest`` long at least; their ends."""
    known = numbers > 0
    before, after = np.concatenate([[False], known[:-1]]), np.concatenate([known[1:], [False]])
    before[first[:-1][first[:-1] < len(known)]] = False
    after[first[1:][first[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(known & ~before), np.flatnonzero(known & ~after) + 1
    long = ends - starts >= shortest
    edges = np.zeros(len(known) + 1, dtype=np.int8)
    edges[starts[long]] += 1
    edges[ends[long]] -= 1
    return np.cumsum(edges[:-1]).astype(bool), ends[long]


class _Search:
    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.hasher = WordHasher(LETTERS)
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[phrases.vocabulary >> np.uint64(48)] = True

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        numbers = np.zeros(len(hashes), dtype=np.int64)
        maybe = np.flatnonzero(self.likely[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.phrases.vocabulary, hashes[maybe]), len(self.phrases.vocabulary) - 1)
        same = self.phrases.vocabulary[at] == hashes[maybe]
        numbers[maybe[same]] = at[same] + 1
        return numbers

    def occurrences(self, words) -> tuple[np.ndarray, np.ndarray]:
        """The window and the first word of every occurrence."""
        numbers = self._numbers(words.hashes)
        marked, ends = _stretches(numbers, words.first, int(self.phrases.lengths.min()))
        places = np.flatnonzero(marked)
        if not len(places):
            return places, places
        # A 0 follows each stretch; place_of says which word each number in the index is.
        cuts = np.searchsorted(places, ends)
        index = FmIndex(np.insert(numbers[places], cuts, 0), len(self.phrases.vocabulary))
        place_of = np.insert(places, cuts, -1)
        which, at = index.find(self.phrases.windows, self.phrases.lengths)
        return which, place_of[at]

    def __call__(self, texts: pa.Array, spans: pa.Array, items: pa.Array) -> list[pa.Array]:
        words = self.hasher(texts)
        which, at = self.occurrences(words)
        rows = np.searchsorted(words.first, at, side="right") - 1
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + self.phrases.lengths[which], -1)
        found: dict[int, set[int]] = {}
        for row, window in set(zip(rows.tolist(), which.tolist())):
            found.setdefault(row, set()).update(self.phrases.window_items[window])
        offsets = np.concatenate([[0], np.cumsum(_lengths(texts))])
        all_spans, all_items = spans.to_pylist(), items.to_pylist()
        for row, had in enumerate(all_spans):  # what earlier blocks of the test set have found
            for span in had:
                edges[np.searchsorted(words.starts, offsets[row] + span["start"])] += 1
                edges[np.searchsorted(words.ends, offsets[row] + span["end"]) + 1] -= 1
        hit = np.cumsum(edges[:-1]) > 0
        n_hit = np.concatenate([[0], np.cumsum(hit)])
        n_hit = n_hit[words.first[1:]] - n_hit[words.first[:-1]]
        for row in found:
            a, b = words.first[row], words.first[row + 1]
            turns = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]))).reshape(-1, 2) + a
            all_spans[row] = [{"start": int(words.starts[s] - offsets[row]), "end": int(words.ends[e - 1] - offsets[row])} for s, e in turns]
            all_items[row] = sorted({*all_items[row], *(self.phrases.item_ids[i] for i in found[row])}, key=lambda x: (x is None, x))
        return [pa.array(np.diff(words.first)), pa.array(all_spans, _SPANS), pa.array(n_hit), pa.array(all_items, pa.list_(pa.string()))]


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def find_test_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the test passages in it.

    New columns: ``n_words``; ``n_hit``, the words in any window; ``items``, the ids of the test items
    concerned; ``spans``, the merged places to remove, as byte offsets in UTF-8 with the end exclusive; and
    ``contaminated``. They replace columns of the same name. A NULL or empty text or test item has no words;
    without any test words nothing is found. Repeated test ids count once.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
                         F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    schema = packed.schema
    for phrases in _blocks(benchmark, item_id, item_text):
        if phrases is None:
            phrases = Phrases(np.zeros(1, np.uint64), np.ones((1, WINDOW), np.int64), np.array([WINDOW]), [[]], [])
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            find = _Search(shared.value)
            for batch in batches:
                for a, b in row_runs(batch["text"]):
                    part = batch.slice(a, b - a)
                    columns = [part["row"], part["text"], *find(part["text"], part["spans"], part["items"])]
                    yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

        packed = packed.mapInArrow(search, schema)
    return packed.select(*with_results("row", docs, {
        name: F.col(name) for name in ("n_words", "n_hit", "items", "spans")} | {"contaminated": F.col("n_hit") > 0}))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``, the byte ranges that ``find_test_passages`` gives."""
    data = F.encode(text, "UTF-8")
    cut = F.aggregate(spans, F.struct(F.encode(F.lit(""), "UTF-8").alias("out"), F.lit(0).cast("long").alias("at")), lambda a, s: F.struct(
        F.concat(a["out"], F.substring(data, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))).alias("out"), s["end"].alias("at")))
    return F.decode(F.concat(cut["out"], F.substring(data, (cut["at"] + 1).cast("int"), F.lit(2**31 - 1))), "UTF-8")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the test set, and how many of their words."""
    found = find_test_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
