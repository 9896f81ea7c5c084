"""Collocations: phrases whose words stand together far more often than chance would put them.

A phrase is only as frequent as its parts. So words are counted first, then the hashes of phrases of two words, three
and so on, each time only those whose parts are frequent. Frequent ones mark the bits of filters of a fixed size, which
hold back most longer phrases that are rare and none that is frequent; a corpus with more frequent phrases than bits
only lets more through.

What passes all filters is counted as text, by prefix-free parsing. Texts are cut into chunks: a phrase that may be
frequent and can't be made longer, or a passage of such phrases, cut wherever the next few words have a certain hash, so
equal passages give equal chunks wherever they stand. Neighbouring chunks may overlap, and a phrase belongs to the chunk
that owns its first word, so each is counted once. Distinct chunks form a dictionary with their frequencies; phrases are
counted inside it. The dictionary grows with the different frequent phrases, not with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, written
from fibrelift.llm.word_hashes import WordHasher, bytes_except, mixed, pieces, row_runs, text_bytes

#: Characters that no phrase reaches over.
PHRASE_ENDS = ".,;:!?\n\x0b\x0c\r"
LONGEST = 5
#: One place in so many starts a new chunk of a repeated passage, on average.
CHUNK_WORDS = 32
#: The filter of frequent parts has two to this power bits: 16 MB.
FILTER_BITS = 27
RANKING_GROUPS = 64
#: Bytes of text that a task parses together; its arrays take many times as much memory.
PARSED = 1 << 20
#: Bytes of the dictionary that a task looks at together.
TOGETHER = 16 << 20

_U = np.uint64
_WORDS = WordHasher(bytes_except(" \t" + PHRASE_ENDS))
_ENDS = ~bytes_except(PHRASE_ENDS)
_FACTOR = mixed(np.zeros(1, dtype=_U) + _U(1)) | _U(1)
#: Phrases are told apart by 40 bits of their hashes while filters are made: that is less to shuffle.
_COUNTED_BITS = ~_U((1 << 24) - 1)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes >> _U(64 - FILTER_BITS)
    return (bits[places >> _U(3)] >> (places & _U(7)).astype(np.uint8) & 1).astype(bool)


def _totals(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash is found, and its sum of weights."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    return order[first], np.add.reduceat(weights[order], first) if len(order) else weights


class _Phrases:
    """All phrases in the texts of a batch, by first word. ``left`` words follow up to the next phrase end, itself included."""

    def __init__(self, batch: pa.RecordBatch, text: str):
        self.words = _WORDS(batch[text])
        self.data, _ = text_bytes(batch[text])
        n = len(self.words.hashes)
        self.rows = np.repeat(np.arange(len(batch)), np.diff(self.words.first))
        ends_passed = np.searchsorted(np.flatnonzero(_ENDS[self.data]), self.words.starts)
        limits = np.append(np.flatnonzero((np.diff(ends_passed, prepend=-1) != 0) | (np.diff(self.rows, prepend=-1) != 0)), n)
        self.left = np.repeat(limits[1:], np.diff(limits)) - np.arange(n)
        # Hashes of words differ between languages.
        self.hashes = [mixed(self.words.hashes ^ batch["language_key"].to_numpy().view(_U)[self.rows])]

    def of(self, n_words: int) -> np.ndarray:
        """Hashes by first word. Where fewer words are left, they mean nothing."""
        while len(self.hashes) < n_words:
            longer, k = self.hashes[-1].copy(), len(self.hashes)
            longer[:-k] = mixed(longer[:-k] * _FACTOR + self.hashes[0][k:])
            self.hashes.append(longer)
        return self.hashes[n_words - 1]

    def reach(self, filters: list[Broadcast]) -> np.ndarray:
        """Words of the longest phrase whose parts all pass, by first word: at most one more than there are ``filters``.

        The filters are for single words, phrases of 2 words and so on.
        """
        fits = np.ones(len(self.left), dtype=bool)
        reach = np.zeros(len(fits), dtype=np.int64)
        for n_words in range(1, len(filters) + 2):
            if n_words > 1:
                fits &= np.append(fits[1:], False) & (self.left >= n_words)
            if n_words <= len(filters):
                at = np.flatnonzero(fits)
                fits[at] = _passes(filters[n_words - 1].value, self.of(n_words)[at])
            reach += fits
        return reach

    def texts(self, first: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """The texts of phrases in lower case, with one space between words."""
        limits = np.concatenate([[0], np.cumsum(n_words)])
        at = np.repeat(first - limits[:-1], n_words) + np.arange(limits[-1])
        starts, sizes = self.words.starts[at], self.words.ends[at] - self.words.starts[at] + 1
        places = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(starts - places[:-1], sizes) + np.arange(places[-1])
        data = self.data[np.minimum(source, len(self.data) - 1)]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        data[places[1:] - 1] = 32
        return pieces(data, places[limits[:-1]], places[limits[1:]] - 1).cast(pa.string())


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Phrases]]:
    for batch in batches:
        for a, b in row_runs(batch["text"], PARSED):
            part = batch.slice(a, b - a)
            phrases = _Phrases(part, "text")
            if len(phrases.rows):
                yield part, phrases


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, phrase, n) for each different word of neighbouring texts."""
    for part, words in _parsed(batches):
        at, n = _totals(words.of(1), np.ones(len(words.rows), dtype=np.int64))
        yield pa.RecordBatch.from_arrays([part["language"].take(pa.array(words.rows[at])), words.texts(at, np.ones_like(at)), pa.array(n)],
                                         names=["language", "phrase", "n"])


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_Phrases(batch, "phrase").of(1).view(np.int64))], names=["hash"])


def chunks(batches: Iterator[pa.RecordBatch], filters: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    """(language, chunk, owned): the words of each chunk, and how many of the first ones it owns.

    Every phrase that starts with an owned word, has at most one word more than there are ``filters`` and lies in the
    chunk passes them. Words that start no such phrase are owned by none.
    """
    longest = len(filters) + 1
    for part, phrases in _parsed(batches):
        reach = phrases.reach(filters)
        heads = np.flatnonzero(reach > 1)
        if not len(heads):
            continue
        size = reach[heads]
        ends = heads + size
        # A chunk goes on with what lies inside its last phrase, and beyond it where that has full length.
        goes_on = (np.diff(heads) == 1) & ((size[:-1] == longest) | (ends[1:] == ends[:-1]))
        goes_on &= (size[1:] < longest) | (mixed(phrases.of(longest)[heads[1:]]) % _U(CHUNK_WORDS) != 0)
        starts = np.flatnonzero(np.append(True, ~goes_on))
        last = np.append(starts[1:], len(heads)) - 1
        first = heads[starts]
        yield pa.RecordBatch.from_arrays([part["language"].take(pa.array(phrases.rows[first])), phrases.texts(first, ends[last] - first), pa.array(last - starts + 1)],
                                         names=["language", "chunk", "owned"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer and larger batches."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= TOGETHER:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _filter(frequent: DataFrame) -> Broadcast:
    """A filter that passes each ``hash`` of ``frequent``: ``FILTER_BITS`` decide its size, whatever the rows."""
    places = frequent.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("place"))
    marked = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype="<i8")  # there is at most one row for each of these numbers
    bits[marked["at"].to_numpy()] = marked["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _longer_filter(rows: DataFrame, filters: list[Broadcast], least: int) -> Broadcast:
    """A filter for phrases of one word more than ``filters`` are for: it passes all that occur at least ``least`` times."""
    n_words = len(filters) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, phrases in _parsed(batches):
            at = np.flatnonzero(phrases.reach(filters) == n_words)
            hashes, n = np.unique(phrases.of(n_words)[at] & _COUNTED_BITS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n, pa.int64())], names=["hash", "n"])

    counted = rows.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return _filter(counted.where(F.col("n") >= least))


def _counted_phrases(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """(language, phrase, n_words, n) for the phrases of 2 to ``longest`` words that chunks own."""
    for batch in _gathered(batches):
        phrases = _Phrases(batch, "chunk")
        own = np.arange(len(phrases.rows)) - phrases.words.first[phrases.rows] < batch["owned"].to_numpy()[phrases.rows]
        copies = batch["copies"].to_numpy()[phrases.rows]
        for n_words in range(2, longest + 1):
            at = np.flatnonzero(own & (phrases.left >= n_words))
            found, n = _totals(phrases.of(n_words)[at], copies[at])
            at, sizes = at[found], np.full(len(found), n_words)
            yield pa.RecordBatch.from_arrays(
                [batch["language"].take(pa.array(phrases.rows[at])), phrases.texts(at, sizes), pa.array(sizes, pa.int32()), pa.array(n, pa.int64())],
                names=["language", "phrase", "n_words", "n"])


def phrase_counts(docs: DataFrame, least: int, longest: int = LONGEST, text: str = "text", language: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (language, phrase, n_words, n) and all words (language, n) of each language.

    Phrases have 1 to ``longest`` words and occur at least ``least`` times, overlaps included. A-Z are
    lower-cased. NULL texts are empty; a NULL language is ``und``.
    """
    key = F.xxhash64("language")
    rows = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.col(text).alias("text")).withColumn("language_key", key)
    words = rows.mapInArrow(_word_totals, "language string, phrase string, n long").groupBy("language", "phrase").agg(F.sum("n").alias("n"))
    words = written(words, "word-counts")
    frequent_words = words.where(F.col("n") >= least)
    filters = [_filter(frequent_words.withColumn("language_key", key).mapInArrow(_word_hashes, "hash long"))]
    while len(filters) < longest - 1:
        filters.append(_longer_filter(rows, list(filters), least))
    parsed = rows.mapInArrow(lambda batches: chunks(batches, filters), "language string, chunk string, owned long")
    dictionary = written(parsed.groupBy("language", "chunk", "owned").agg(F.count(F.lit(1)).alias("copies")), "chunk-dictionary")
    counted = dictionary.withColumn("language_key", key).mapInArrow(lambda batches: _counted_phrases(batches, longest),
                                                                    "language string, phrase string, n_words int, n long")
    frequent = counted.groupBy("language", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = frequent.unionByName(frequent_words.select("language", "phrase", F.lit(1).alias("n_words"), "n"))
    return written(frequent, "frequent-phrases"), words.groupBy("language").agg(F.sum("n").alias("n"))


def _words(first: int, n: int) -> Column:
    """Up to ``n`` words of ``phrase`` from number ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, inside_percent: int = 100, most: int = 2000,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """The ``most`` strongest collocations of each language: language, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words that occurs ``a`` >= ``least`` times is cut in two where that speaks least
    for it; the parts occur ``l`` and ``r`` times among ``n`` words, and the score is 1000 a n / (l r), rounded
    down. A phrase inside a longer one that has at least ``inside_percent`` of its occurrences is left out.
    Ties go to the more frequent phrase, then to the order of bytes. Texts without phrases give no rows.
    """
    phrases, totals = phrase_counts(docs, least, longest, text, language)
    candidates = phrases.where("n_words > 1").withColumnRenamed("n", "a")
    cuts = reduce(DataFrame.unionByName, [
        candidates.where(F.col("n_words") > k).select(
            "language", "phrase", "a", F.lit(k).alias("k"), _words(1, k).alias("left"), _words(k + 1, longest).alias("right"))
        for k in range(1, longest)])
    left = phrases.select("language", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("language", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = {name: F.col(name).cast("decimal(18,0)") for name in "alrn"}
    scored = (cuts.join(left, ["language", "left"]).join(right, ["language", "right"]).join(totals, "language")
              .withColumn("above", exact["a"] * exact["n"] * 1000).withColumn("below", exact["l"] * exact["r"])
              .withColumn("score", F.expr("above div below")))
    weakest = scored.groupBy("language", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    inside = reduce(DataFrame.unionByName, [
        candidates.where((F.col("n_words") > size) & (F.col("n_words") >= first + size))
        .select("language", _words(first + 1, size).alias("phrase"), "a")
        for size in range(2, max(3, longest)) for first in range(longest - size + 1)])
    longer = inside.groupBy("language", "phrase").agg(F.max("a").alias("longer"))
    left_over = (weakest.join(longer, ["language", "phrase"], "left").select("language", "phrase", "cut.*", "longer")
                 .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True))))
    # Each of some groups sends its best, so ranking a language takes a bounded number of rows.
    for group in (["language", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))], ["language"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        left_over = left_over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return left_over.select("language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in ``documents``."""
    found = collocations(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("language", "lang")
