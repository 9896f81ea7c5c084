"""Personal data in text: fixed patterns, and identifiers found by the contexts they stand in.

The entities that the fixed patterns find are seeds. The two words before a seed are a lexical pattern, such
as ``passport no``. A pattern is worth as much as the share of its occurrences that known identifiers follow,
counted over all documents; an identifier is worth as much as the patterns before it together. Both are scored
in turn on the graph of patterns and identifiers, and what a trusted pattern introduces joins the known ones,
so patterns with no seed of their own can follow. This goes on until nothing new is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, written
from fibrelift.llm.spans import byte_places, touching
from fibrelift.llm.word_hashes import SPACED, WordHasher, mixed, row_runs

# An e-mail address is searched from its domain backwards, and an IP address starts where its digits do, so that
# a very long stretch of letters or digits is read once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
KINDS = ("email", "ip", "card", "phone")

#: An identifier that no fixed pattern knows: one word of letters and digits, six or more, with four digits at least.
_IDENTIFIER = re.compile(r"(?<![^\s\"'(:=])(?=(?:[A-Za-z/_.-]*+[0-9]){4})[A-Za-z0-9][A-Za-z0-9/_.-]{4,}[A-Za-z0-9](?![^\s\"'),.;:!?])")

#: A pattern needs so many different identifiers, and so high a share of them, to be trusted.
LEAST_SUPPORT, LEAST_SCORE = 5, 0.6

_U = np.uint64
_WORDS = WordHasher(SPACED)
_FACTORS = mixed(np.array([1, 2], dtype=_U)) | _U(1)


def _small(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _MAILBOX:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield "email", start, last


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind, then place."""
    found = list(_emails(text))
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_small(part) for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def _patterns(hashes: np.ndarray) -> np.ndarray:
    """The key of the two words before each place from the third on."""
    return mixed(hashes[:-1] * _FACTORS[0] + hashes[1:] * _FACTORS[1])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for a, b in row_runs(batch["text"]):
            part = batch.slice(a, b - a)
            rows = []
            for doc_id, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                text = text or ""
                base = base_spans(text)
                spans = [(s, e, True) for _, s, e in base]
                if _DIGITS.search(text):
                    known = touching((s, e) for _, s, e in base)
                    spans += [(*m.span(), False) for m in _IDENTIFIER.finditer(text) if not known(*m.span())]
                entities = []
                if spans:
                    words, byte = _WORDS(pa.array([text])), byte_places(text, (s for s, _, _ in spans))
                    for s, e, seed in spans:
                        at = int(np.searchsorted(words.starts, byte[s], side="right")) - 1
                        pattern = int(_patterns(words.hashes[at - 2:at]).astype(np.int64)[0]) if at >= 2 else None
                        entities.append({"start": s, "end": e, "seed": seed, "pattern": pattern, "name": text[s:e]})
                rows.append((doc_id, [sum(k == kind for k, _, _ in base) for kind in KINDS], ",".join(f"{k}:{s}:{e}" for k, s, e in base), entities))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.list_(pa.int64()), pa.string(), _ENTITIES))],
                names=["id", "counts", "base", "entities"])


_ENTITIES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_()), ("pattern", pa.int64()), ("name", pa.string())]))
_SCANNED = "id long, counts array<long>, base string, entities array<struct<start:long,end:long,seed:boolean,pattern:long,name:string>>"


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pattern, n): how often each two words that a third one follows occur, summed over neighbouring texts."""
    for batch in batches:
        for a, b in row_runs(batch["text"]):
            words = _WORDS(batch["text"].slice(a, b - a))
            found = _patterns(words.hashes).astype(np.int64) if len(words.hashes) > 1 else np.zeros(0, np.int64)
            inside = np.ones(len(found), dtype=bool)  # both words and the one that follows are in one text
            for back in (0, 1):
                ends = words.first[1:] - 1 - back
                inside[ends[(ends >= 0) & (ends < len(found))]] = False
            keys, counts = np.unique(found[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pattern", "n"])


def _totals(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` (pattern) occurs in all texts, whatever follows. Reads the texts once."""
    wanted = written(patterns, "supported-patterns")  # its size is known then, so a small table is broadcast
    counted = texts.mapInArrow(_occurrences, "pattern long, n long").join(wanted, "pattern")
    return written(counted.groupBy("pattern").agg(F.sum("n").alias("total")), "pattern-totals")


def _learned(graph: DataFrame, totals: DataFrame) -> DataFrame:
    """(name) of the identifiers that trusted patterns introduce. ``graph``: (pattern, name, seed, n)."""
    known = written(graph.where("seed").select("name").distinct(), "known-identifiers")
    before, size = -1, known.count()
    while size > before:
        marked = graph.join(known.withColumn("known", F.lit(1)), "name", "left")
        scores = (marked.where("known = 1").groupBy("pattern").agg(F.sum("n").alias("hits"), F.countDistinct("name").alias("names"))
                  .join(totals, "pattern").withColumn("score", F.col("hits") / F.col("total"))
                  .where((F.col("names") >= LEAST_SUPPORT) & (F.col("score") >= LEAST_SCORE)).select("pattern", "score"))
        # An identifier is wrong only if all patterns before it are.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        found = graph.join(scores, "pattern").groupBy("name").agg((1 - doubt).alias("worth")).where(F.col("worth") >= LEAST_SCORE).select("name")
        known = written(known.unionByName(found).distinct(), "known-identifiers")
        before, size = size, known.count()
    return known


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, counts, base, spans) for every row of ``docs``.

    ``counts``: entities of each of ``KINDS``. ``base`` and ``spans``: those of the fixed patterns, and all, as
    ``kind:start:end`` in characters with the end exclusive; what contexts have found is of kind ``id`` and
    comes last. A NULL or empty text has none.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # The row number is written too: made anew at each read, it would depend on how the table is split then.
    scanned = written(rows.mapInArrow(_scan, _SCANNED).withColumn("row", F.monotonically_increasing_id()), "entities")
    entities = scanned.select("row", F.explode("entities").alias("e")).select("row", "e.*")
    graph = written(entities.where("pattern is not null").groupBy("pattern", "name", "seed").agg(F.count(F.lit(1)).alias("n")), "pattern-graph")
    supported = graph.groupBy("pattern").agg(F.countDistinct("name").alias("names")).where(F.col("names") >= LEAST_SUPPORT)
    known = _learned(graph, _totals(rows.select("text"), supported.select("pattern")))
    new = entities.where("not seed").join(known, "name", "left_semi").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("new"))
    added = F.transform("new", lambda s: F.concat(F.lit("id:"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string")))
    every = F.concat(F.filter(F.array("base"), lambda x: x != ""), F.coalesce(added, F.array().cast("array<string>")))
    return scanned.join(new, "row", "left").select("id", "counts", "base", F.array_join(every, ",").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), *[F.col("counts")[i].alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2("base", 256).alias("base_sha256"), "spans")
