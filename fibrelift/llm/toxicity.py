"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents: one holds ordinary words and what is typical of
toxic text, the other ordinary words alone. A window of text that the first one makes much shorter resembles
toxic text. A window is one word, since insults lie scattered in sentences that are ordinary otherwise; a very
long word, as in text without blanks, makes several overlapping ones. A document is toxic if the share of such
windows is high; both limits are calibrated on labelled documents that the dictionaries have not seen.

Each byte is recoded as four before compression. The codes can't be squeezed by entropy coding, so lengths
differ by what the dictionaries match and nothing else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, with_results
from fibrelift.llm.training_rows import id_checksum, labelled_sample

#: Bound of the training sample.
ROWS_PER_CLASS = 1500
#: Ordinary words in a dictionary.
ORDINARY_WORDS = 1000
#: How telling a piece must be to enter the toxic dictionary: the value that serves best is taken.
LEAST_VALUES = (0, 5, 10, 20, 40)
#: A false alarm counts as so many misses when the limits are chosen.
FALSE_ALARM = 3
#: Letters of a window, and those that two windows of a longer word share.
LONGEST, SHARED = 64, 16
#: Distinct windows whose results a task keeps.
REMEMBERED = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_CODES = [code.tobytes() for code in np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)]


def words(text: str | None) -> Counter:
    """How often a text has each word, in lower case. A word of more than ``LONGEST`` letters counts as its windows."""
    found = Counter(_WORD.findall((text or "").lower()))
    for word in [w for w in found if len(w) > LONGEST]:
        times = found.pop(word)
        for start in range(0, len(word) - SHARED, LONGEST - SHARED):
            found[word[start:start + LONGEST]] += times
    return found


def _pieces(document: Counter) -> set[str]:
    """Words of four letters or more, and their beginnings."""
    return {w[:n] for w in document if len(w) >= 4 for n in {len(w), *range(5, min(len(w), 9))}}


def piece_values(toxic: list[Counter], ordinary: list[Counter]) -> dict[str, float]:
    """How telling each piece is that three toxic documents or more have."""
    here, there = (Counter(p for d in documents for p in _pieces(d)) for documents in (toxic, ordinary))
    share = lambda n, documents: (n + 0.5) / max(1, len(documents))
    return {p: n * np.log(share(n, toxic) / share(there[p], ordinary)) for p, n in here.items() if n >= 3}


def typical_pieces(values: dict[str, float], least: float) -> list[str]:
    """All pieces of a value above ``least``, the most telling first, none within another."""
    chosen = sorted((p for p, value in values.items() if value > least), key=lambda p: (-values[p], p))
    within = {p[a:b] for p in chosen for a in range(len(p) - 3) for b in range(a + 4, len(p) + 1) if b - a < len(p)}
    return [p for p in chosen if p not in within]


def _coded(text: str) -> bytes:
    return b"".join([_CODES[byte] for byte in f" {text} ".encode("utf-8", "surrogatepass")])


class CompressionDistance:
    """Compresses windows with either dictionary."""

    def __init__(self, ordinary: list[str], typical: list[str]):
        self.lengths = [self._compressor(" ".join([*ordinary, *reversed(extra)])) for extra in (typical, [])]
        self.known: dict[str, float] = {}

    @staticmethod
    def _compressor(content: str):
        data = _coded(content)
        reach = max(16, len(data).bit_length())  # tables and search grow with the dictionary, so all of it is found
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_LAZY, window_log=reach + 2, chain_log=reach, hash_log=reach, search_log=reach - 10, min_match=6, target_length=64,
            source_size=1 << 17, dict_size=len(data), write_content_size=False, write_checksum=False, write_dict_id=False,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def saving(self, window: str) -> float:
        """The part of its length that a window loses with the toxic dictionary instead of the ordinary one."""
        found = self.known.get(window)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            data = _coded(window)
            toxic, ordinary = (len(compress(data)) for compress in self.lengths)
            found = self.known[window] = 1 - toxic / ordinary
        return found


class Model:
    """``score`` is 0.5 for a document whose share of windows that save ``saving`` or more is ``share``."""

    def __init__(self, ordinary: list[str], typical: list[str], saving: float = 0.5, share: float = 0.01):
        self.ordinary, self.typical, self.saving, self.share = ordinary, typical, saving, share

    def savings(self, documents: list[Counter]) -> list[tuple[np.ndarray, np.ndarray]]:
        distance = CompressionDistance(self.ordinary, self.typical)
        return [(np.array([distance.saving(w) for w in d]), np.array(list(d.values()))) for d in documents]

    def scores(self, texts: Iterator[str | None], distance: CompressionDistance) -> list[float]:
        out = []
        for text in texts:
            found = words(text)
            part = sum(n for w, n in found.items() if distance.saving(w) >= self.saving) / max(1, found.total())
            out.append(part / (part + self.share))
        return out


def train(toxic: list[Counter], ordinary: list[Counter]) -> Model:
    """Two thirds of each class make the dictionaries; the rest calibrates the limits."""
    unseen = lambda documents: documents[::3]
    seen = lambda documents: [d for i, d in enumerate(documents) if i % 3]
    common = Counter(w for d in seen(ordinary) for w in d)
    usual = [w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))[:ORDINARY_WORDS]]
    values = piece_values(seen(toxic), seen(ordinary))
    if not toxic or not ordinary:
        return Model(usual, typical_pieces(values, 0))
    best = None
    for least in LEAST_VALUES:
        model = Model(usual, typical_pieces(values, least))
        savings = [model.savings(unseen(documents)) for documents in (toxic, ordinary)]
        for saving in np.arange(0.2, 0.7, 0.05):
            hit, false = (np.array([counts[saved >= saving].sum() / max(1, counts.sum()) for saved, counts in part]) for part in savings)
            for share in np.arange(0.001, 0.1, 0.001):
                value = (hit >= share).mean() - FALSE_ALARM * (false >= share).mean()
                if best is None or value > best[0]:
                    best = value, Model(model.ordinary, model.typical, float(saving), float(share))
    return best[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic") -> Model:
    """Train on up to ``ROWS_PER_CLASS`` documents of each class whose ``doc_id`` meets ``usable``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [words(t) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "words": [list(d) for d in found], "counts": [list(d.values()) for d in found]})

    sample = labelled_sample(docs, labels, label, F.lit(True) if usable is None else usable, ROWS_PER_CLASS)
    rows = sample.mapInPandas(counted, "label int, words array<string>, counts array<long>").collect()
    classes = [[Counter(dict(zip(r["words"], r["counts"]))) for r in rows if r["label"] == value] for value in (1, 0)]
    for documents in classes:
        documents.sort(key=lambda d: sorted(d.items())[:20])
    return train(*classes)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score``, near 1 for toxic text, and ``predicted``, 1 from 0.5 on.

    A NULL text or one without words scores 0. Columns of ``docs`` called score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = CompressionDistance(shared.value.ordinary, shared.value.typical)
        for texts in batches:
            yield pd.Series(shared.value.scores(texts, distance), dtype="float64")

    packed = docs.select(F.struct("*").alias("row"), score(F.col(text)).alias("score"))
    return packed.select(*with_results("row", docs, {"score": F.col("score"), "predicted": (F.col("score") >= 0.5).cast("int")}))


#: Documents whose id checksum has this remainder are held out from training.
PARTS, HELD_OUT = 5, 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that saw no label of a held-out one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_checksum(F.col("doc_id"), PARTS) == HELD_OUT
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
