"""Quality classifier: supervised subword embeddings.

Words and the character n-grams in them are hashed to rows of an embedding table. A document is the average
of its vectors, and a softmax layer over that average gives the class. Table and layer are trained together
by stochastic gradient descent on a bounded sample of labelled documents.

The layer is linear, so after training each table row is folded into one number, its share in the difference
of the two class scores. Scoring a text is then one lookup for each word and n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, with_results
from fibrelift.llm.training_rows import id_checksum, labelled_sample
from fibrelift.llm.word_hashes import SPACED, WordHasher, mixed

#: Rows of the embedding table, as a power of two, and numbers in a row.
TABLE_BITS, DIMENSIONS = 17, 8
#: Lengths of the character n-grams. The blank on either side of a word belongs to its n-grams.
NGRAMS = (3, 4)
#: Bound of the training sample.
ROWS_PER_CLASS = 1500
EPOCHS, RATE = 6, 2.0
#: Characters of a text, and texts, looked at together.
BLOCK, ROWS_TOGETHER = 1 << 17, 500

_U = np.uint64
_SHIFT = _U(64 - TABLE_BITS)
_WORDS = WordHasher(SPACED)


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the table rows of its words, word pairs and n-grams. NULL has none.

    A pair's row follows from the difference of its words, so all words said twice in a row share one.
    """
    words = _WORDS(pa.array(texts, pa.string()))
    for text, first, last in zip(texts, words.first, words.first[1:]):
        hashes = words.hashes[first:last]
        found = [(hashes >> _SHIFT).astype(np.int32), (mixed(np.diff(hashes)) >> _SHIFT).astype(np.int32)]
        at, text = 0, text or ""
        while at < len(text):
            to = at + BLOCK
            while to < len(text) and text[to] not in " \t\n\x0b\x0c\r":  # blocks end between words
                to += 1
            found += _ngrams(f" {text[at:to]} ")
            at = to
        yield np.concatenate(found)


def _ngrams(text: str) -> list[np.ndarray]:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes = np.where(blank, 32, codes).astype(_U)
    rows, value, gap = [], codes, None
    for n in range(2, max(NGRAMS) + 1):
        value = value[:-1] * _U(0x100000001B3) + codes[n - 1:]
        if n > 2:  # a blank may be the first or the last character, not one between
            inner = blank[n - 2:-1]
            gap = inner if gap is None else gap[:-1] | inner
        if n in NGRAMS:
            rows.append((mixed(value[~gap] + _U(n)) >> _SHIFT).astype(np.int32))
    return rows


class Model(NamedTuple):
    """``weights``: what each table row adds to the score difference of class 1 and class 0."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of class 1 for each text."""
        averages = [self.weights[rows].mean(dtype=np.float64) if len(rows) else 0.0 for rows in features(texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(averages, dtype=np.float64) + self.bias, -50, 50)))


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> Model:
    """Fit table and layer. ``documents``: the distinct table rows of each document and how often it has them.

    Without documents, every text scores 0.5.
    """
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps = EPOCHS * len(documents)
    for step, i in enumerate(np.concatenate([random.permutation(len(documents)) for _ in range(EPOCHS)])):
        rows, counts = documents[i]
        rate = RATE * (1 - step / steps)
        share = counts / max(counts.sum(), 1)
        average = share @ table[rows]
        scores = np.exp(average @ layer + bias - (average @ layer + bias).max())
        error = scores / scores.sum()
        error[labels[i]] -= 1
        step_back = layer @ error
        layer -= rate * np.outer(average, error)
        bias -= rate * 0.1 * error
        # Sums over thousands of vectors move each of them little; the square root of their number evens that out.
        table[rows] -= (rate * np.sqrt(len(rows)) * share)[:, None] * step_back
    return Model(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = [np.unique(rows, return_counts=True) for rows in features(list(batch["text"]))]
        yield pd.DataFrame({"label": batch["label"], "rows": [rows.astype(np.int32).tobytes() for rows, _ in pairs],
                            "counts": [counts.astype(np.float32).tobytes() for _, counts in pairs]})


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality") -> Model:
    """Train on up to ``ROWS_PER_CLASS`` documents of each class whose ``doc_id`` meets ``usable``."""
    sample = labelled_sample(docs, labels, label, F.lit(True) if usable is None else usable, ROWS_PER_CLASS)
    # The driver gets at most 2 x ROWS_PER_CLASS rows of 8 bytes for each table row.
    found = sample.mapInPandas(_counted, "label int, rows binary, counts binary").collect()
    found.sort(key=lambda r: (r["label"], bytes(r["rows"]), bytes(r["counts"])))
    documents = [(np.frombuffer(r["rows"], np.int32), np.frombuffer(r["counts"], np.float32)) for r in found]
    return train(documents, np.array([r["label"] for r in found], dtype=np.int64))


def score_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability of class 1, and ``predicted``.

    A NULL or empty text gets the score of a document without words. Equal texts score alike. Columns of
    ``docs`` called score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        runs = [texts.iloc[at:at + ROWS_TOGETHER] for at in range(0, len(texts), ROWS_TOGETHER)]
        return pd.Series(np.concatenate([shared.value.scores(list(run)) for run in runs]) if runs else [], dtype="float64")

    packed = docs.select(F.struct("*").alias("row"), score(F.col(text)).alias("score"))
    return packed.select(*with_results("row", docs, {"score": F.col("score"), "predicted": (F.col("score") >= 0.5).cast("int")}))


#: Documents whose id checksum has this remainder are held out from training.
PARTS, HELD_OUT = 3, 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that saw no label of a held-out one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_checksum(F.col("doc_id"), PARTS) == HELD_OUT
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
