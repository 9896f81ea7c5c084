"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label) of up to ``rows_per_class`` documents of each class, 0 and 1, picked by hash of the id.

    ``usable`` is a condition on ``doc_id``. Labels that are NULL or contradict each other are left out. The
    pick is ordered by a hash, so a rerun takes the same documents.
    """
    clean = (labels.where(usable & F.col(label).isin(0, 1)).groupBy(doc_id)
             .agg(F.min(label).alias("label"), F.max(label).alias("_most")).where("label = _most"))
    picked = None
    for value in (0, 1):
        part = clean.where(F.col("label") == value).orderBy(F.xxhash64(doc_id), doc_id).limit(rows_per_class)
        picked = part if picked is None else picked.unionByName(part)
    # At most 2 x rows_per_class ids, so this side may be broadcast.
    picked = picked.select(F.col(doc_id).alias("_id"), "label")
    found = docs.select(doc_id, text).join(F.broadcast(picked), F.col(doc_id) == F.col("_id"))
    once = Window.partitionBy("_id").orderBy(F.xxhash64(text))
    return found.withColumn("_n", F.row_number().over(once)).where("_n = 1").select(F.col(text).alias("text"), "label")


def id_checksum(doc_id: Column, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts
