"""Prepares a document corpus for training: filter by quality, drop near copies and test passages, mix, shard.

Each stage gets what the one before it has kept. ``STAGES`` names them in order; a stage takes (spark, docs,
data_dir) and returns a DataFrame. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm import decontamination, mixing, near_duplicates, quality_classifier, sharding
from fibrelift.llm.frames import read_table, word_count, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    model = quality_classifier.fit_quality(docs, read_table(spark, data_dir, "labels"))
    packed = docs.select(F.struct("*").alias("row"), "text")
    return quality_classifier.score_quality(packed, model).where("predicted = 1").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their passages."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


#: Words that a test item needs to speak against a document: shorter ones, such as "yes", stand in clean texts too.
LEAST_ITEM_WORDS = 5


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    benchmark = read_table(spark, data_dir, "benchmark").where(word_count(F.col("text")) >= LEAST_ITEM_WORDS)
    return decontamination.find_test_passages(packed, benchmark).where("not contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.interleave_shards(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_test_passages),
    ("source mixture", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared folder before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
