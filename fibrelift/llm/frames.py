"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.session import checkpoint_root

#: Whitespace that separates words, as a character class body.
BLANKS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as a table in the cluster's shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_results(row: str, df: DataFrame, results: dict[str, Column]) -> list[Column]:
    """The columns packed in struct ``row``, then ``results``; a result replaces a packed column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(row)[name].alias(name) for name in df.columns if name.lower() not in taken]
    return kept + [column.alias(name) for name, column in results.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blanks_as_spaces(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for blank in "\t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(blank), F.lit(" "))
    return out


def word_array(text: Column) -> Column:
    """The words of a text: its stretches without whitespace. NULL has none."""
    return F.array_remove(F.split(_blanks_as_spaces(text), " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has, counted by the single spaces left between them."""
    def spaces(t: Column) -> Column:
        gaps = F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" "), F.lit("")))
        return F.when(t == "", F.lit(0)).otherwise(gaps + 1).cast("long")

    single = lambda t: F.trim(F.when(F.contains(t, F.lit("  ")), F.regexp_replace(t, " +", " ")).otherwise(t))
    return let(let(_blanks_as_spaces(text), single), spaces)


def source_key(source: Column) -> Column:
    """A key that is never NULL and differs between NULL and every text."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))
