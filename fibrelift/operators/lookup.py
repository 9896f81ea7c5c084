"""Keyed lookups: first and last match per key, one row per key, scalar lookups.

All are aggregations (``min_by`` / ``max_by`` over a struct), so a hot key is combined map-side before
the shuffle and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column], values: list[str],
                  count_as: str | None = None) -> DataFrame:
    """Per key, the ``values`` of the row that comes first by ``order`` (lowest), optionally with a count.

    Used for every "first element with this name" lookup of the target, and to keep one source row per
    code. NULL keys form one group, as in SQL GROUP BY.
    """
    order_key = F.struct(*_cols(order))
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), order_key).alias("_first")
    aggs = [picked] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    return df.groupBy(*keys).agg(*aggs).select(*keys, *[F.col("_first." + v).alias(v) for v in values],
                                               *([count_as] if count_as else []))


def last_per_key(df: DataFrame, keys: list[str], order: list[str | Column], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row that comes last by ``order``: later matches overwrite earlier."""
    order_key = F.struct(*_cols(order))
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), order_key).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_last." + v).alias(v) for v in values])


def lookup_first(df: DataFrame, on: Column | str, catalog: DataFrame, catalog_key: str,
                 values: list[str], order: str = "pos", how: str = "left") -> DataFrame:
    """Resolve a natural key against a catalog: the first catalog entry (lowest ``order``) per key.

    ``on`` is the column of ``df`` holding the key. The catalog is reduced to one row per key before the
    join, so repeated names in the catalog never multiply the rows of ``df``. NULL never matches.
    """
    firsts = first_per_key(catalog.where(F.col(catalog_key).isNotNull()), [catalog_key], [order], values)
    renamed = firsts.withColumnRenamed(catalog_key, "_lookup_key")
    key = F.col(on) if isinstance(on, str) else on
    return df.join(renamed, key == F.col("_lookup_key"), how).drop("_lookup_key")
