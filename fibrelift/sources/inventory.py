"""Access to the source tables and to the target's response log.

An ``Inventory`` hands out DataFrames by table name. It can read a folder of Parquet dumps, a JDBC
database (partitioned reads on the numeric key), or frames built in memory for tests. Every read uses
the declared schema from ``schemas``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fibrelift.sources.planning import EXTRA_SCHEMAS, flat_table, raw_schema
from fibrelift.sources.schemas import LOG_COLUMNS, PRIMARY_KEYS, SOURCE_SCHEMAS, schema_of


class Inventory:
    """Named source tables plus the target snapshot derived from ``api_responses``."""

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]):
        self.spark = spark
        self._reader = reader

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> Inventory:
        """Tables stored as ``<folder>/<name>.parquet``."""
        base = folder.rstrip("/")

        def read(name: str) -> DataFrame:
            return spark.read.schema(schema_of(name)).parquet(f"{base}/{name}.parquet")

        return cls(spark, read)

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, properties: dict[str, str],
             table_names: dict[str, str] | None = None, num_partitions: int = 64,
             bounds: dict[str, tuple[int, int]] | None = None) -> Inventory:
        """Tables read straight from the planning database, with its separate tables joined in.

        Every table with a numeric key is read in ``num_partitions`` parallel range scans on that key. Its
        bounds are looked up unless they are given. Only the declared columns are selected, so the database
        never ships unused columns.
        """
        names = table_names or {}
        bounds = bounds or {}

        def load(query: str, **options: str) -> DataFrame:
            return spark.read.format("jdbc").options(**{**properties, "url": url, "dbtable": query, **options}).load()

        def raw(name: str) -> DataFrame:
            schema = raw_schema(name)
            table, key = names.get(name, name), PRIMARY_KEYS.get(name) or (schema[0].name if name in EXTRA_SCHEMAS else None)
            query = f"(SELECT {', '.join(schema.fieldNames())} FROM {table}) t"
            options = {}
            if key:
                low, high = bounds.get(name) or load(f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) t").first()
                if low is not None:
                    options = dict(partitionColumn=key, lowerBound=str(low), upperBound=str(high), numPartitions=str(num_partitions))
            df = load(query, **options)
            return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

        return cls(spark, lambda name: flat_table(name, raw))

    @classmethod
    def frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> Inventory:
        """Tables given as DataFrames; missing tables read as empty frames of the declared schema."""

        def read(name: str) -> DataFrame:
            schema = schema_of(name)
            if name in frames:
                df = frames[name]
                return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
            return spark.createDataFrame([], schema)

        return cls(spark, read)

    @classmethod
    def rows(cls, spark: SparkSession, rows: dict[str, list[tuple]]) -> Inventory:
        """Tables given as lists of tuples in declared column order (handy for small hand-made cases)."""
        return cls.frames(spark, {n: spark.createDataFrame(r, schema_of(n)) for n, r in rows.items()})

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        return self._reader(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def with_answers(self, answers: DataFrame) -> Inventory:
        """The same tables, with ``answers`` appended to the response log."""
        log = self.table("api_responses").unionByName(answers.select(*LOG_COLUMNS))
        return Inventory(self.spark, lambda name: log if name == "api_responses" else self._reader(name))

    @cached_property
    def target(self):
        from fibrelift.sources.target import Target

        return Target(self.table("api_responses"))
