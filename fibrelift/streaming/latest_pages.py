"""Incremental snapshot: the current version of every page of every target collection.

The response log is read as a stream, in any order. Each page has a state of its own with its latest usable fetch; no
answer is too late, since all of a migration fall in one day. Only when a fetch replaces the one in the state
does a row leave the stream, so a micro-batch writes the pages that it changed and nothing else. Rows of a page are
numbered, and the one with the highest number is current. A restart goes on from the states and from the files that
were committed with them.

A state holds one body, which decides between fetches of the same time, so all states together are as large as the current
snapshot, not as the log.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from fibrelift.sources.schemas import schema_of
from fibrelift.sources.target import element_array, parses

# An object fetched by its id is no page, so no endpoint counts as ending in one.
_PAGED = ""
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

#: ``no_page`` marks a collection without page numbers; its ``page_key`` is 0. Times are microseconds, which Python can't misread.
CHANGE_SCHEMA = "endpoint string, no_page boolean, page_key bigint, change bigint, fetched_us bigint, elements bigint"


def usable_fetches(responses: DataFrame) -> DataFrame:
    """Fetches that hold a page, with the number of its elements."""
    elements = element_array(F.col("body"), F.lit(_PAGED))
    usable = responses.where((F.col("method") == "GET") & (F.col("status") == 200) & parses(F.col("body")) & elements.isNotNull())
    return usable.select("endpoint", F.col("page").isNull().alias("no_page"), F.coalesce("page", F.lit(0)).alias("page_key"),
                         F.unix_micros("fetched_at").alias("fetched_us"), "body", F.size(elements).cast("bigint").alias("elements"))


def _as_pages(pages: DataFrame) -> DataFrame:
    return pages.select("endpoint", F.when(~F.col("no_page"), F.col("page_key")).alias("page"), F.timestamp_micros("last.fetched_us").alias("fetched_at"), "last.elements")


def latest_pages_batch(responses: DataFrame) -> DataFrame:
    """(endpoint, page, fetched_at, elements) of the latest usable fetch of each page, in one batch."""
    last = F.max(F.struct("fetched_us", "body", "elements")).alias("last")
    return _as_pages(usable_fetches(responses).groupBy("endpoint", "no_page", "page_key").agg(last))


class LatestFetch(StatefulProcessor):
    """Keeps the latest fetch of one page and gives a row when it changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "change bigint, fetched_us bigint, body string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self.latest.get() if self.latest.exists() else None
        change, *known = held or (0, None, None)
        best = None
        for row in rows:
            if known[0] is None or (row.fetched_us, row.body) > tuple(known):
                best, known = row, [row.fetched_us, row.body]
        if best is not None:
            self.latest.update((change + 1, *known))
            yield Row(endpoint=best.endpoint, no_page=best.no_page, page_key=best.page_key, change=change + 1,
                      fetched_us=best.fetched_us, elements=best.elements)

    def close(self) -> None:
        pass


def read_page_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current pages (endpoint, page, fetched_at, elements) from all changes written so far."""
    last = F.max(F.struct("change", "fetched_us", "elements")).alias("last")
    return _as_pages(spark.read.schema(CHANGE_SCHEMA).parquet(table_path).groupBy("endpoint", "no_page", "page_key").agg(last))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def start_latest_pages(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       reader=None) -> StreamingQuery:
    """Start the stream from a folder of response-log Parquet files into the table of changed pages.

    ``reader`` may carry extra source options (a file-name filter, for instance).
    """
    reader = (reader or spark.readStream).schema(schema_of("api_responses"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = (usable_fetches(reader.parquet(source_path)).groupBy("endpoint", "no_page", "page_key")
               .transformWithState(LatestFetch(), CHANGE_SCHEMA, outputMode="Append", timeMode="None"))
    writer = changes.writeStream.format("parquet").outputMode("append").option("path", table_path).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # States with several variables need this store. A query keeps the settings that it was started with.
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)
