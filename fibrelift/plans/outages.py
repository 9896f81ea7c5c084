"""When the target failed, and which payloads were lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelift.operators.delivery import accepted
from fibrelift.sources.inventory import Inventory
from fibrelift.sources.schemas import LOG_COLUMNS


def outages(log: DataFrame) -> DataFrame:
    """Unbroken runs of failed answers of each endpoint, from the columns of the response log; repeated rows count once.

    A row belongs to the outage between the last answer before it and the next one after it. Both are looked up
    within the minute first, then over one row for each minute, so a busy endpoint is never sorted by one task. A failure at the
    time of an answer comes before it.
    """
    rows = log.select(*LOG_COLUMNS).distinct().select(
        "endpoint", "method", "request_key", "fetched_at", F.date_trunc("minute", "fetched_at").alias("minute"),
        ((F.col("status") == 0) | (F.col("status") >= 500)).alias("failed"))
    answered = F.when(~F.col("failed"), F.col("fetched_at"))
    within = Window.partitionBy("endpoint", "minute").orderBy("fetched_at", F.desc("failed"))
    rows = (rows.withColumn("before", F.max(answered).over(within.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("after", F.min(answered).over(within.rowsBetween(1, Window.unboundedFollowing))))
    minutes = rows.groupBy("endpoint", "minute").agg(F.min(answered).alias("first"), F.max(answered).alias("last"))
    across = Window.partitionBy("endpoint").orderBy("minute")
    minutes = minutes.select("endpoint", "minute", F.max("last").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                             F.min("first").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    failed = rows.where("failed").join(minutes, ["endpoint", "minute"]).select(
        "endpoint", "method", "request_key", "fetched_at", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    answers = log.where((F.col("method") == "POST") & F.col("request_key").isNotNull()).withColumnRenamed("body", "response")
    taken = answers.where(accepted()).select("endpoint", "request_key").distinct().withColumn("taken", F.lit(True))
    lost = F.when((F.col("method") == "POST") & F.col("taken").isNull(), F.col("request_key"))
    return (failed.join(taken, ["endpoint", "request_key"], "left").groupBy("endpoint", "before", "after")
            .agg(F.min("fetched_at").alias("started_at"), F.count(F.lit(1)).alias("failures"), F.countDistinct(lost).alias("lost"))
            .select("endpoint", "started_at", F.col("after").alias("ended_at"), "failures", "lost"))


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each endpoint of the target failed, for how long, and how many payloads were lost for good."""
    inv = Inventory.parquet(spark, data_dir)
    return outages(inv["api_responses"].unionByName(inv["post_log"].select(*LOG_COLUMNS)))
