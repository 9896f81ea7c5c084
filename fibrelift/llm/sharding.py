"""Shards that all hold the mixture of the whole: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row's place in its source, as a
fraction of the source, is its place in the whole order; cutting that order into equal runs gives every
shard each source's share.

No source is ranked in one task. Its rows are split by hash into buckets, and a row's rank is its rank in
the bucket plus the rows of the buckets before. The order of fractions is split the same way; how many rows
lie before a fraction follows from the source counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, source_key, with_results, written

#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Buckets of the hash within a source and of the fraction; a power of two.
BUCKETS = 4096


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (row, key, mark) with their shard and slot. ``mark`` is the hash that shuffles a source."""
    bucketed = rows.withColumn("bucket", F.shiftrightunsigned("mark", 52))
    counts = bucketed.groupBy("key", "bucket").agg(F.count(F.lit(1)).alias("n"))
    in_source = Window.partitionBy("key")
    counts = written(counts.select(
        "key", "bucket", (F.sum("n").over(in_source.orderBy("bucket")) - F.col("n")).alias("before"),
        F.sum("n").over(in_source).alias("of")), "shard-buckets")
    # A row of rank k among n lies at (2k - 1) / 2n. Rows of the source before fraction b / BUCKETS:
    # those with (2k - 1) * BUCKETS < 2 * n * b.
    sources = counts.groupBy("key").agg(F.first("of").alias("of"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(BUCKETS)).cast("array<bigint>"))
    half = BUCKETS // 2
    starts = written(sources.select("of", steps.alias("part")).groupBy("part").agg(F.sum(F.expr(
        f"((of * part + {half - 1}) div {half}) div 2")).alias("start")), "shard-fractions")
    end = starts.where(F.col("part") == BUCKETS).first()
    total = end["start"] if end else 1

    rank = F.col("before") + F.row_number().over(Window.partitionBy("key", "bucket").orderBy("mark"))
    ranked = bucketed.join(counts, ["key", "bucket"]).withColumn("rank", rank)
    fraction = ranked.select("row", "key", "rank", ((2 * F.col("rank") - 1) / (2 * F.col("of"))).alias("fraction"),
                             F.expr(f"((2 * rank - 1) * {half}) div of").alias("part"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy("fraction", "key", "rank")) - 1
    ordered = fraction.join(starts, "part").withColumn("place", place)
    return (ordered.withColumn("shard", F.expr(f"place * {shards} div {total}"))
            .select("row", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}").alias("slot")))


def _mark(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def interleave_shards(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text",
                      source: str = "source", seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with ``shard`` (0 to shards - 1) and ``slot``, its place in the shard from 0.

    The row counts of the shards differ by one at most; with fewer rows than shards, some stay empty. NULL
    is a source of its own. Rows that repeat id and text, as mixtures have them, are shuffled on their own, so that
    copies lie far apart; they may swap places in a rerun. Columns of ``docs`` called shard or slot are replaced.
    """
    rows = written(docs.select(F.struct("*").alias("row"), source_key(F.col(source)).alias("key"), _mark(F.col(doc_id), F.col(text), seed).alias("mark"),
                               F.monotonically_increasing_id().alias("number")), "shard-texts")
    # Places are found for numbers alone; texts are moved once, at the end.
    thin = rows.select("number", "key", "mark")
    repeated = thin.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark", F.lit(True).alias("repeated"))
    own = F.when(F.col("repeated"), F.xxhash64("mark", "number")).otherwise(F.col("mark"))
    thin = thin.join(repeated, "mark", "left").select(F.col("number").alias("row"), "key", own.alias("mark"))
    placed = _placed(written(thin, "shard-rows"), shards).withColumnRenamed("row", "number")
    return rows.join(placed, "number").select(*with_results("row", docs, {"shard": F.col("shard"), "slot": F.col("slot")}))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    thin = F.struct("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = docs.select(thin.alias("row"), source_key(F.col("source")).alias("key"), _mark(F.col("doc_id"), F.col("text"), 1).alias("mark"))
    return _placed(written(rows, "shard-rows"), shards).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
