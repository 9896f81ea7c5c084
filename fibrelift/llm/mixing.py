"""Mixing sources to target weights by hash thresholds.

Every document has a fixed point in hash space. A source takes the documents whose point lies below its
threshold, so a larger budget takes all that a smaller one takes. The threshold is found without sorting:
the words of a source are summed by bucket of the point, the bucket in which the budget ends is split into
finer buckets, and so on. Only that one bucket is looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, source_key, with_results, word_count, written

#: Weights of the sources in order of name (NULL last), repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
MIX_SHARE = 1.5
#: A source is repeated at most so often.
MAX_REPEATS = 2
#: The point has LEVELS x BITS bits; each level splits one bucket into 2^BITS.
LEVELS, BITS = 3, 12


def _point(doc_id: Column, text: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 64 - LEVELS * BITS)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words for each source of ``sizes`` (key, source, source_size).

    All sources share the mix by weight. A source whose share is above its limit stops there, and the
    others share what is left. So every target is weight x level or the limit, with one common level. It
    is found by ordering the sources by limit over weight: those before some place stop at their limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    limited = weighed.withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * MIX_SHARE - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    leveled = limited.withColumn("own_level", left / F.sum("weight").over(after))
    free = F.when(F.col("limit") > F.col("weight") * F.col("own_level"), F.struct(F.col("limit") / F.col("weight"), "key", "own_level"))
    level = F.min(free).over(everything)["own_level"]
    return leveled.select("key", "source_size", F.coalesce(F.least("limit", F.col("weight") * level), F.col("limit")).alias("target"))


def mixing_plan(rows: DataFrame) -> DataFrame:
    """One row for each source of ``rows`` (source, size, point): its target, how often all of it is taken,
    and the point below which documents are taken once more."""
    keyed = rows.withColumn("key", source_key(F.col("source")))
    sizes = keyed.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = written(source_targets(sizes).withColumn("whole", whole.cast("long")), "mixing-targets")
    open_bucket = targets.select("key", F.lit(0).cast("long").alias("bucket"),
                                 (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    for level in range(LEVELS):
        finer = (LEVELS - 1 - level) * BITS
        parent = open_bucket.select("key", F.col("bucket").alias("parent"), "budget")
        inside = keyed.withColumn("parent", F.shiftrightunsigned("point", finer + BITS)).join(parent, ["key", "parent"])
        histogram = (inside.groupBy("key", F.shiftrightunsigned("point", finer).alias("bucket"), "budget")
                     .agg(F.sum("size").alias("words")))
        so_far = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        open_bucket = (histogram.withColumn("so_far", so_far)
                       .where((F.col("so_far") >= F.col("budget")) & (F.col("so_far") - F.col("words") < F.col("budget")))
                       .select("key", "bucket", (F.col("budget") - F.col("so_far") + F.col("words")).alias("budget"), "words"))
    # The last bucket is one document in nearly every case: it is in if that comes nearer to the budget.
    ends = open_bucket.select("key", (F.col("bucket") + (2 * F.col("budget") >= F.col("words")).cast("long")).alias("below"))
    return written(targets.join(ends, "key", "left"), "mixing-plan")


def _copies() -> Column:
    return F.col("whole") + F.coalesce((F.col("point") < F.col("below")).cast("long"), F.lit(0))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 0) -> DataFrame:
    """The mix: rows of ``docs``, each as often as the mix takes it, with unchanged columns.

    A document without words weighs nothing; NULL is a source of its own. Rows with equal id and text are
    taken alike. An empty table gives an empty mix.
    """
    point = _point(F.col(doc_id), F.col(text), seed)
    plan = mixing_plan(written(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), point.alias("point")), "mixing-sizes"))
    packed = docs.select(F.struct("*").alias("row"), point.alias("point"), source_key(F.col(source)).alias("key"))
    taken = packed.join(plan, "key").select("row", _copies().cast("int").alias("copies"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*with_results("row", docs, {}))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those of its source, the source's target and the words the mix takes."""
    docs = read_table(spark, data_dir, "documents")
    rows = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _point(F.col("doc_id"), F.col("text"), 0).alias("point")), "mixing-sizes")
    plan = mixing_plan(rows)
    return (rows.withColumn("key", source_key(F.col("source"))).join(plan, "key")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")))
