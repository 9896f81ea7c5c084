"""Chat formatting with collapse of cumulative snapshots.

A chat log often holds a conversation many times: after each turn, all turns so far are logged again under a
new id. A rolling hash over the turns tells, for every conversation, each of its beginnings. A conversation
that is a beginning of a longer one, or equals one with a smaller id, goes; the rest are rendered as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, source_key, written

#: How a turn is written.
TURN = "<|{role}|>\n{text}<|end|>\n"


def _rolled(turns: DataFrame) -> DataFrame:
    """(key, conv_id, place, total, mark, role, text): each turn with the hash of all turns up to it."""
    keyed = turns.select("conv_id", "turn", "role", "text", source_key(F.col("conv_id").cast("string")).alias("key"))
    by_turn = Window.partitionBy("key").orderBy("turn", "role", "text")
    row = F.struct("turn", "role", "text")
    once = keyed.withColumn("before", F.lag(row).over(by_turn)).where(~F.col("before").eqNullSafe(row)).drop("before")
    placed = once.withColumn("place", F.row_number().over(by_turn))
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    # NULL and empty text are told apart by their own flag, as hashing passes over NULL.
    part = lambda seed: F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text").cast("decimal(38,0)")
    return placed.select("key", "conv_id", "place", "role", "text", F.count(F.lit(1)).over(Window.partitionBy("key")).alias("total"),
                         F.struct(F.sum(part(1)).over(so_far).alias("a"), F.sum(part(2)).over(so_far).alias("b")).alias("mark"))


def maximal_conversations(rolled: DataFrame) -> DataFrame:
    """(key) of the conversations that no longer one begins with; of equal ones, that with the smallest id."""
    whole = (rolled.where("place = total").groupBy("place", "mark")
             .agg(F.min(F.struct(F.col("conv_id").isNull(), "conv_id", "key"))["key"].alias("key")))
    beginnings = rolled.where("place < total").select("place", "mark").distinct()
    return whole.join(beginnings, ["place", "mark"], "left_anti").select("key")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(conv_id, n_turns, text) of every maximal conversation in ``turns``.

    Turns are ordered by number; those with equal numbers by role and text. A turn logged twice under one id
    counts once. A NULL id is an id like others; a NULL role is written as ``unknown`` and a NULL text as
    empty. Other columns are passed over.
    """
    named = turns.select(*[F.col(c).alias(n) for c, n in ((conv_id, "conv_id"), (turn, "turn"), (role, "role"), (text, "text"))])
    marks = written(_rolled(named).drop("role", "text"), "turn-marks")
    kept = written(maximal_conversations(marks), "maximal-conversations")
    before, middle, after = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(middle), F.coalesce("text", F.lit("")), F.lit(after))
    lines = _rolled(named).drop("mark").join(kept, "key", "left_semi").select("key", "conv_id", "place", line.alias("line"))
    # One group is one conversation, which becomes one text.
    return lines.groupBy("key").agg(F.first("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_turns"), F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "line"))), lambda x: x["line"]), "").alias("text")).drop("key")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of the log that isn't the beginning of another, as training text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
