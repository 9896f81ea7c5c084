"""Side-by-side comparison of source and target by a natural key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_keys(source: DataFrame, target: DataFrame, key: str, *, status: str = "status",
                 labels: tuple[str, str, str] = ("BOTH", "SOURCE_ONLY", "TARGET_ONLY")) -> DataFrame:
    """Full outer join of two frames that each hold one row per ``key``, with a presence status.

    Columns of ``source`` and ``target`` other than the key must not collide.
    """
    s = source.withColumn("_in_s", F.lit(True))
    t = target.withColumn("_in_t", F.lit(True)).withColumnRenamed(key, "_t_key")
    joined = s.join(t, s[key] == t["_t_key"], "full_outer")
    both, s_only, t_only = labels
    state = (F.when(F.col("_in_s") & F.col("_in_t"), F.lit(both))
             .when(F.col("_in_s"), F.lit(s_only)).otherwise(F.lit(t_only)))
    return (joined.withColumn(key, F.coalesce(F.col(key), F.col("_t_key"))).withColumn(status, state)
            .drop("_t_key"))


def near_flag(compared: DataFrame, key: str, norm: Column, status: str = "status",
              out: str = "near", one_sided: tuple[str, str] = ("SOURCE_ONLY", "TARGET_ONLY")) -> DataFrame:
    """True on a one-sided row when the other side holds a different key with the same normal form.

    Presence per normal form (a string; NULL forms are one group) is aggregated first, one row per
    form, so a form shared by many keys is combined map-side. The form is carried as two non-NULL
    columns (is it NULL, form or ''), and the join back uses them as plain keys, so the per-form side
    keeps the aggregation's partitioning and is not shuffled a second time.
    """
    s_only, t_only = one_sided
    c = compared.select("*", norm.isNull().alias("_norm_null"), F.coalesce(norm, F.lit("")).alias("_norm_key"))
    sides = (c.groupBy("_norm_null", "_norm_key").agg(
        F.max(F.col("_in_s").isNotNull()).alias("_form_in_s"),
        F.max(F.col("_in_t").isNotNull()).alias("_form_in_t"))
        .select(F.col("_norm_null").alias("_f_null"), F.col("_norm_key").alias("_f_key"), "_form_in_s", "_form_in_t"))
    out_col = (F.when(F.col(status) == s_only, F.coalesce(F.col("_form_in_t"), F.lit(False)))
               .when(F.col(status) == t_only, F.coalesce(F.col("_form_in_s"), F.lit(False)))
               .otherwise(F.lit(False)))
    on = (F.col("_norm_null") == F.col("_f_null")) & (F.col("_norm_key") == F.col("_f_key"))
    return (c.join(sides, on, "left").withColumn(out, out_col)
            .drop("_norm_null", "_norm_key", "_f_null", "_f_key", "_form_in_s", "_form_in_t"))


def _with_deletions(texts: DataFrame, name: str, most: int) -> DataFrame:
    """(name, rest): each text with every rest that up to ``most`` deleted characters leave."""
    rests = found = texts.select(F.col(name), F.col(name).alias("rest")).distinct()
    for _ in range(most):
        cut = F.expr("transform(sequence(1, char_length(rest)), i -> concat(substr(rest, 1, i - 1), substr(rest, i + 1)))")
        rests = rests.where("rest != ''").select(name, F.explode(F.array_distinct(cut)).alias("rest")).distinct()
        found = found.unionByName(rests)
    return found.distinct()


def similar_texts(left: DataFrame, right: DataFrame, column: str, max_edits: int = 1) -> DataFrame:
    """(left, right, edits) for all pairs of texts that at most ``max_edits`` edits turn into each other.

    Two such texts leave the same rest when each loses at most that many characters, so they meet in an equi-join on
    the rests. A rest is nearly a whole text, so few others share it, whatever prefixes the texts have in common.
    """
    sides = [_with_deletions(df.select(F.col(column).alias(name)), name, max_edits) for df, name in ((left, "left"), (right, "right"))]
    pairs = sides[0].join(sides[1], "rest").select("left", "right").distinct()
    return pairs.withColumn("edits", F.levenshtein("left", "right")).where(F.col("edits") <= max_edits)
