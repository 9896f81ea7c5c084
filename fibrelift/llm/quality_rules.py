"""Rule-based quality filter: a threshold table compiled into one projection.

Every rule bounds one ratio or count of a document. The bounds are data (``Rule`` rows), and
``rule_projection`` turns them into plain column expressions, so the whole filter is one scan without a
shuffle and without user functions.

Two rules always hold: a document needs ten words, and at most a fifth of its words may lie in five-word
passages that the same document repeats. The table judges the rest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm.frames import BLANKS, let, read_table, with_results, word_array

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for on as was at by this are from or an "
    "der die das und ist von den mit zu ein eine nicht auf für dem des im sich als auch "
    "le la les de du des et est un une que qui dans pour pas par sur au il elle "
    "el los las del y en que es por con para una su al lo se no"
).split()


class Rule(NamedTuple):
    """A document passes if ``at_least <= measure <= at_most``; None leaves a side open."""

    measure: str
    at_least: float | None
    at_most: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.04, None),
    Rule("duplicate_line_share", None, 0.3),
)


def _measures(words: Column, n_words: Column, word_chars: Column, n_symbols: Column, n_lines: Column,
              n_dup_lines: Column) -> dict[str, Column]:
    """What rules may name. Each is 0 for a document without words or lines."""
    per = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    return {
        "n_words": n_words,
        "mean_word_chars": per(word_chars, n_words),
        "symbols_per_word": per(n_symbols, n_words),
        "stop_word_share": per(F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))), n_words),
        "duplicate_line_share": per(n_dup_lines, n_lines),
    }


def rule_projection(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """One boolean expression: true if every rule of the table holds."""
    holds = F.lit(True)
    for rule in rules:
        if rule.at_least is not None:
            holds = holds & (measures[rule.measure] >= rule.at_least)
        if rule.at_most is not None:
            holds = holds & (measures[rule.measure] <= rule.at_most)
    return holds


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more.

    The (hash, place) pairs are sorted, so equal windows are neighbours; the places of repeated windows,
    sorted again, each cover the words up to the next one, five at most.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(windows)

    def repeated(pairs: Column) -> Column:
        at = lambda i: F.get(pairs, i)["h"]
        return F.filter(pairs, lambda p, i: at(i - 1).eqNullSafe(p["h"]) | at(i + 1).eqNullSafe(p["h"]))

    places = F.sort_array(F.transform(let(pairs, repeated), lambda p: p["i"]))
    covered = let(places, lambda s: F.aggregate(
        F.transform(s, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda a, x: a + x))
    return F.when(F.size(F.array_distinct(windows)) == n, F.lit(0).cast("long")).otherwise(covered)


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row with its counts, ``base_failed`` and ``kept``.

    A NULL or empty text has no words, so it fails. Repeated rows are judged alike. A column of ``docs``
    that has the name of a result is replaced.
    """
    packed = docs.select(F.struct("*").alias("row"))
    body = F.coalesce(F.col("row")[text], F.lit(""))
    split = packed.select("row", word_array(body).alias("words"))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    place = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    hashed = F.transform("words", lambda w: F.xxhash64(w))
    windows = let(hashed, lambda h: F.transform(place, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    counted = split.select(
        "row", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        let(windows, _repeated_words).alias("n_repeat_words"))
    dup_lines = (F.col("lines.n") - F.col("lines.distinct")).cast("long")
    measures = _measures(F.col("words"), F.col("n_words"), F.col("word_chars"), F.col("n_symbols"),
                         F.col("lines.n"), dup_lines)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(*with_results("row", docs, {
        "n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": dup_lines, "n_repeat_words": F.col("n_repeat_words"), "base_failed": failed,
        "kept": ~failed & rule_projection(rules, measures)}))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")
