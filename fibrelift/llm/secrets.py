"""Secrets in text: fixed patterns, and literals assigned to sensitive names.

Text is read as source code or configuration: ``name = "literal"``, ``name: literal``, ``name: type = "literal"``
and the like give pairs of a name and a literal. A name assigned to another name passes its literal on. A
literal is a secret if one of the names it reaches is sensitive and it looks like a credential.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import merge

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelift.llm.frames import read_table, with_results
from fibrelift.llm.spans import touching

#: Fixed patterns in the order of their kinds; the shortest accepted length is part of each.
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
ASSIGNED_LENGTH = 6

#: Parts of names and how strongly they speak for a secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "private": 2, "token": 3,
             "apikey": 3, "auth": 2, "access": 1, "key": 2, "signing": 1, "encryption": 1, "session": 1}
LEAST_SCORE = 4

#: A quoted literal may hold escaped quotes. Where that leads to no end, a backslash counts as any other character.
_LITERAL = r"""(?:"(?P<double>(?:[^"\\\n]|\\.)++|[^"\n]++)"|'(?P<single>(?:[^'\\\n]|\\.)++|[^'\n]++)'|(?P<bare>[A-Za-z0-9+/_.=-]++))"""
_ASSIGNMENT = re.compile(r"""
    (?<![\w.-])["']?(?P<name>[A-Za-z_][\w.-]*+)["']?[\x20\t]*(?::=|=>|=|:)[\x20\t]*""" + _LITERAL, re.X | re.A)
#: One type, such as ``str``, ``Optional[str]``, ``string[]`` or ``&'static str``.
_TYPE = r"""(?:&(?:'\w++[\x20\t]++)?)?["']?[A-Za-z_][\w.]*+["']?(?:[\[<][\w\x20\t.,|&?\[\]<>"']*+)?[?!]?"""
#: ``name: type = literal``. What stands for the type may be a value too, so ``_ASSIGNMENT`` reads the same place.
_ANNOTATED = re.compile(r"""
    (?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)[?!]?[\x20\t]*+:[\x20\t]*+
    """ + _TYPE + r"""(?:[\x20\t]*+[|&][\x20\t]*+""" + _TYPE + r""")*+[\x20\t]*+=(?![=>])[\x20\t]*+""" + _LITERAL, re.X | re.A)
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)


def name_score(name: str) -> int:
    """How sensitive a name is by its parts, in any spelling: ``dbPassword``, ``DB_PASSWORD``, ``api-key``."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    return sum(SENSITIVE.get(p, 0) for p in {*parts, *("".join(pair) for pair in zip(parts, parts[1:]))})


def literal_score(value: str) -> int:
    """How much a literal looks like a credential rather than a word, a number or a placeholder."""
    if len(value) < 8 or re.search(r"\s", value) or len(set(value)) < 5:
        return -9
    return 1 + sum(bool(re.search(kind, value)) for kind in ("[0-9]", "[a-z]", "[A-Z]", r"[^A-Za-z0-9]")) - 1


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Places of the literals that reach a sensitive name."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, list[tuple[int, int, str]]] = {}
    reached: dict[tuple[int, int, str], int] = {}
    annotated = _ANNOTATED.finditer(text) if ":" in text and "=" in text else ()
    for found in merge(_ASSIGNMENT.finditer(text), annotated, key=lambda m: m.start("name")):
        name, bare = found["name"], found["bare"]
        if bare in literals:  # another name for what is known already
            places = literals[bare]
        else:
            group = next(g for g in ("double", "single", "bare") if found[g] is not None)
            places = [(*found.span(group), found[group])]
        literals[name] = places
        for place in places:
            reached[place] = max(reached.get(place, 0), name_score(name))
    return [(a, b) for (a, b, value), score in reached.items() if score and score + literal_score(value) >= LEAST_SCORE]


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans of the fixed patterns, and those that the assignments add outside of them."""
    text = text or ""
    base = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text)
            if kind != "assign" or len(m[2]) >= ASSIGNED_LENGTH]
    known = touching((s, e) for _, s, e in base)
    added = [("literal", a, b) for a, b in assigned_secrets(text) if not known(a, b)]
    return base, added


def _joined(spans: list[tuple[str, int, int]]) -> str:
    order = [*PATTERNS, "literal"]
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (s[1], order.index(s[0]), s[2])))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the counts of each pattern, ``base`` and ``spans``.

    ``base`` holds the spans of the fixed patterns and ``spans`` all, as ``kind:start:end`` in characters with
    the end exclusive. A NULL or empty text has none. Columns of ``docs`` with these names are replaced.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for base, added in map(find_spans, texts):
                rows.append([*(sum(s[0] == kind for s in base) for kind in PATTERNS), _joined(base), _joined(base + added)])
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])

    packed = docs.select(F.struct("*").alias("row"), scan(F.col(text)).alias("found"))
    return packed.select(*with_results("row", docs, {c: F.col("found")[c] for c in ("n_assign", "n_access", "n_hex", "base", "spans")}))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
