"""Periodic runs against a comparison at every lag, on texts made up for the test."""

import random
import re

import numpy as np

from fibrelift.llm.periodic_runs import run_report, with_runs

SCHEMA = "doc_id long, text string, runs string, n_words string"


def plain(text, least_words, least_repeats):
    """Runs and collapsed text, trying every start and period."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = [], set()
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(least_words, least_repeats * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                runs.append((i, len(run), q))
                dropped.update(range(i + q, j + q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(pick):
    out = []
    while len(out) < 120:
        some = [pick.choice("abcdeE") for _ in range(pick.randrange(1, 9))]
        out += (some * 20)[:pick.randrange(1, 50)]
    return pick.choice([" ", "\n", " \t"]).join(out)


def test_equals_every_lag(spark):
    pick = random.Random(4)
    texts = [repetitive(pick) for _ in range(60)] + [None, "", " \n", "x", "x " * 23, "x " * 24, "a b " * 300, "é " * 30, "a b " * 30]
    texts += [" ".join(str(pick.randrange(9)) for _ in range(300)), " ".join(map(str, range(700)))]
    docs = spark.createDataFrame([(i, t, "mine", "mine") for i, t in enumerate(texts)] + [(None, "b " * 40, None, None)] * 2, SCHEMA).repartition(3)
    for least_words, least_repeats in ((24, 3), (5, 3), (6, 4)):
        found = with_runs(docs, least_words=least_words, least_repeats=least_repeats)
        assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
        rows = found.collect()
        assert len(rows) == len(texts) + 2
        for row in rows:
            assert ([tuple(r) for r in row.runs], row.collapsed) == plain(row.text, least_words, least_repeats), row.text


def test_report_names_the_strongest_run(spark):
    text = "a b c " * 12 + "x y " * 18 + "end " + "p q " * 18
    row = run_report(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert row[:6] == (7, 3, 36, 36, 2, 18000)
    none = run_report(spark.createDataFrame([(7, None)], "doc_id long, text string")).first()
    assert none[1:6] == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_exponents_are_compared_exactly(spark):
    # 71/23 and 34/11 differ by less than a hundredth.
    pick = np.random.default_rng(1)
    parts = [[f"{tag}{i}" for i in pick.permutation(q)] * 4 for tag, q in (("a", 23), ("b", 11))]
    text = " ".join(parts[0][:71] + ["stop"] + parts[1][:34])
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.length, row.period) == (34, 11)
