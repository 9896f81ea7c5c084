"""Texts that differ by typing errors, against a comparison of all pairs."""

import random

from fibrelift.operators.compare import similar_texts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_all_pairs(spark):
    pick = random.Random(3)
    texts = lambda: {"NAP" + "".join(pick.choices("0123É", k=pick.randrange(6))) for _ in range(120)} | {"", "A", "AB", "日本", "日"}
    left, right = texts(), texts()
    frame = lambda values: spark.createDataFrame([(v,) for v in values] + [("A",), (None,)], "code string")
    for most in (0, 1, 2):
        found = similar_texts(frame(left), frame(right), "code", most).collect()
        want = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most}
        assert len(found) == len(want) and set(map(tuple, found)) == want
