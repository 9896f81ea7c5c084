"""Collapse of logged snapshots, against a plain comparison of all conversations. The chats are made up."""

import random
from collections import defaultdict

from fibrelift.llm.conversations import format_conversations


def test_only_maximal_conversations_are_rendered(spark):
    rng = random.Random(2)
    rows, n = [], 0
    for _ in range(12):
        turns = [(t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "ok", "", None, "tell me"])) for t in range(rng.randrange(1, 7))]
        for length in range(1, len(turns) + 1):  # logged again after each turn
            rows += [(n if n != 4 else None, *turn, "other") for turn in turns[:length]]
            n += 1
    rows += rows[:5]
    chats = defaultdict(set)
    for conv, *turn, _ in rows:
        chats[conv].add(tuple(turn))
    ordered = {c: sorted(t, key=lambda x: x[0]) for c, t in chats.items()}
    rank = lambda c: (c is None, c or 0)
    kept = {c for c, t in ordered.items() if not any(
        o[:len(t)] == t and (len(o) > len(t) or rank(d) < rank(c)) for d, o in ordered.items() if d != c)}
    expected = {c: "".join(f"<|{r or 'unknown'}|>\n{x or ''}<|end|>\n" for _, r, x in ordered[c]) for c in kept}
    schema = "conv_id long, turn int, role string, text string, key string"
    found = format_conversations(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(expected) and {r.conv_id: r.text for r in found} == expected
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0
