"""Collocations against a count of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from fibrelift.llm import collocations as module
from fibrelift.llm.collocations import collocations

SCHEMA = "text string, lang string, n string, phrase string, language string"


def plain(rows, least, longest, most):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {p[i:i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i:i + k]]}
        found = []
        for p in set(frequent) - inside:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most])]
    return sorted(out)


def test_equals_a_count_of_all_phrases(spark):
    pick = random.Random(11)
    word = lambda: pick.choice(["Wide", "net", "cafÉ", "fibre", "to", "the", "home"]) if pick.random() < 0.7 else f"w{pick.randrange(900)}"
    texts = ["".join(word() + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b", "!?"]) for _ in range(pick.randrange(400))) for _ in range(60)]
    texts += texts[:5] * 20 + [None, "", " \n", ".,;", "same " * 3000, "one", "日本 語 の 文 です ね " * 9]
    rows = [(t, [None, "en", "und", "de"][i % 4]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(t, lang, "x", "x", "x") for t, lang in rows], SCHEMA).repartition(5)
    for longest, most in ((5, 2000), (3, 7), (2, 50)):
        got = collocations(docs, least=9, longest=longest, most=most).collect()
        assert sorted(map(tuple, got)) == plain(rows, 9, longest, most)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(None,) * 5], SCHEMA), least=1).count() == 0


def test_rare_phrases_of_frequent_words_stay_out_of_the_dictionary(spark, monkeypatch):
    made, written = {}, module.written
    monkeypatch.setattr(module, "written", lambda df, name: made.setdefault(name, written(df, name)))
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(200)}" for _ in range(400)) + ". Wide area net" for _ in range(60)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    assert [(r.phrase, r.a) for r in collocations(docs, least=50).collect()] == [("wide area net", 60)]
    assert [(r.chunk, r.copies) for r in made["chunk-dictionary"].collect()] == [("wide area net", 60)]
