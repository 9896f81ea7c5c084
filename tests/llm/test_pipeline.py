"""The whole chain of corpus stages, on documents made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline


def test_chain(spark, scratch_dir):
    pick = random.Random(7)
    good = lambda n=60: " ".join(f"{pick.choice(['river', 'stone', 'garden', 'letter', 'window'])}{pick.randrange(300)}" for _ in range(n))
    bad = lambda: " ".join(f"{pick.choice(['click', 'bonus', 'cheap', 'offer'])}{pick.randrange(300)}" for _ in range(60))
    passage = good(14)
    texts = [good() for _ in range(600)] + [bad() for _ in range(200)]
    near = texts[:40]
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in near]
    leaked = range(len(texts), len(texts) + 15)
    texts += [f"{good(40)} {passage} {good(40)}" for _ in leaked]
    yes = len(texts)
    texts += [good() + " yes"]
    docs = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(not 600 <= i < 800), 0) for i in range(0, 840, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", "yes"), ("q3", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r["doc_id"] for r in rows}
    assert yes in kept and not kept & set(leaked)
    # The mixture leaves out some documents of the last source only.
    assert len(kept & set(range(600, 800))) < 10 and len({i for i in kept & set(range(600)) if i % 3 < 2}) > 390
    assert not any(i in kept and i + 800 in kept for i in range(40))  # one of two near copies stays

    places, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        places[r["doc_id"]].append(r["shard"])
        sizes[r["shard"]] += 1
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 1
    copies = [p for p in places.values() if len(p) == 2]
    assert len(copies) > 50 and sum(a == b for a, b in copies) < len(copies) / 5
