"""Families of near copies around the threshold, whose pairs no bucket's first class can settle."""

import random

from atlasgraph.llm import near_duplicates
from atlasgraph.llm.near_duplicates import Similarity, near_duplicate_groups


def test_families_around_the_threshold_in_small_blocks(spark, monkeypatch):
    rng = random.Random(11)
    near = Similarity(3, 85)
    rows, sets = [], []
    for family in range(3):
        base = [f"w{family}x{k}" for k in range(150)]
        for _ in range(50):
            words = list(base)
            for k in rng.sample(range(150), rng.choice((1, 2, 3, 4))):
                words[k] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(words)))
            sets.append({tuple(words[k:k + 3]) for k in range(148)})
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= near.percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs, near=near).collect()}
    want = {k: find(k) for k in range(len(rows))}
    assert len(set(want.values())) > 6
    assert got == want
