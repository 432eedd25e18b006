"""Hard negatives against a search of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atlasgraph.llm import hard_negatives
from atlasgraph.llm.hard_negatives import close_pairs, mine_hard_negatives, read_vectors, summarise


def brute_force(rows, is_anchor, positives=5, negatives=10, percent=(30, 90)):
    rows = {(i, label, tuple(v)) for i, label, v in rows if label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, other, w in rows
                        if len(w) == len(v) and j != i)
        for p, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and percent[0] * -p <= 100 * -r[0] <= percent[1] * -p]
            out |= {(i, positive, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("few", [0.0, 0.1, 1.0])
def test_equals_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(hard_negatives, "FEW", few)  # pairs one by one never, sometimes and always
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(4)), [float(x) for x in rng.integers(-9, 30, 20)]) for i in range(300)]
    rows += [(300 + i, 1, rows[7][2]) for i in range(60)]  # many copies: ties
    rows += [(400 + i, int(rng.integers(3)), [float(i % 3), 1.0]) for i in range(20)] + [(450, 1, []), (455, 2, [])]
    rows += [(500, None, [1.0, 2.0]), (505, 1, None), (510, 1, [1.0, None]), (515, 1, [math.nan, 1.0]),
             (520, 1, [math.inf, 1.0]), rows[5], rows[6]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, rank string")
    found = [tuple(r) for r in mine_hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, lambda i: i % 5 == 0)
    assert found


def test_bounds_hold_and_rule_out(spark):
    import pyarrow as pa
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(400, 16)), 4, 1) + rng.normal(size=(400, 64)) / 10  # smooth: segments tell much
    mean, deviation = (a.astype(np.float32) for a in summarise(x))
    table = pa.table({"id": np.arange(400), "label": np.zeros(400, int), "v": list(x), "mean": list(mean),
                      "deviation": list(deviation)})
    vectors, = read_vectors(table)
    exact = x @ x.T
    for m, d in zip(vectors.mean, vectors.deviation, strict=True):
        assert (np.abs(exact - m @ m.T) <= d @ d.T + 1e-4 * np.outer(vectors.norm, vectors.norm)).all()
    assert (np.abs(vectors.mean[-1] @ vectors.mean[-1].T + vectors.deviation[-1] @ vectors.deviation[-1].T) < 40).mean() > 0.9
    low = np.full(400, 40.0)
    i, j, _ = close_pairs(vectors, vectors, low, low * 10)
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == set(zip(*(a.tolist() for a in np.nonzero(exact >= 40)), strict=True))


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.col("vec_id") % 5 == 0).count() == 0
