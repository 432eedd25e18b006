"""Influence against a dense solution, triads and changed relations against plain counts."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import numpy as np
import pytest
import warehouse_fixture as W

from atlasgraph.plans import addresses as A
from atlasgraph.plans import relations as R
from atlasgraph.plans.influence import influence_rank
from atlasgraph.plans.reports import changed_relations


def test_influence_within_its_error(spark):
    rng = random.Random(4)
    # Chains, rings that nobody else owns, and companies with many owners; all made up.
    rows = [(rng.randrange(30), rng.randrange(60), rng.choice([1.0, 10.0, 50.0])) for _ in range(70)]
    rows += [(100 + i, 100 + (i + 1) % 3, 100.0) for i in range(3)] + [(i, i + 1, 100.0) for i in range(200, 215)]
    rows = [(c, p, s) for c, p, s in rows if c != p] + [(5, 7, 0.0), (5, 8, None), (5, None, 9.0)]
    table = [(D(i), D(c), D(p) if p is not None else None, "shareholding", s) for i, (c, p, s) in enumerate(rows)]
    feeds = W.feeds(spark).with_table("openownership_relationships", spark.createDataFrame(
        table + table[:9], "statementid decimal(20,0), subject_statement_id decimal(20,0), "
                           "interest_statement_id decimal(20,0), interest_type string, share_percent double"))
    held = defaultdict(float)
    for c, p, s in rows:
        if s and p is not None:
            held[p, c] += s
    ids = sorted({v for k in held for v in k})
    m = np.zeros((len(ids), len(ids)))
    for (p, c), s in held.items():
        m[ids.index(p), ids.index(c)] = 0.85 * s / sum(t for (_, d), t in held.items() if d == c)
    exact = dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - m, m.sum(1)), strict=True))
    got = sorted(influence_rank(feeds).collect(), key=lambda r: r.place)
    assert {int(r.party_id) for r in got} == {p for p, _ in held} and [r.place for r in got] == [*range(1, len(got) + 1)]
    assert all(r.influence == pytest.approx(exact[int(r.party_id)], rel=1e-3) for r in got)
    assert [r.influence for r in got] == sorted((r.influence for r in got), reverse=True)


def test_changed_relations(spark):
    rng = random.Random(3)
    schema = ("rel_id long, rel_type string, source string, source_rel_source_id decimal(20,0), "
              "source_rel_target_id decimal(20,0), rel_source_type string, rel_target_type string")
    tables = [[(i, rng.choice(["a", None]), "s", D(rng.randrange(4)), rng.choice([D(1), None]), "entity", "city")
               for i in range(n)] for n in (40, 60)]
    before, after = (spark.createDataFrame(t, schema) for t in tables)
    old, new = (Counter(r[1:] for r in t) for t in tables)
    changed = {tuple(r[:6]): tuple(r[6:]) for r in changed_relations(before, after).collect()}
    assert changed == {k: (old[k], new[k]) for k in {*old, *new} if old[k] != new[k]}
    assert changed_relations(before, before.withColumn("rel_id", -before["rel_id"])).count() == 0


def test_builds_to_compare_share_the_edges_that_no_option_changes(spark, monkeypatch):
    feeds = W.feeds(spark)
    addresses = A.build_addresses(feeds)
    mapped = []
    make = R.icij_edges
    monkeypatch.setattr(R, "icij_edges", lambda *args, **kw: mapped.append(1) or make(*args, **kw))
    stage = R.shared_edge_sets()
    for opts in (R.EXACT, R.SCOPED, R.KEEP_GEO):
        shared = R.relation_rows(feeds, addresses, opts, stage=stage).collect()
        assert sorted(map(str, shared)) == sorted(map(str, R.relation_rows(feeds, addresses, opts).collect()))
    assert len(mapped) == 1 + 3
