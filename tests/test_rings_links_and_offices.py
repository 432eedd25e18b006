"""Rings, shortest links, offices and misspelled cities against plain Python.

All names, dates and holdings are made up for the tests.
"""

import datetime
import random
from collections import defaultdict, deque
from decimal import Decimal as D

import pytest
import warehouse_fixture as W
from pyspark.sql import functions as F

from atlasgraph.functions.text import parse_feed_date
from atlasgraph.operators.graph import shortest_paths, strongly_connected
from atlasgraph.operators.matching import one_edit_join
from atlasgraph.operators.pairs import pairs_within
from atlasgraph.plans import reports as P
from atlasgraph.plans.offices import overlapping_offices, rejected_terms
from atlasgraph.plans.ownership import ownership_rings


def reach(edges, start):
    """Every vertex with its distance from ``start``."""
    out, todo = {start: 0}, deque([start])
    while todo:
        u = todo.popleft()
        for a, b in edges:
            if a == u and b not in out:
                out[b] = out[u] + 1
                todo.append(b)
    return out


def rings_of(edges):
    far = {v: reach(edges, v) for e in edges for v in e}
    groups = {v: sorted(w for w in far[v] if v in far[w]) for v in far}
    return {v: (g[0], len(g)) for v, g in groups.items() if len(g) > 1}


@pytest.mark.parametrize("seed,n,m", [(1, 40, 50), (2, 30, 60)])
def test_strongly_connected_groups(spark, seed, n, m):
    rng = random.Random(seed)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    edges += [(100 + i, 100 + (i + 1) % 25) for i in range(25)] + [(200 + i, 201 + i) for i in range(12)]  # ring, chain
    got = strongly_connected(spark.createDataFrame(edges + edges[:5], "src long, dst long")).collect()
    assert len(got) == len({r.vertex for r in got})
    assert {r.vertex: r.component for r in got} == {v: first for v, (first, _) in rings_of(edges).items()}


def test_ownership_rings(spark):
    rows = [(1, 2, 1, "shareholding", None), (2, 3, 2, "shareholding", 5.0), (3, 1, 3, "shareholding", 1.0),
            (4, 2, 9, "shareholding", 1.0), (5, 3, 9, "shareholding", 1.0), (6, 1, 8, "shareholding", 0.0),
            (7, 1, 7, "voting-rights", 9.0), (8, 6, 1, "shareholding", 9.0), (9, 20, 21, "shareholding", 50.0),
            (10, 21, 20, "shareholding", 50.0), (11, 21, 21, "shareholding", 50.0), (12, 22, None, "shareholding", 5.0),
            (12, 22, None, "shareholding", 5.0), (13, 20, 3, "shareholding", 2.0)]
    schema = ("statementid decimal(20,0), subject_statement_id decimal(20,0), interest_statement_id decimal(20,0), "
              "interest_type string, share_percent double")
    rows = [tuple(D(x) if x is not None else None for x in r[:3]) + r[3:] for r in rows]
    feeds = W.feeds(spark).with_table("openownership_relationships", spark.createDataFrame(rows, schema))
    assert {tuple(map(int, r)) for r in ownership_rings(feeds).collect()} == {
        (1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1), (20, 20, 2, 1), (21, 20, 2, 1)}
    back = feeds.openownership_relationships.select(
        "statementid", F.col("subject_statement_id").alias("interest_statement_id"),
        F.col("interest_statement_id").alias("subject_statement_id"), "interest_type", "share_percent")
    turned = ownership_rings(feeds.with_table("openownership_relationships", back)).collect()
    assert {tuple(map(int, r[:3])) for r in turned} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (20, 20, 2), (21, 20, 2)}
    assert ownership_rings(feeds.with_table("openownership_relationships", back.limit(0))).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_all_shortest_paths(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(60)] + [(50, 51)]
    both = edges + [(b, a) for a, b in edges]
    from_a, df = reach(both, edges[0][0]), spark.createDataFrame(edges, "a long, b long")
    start, far = edges[0][0], max(from_a, key=from_a.get)
    from_b = reach(both, far)
    want = {(from_a[u] + 1, u, v) for u, v in both
            if u in from_a and from_a[u] + 1 + from_b[v] == from_a[far] and u != v}

    def paths(u, v):
        return shortest_paths(df, F.lit(u).cast("long"), F.lit(v).cast("long"))
    got = [tuple(r) for r in paths(start, far).select("step", "u", "v").collect()]
    assert len(got) == len(want) and set(got) == want
    assert {(from_a[far] + 1 - s, v, u) for s, u, v in map(tuple, paths(far, start).select("step", "u", "v").collect())} == want
    assert paths(start, start) is None and paths(start, 51) is None


def test_pairs_of_large_groups(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), i, rng.randrange(9)) for i in range(120)]
    df = spark.createDataFrame(rows, "k int, id int, x int")
    want = {(k, a, b) for k, a, x in rows for j, b, y in rows if k is not None and k == j and a < b and x + y < 9}
    for block in (7, 1000):
        got = [tuple(r) for r in pairs_within(df, ["k"], "id", lambda a, b: a["x"] + b["x"] < 9, block).select(
            "k", "a.id", "b.id").collect()]
        assert len(got) == len(want) and set(got) == want


def test_shared_officers(spark):
    rng = random.Random(3)
    links = {(rng.randrange(8), rng.randrange(20)) for _ in range(70)}
    rows = [(o, e, "officer", "entity") if (o + e) % 2 else (e, o, "entity", "officer") for o, e in links]
    rows += rows[:9] + [(None, 1, "officer", "entity"), (1, 2, "entity", "entity")]
    edges = spark.createDataFrame(rows, "rel_source_id long, rel_target_id long, rel_source_type string, rel_target_type string")
    want = defaultdict(int)
    for o, a in links:
        for p, b in links:
            want[a, b] += o == p and a < b
    assert {(r[0], r[1]): r[2] for r in P.shared_officer_entity_pairs(edges).collect()} == {k: n for k, n in want.items() if n}


def test_dates_of_the_leaked_feed(spark):
    good = ["04-MAY-2009", "4-may-2009", "2009-05-04", "2009-5-4", "5/4/2009", "05/04/2009"]
    bad = ["2009-02-30", "31-APR-2009", "13/1/2009", "04-MAI-2009", "", " 2009-05-04", "2009-05-04\n", "2009", "unknown", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_feed_date(F.col("t"))).collect()
    assert [r[1] for r in rows] == [datetime.date(2009, 5, 4)] * len(good) + [None] * len(bad)


def test_overlapping_offices(spark):
    rng, day = random.Random(5), datetime.date(2010, 1, 1)

    def date():
        return rng.choice([None, *[day + datetime.timedelta(rng.randrange(60)) for _ in range(4)]])
    terms = [(D(rng.randrange(10, 16)), D(rng.randrange(3)), date(), date()) for _ in range(60)]
    rows = [(o, c, "x", "leak1", s and f"{s.month}/{s.day}/{s.year}", e and e.isoformat()) for o, c, s, e in terms]
    rows += rows[:5] + [(D(10), D(0), "x", "leak1", "soon", None), (D(77), D(0), "x", "leak1", None, None)]
    schema = ("node_id_start decimal(20,0), node_id_end decimal(20,0), rel_type string, sourceid string, "
              "start_date string, end_date string")
    nodes = [(i, "leak1", D(i), "officer" if i > 9 else "entity") for i in [0, 1, 2, *range(10, 16)]]
    feeds = W.feeds(spark).with_table("icij_relationships", spark.createDataFrame(rows, schema)).with_table(
        "nodes", spark.createDataFrame(nodes, "node_id long, source string, source_node_id decimal(20,0), node_type string"))
    low, high = datetime.date.min, datetime.date.max
    want = {}
    for o, c, s, e in terms:
        for p, d, t, f in terms:
            first, last = max(s or low, t or low), min(e or high, f or high)
            if o < p and c == d and (s or low) <= (e or high) and (t or low) <= (f or high) and first <= last:
                a, b = want.get((c, o, p), (high, low))
                want[c, o, p] = min(a, first), max(b, last)
    got = overlapping_offices(feeds).collect()
    assert {(r.company_id, r.officer_a, r.officer_b): (r.first_day or low, r.last_day or high) for r in got} == want
    assert len(got) == len(want) > 10
    rejected = rejected_terms(feeds).collect()
    turned = {(o, c, s, e) for o, c, s, e in terms if s and e and s > e}
    assert len(rejected) == len(turned) + 1 and {r.problem for r in rejected} == {"reversed", "unreadable start"}


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_one_edit_join(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("ab é") for _ in range(rng.randrange(1, 8))) for _ in range(150)]
    texts, names = sorted(set(words[:90])), sorted(set(words[60:]))
    got = one_edit_join(spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "k int, t string"),
                        spark.createDataFrame([(i % 2, n) for i, n in enumerate(names)], "k int, n string"), "t", "n", ["k"])
    want = {(t, n): int(t != n) for i, t in enumerate(texts) for j, n in enumerate(names)
            if i % 2 == j % 2 and (t == n or len(n) >= 5 and one_edit(t, n))}
    rows = got.collect()
    assert len(rows) == len(want) and {(r.t, r.n): r.distance for r in rows} == want
