"""Control, company names, profiles and comparisons against brute force and hand-worked rows."""

import random
import re
from collections import Counter
from decimal import Decimal as D

import pytest
import warehouse_fixture as W
from pyspark.sql import functions as F

from atlasgraph.plans import addresses as A
from atlasgraph.plans import relations as R
from atlasgraph.plans import reports as P
from atlasgraph.plans.ownership import controlling_parties
from atlasgraph.plans.warehouse import refresh_feed_relations

HOLDING = ("statementid decimal(20,0), subject_statement_id decimal(20,0), interest_statement_id decimal(20,0), "
           "interest_type string, share_percent double")


def _control(spark, holdings):
    """``holdings``: (party, company, percent)."""
    rows = [(D(i), D(c), None if p is None else D(p), "shareholding", s) for i, (p, c, s) in enumerate(holdings)]
    # A repeated statement, another kind of interest and shares out of range count for nothing.
    rows += rows[:1] + [(D(9001), D(1), D(77), "voting-rights", 90.0), (D(9002), D(1), D(77), "shareholding", 101.0),
                        (D(9003), D(1), D(77), "shareholding", None)]
    feeds = W.feeds(spark).with_table("openownership_relationships", spark.createDataFrame(rows, HOLDING))
    return {(int(r.party_id), int(r.company_id)): (r.direct_percent, round(r.total_percent, 6), r.ultimate)
            for r in controlling_parties(feeds).collect()}


def _control_by_hand(holdings):
    held = {}
    for p, c, s in holdings:
        if p is not None and p != c:
            held[p, c] = held.get((p, c), 0) + s
    companies = {c for _, c in held}
    control = {}
    for p in {p for p, _ in held}:
        mine, before = {}, None
        while mine.keys() != before:
            before = set(mine)
            totals = {c: sum(held.get((h, c), 0) for h in {p, *mine}) for c in companies - {p}}
            mine = {c: t for c, t in totals.items() if t > 50}
        control |= {(p, c): t for c, t in mine.items()}
    dependent = {c for _, c in control}
    return {(p, c): (float(held.get((p, c), 0)), float(t), p not in dependent) for (p, c), t in control.items()}


def test_control_through_joint_stakes_chains_and_rings(spark):
    holdings = [(1, 10, 60.0), (1, 11, 30.0), (10, 11, 20.1),       # 1 controls 11 only together with 10
                (2, 20, 50.0), (3, 21, 25.0), (3, 21, 25.5),        # half isn't enough; two stakes add up
                (30, 31, 40.0), (31, 30, 40.0), (None, 31, 90.0), (32, 32, 80.0),
                (40, 41, 60.0), (41, 40, 60.0)]                     # a ring of majorities
    holdings += [(i, i + 1, 51.0) for i in range(100, 120)]
    assert _control(spark, holdings) == _control_by_hand(holdings)


def test_control_on_random_stakes(spark):
    rng = random.Random(5)
    holdings = []
    for block in range(40):  # many small random registers in one table
        for _ in range(14):
            holdings.append((block * 100 + rng.randrange(8), block * 100 + rng.randrange(8), float(rng.choice([20, 30, 51]))))
    assert _control(spark, holdings) == _control_by_hand(holdings)


def _plain(name):
    words = re.sub(r"[\W_]+", " ", name.lower().replace(".", "")).split()
    return " ".join({"limited": "ltd", "incorporated": "inc", "corporation": "corp"}.get(w, w) for w in words)


def _similarity(a, b):
    if min(len(a), len(b)) < 3:
        return float(a == b)
    x, y = ({s[i:i + 3] for i in range(len(s) - 2)} for s in (a, b))
    return len(x & y) / len(x | y)


@pytest.fixture(scope="module")
def built(spark):
    feeds = W.feeds(spark)
    addresses = A.build_addresses(feeds)
    return feeds, addresses, R.build_relations(feeds, addresses)


def test_node_profiles(built):
    rows = {r.node_id: r for r in P.node_profiles(*built).collect()}
    assert len(rows) == len(W.NODES)
    acme, alpha, gamma, jane = rows[1001], rows[1004], rows[1007], rows[1008]
    assert (acme.names, acme.jurisdictions, acme.cities) == (["Acme"], ["NE", "NG"], ["York"])
    assert (alpha.names, alpha.jurisdictions, alpha.cities) == (["Alpha Ltd"], ["GB"], ["London"])
    assert (alpha.n_owners, alpha.n_owned, rows[1005].n_owned) == (1, 0, 1)
    assert (gamma.names, gamma.jurisdictions, gamma.cities, gamma.n_owners) == (["Gamma Ltd"], ["CY"], ["Nicosia"], 1)
    assert (jane.names, jane.cities, jane.n_owned) == (["Jane Roe"], [], 1)


def test_compared_builds(spark, built):
    schema = "source string, source_address_id decimal(20,0), city_id long"
    before = spark.createDataFrame([("leak1", D(1), 5), ("leak2", D(1), 4), ("cyprus", D(1), 7), ("cyprus", D(2), None),
                                    ("openownership", D(3), 1), (None, D(8), 1), ("cyprus", D(9), 2)], schema)
    after = spark.createDataFrame([("leak1", D(1), 4), ("leak1", D(1), 5), ("cyprus", D(1), 8), ("cyprus", D(2), 3),
                                   ("openownership", D(3), None), ("cyprus", D(4), None), ("leak3", D(8), 1)], schema)

    def changes(a, b):
        return {(r[0], int(r[1])): tuple(r[2:]) for r in P.compare_address_builds(a, b).collect()}
    assert changes(before, after) == {
        ("cyprus", 1): ("moved", [7], [8]), ("cyprus", 2): ("gained", [], [3]), ("cyprus", 4): ("added", [], []),
        ("cyprus", 9): ("removed", [2], []), ("openownership", 3): ("lost", [1], [])}
    swap = {"gained": "lost", "lost": "gained", "added": "removed", "removed": "added", "moved": "moved"}
    assert changes(after, before) == {k: (swap[c], b, a) for k, (c, a, b) in changes(before, after).items()}
    assert changes(built[1], built[1]) == {}


def test_refreshed_relations_replace_one_feed(built):
    feeds, addresses, stored = built
    for feed, sources in (("leaked", ["leak1"]), ("openownership", ["openownership"]), ("cyprus", ["cyprus"])):
        fewer = feeds.with_table("openownership_relationships", feeds.openownership_relationships.limit(0))
        out = refresh_feed_relations(fewer, addresses, stored, feed)
        own = F.col("source").isin(sources)
        assert sorted(map(str, out.where(~own).collect())) == sorted(map(str, stored.where(~own).collect()))
        assert out.select("rel_id").distinct().count() == out.count()
        lost = 2 if feed == "openownership" else 0
        assert out.where(own).count() == stored.where(own).count() - lost
    repeated = feeds.with_table("nodes", feeds.nodes.unionByName(feeds.nodes))
    with pytest.raises(Exception, match="repeat|duplicate|key"):
        refresh_feed_relations(repeated, addresses, stored, "cyprus")
