"""Builds that replace stored tables, tiers and reports worked out by hand."""

from collections import Counter
from decimal import Decimal as D

import pytest
import warehouse_fixture as W
from pyspark.sql import functions as F

from atlasgraph.operators import ids
from atlasgraph.operators.checks import LoadCheckError
from atlasgraph.operators.skew import skew_safe_join
from atlasgraph.operators.stages import materialize
from atlasgraph.plans import addresses as A
from atlasgraph.plans import warehouse
from atlasgraph.plans import relations as R
from atlasgraph.plans import reports as P
from atlasgraph.plans.nodes import with_missing_nodes
from atlasgraph.plans.warehouse import replace_addresses, replace_relations
from atlasgraph.sources.store import WarehouseStore


@pytest.fixture(scope="module")
def feeds(spark):
    return W.feeds(spark)


@pytest.fixture(scope="module")
def built(feeds):
    addresses = A.build_addresses(feeds).cache()
    return addresses, R.build_relations(feeds, addresses).cache()


def _rows(df):
    return Counter(map(str, df.collect()))


def test_a_second_build_replaces_the_stored_tables(spark, feeds, scratch):
    store = WarehouseStore(spark, scratch)
    first = replace_addresses(store, feeds)
    replace_relations(store, feeds, first)
    fewer = feeds.with_table("icij_nodes_addresses", feeds.icij_nodes_addresses.where("node_id > 3")).with_table(
        "openownership_relationships", feeds.openownership_relationships.limit(0))
    second = replace_addresses(store, fewer)
    relations = replace_relations(store, fewer, second)
    assert second.count() < first.count()
    assert _rows(store.current("addresses")) == _rows(second)
    assert _rows(store.current("relations")) == _rows(relations)
    assert store.current("relations").where("source = 'openownership' and rel_type = 'own/control'").count() == 0

    # A build that fails leaves what is stored as it was.
    with pytest.raises(Exception, match="repeat|duplicate|key"):
        replace_relations(store, feeds.with_table("nodes", feeds.nodes.unionByName(feeds.nodes)), second)
    broken = feeds.with_table("cities", feeds.cities)
    broken._frames["cities_alt_names"] = feeds.cities_alt_names.drop("alt_city_name")
    with pytest.raises(Exception, match="alt_city_name"):
        replace_addresses(store, broken)
    again = WarehouseStore(spark, scratch)
    assert _rows(again.current("addresses")) == _rows(second)
    assert _rows(again.current("relations")) == _rows(relations)


def test_stored_tables_are_written_once(spark, feeds, scratch, monkeypatch):
    monkeypatch.setattr(ids, "materialize", lambda *_: pytest.fail("rows were stored on the way"))
    store = WarehouseStore(spark, scratch)
    relations = replace_relations(store, feeds, replace_addresses(store, feeds))
    assert relations.select("rel_id").distinct().count() == 33
    assert sorted(r.rel_id for r in ids.dense_ids(relations, "rel_id").collect()) == list(range(1, 34))


def test_a_refresh_makes_only_its_own_edges_but_checks_all(spark, feeds, built, monkeypatch):
    monkeypatch.setattr(warehouse, "materialize", lambda *_: pytest.fail("edges of all feeds were stored"))
    addresses, stored = built
    assert warehouse.refresh_feed_relations(feeds, addresses, stored, "cyprus").count() == 33
    # A leaked label that is too long stops the registry's refresh; a long type without edges doesn't.
    unused = spark.createDataFrame([(1, "leak9", D(1), "t" * 51)], feeds.nodes.schema)
    more = feeds.with_table("nodes", feeds.nodes.unionByName(unused))
    assert warehouse.refresh_feed_relations(more, addresses, stored, "cyprus").count() == 33
    long = feeds.with_table("icij_relationships", feeds.icij_relationships.withColumn("rel_type", F.lit("x" * 51)))
    with pytest.raises(LoadCheckError, match="too long"):
        warehouse.refresh_feed_relations(long, addresses, stored, "cyprus")


def test_edges_of_hot_ends_equal_those_of_a_plain_join(spark, feeds, built, monkeypatch):
    addresses, _ = built
    # One company and one address hold most of the rows.
    rows = W.LEAK_RELATIONSHIPS + [(D(51), D(1), "x", "leak1")] * 40 + [(D(50), D(i % 60), "y", "leak1") for i in range(90)]
    feeds = feeds.with_table("icij_relationships", spark.createDataFrame(
        rows, "node_id_start decimal(20,0), node_id_end decimal(20,0), rel_type string, sourceid string"))
    plain = R.map_leak_relationships(feeds.icij_relationships, R.node_lookup(feeds.nodes, addresses))
    found, search = [], R.hot_keys
    monkeypatch.setattr(R, "hot_keys", lambda df, keys, n: found.append(
        search(df, keys, share=0.1, min_rows=10, n=n)) or found[-1])
    assert _rows(R.icij_edges(feeds, addresses)) == _rows(plain)
    start, end = ({int(r[1]) for r in hot.collect()} for hot in found)
    assert 50 in start and 1 in end
    assert skew_safe_join(feeds.nodes, feeds.nodes.select("node_id").toDF("id"), [("node_id", "id")]).count() == len(W.NODES)


def test_register_tier_for_names_within_a_part(spark, feeds):
    # Only a part that contains a name resolves these; no part equals one.
    rows = [(1, D(700), "12 Greater London Area, N1", "GB"), (2, D(701), "Londres", "GB"), (3, D(702), "York", "GB"),
            (4, D(703), "x, North York Moors, near London E1", "GB"), (5, D(704), "Greater London", "FR")]
    feeds = feeds.with_table("openownership_addresses", spark.createDataFrame(
        rows, "address_id long, statementid decimal(20,0), address string, country string"))
    first = materialize(A.oo_token(feeds).select("source", "source_address_id"))
    assert [int(r[1]) for r in first.collect()] == [702]
    found = {int(r.source_address_id): (r.city_id, r.address) for r in A.oo_token_substring(feeds, first).collect()}
    assert found == {700: (11, rows[0][2]), 703: (10, rows[3][2])}
    # The whole build keeps the tier's result and its own for all others.
    tiers = A.build_addresses(feeds, A.WITH_SUBSTRING_TIER).where("source = 'openownership'")
    cities = {int(r.source_address_id): r.city_id for r in tiers.collect()}
    assert cities == {700: 11, 701: None, 702: 10, 703: 10, 704: None}


def test_first_words_of_names(spark):
    names = [(1, "Milton Keynes", "GB"), (2, "York, North", "GB"), (3, "", "GB"), (4, None, "GB"), (5, "Århus", "DK")]
    rows = A.alias_index(spark.createDataFrame(names, "city_id long, alt_city_name string, country_code string")).collect()
    assert {r.city_id: (r.short_name, r.name_len) for r in rows} == {
        1: ("Milton", 13), 2: ("York", 11), 3: ("", 0), 4: (None, None), 5: ("Århus", 5)}


def test_address_reports(feeds, built):
    addresses, _ = built
    tiers = {(r.tier, r.source): r.n for r in A.tier_breakdown(feeds).select("tier", "source", "n").collect()}
    assert sum(tiers.values()) == addresses.count()
    by_source = {r.source: r.asDict() for r in P.resolution_rate_by_source(addresses).collect()}
    assert set(by_source) == {"leak1", "openownership", "cyprus"}
    lost = P.lost_register_statements(feeds, addresses).collect()
    assert [int(r[0]) for r in lost] == [1]  # its id equals an address id of the leaked feed


def test_edge_reports(built):
    _, relations = built
    rows = relations.collect()
    counts = P.edge_counts_by_type(relations).collect()
    assert sum(r.n for r in counts) == len(rows)
    whole = [r for r in rows if None not in (r.rel_source_id, r.rel_target_id)]
    assert sum(r.n_dangling for r in counts) == len(rows) - len(whole) == 1
    degree = Counter()
    for r in whole:
        degree[r.rel_source_type, r.rel_source_id, "out"] += 1
        degree[r.rel_target_type, r.rel_target_id, "in"] += 1
    for r in P.node_degrees(relations).collect():
        kind, node, out, in_ = r[0], r[1], r.out_degree, r.in_degree
        assert (out, in_) == (degree[kind, node, "out"], degree[kind, node, "in"])
    dangling = P.dangling_leak_edges(relations.where("source = 'leak1' and rel_type = 'headfice'")).collect()
    assert len(dangling) == 1
    hosts = {}
    for r in rows:
        if r.rel_type == "jurisdiction" and r.rel_source_id is not None and r.rel_target_id is not None:
            hosts.setdefault((r.rel_target_id, r.source), set()).add(r.rel_source_id)
    assert {tuple(r) for r in P.nodes_per_jurisdiction(relations).collect()} == {(*k, len(v)) for k, v in hosts.items()}


def test_missing_nodes_are_added_once(spark, feeds):
    registry = W.REGISTRY + [(D(400), "organisation", "Same number as a person", None, None, None),
                             (D(9), "official", "No id", None, None, None)]
    leaks = W.JURISDICTIONS + [(D(60), "entity", "New", None, None, "leak1"), (D(60), "entity", "New", None, None, "leak1"),
                               (D(60), "entity", "Other leak", None, None, "leak2")]
    for table, rows in (("cyprus_registry", registry), ("icij_nodes_jurisdictions", leaks)):
        feeds = feeds.with_table(table, spark.createDataFrame(rows, W.frames(spark)[table].schema))
    out = with_missing_nodes(feeds)
    rows = {r.node_id: (r.source, int(r.source_node_id), r.node_type) for r in out.collect()}
    assert {i: r for i, r in rows.items() if i <= 1008} == {i: (s, int(n), t) for i, s, n, t in W.NODES}
    assert sorted(r for i, r in rows.items() if i > 1008) == [
        ("cyprus", 400, "entity"), ("leak1", 60, "entity"), ("leak2", 60, "entity")]
    assert with_missing_nodes(feeds.with_table("nodes", out)).count() == len(rows) == out.count()
