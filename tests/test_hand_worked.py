from decimal import Decimal as D

import pytest

from atlasgraph.operators.checks import LoadCheckError, duplicate_keys
from atlasgraph.plans import addresses as A
from atlasgraph.plans import relations as R

import warehouse_fixture as W


@pytest.fixture(scope="module")
def feeds(spark):
    return W.feeds(spark)


@pytest.fixture(scope="module")
def addresses(feeds):
    return A.build_addresses(feeds).cache()


def _by_id(rows):
    return {(r["source"], int(r["source_address_id"])): r for r in rows}


def test_fourteen_addresses_with_expected_cities(addresses):
    rows = addresses.collect()
    assert len(rows) == 14
    got = {(r["source"], int(r["source_address_id"]), r["address"], r["city_id"], r["country_code"])
           for r in rows}
    assert got == {
        ("leak1", 1, "1 York Road, London", 10, "GB"),
        ("leak1", 2, "2 Rue X, Paris", 20, "FR"),
        ("leak1", 3, "xParis", 20, "FR"),
        ("leak1", 4, "Ghost Lane, London", 11, "GB"),
        ("leak1", 5, "london", None, "GB"),
        ("leak1", 6, None, None, None),
        ("openownership", 100, "3 High St, London", 11, "GB"),
        ("openownership", 101, "4 Elm Way Milton Keynes MK1", 12, "GB"),
        ("openownership", 102, "5,Milton,Road", None, "GB"),
        ("openownership", 102, "PO,Box,7", None, None),
        ("cyprus", 200, "1010, Lefkosia, Main, A", 30, "CY"),
        ("cyprus", 201, None, 31, "CY"),
        ("cyprus", 202, "Nowhere, Hill, B", None, "CY"),
        ("cyprus", 203, "75, Paris, Quai, C", 20, "FR"),
    }
    assert sorted(r["address_id"] for r in rows) == list(range(1, 15))
    assert _by_id(rows)[("cyprus", 200)]["city"] == "Nicosia"


def test_counts_by_source(addresses):
    got = {r["source"]: r["n"] for r in A.count_by_source(addresses).collect()}
    assert got == {"leak1": 6, "openownership": 4, "cyprus": 4}


def test_each_tier_places_its_rows(feeds):
    tiers = A.resolve_leaks(feeds) + A.resolve_register(
        feeds, A.union_all([t.select("source", "source_address_id") for t in A.resolve_leaks(feeds)])) \
        + A.resolve_registry(feeds)
    ids = [sorted(int(r["source_address_id"]) for r in t.collect()) for t in tiers]
    assert ids == [[1], [2, 3, 4], [5, 6], [100], [101], [102, 102], [200, 203], [201], [202]]


def test_scoped_build_keeps_the_colliding_statement(feeds):
    rows = A.build_addresses(feeds, A.SCOPED).collect()
    assert ("openownership", 1) in _by_id(rows)
    assert len(rows) == 15


def test_intended_build(feeds):
    rows = A.build_addresses(feeds, A.INTENDED).collect()
    got = {(r["source"], int(r["source_address_id"]), r["address"]) for r in rows}
    assert ("openownership", 102, "5 Milton Road") in got
    assert ("cyprus", 201, "Limassol District, Port") in got
    # Without the extra no-comma part, 'xParis' no longer matches.
    leak3 = [r for r in rows if r["source"] == "leak1" and int(r["source_address_id"]) == 3]
    assert leak3[0]["city_id"] is None


def test_edge_sets(feeds, addresses):
    def count(df):
        return df.count()
    assert count(R.icij_edges(feeds, addresses)) == 4
    assert count(R.address_city_edges(feeds, addresses)) == 9
    assert count(R.address_country_edges(feeds, addresses)) == 12
    assert {(r["rel_source_id"], r["rel_target_id"]) for r in R.jurisdiction_edges(feeds, "entity").collect()} \
        == {(1001, 904), (1001, 905)}
    assert [(r["rel_source_id"], r["rel_target_id"]) for r in R.jurisdiction_edges(feeds, "other").collect()] \
        == [(1003, 901)]
    own = {(r["rel_source_id"], r["rel_target_id"], r["rel_type"]) for r in R.oo_ownership_edges(feeds).collect()}
    assert own == {(1004, 1005, "own/control"), (1004, 1006, "other")}
    assert count(R.oo_address_edges(feeds, addresses)) == 4
    assert [(r["rel_source_id"], r["rel_target_id"]) for r in R.oo_jurisdiction_edges(feeds).collect()] \
        == [(1004, 902)]
    off = R.cyprus_officer_edges(feeds).collect()
    assert [(r["rel_source_id"], r["rel_target_id"], r["rel_type"]) for r in off] == [(1007, 1008, "owner/control")]
    assert count(R.cyprus_address_edges(feeds, addresses)) == 1
    assert count(R.cyprus_jurisdiction_edges(feeds)) == 1


def test_leak_edges_labels_and_dangling_end(feeds, addresses):
    rows = R.icij_edges(feeds, addresses).collect()
    got = {(r["rel_source_id"], r["rel_target_id"], r["rel_type"], r["rel_target_type"]) for r in rows}
    addr1 = [r["address_id"] for r in addresses.collect()
             if r["source"] == "leak1" and int(r["source_address_id"]) == 1][0]
    assert got == {(1002, 1001, "officer", "entity"), (1001, addr1, "registered_address", "address"),
                   (1002, 1003, "same", "other"), (1001, None, "headfice", None)}


def test_relations_total_and_switches(feeds, addresses):
    rel = R.build_relations(feeds, addresses).collect()
    assert len(rel) == 33
    assert sorted(r["rel_id"] for r in rel) == list(range(1, 34))
    assert R.build_relations(feeds, addresses, R.KEEP_GEO).count() == 38


def test_unscoped_lookups_create_false_edges(spark):
    f = W.feeds(spark, extra_nodes=[(1009, "leak1", D(300), "entity")])
    addresses = A.build_addresses(f)
    assert R.build_relations(f, addresses).count() == 36
    assert R.build_relations(f, addresses, R.SCOPED).count() == 33


def test_repeated_lookup_key_stops_the_load(spark):
    f = W.feeds(spark, extra_nodes=[(1010, "leak1", D(1), "entity")])
    addresses = A.build_addresses(f)
    dups = duplicate_keys(R.node_lookup(f.nodes, addresses), ["source", "source_node_id"]).collect()
    assert [(r["source"], int(r["source_node_id"]), r["n"]) for r in dups] == [("leak1", 1, 2)]
    with pytest.raises(LoadCheckError):
        R.build_relations(f, addresses)


def test_twenty_digit_ids_stay_distinct(spark):
    big = [(1011, "leak1", D("18446744073709551614"), "entity"),
           (1012, "leak1", D("18446744073709551615"), "officer")]
    f = W.feeds(spark, extra_nodes=big)
    lookup = R.node_lookup(f.nodes, A.build_addresses(f))
    assert duplicate_keys(lookup, ["source", "source_node_id"]).count() == 0
    ids = {int(r["source_node_id"]) for r in lookup.collect()}
    assert {18446744073709551614, 18446744073709551615} <= ids


def test_long_label_stops_the_load(spark):
    f = W.feeds(spark)
    rels = f.icij_relationships.unionByName(
        spark.createDataFrame([(D(50), D(51), "x" * 51, "leak1")],
                              "node_id_start decimal(20,0), node_id_end decimal(20,0), rel_type string, sourceid string"),
        allowMissingColumns=True)
    f2 = f.with_table("icij_relationships", rels)
    addresses = A.build_addresses(f2)
    bad = R.label_violations(R.relation_rows(f2, addresses)).collect()
    assert [r["reason"] for r in bad] == ["rel_type_too_long"]
    with pytest.raises(LoadCheckError):
        R.build_relations(f2, addresses)


def test_missing_home_country_gives_no_registry_fallback(spark):
    f = W.feeds(spark)
    f2 = f.with_table("countries", f.countries.where("country_code <> 'CY'"))
    assert A.cyprus_fallback(f2, A.cyprus_token(f2).select("source", "source_address_id")).count() == 0
    assert R.cyprus_jurisdiction_edges(f2).count() == 0
