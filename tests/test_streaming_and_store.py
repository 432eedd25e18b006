"""Streaming jobs and the resumable load, including stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from atlasgraph.plans import addresses as A
from atlasgraph.plans import relations as R
from atlasgraph.plans import warehouse as W
from atlasgraph.plans.registrations import registration_bursts, registrations
from atlasgraph.sources.store import LoadStopped, WarehouseStore
from atlasgraph.sources.tables import Feeds
from atlasgraph.streaming.leak_stream import (
    latest_version, read_stream, read_table_stream, resolved_addresses, start_address_resolution, start_label_counts,
    start_leak_edges, start_registrations,
)

from oracle import bag


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return Feeds.read(spark, os.path.join(data_dir, "sf0.001"))


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order, one per folder write."""
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return bag([r.asDict() for r in a.collect()], a.columns) == bag([r.asDict() for r in b.collect()], a.columns)


def test_stream_edges_survive_a_restart(spark, feeds, scratch):
    addresses = A.build_addresses(feeds).cache()
    arrivals = f"{scratch}/arrivals"
    _split(feeds.icij_relationships, arrivals, 4)
    out, ck = f"{scratch}/edges", f"{scratch}/ck"
    first = read_stream(spark, arrivals, "icij_relationships", files_per_trigger=1)
    q = start_leak_edges(feeds, addresses, first, out, ck, once=False)
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 0:
        q.awaitTermination(0.5)
    q.stop()
    assert spark.read.parquet(out).count() < feeds.icij_relationships.count()
    rest = read_stream(spark, arrivals, "icij_relationships", files_per_trigger=1)
    start_leak_edges(feeds, addresses, rest, out, ck).awaitTermination()
    assert _same(spark.read.parquet(out), R.icij_edges(feeds, addresses))


def test_bursts_from_a_stream_with_a_restart(spark, feeds, scratch):
    rows = feeds.icij_relationships
    # The oldest registrations arrive last, after a restart.
    late = F.col("start_date").like("%1990%") | F.col("start_date").like("%2001%")
    for part in (rows.where(~F.coalesce(late, F.lit(False))), rows.where(late), rows.limit(50)):
        part.coalesce(2).write.mode("append").parquet(f"{scratch}/arrivals")
        stream = read_stream(spark, f"{scratch}/arrivals", "icij_relationships", files_per_trigger=1)
        start_registrations(stream, f"{scratch}/registrations", f"{scratch}/ck").awaitTermination()
    got = registration_bursts(spark.read.parquet(f"{scratch}/registrations"))
    assert got.count() > 0 and _same(got, registration_bursts(registrations(rows)))


def test_bursts_end_after_the_gap(spark):
    days = [("a", 1, "2020-01-01"), ("b", 1, "2020-01-15"), ("c", 1, "2020-01-30"), ("c", 1, "2020-02-01"),
            ("d", 2, "2020-01-01"), ("e", 2, "2020-01-16"), ("a", 1, "2020-01-01")]
    found = spark.createDataFrame(days, "company string, address_node_id int, day string").selectExpr(
        "'s' as sourceid", "address_node_id", "company", "cast(day as date) as day")
    assert [(r.address_node_id, str(r.first_day), str(r.last_day), r.n_companies)
            for r in registration_bursts(found).collect()] == [(1, "2020-01-01", "2020-01-15", 2)]


def test_label_counts_over_several_batches(spark, feeds, scratch):
    arrivals = f"{scratch}/arrivals"
    _split(feeds.icij_relationships, arrivals, 3)
    stream = read_stream(spark, arrivals, "icij_relationships", files_per_trigger=1)
    start_label_counts(stream, f"{scratch}/counts", f"{scratch}/ck").awaitTermination()
    got = latest_version(spark, f"{scratch}/counts")
    from atlasgraph.functions.text import normalize_rel_type
    want = feeds.icij_relationships.groupBy(F.col("sourceid").alias("source"),
                                            normalize_rel_type("rel_type").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    assert _same(got, want)


def test_streamed_resolution_equals_batch(spark, feeds, scratch):
    arrivals = f"{scratch}/arrivals"
    # Files of few and of many node ids, the last of which arrives after a restart.
    rows = feeds.icij_nodes_addresses
    parts = [rows.where("node_id % 2 = 0"), rows.where("node_id % 2 = 1 and node_id % 50 <> 1"),
             rows.where("node_id % 50 = 1")]
    for part in (parts[:2], parts[2:]):
        for df in part:
            df.coalesce(1).write.mode("append").parquet(arrivals)
        stream = read_stream(spark, arrivals, "icij_nodes_addresses", files_per_trigger=1)
        start_address_resolution(feeds, stream, f"{scratch}/res", f"{scratch}/ck", buckets=16).awaitTermination()
    got = resolved_addresses(spark, f"{scratch}/res").drop("bucket")
    want = A.union_all(A.resolve_leaks(feeds))
    assert _same(got, want)


@pytest.fixture(scope="module")
def uninterrupted(spark, feeds):
    import tempfile
    return W.load_warehouse(feeds, WarehouseStore(spark, tempfile.mkdtemp(prefix="run-")), "ref")


@pytest.mark.parametrize("stop_after", ["oo_first_word", "addresses", "cyprus_address_edges"])
def test_resumed_load_equals_uninterrupted(spark, feeds, scratch, uninterrupted, stop_after):
    store = WarehouseStore(spark, f"{scratch}/wh")
    with pytest.raises(LoadStopped):
        W.load_warehouse(feeds, store, "run1", stop_after=stop_after)
    with pytest.raises(KeyError):
        store.current("addresses")
    done = W.load_warehouse(feeds, store, "run1")
    cols = [c for c in done.relations.columns if c != "rel_id"]
    assert _same(done.relations.select(cols), uninterrupted.relations.select(cols))
    assert _same(done.addresses.drop("address_id"), uninterrupted.addresses.drop("address_id"))
    manifest = store.manifest().where(F.col("kind") == "stage").groupBy("name").count()
    assert manifest.where(F.col("count") > 1).count() == 0


def test_refresh_keeps_other_feeds(spark, feeds):
    stored = A.build_addresses(feeds).cache()
    out = W.refresh_feed_addresses(feeds, stored, "openownership").cache()
    others = F.col("source") != "openownership"
    assert _same(out.where(others), stored.where(others))
    cols = [c for c in stored.columns if c != "address_id"]
    assert _same(out.select(cols), stored.select(cols))
    top = stored.where(others).agg(F.max("address_id")).first()[0]
    new_ids = [r[0] for r in out.where(~others).select("address_id").collect()]
    assert min(new_ids) == top + 1 and len(set(new_ids)) == len(new_ids)


def test_a_failing_relation_check_leaves_both_tables_as_they_were(spark, feeds, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    old = store.replace("addresses", spark.createDataFrame([(1,)], "address_id long"))
    repeated = feeds.with_table("nodes", feeds.nodes.unionByName(feeds.nodes))
    with pytest.raises(Exception, match="repeat|duplicate|key"):
        W.load_warehouse(repeated, store, "bad")
    assert _same(store.current("addresses"), old)
    assert not store.has("relations")


def test_streams_read_a_table_in_one_file_or_many(spark, data_dir, feeds, scratch):
    feeds.icij_relationships.repartition(3).write.parquet(f"{scratch}/in/icij_relationships.parquet")
    for i, location in enumerate([f"{scratch}/in", os.path.join(data_dir, "sf0.001")]):
        stream = read_table_stream(spark, location, "icij_relationships")
        start_label_counts(stream, f"{scratch}/c{i}", f"{scratch}/k{i}").awaitTermination()
        total = latest_version(spark, f"{scratch}/c{i}").agg(F.sum("n")).head()[0]
        assert total == feeds.icij_relationships.count()


def test_a_missing_input_column_is_an_error(spark, scratch):
    spark.range(3).select(F.col("id").alias("city_id")).write.parquet(f"{scratch}/cities.parquet")
    with pytest.raises(ValueError, match="city_name"):
        Feeds.read(spark, scratch).cities
