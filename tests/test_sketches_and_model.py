"""Approximate reports against exact counts, the repeatable sample, and the
learned city model's held-out accuracy."""

import math
import os

import pytest
from pyspark.sql import functions as F

from atlasgraph.plans import addresses as A
from atlasgraph.plans import relations as R
from atlasgraph.plans import reports as P
from atlasgraph.sources.tables import Feeds


@pytest.fixture(scope="module")
def built(spark, data_dir):
    feeds = Feeds.read(spark, os.path.join(data_dir, "sf0.01"))
    addresses = A.build_addresses(feeds).cache()
    relations = R.build_relations(feeds, addresses).cache()
    return feeds, addresses, relations


def test_heavy_end_ids_against_exact_counts(spark, built):
    feeds = built[0]
    rels = feeds.icij_relationships
    n = rels.count()
    exact = {r["node_id_end"]: r["c"] for r in rels.groupBy("node_id_end").agg(F.count(F.lit(1)).alias("c"))
             .where(F.col("c") >= 0.005 * n).collect()}
    got = {r["node_id_end"]: r["est_rows"] for r in P.heavy_end_ids(feeds, sample_rows=5000).collect()}
    must = {k for k, c in exact.items() if c >= 0.01 * n}
    assert must and must <= set(got)
    assert set(got) <= set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_distinct_endpoints_within_five_percent(built):
    rel = built[2].where(F.col("rel_source_id").isNotNull() & F.col("rel_target_id").isNotNull()
                         & F.col("rel_source_type").isNotNull() & F.col("rel_target_type").isNotNull())
    ends = rel.select("source", F.col("rel_source_type").alias("t"), F.col("rel_source_id").alias("i")).unionByName(
        rel.select("source", F.col("rel_target_type").alias("t"), F.col("rel_target_id").alias("i"))).distinct()
    exact = {r["source"]: r["count"] for r in ends.groupBy("source").count().collect()}
    got = {r["source"]: r["n_endpoints"] for r in P.approx_distinct_endpoints_by_source(built[2]).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_degree_quantiles_rank_within_tolerance(built):
    rel = built[2].where(F.col("rel_source_id").isNotNull() & F.col("rel_source_type").isNotNull())
    deg = rel.groupBy("source", "rel_source_type", "rel_source_id").count()
    per = {}
    for r in deg.collect():
        per.setdefault(r["source"], []).append(r["count"])
    for r in P.approx_degree_quantiles(built[2]).collect():
        values = sorted(per[r["source"]])
        n = len(values)
        lo = sum(1 for v in values if v < r["degree"])
        hi = sum(1 for v in values if v <= r["degree"])
        target = r["q"] * n
        assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1


def test_sample_is_repeatable_and_sized(built):
    addresses = built[1]
    a = P.sample_unresolved(addresses, 0.2, seed=3).collect()
    b = P.sample_unresolved(addresses.repartition(5), 0.2, seed=3).collect()
    assert sorted(r["address_id"] for r in a) == sorted(r["address_id"] for r in b)
    assert all(r["city_id"] is None for r in a)
    counts = {r["source"]: r["count"] for r in addresses.where(F.col("city_id").isNull()).groupBy("source").count().collect()}
    for source, n in counts.items():
        k = sum(1 for r in a if r["source"] == source)
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1
