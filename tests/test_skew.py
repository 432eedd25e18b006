"""The hot-key split join gives the same rows as the plain join."""

import pytest
from pyspark.sql import functions as F

from atlasgraph.operators.skew import flag_hot, hot_keys, skew_safe_join, split_lookup_join


@pytest.mark.parametrize("how", ["left", "inner"])
def test_split_lookup_join_equals_plain_join(spark, how):
    # One key holds a third of the rows; some keys have no lookup row; one is NULL.
    rows = [(i, "a", 7 if i % 3 == 0 else i % 50) for i in range(600)] + [(999, "a", None)]
    big = spark.createDataFrame(rows, "rid int, src string, k int")
    lookup = spark.createDataFrame([("a", k, k * 10) for k in range(0, 40)] + [("b", 7, -1)],
                                   "l_src string, l_k int, value int")
    hot = hot_keys(big, ["src", "k"], share=0.05, min_rows=1)
    assert hot is not None and [tuple(r) for r in hot.collect()] == [("a", 7)]
    flagged = flag_hot(big, hot, ["src", "k"], "_hot")
    got = split_lookup_join(flagged, lookup, [("src", "l_src"), ("k", "l_k")], hot, "_hot", how)
    want = big.join(lookup, (big["src"] == lookup["l_src"]) & (big["k"] == lookup["l_k"]), how)
    cols = ["rid", "src", "k", "l_src", "l_k", "value"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == \
        sorted(tuple(r) for r in want.select(cols).collect())


def test_no_hot_keys_on_even_data(spark):
    big = spark.createDataFrame([(i, i) for i in range(5000)], "rid int, k int")
    assert hot_keys(big, ["k"], share=0.01) is None


def test_skew_safe_join_splits_only_big_keys(spark):
    from atlasgraph.operators.skew import skew_safe_join
    rows = [(i, 7 if i % 3 == 0 else i % 50) for i in range(900)]
    big = spark.createDataFrame(rows, "rid int, k int")
    lookup = spark.createDataFrame([(k, k * 10) for k in range(50)], "l_k int, value int")
    want = sorted(tuple(r) for r in big.join(lookup, big["k"] == lookup["l_k"]).collect())
    for min_rows in (1, 10_000):
        got = skew_safe_join(big, lookup, [("k", "l_k")], share=0.05, min_rows=min_rows)
        assert sorted(tuple(r) for r in got.select("rid", "k", "l_k", "value").collect()) == want
    assert hot_keys(big, ["k"], share=0.05, min_rows=10_000) is None


def test_long_ids_are_sorted_by_their_hashes(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "a long, b string").withColumn("a", F.col("a").cast("decimal(20,0)"))
    right = spark.createDataFrame([(1, "p"), (3, "q"), (None, "r")], "c long, d string").withColumn("c", F.col("c").cast("decimal(20,0)"))
    joined = skew_safe_join(left, right.hint("merge"), [("a", "c")])
    assert [(r["b"], r["d"]) for r in joined.collect()] == [("x", "p")]
    assert "Sort [xxhash64" in joined._jdf.queryExecution().toString()
