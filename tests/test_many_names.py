"""Matching against gazetteers in which many names begin alike."""

from pyspark.sql import functions as F

from atlasgraph.operators.matching import _listed, contains_join
from atlasgraph.plans import addresses as A
from atlasgraph.sources.tables import Feeds


def _names(spark, n=1500):
    """Made-up names that all begin with ``Upper Mar``."""
    return spark.range(n).select(F.col("id").alias("city_id"), F.lit("GB").alias("country_code"),
                                 F.lit("GBR").alias("country_code3"),
                                 F.concat(F.lit("Upper Mar"), F.lpad(F.col("id").cast("string"), 5, "0"),
                                          F.lit("ham")).alias("alt_city_name"))


def test_names_that_begin_alike_are_listed_apart(spark):
    listed = _listed(_names(spark), "alt_city_name", ["country_code"])
    assert listed.groupBy("_key").count().agg(F.max("count")).head()[0] <= 10


def test_a_text_that_repeats_a_name_meets_it_once(spark):
    texts = spark.createDataFrame([(1, "Upper Mar00007ham, Upper Mar00007ham", "GB"), (2, "Upper Mar", "GB")],
                                  "tid int, text string, code string")
    found = contains_join(texts, _names(spark), "text", "alt_city_name", on=[("code", "country_code")])
    assert [(r["tid"], r["city_id"]) for r in found.collect()] == [(1, 7)]
    unhinted = contains_join(texts, _names(spark), "text", "alt_city_name", broadcast_names=False)
    assert [(r["tid"], r["city_id"]) for r in unhinted.collect()] == [(1, 7)]


def test_first_words_pair_no_statement_with_all_names(spark):
    """A common first word alone makes no candidate, and the name may stand in
    another address of the statement than the first word."""
    rows = [(1, 1, "Upper Road", "GB"), (2, 1, "xUpper Mar00003ham", "FR"), (3, 2, "Upper Road", "GB"),
            (4, 3, "xUpper Mar00004ham", "GB")]
    feeds = Feeds.from_frames(spark, {
        "cities_alt_names": _names(spark),
        "openownership_addresses": spark.createDataFrame(rows, "address_id long, statementid long, address string, country string")})
    loaded = spark.createDataFrame([], "source string, source_address_id decimal(20,0)")
    found = A.oo_first_word_pairs(feeds, loaded)
    assert [(int(r["statementid"]), r["city_id"], r["address"]) for r in found.collect()] == [(1, 3, "xUpper Mar00003ham")]
