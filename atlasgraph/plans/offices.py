"""Who served the same company at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasgraph.functions.text import parse_feed_date
from atlasgraph.operators.pairs import pairs_within
from atlasgraph.operators.stages import materialize
from atlasgraph.sources.tables import Feeds


def office_terms(feeds: Feeds) -> DataFrame:
    """The terms of officers at companies of the leaked feed.

    A term is a relationship from an officer to an entity of the same leak, of
    any type. Returns the relationship's columns with ``first_day`` and
    ``last_day``, null where a term is open, and ``problem``: null, or why the
    row is no term (``unreadable start``, ``unreadable end`` or ``reversed``).
    """
    def nodes(kind: str, id_col: str) -> DataFrame:
        return feeds.nodes.where(F.col("node_type") == kind).select(
            F.col("source").alias("sourceid"), F.col("source_node_id").alias(id_col))

    rows = (feeds.icij_relationships
            .join(nodes("officer", "node_id_start"), ["sourceid", "node_id_start"], "left_semi")
            .join(nodes("entity", "node_id_end"), ["sourceid", "node_id_end"], "left_semi")
            .withColumn("first_day", parse_feed_date(F.col("start_date")))
            .withColumn("last_day", parse_feed_date(F.col("end_date"))))
    return rows.withColumn(
        "problem", F.when(F.col("start_date").isNotNull() & F.col("first_day").isNull(), "unreadable start")
        .when(F.col("end_date").isNotNull() & F.col("last_day").isNull(), "unreadable end")
        .when(F.col("last_day") < F.col("first_day"), "reversed"))


def rejected_terms(feeds: Feeds) -> DataFrame:
    """Rows set aside by ``overlapping_offices``, with the reason and how often each occurs."""
    return (office_terms(feeds).where(F.col("problem").isNotNull())
            .groupBy(F.col("sourceid").alias("source"), F.col("node_id_end").alias("company_id"),
                     F.col("node_id_start").alias("officer_id"), "start_date", "end_date", "problem")
            .agg(F.count("*").alias("n_rows")))


def overlapping_offices(feeds: Feeds) -> DataFrame:
    """Pairs of officers with terms at one company that share a day.

    Returns ``source``, ``company_id``, ``officer_a`` < ``officer_b`` and the
    earliest and latest day that any two of their terms share, null where that
    side is open. Companies with very many officers are compared in blocks.
    """
    terms = materialize(office_terms(feeds).where(F.col("problem").isNull()).select(
        F.col("sourceid").alias("source"), F.col("node_id_end").alias("company_id"),
        F.col("node_id_start").alias("officer"), "first_day", "last_day").distinct(), "office_terms")

    def share_a_day(x: Column, y: Column) -> Column:
        return (F.coalesce(x["first_day"] <= y["last_day"], F.lit(True))
                & F.coalesce(y["first_day"] <= x["last_day"], F.lit(True)))

    both = pairs_within(terms, ["source", "company_id"], "officer", share_a_day)
    # Of the open sides, greatest and least only see the other one; null means both are open.
    shared = both.select("source", "company_id", F.col("a.officer").alias("officer_a"),
                         F.col("b.officer").alias("officer_b"),
                         F.greatest("a.first_day", "b.first_day").alias("first_day"),
                         F.least("a.last_day", "b.last_day").alias("last_day"))

    def unless_open(best: Column, day: str) -> Column:
        return F.when(F.count(day) == F.count("*"), best).alias(day)

    return shared.groupBy("source", "company_id", "officer_a", "officer_b").agg(
        unless_open(F.min("first_day"), "first_day"), unless_open(F.max("last_day"), "last_day"))
