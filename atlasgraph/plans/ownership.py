"""Who controls a company, counting stakes held through other companies, and
which companies own each other in a circle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.graph import strongly_connected
from atlasgraph.operators.stages import GrowingTable, materialize
from atlasgraph.sources.tables import Feeds

MAJORITY = 50  # per cent; control takes more than this
# Shares are added as decimals, so that two quarters and a half make exactly 100.
SHARE = "decimal(28,18)"


def shareholdings(feeds: Feeds) -> DataFrame:
    """What each party holds in each company itself: ``(party, company, share)``."""
    rows = (feeds.openownership_relationships
            .where((F.col("interest_type") == "shareholding") & (F.col("share_percent") > 0)
                   & (F.col("share_percent") <= 100)
                   & (F.col("interest_statement_id") != F.col("subject_statement_id")))
            .dropDuplicates(["statementid"]))
    return rows.groupBy(F.col("interest_statement_id").alias("party"),
                        F.col("subject_statement_id").alias("company")).agg(
        F.sum(F.col("share_percent").cast(SHARE)).alias("share"))


def controlling_parties(feeds: Feeds) -> DataFrame:
    """Each party with each company it controls: it and the other companies it
    controls hold more than half of the shares together.

    Found from the direct holdings up. Once a party is known to control a
    company, that company's holdings count as the party's. Control also passes
    along: whoever controls a company controls all that it controls, which
    doubles the length of the chains covered by a round. Each pair is worked on
    in one round only, and rings end because no new pair follows from them.
    """
    held = materialize(shareholdings(feeds), "shareholdings")
    pair = ["party", "company"]
    totals = held
    known = GrowingTable(feeds.spark, "controlled")
    fresh = known.add(held.where(F.col("share") > MAJORITY).select(*pair))
    while not fresh.isEmpty():
        through = (fresh.withColumnRenamed("company", "via")
                   .join(held.withColumnRenamed("party", "via"), "via").select(*pair, "share"))
        totals = materialize(
            totals.unionByName(through.where(F.col("party") != F.col("company")))
            .groupBy(*pair).agg(F.sum("share").cast("decimal(38,18)").alias("share")), "controlled_shares")
        controlled = known.rows()
        found = (totals.where(F.col("share") > MAJORITY).select(*pair)
                 .unionByName(_passed_on(fresh, controlled)).unionByName(_passed_on(controlled, fresh))
                 .where(F.col("party") != F.col("company")).distinct())
        fresh = known.add(found.join(controlled, pair, "left_anti"))
    controlled = known.rows()
    dependent = controlled.select(F.col("company").alias("party")).distinct().withColumn("dependent", F.lit(True))
    return (controlled.join(totals, pair)
            .join(held.withColumnRenamed("share", "direct"), pair, "left")
            .join(dependent, "party", "left")
            .select(F.col("party").alias("party_id"), F.col("company").alias("company_id"),
                    F.coalesce(F.col("direct").cast("double"), F.lit(0.0)).alias("direct_percent"),
                    F.col("share").cast("double").alias("total_percent"),
                    F.col("dependent").isNull().alias("ultimate")))


def _passed_on(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Parties of ``upper`` with the companies that their companies control by ``lower``."""
    return (upper.withColumnRenamed("company", "via")
            .join(lower.withColumnRenamed("party", "via"), "via").select("party", "company"))


def ownership_rings(feeds: Feeds) -> DataFrame:
    """Companies that own each other in a circle of any length.

    Returns for each of them ``company_id``, ``ring_id`` (the smallest company
    of its ring), ``ring_size`` and ``outside_owners``: how many parties outside
    the ring own a part of any of its companies. A stake without a stated share
    counts, one of nothing doesn't.
    """
    held = materialize(
        feeds.openownership_relationships.where(
            (F.col("interest_type") == "shareholding") & (F.coalesce("share_percent", F.lit(1.0)) > 0)
            & (F.col("interest_statement_id") != F.col("subject_statement_id")))
        .select(F.col("interest_statement_id").alias("owner"), F.col("subject_statement_id").alias("company"))
        .distinct(), "holdings")
    rings = materialize(strongly_connected(held, "owner", "company").select(
        F.col("vertex").alias("company_id"), F.col("component").alias("ring_id")), "rings")
    outside = (held.join(rings.toDF("company", "ring_id"), "company")
               .join(rings.toDF("owner", "owner_ring"), "owner", "left")
               .where(~F.col("owner_ring").eqNullSafe(F.col("ring_id")))
               .groupBy("ring_id").agg(F.countDistinct("owner").alias("outside_owners")))
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return rings.join(sizes, "ring_id").join(outside, "ring_id", "left").select(
        "company_id", "ring_id", "ring_size", F.coalesce("outside_owners", F.lit(0)).cast("long").alias("outside_owners"))
