"""How much of the register each owner has a say in, through all chains of holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.ids import assign_ids
from atlasgraph.operators.stages import materialize
from atlasgraph.plans.ownership import shareholdings
from atlasgraph.sources.tables import Feeds

DAMPING = 0.85  # what a holding passes on of the company's own influence
ERROR = 1e-3  # largest relative error of any party's influence


def influence_rank(feeds: Feeds) -> DataFrame:
    """Owners by how much they own, directly and through other companies.

    A party's influence is the sum, over the companies it holds shares in, of
    0.85 times its part of all holdings there times (1 + that company's own
    influence). Returns ``party_id``, ``influence`` and ``place`` (1 for the most).

    The sum runs over chains of any length and around rings. Each round adds
    twice as many steps: ``reach`` holds what chains of 1, 2, 4, ... holdings
    pass on, so a handful of rounds covers hundreds of steps. If one more round
    would add at most the part r to any party, all that is missing is at most
    r / (1 - r) of its influence, which says when to stop.
    """
    held = shareholdings(feeds).withColumn("share", F.col("share").cast("double"))
    total = held.groupBy("company").agg(F.sum("share").alias("total"))
    reach = materialize(held.join(total, "company").select(
        "party", "company", (DAMPING * F.col("share") / F.col("total")).alias("part")), "reach")
    known = materialize(reach.groupBy("party").agg(F.sum("part").alias("influence")), "influence")
    while True:
        more = reach.join(known.withColumnRenamed("party", "company"), "company").groupBy("party").agg(
            F.sum(F.col("part") * F.col("influence")).alias("more"))
        step = materialize(known.join(more, "party", "left").select(
            "party", F.col("influence").alias("before"), F.coalesce("more", F.lit(0.0)).alias("more")), "influence")
        known = step.select("party", (F.col("before") + F.col("more")).alias("influence"))
        added = step.agg(F.max(F.col("more") / F.col("before"))).head()[0] or 0.0
        if added <= ERROR / (1 + ERROR):
            break
        onward = reach.toDF("via", "company", "onward")
        reach = materialize(reach.withColumnRenamed("company", "via").join(onward, "via").groupBy("party", "company").agg(
            F.sum(F.col("part") * F.col("onward")).alias("part")), "reach")
    # Rows are numbered in the order of the sorted partitions.
    ranked = assign_ids(known.orderBy(F.desc("influence")), "place")
    return ranked.select(F.col("party").alias("party_id"), "influence", "place")
