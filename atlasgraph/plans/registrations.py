"""Addresses where many companies register within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasgraph.functions.text import parse_feed_date
from atlasgraph.operators.stages import materialize

REGISTRATION = "registered_address"  # the relationship type that brings a company to an address


def registrations(relationships: DataFrame) -> DataFrame:
    """Each dated registration among leaked relationships, which may be a
    stream: ``sourceid``, ``address_node_id``, ``company`` and ``day``. Rows
    without a readable start date are none."""
    return relationships.where(F.col("rel_type") == REGISTRATION).select(
        "sourceid", F.col("node_id_end").alias("address_node_id"), F.col("node_id_start").alias("company"),
        parse_feed_date(F.col("start_date")).alias("day")).where(F.col("day").isNotNull())


def registration_bursts(found: DataFrame, gap: int = 14, least: int = 2) -> DataFrame:
    """Runs of registrations at one address, each at most ``gap`` days after
    the one before, with ``least`` companies or more.

    Returns ``sourceid``, ``address_node_id``, ``first_day``, ``last_day`` and
    ``n_companies``. ``found`` may repeat rows. Bursts are parted on an address's
    distinct days, of which even a mass-registration address has few; its many
    companies are only counted.
    """
    place = ["sourceid", "address_node_id"]
    found = materialize(found.distinct(), "registrations")
    in_order = Window.partitionBy(*place).orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap, F.lit(True))
    days = found.select(*place, "day").distinct().withColumn("opens", opens).withColumn(
        "first_day", F.max(F.when(F.col("opens"), F.col("day"))).over(in_order)).select(*place, "day", "first_day")
    return found.join(days, [*place, "day"]).groupBy(*place, "first_day").agg(
        F.max("day").alias("last_day"), F.countDistinct("company").alias("n_companies")).where(
        F.col("n_companies") >= least).select(*place, "first_day", "last_day", "n_companies")
