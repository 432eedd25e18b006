"""Small helpers on DataFrames that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasgraph.session import checkpoint_root


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_size(docs: DataFrame, text: str) -> int:
    """Bytes of all texts together, to choose how finely to divide the work."""
    return docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).head()[0] or 0


def group_of(col: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(groups)).cast("int")


def needs_storage(spark: SparkSession) -> None:
    """Fail early, with a clear message, where no shared folder is set."""
    checkpoint_root(spark)


def smallest_ids(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` of every class of equal rows.

    ``classes`` has ``node`` and ``first_id``, the smallest id of the class;
    ``groups`` has ``node`` and ``component`` for classes linked with others.
    """
    least = groups.join(classes.select("node", "first_id"), "node").groupBy("component").agg(
        F.min("first_id").alias("least"))
    return (classes.select("node", "first_id").join(groups, "node", "left").join(least, "component", "left")
            .select("node", F.coalesce("least", "first_id").alias("component_id")))
