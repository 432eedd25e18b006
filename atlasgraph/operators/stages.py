"""Cutting lineage between the stages of a load.

Each address tier is read by every later tier, so a lazy plan would repeat
all earlier tiers inside each later one. ``materialize`` writes a stage as
Parquet under the shared checkpoint folder and reads it back, which both
cuts the lineage and lets later readers prune columns. When the session
names no checkpoint folder the stage is persisted instead, which keeps its
lineage so a lost executor's blocks are recomputed rather than lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from atlasgraph.session import scratch_path


def materialize(made: DataFrame | Callable[[], DataFrame], name: str = "stage") -> DataFrame:
    """Store a stage, given as a DataFrame or as a function that makes it."""
    df = made() if callable(made) else made
    spark = df.sparkSession
    try:
        path = scratch_path(spark, "stages", name)
    except RuntimeError:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class GrowingTable:
    """A table that a loop adds rows to, each time writing only the new ones.

    It is kept under the shared checkpoint folder, which must be set.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, "stages", name)
        self.parts: list[str] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Store the rows of ``df`` and return them."""
        path = f"{self.root}/{len(self.parts)}"
        df.write.parquet(path)
        self.parts.append(path)
        return self.spark.read.parquet(path)

    def rows(self) -> DataFrame:
        """All rows added so far."""
        return self.spark.read.parquet(*self.parts)
