"""Reading the raw inputs with their declared types.

``Feeds`` gives lazy access to every input table of one delivery. Each
table is read with its declared schema, so a column that arrives with
another type is cast (and fails loudly under ANSI mode) instead of silently
changing join semantics; selecting the declared columns also lets Catalyst
prune the columns a job does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atlasgraph.schemas import INPUTS

# A dimension side is broadcast only when its row count is at most this.
BROADCAST_MAX_ROWS = 2_000_000


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet table with the types of ``schema``; every column of it
    must be there."""
    df = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name, filling absent columns with NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


class Feeds:
    """All inputs of one load, read lazily and typed.

    Build it from a folder of ``<table>.parquet`` datasets with ``Feeds.read``
    or from ready DataFrames with ``Feeds.from_frames``. Dimension tables are
    broadcast only after their row count has been checked.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame],
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS):
        self.spark = spark
        self._frames = dict(frames)
        self._counts: dict[str, int] = {}
        self.broadcast_max_rows = broadcast_max_rows

    @classmethod
    def read(cls, spark: SparkSession, location: str, **kw) -> "Feeds":
        base = location.rstrip("/")
        frames = {
            name: _LazyScan(spark, f"{base}/{name}.parquet", schema)
            for name, schema in INPUTS.items()
        }
        return cls(spark, frames, **kw)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], **kw) -> "Feeds":
        typed = {name: conform(df, INPUTS[name]) for name, df in frames.items()}
        for name, schema in INPUTS.items():
            typed.setdefault(name, spark.createDataFrame([], schema))
        return cls(spark, typed, **kw)

    def table(self, name: str) -> DataFrame:
        frame = self._frames[name]
        if isinstance(frame, _LazyScan):
            frame = frame.load()
            self._frames[name] = frame
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUTS:
            raise AttributeError(name)
        return self.table(name)

    def row_count(self, name: str) -> int:
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    def is_small(self, name: str) -> bool:
        """True when the table's checked row count allows broadcasting it."""
        return self.row_count(name) <= self.broadcast_max_rows

    def small(self, name: str) -> DataFrame:
        """The table, hinted for broadcast when its checked size allows it."""
        df = self.table(name)
        if self.row_count(name) <= self.broadcast_max_rows:
            return F.broadcast(df)
        return df

    def with_table(self, name: str, df: DataFrame) -> "Feeds":
        """A copy of these inputs with one table replaced."""
        frames = dict(self._frames)
        frames[name] = conform(df, INPUTS[name])
        out = Feeds(self.spark, frames, self.broadcast_max_rows)
        out._counts = {k: v for k, v in self._counts.items() if k != name}
        return out


class _LazyScan:
    def __init__(self, spark, path, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def load(self) -> DataFrame:
        return scan_table(self.spark, self.path, self.schema)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Counting is one cheap job; beyond the bound the side is left to a
    shuffle join, which adaptive execution may still turn into a broadcast.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
