"""A warehouse folder with durable stages and atomically published tables.

Layout under ``root``:

* ``runs/<run>/<stage>/<attempt>/``: Parquet output of one stage attempt;
* ``_manifest/``: an append-only Parquet table with one row per finished
  stage or published table (run, kind, name, path, time).

A stage or table counts only once its manifest row exists, and that row is
appended after its data is completely written, so a stop at any point
leaves either a finished, recorded stage or an unrecorded attempt that a
restart writes again under a new attempt folder. Readers of a table take
the path of its latest manifest row, so publishing is one small append and
a partial table is never visible. Nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = "run string, kind string, name string, path string, at long"


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def _record(self, run: str, kind: str, paths: dict[str, str]) -> None:
        """One write, so that all of ``paths`` count or none."""
        rows = [(run, kind, name, path, time.time_ns()) for name, path in paths.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path)

    def _latest(self, kind: str, name: str, run: str | None = None) -> str | None:
        m = self.manifest().where((F.col("kind") == kind) & (F.col("name") == name))
        if run is not None:
            m = m.where(F.col("run") == run)
        top = m.orderBy(F.col("at").desc()).limit(1).collect()
        return top[0]["path"] if top else None

    def finished(self, run: str) -> set[str]:
        rows = (self.manifest().where((F.col("run") == run) & (F.col("kind") == "stage"))
                .select("name").distinct().collect())
        return {r["name"] for r in rows}

    def save_stage(self, run: str, name: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        df = df() if callable(df) else df
        path = f"{self.root}/runs/{run}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._record(run, "stage", {name: path})
        return self.spark.read.parquet(path)

    def load_stage(self, run: str, name: str) -> DataFrame:
        path = self._latest("stage", name, run)
        if path is None:
            raise KeyError(f"stage {name} of run {run} is not finished")
        return self.spark.read.parquet(path)

    def stage(self, run: str, stop_after: str | None = None):
        """A ``stage(make, name)`` function that stores each stage once per run
        and returns the stored copy; for a finished stage ``make`` isn't even
        called. ``stop_after`` raises ``LoadStopped`` once that stage is
        stored, to exercise restarts."""
        done = self.finished(run)

        def stage(df: DataFrame | Callable[[], DataFrame], name: str) -> DataFrame:
            out = self.load_stage(run, name) if name in done else self.save_stage(run, name, df)
            done.add(name)
            if stop_after == name:
                raise LoadStopped(name)
            return out

        return stage

    def publish(self, run: str, *tables: str) -> None:
        """Make finished stages of these names the current content of the
        tables of these names, all at once."""
        paths = {t: self._latest("stage", t, run) for t in tables}
        if unfinished := [t for t, path in paths.items() if path is None]:
            raise KeyError(f"stages {unfinished} of run {run} are not finished")
        if any(self._latest("table", t, run) != path for t, path in paths.items()):
            self._record(run, "table", paths)

    def replace(self, table: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Store ``df`` as the whole new content of ``table`` and return it."""
        run = uuid.uuid4().hex
        self.save_stage(run, table, df)
        self.publish(run, table)
        return self.load_stage(run, table)

    def has(self, table: str) -> bool:
        return self._latest("table", table) is not None

    def current(self, table: str) -> DataFrame:
        path = self._latest("table", table)
        if path is None:
            raise KeyError(f"table {table} has never been published")
        return self.spark.read.parquet(path)


class LoadStopped(RuntimeError):
    """Raised on purpose after a named stage, to exercise restarts."""
