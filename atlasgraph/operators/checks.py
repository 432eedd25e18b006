"""Checks that stop a load before it writes anything."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LoadCheckError(RuntimeError):
    """A load stopped because its input broke a declared rule."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with ``n`` rows each.

    Keys holding a NULL are exempt, like a unique index.
    """
    return (df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def require_unique(df: DataFrame, keys: Sequence[str], what: str, show: int = 20) -> None:
    """Raise ``LoadCheckError`` naming up to ``show`` repeated keys."""
    repeated = duplicate_keys(df, keys).limit(show).collect()
    if repeated:
        listed = ", ".join(str(tuple(r[k] for k in keys)) for r in repeated)
        raise LoadCheckError(f"{what}: repeated keys {tuple(keys)}: {listed}")


def length_violations(df: DataFrame, limits: Mapping[str, int],
                      reasons: Mapping[str, str]) -> DataFrame:
    """Rows with a label longer than its limit, with the first ``reason``.

    Lengths count characters; NULLs pass. ``limits`` is checked in order.
    """
    reason = None
    for col, limit in limits.items():
        cond = F.length(col) > limit
        reason = (F.when(cond, F.lit(reasons[col])) if reason is None
                  else reason.when(cond, F.lit(reasons[col])))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
