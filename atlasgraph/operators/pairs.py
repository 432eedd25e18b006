"""Pairs of rows of one group, where a group may hold a large share of all rows.

A group of m rows has about m * m / 2 pairs, too many for one task once m is
large. So the rows of a large group are dealt into blocks, and each pair of
blocks is joined by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1000  # rows of one block


def pairs_within(df: DataFrame, keys: Sequence[str], order: str,
                 condition: Callable[[Column, Column], Column] | None = None, block: int = BLOCK) -> DataFrame:
    """Pairs of rows that are equal in ``keys`` and differ in ``order``.

    Returns ``keys`` and the other columns of both rows as structs ``a`` and
    ``b``, the row with the smaller ``order`` first; each pair comes once.
    ``condition`` takes both structs, in either order, and keeps the pairs for
    which it holds before any of them is written. Null keys match nothing.
    """
    rest = [c for c in df.columns if c not in keys]
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_size")).where("_size > 1")
    dealt = (df.join(sizes, list(keys)).withColumn("_blocks", F.ceil(F.col("_size") / block).cast("int"))
             .withColumn("_own", F.pmod(F.xxhash64(order), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select(*keys, F.struct(*rest).alias("_row"), "_own", F.least("_own", "_other").alias("_i"),
                     F.greatest("_own", "_other").alias("_j")))
    on = [*keys, "_i", "_j"]
    left = dealt.where("_own = _i").select(*on, F.col("_row").alias("_x"))
    right = dealt.where("_own = _j").select(*on, F.col("_row").alias("_y"))
    x, y = F.col("_x"), F.col("_y")
    first = x[order] < y[order]
    # Within one block both ways round are found; between two blocks only one is.
    kept = first | ((F.col("_i") < F.col("_j")) & (x[order] != y[order]))
    if condition:
        kept &= condition(x, y)
    return left.join(right, on).where(kept).select(*keys, F.when(first, x).otherwise(y).alias("a"),
                                                   F.when(first, y).otherwise(x).alias("b"))
