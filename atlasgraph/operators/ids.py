"""Row ids without moving or sorting rows.

A ``row_number`` window with no partition key moves every row to a single
task. Here a row's number is made of its task and its place in it. That is
enough for a stored table, which so is written only once. Where ids must be
dense, the sizes of earlier tasks' shares become offsets; the Spark driver
only ever sees one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.stages import materialize

# monotonically_increasing_id() keeps the task above these bits, the place below.
_PLACE_BITS = 33


def unique_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col``, first: another number for each row, from ``start`` on, with gaps.

    For rows that are stored next, as each run may number them differently.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(id_col), *df.columns)


def dense_ids(stored: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Close the gaps between the ids that ``unique_ids`` gave a stored table
    from 1 on, so that they are ``start .. start + N - 1``."""
    row = F.col(id_col) - 1
    task = F.shiftrightunsigned(row, _PLACE_BITS).cast("int")
    sizes = dict(stored.groupBy(task.alias("task")).count().collect())
    offsets, running = [], start
    for i in range(max(sizes, default=0) + 1):
        offsets.append(str(running))
        running += sizes.get(i, 0)
    offset = F.get(F.split(F.lit(",".join(offsets)), ",").cast("array<bigint>"), task)
    place = row.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return stored.withColumn(id_col, offset + place)


def assign_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col``, first, numbering the rows ``start .. start + N - 1``.

    Which row gets which number is left open and may differ between runs.
    The rows are stored on the way, so they needn't be stored again.
    """
    return dense_ids(materialize(unique_ids(df, id_col), "ids"), id_col, start)
