"""Dealing documents into shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. All documents
begin in one bucket. Only a bucket that exceeds the size limit is split, on one
more bit, until every shard fits; the others keep their shorter prefix. Adding
documents therefore moves only those of shards that overflow.

Bytes are summed once per prefix that is long enough for most documents. The
splits are then worked out on this directory, which is small, and only
documents of prefixes that still overflow are summed again. Everything is plain DataFrame work
on ids, hashes and sizes; texts are read once and never shuffled.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.stages import materialize


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_bytes: int = 64 << 20) -> DataFrame:
    """The shard of each document.

    Returns one row per input row: ``id_col``, ``n_bytes`` (of its text in
    UTF-8; a null text has none), ``shard`` (the hash prefix in binary; rows
    that are all alike add a second prefix after a dash), ``shard_bytes`` and
    ``oversized`` (a single document larger than the limit, alone in its
    shard or with empty ones). The shard follows from id, text and the sizes
    of the others only, so it is the same on every run, but for equal rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(id_col, text_col).alias("hash"), F.monotonically_increasing_id().alias("row"),
        F.lit("").alias("root"), F.lit(0).alias("least")), "shard_rows")
    total = rows.agg(F.sum("n_bytes")).head()[0] or 0
    depth = max(0, ceil(log2(total / max_bytes))) if total else 0
    done = None
    while True:
        prefix = _prefix(F.col("hash"), depth)
        leaves = materialize(rows.groupBy("root", "least", prefix.alias("prefix")).agg(
            F.sum("n_bytes").alias("bytes"), F.sum((F.col("n_bytes") > 0).cast("long")).alias("filled"),
            (F.min("hash") == F.max("hash")).alias("alike")), "leaves")
        # Each bucket that the leaves could lie in, from the one that was last split.
        within = leaves.select("root", "prefix", "bytes", "filled", F.explode(F.transform(
            F.sequence("least", F.lit(depth)), lambda n: F.substring("prefix", F.lit(1), n))).alias("bucket"))
        whole = within.groupBy("root", "bucket").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("filled").alias("filled")).where(
            (F.col("shard_bytes") <= max_bytes) | (F.col("filled") <= 1)).drop("filled")
        shards = within.select("root", "prefix", "bucket").join(whole, ["root", "bucket"]).groupBy("root", "prefix").agg(
            F.min(F.struct(F.length("bucket").alias("bits"), "bucket", "shard_bytes")).alias("shard"))
        directory = materialize(leaves.select("root", "prefix", "alike").join(shards, ["root", "prefix"], "left").select(
            "root", "prefix", "alike", "shard.bucket", "shard.shard_bytes", F.col("shard").isNotNull().alias("fits")),
            "directory")
        placed = rows.withColumn("prefix", prefix).join(directory, ["root", "prefix"])
        fits = placed.where("fits").select(
            F.col("id").alias(id_col), "n_bytes", F.concat("root", "bucket").alias("shard"), "shard_bytes",
            (F.col("shard_bytes") > max_bytes).alias("oversized"))
        done = fits if done is None else done.unionByName(fits)
        if directory.where("not fits").isEmpty():
            return done
        # Equal hashes can't be parted by more bits: go on with a hash of the row's number.
        rows = materialize(placed.where("not fits").select(
            "id", "n_bytes", F.when(F.col("alike"), F.xxhash64("row")).otherwise(F.col("hash")).alias("hash"), "row",
            F.when(F.col("alike"), F.concat("root", _prefix(F.col("hash"), 64), F.lit("-"))).otherwise(
                F.col("root")).alias("root"),
            F.when(F.col("alike"), 0).otherwise(min(depth + 1, 64)).alias("least")), "shard_rows")
        depth = min(depth + 1, 64)


def _prefix(value: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit number, as text."""
    return F.substring(F.lpad(F.bin(value), 64, "0"), 1, depth)


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 max_bytes: int = 64 << 20) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder per shard."""
    shards = assign_shards(docs, id_col, text_col, max_bytes).select(
        F.col(id_col).alias("_shard_id"), "shard").dropDuplicates(["_shard_id"])
    (docs.join(shards, docs[id_col].eqNullSafe(F.col("_shard_id"))).drop("_shard_id")
     .repartition("shard").write.partitionBy("shard").parquet(path))
