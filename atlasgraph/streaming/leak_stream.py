"""Incremental forms of the leaked-feed jobs with Structured Streaming.

Raw rows arrive as Parquet files in a folder. Each job keeps its progress in
a streaming checkpoint, and its output is either a file sink (append-only,
exactly once) or one table version per micro-batch written idempotently by
batch id, so a stop and restart at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from atlasgraph.functions.text import normalize_rel_type
from atlasgraph.operators.stages import materialize
from atlasgraph.plans import addresses as A
from atlasgraph.plans.registrations import registrations
from atlasgraph.plans.relations import checked_lookup, map_leak_relationships
from atlasgraph.schemas import INPUTS, TIER_COLUMNS
from atlasgraph.sources.tables import Feeds


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching
    ``file_glob``) with ``table``'s declared schema."""
    reader = spark.readStream.schema(INPUTS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Stream ``<table>.parquet`` of ``location``, be it one file or a folder
    of part files."""
    name = f"{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{name}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), table)
    return read_stream(spark, location, table, file_glob=name)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def start_leak_edges(feeds: Feeds, addresses: DataFrame, relationships: DataFrame,
                     out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Map arriving relationship rows to edges and append them to
    ``out_path``; nodes and stored addresses are the fixed static side."""
    lookup = materialize(checked_lookup(feeds, addresses), "stream_lookup")
    rels = relationships.select("node_id_start", "node_id_end", "rel_type", "sourceid")
    edges = map_leak_relationships(rels, lookup)
    writer = (edges.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start(out_path)


def start_registrations(relationships: DataFrame, out_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the dated registrations among arriving relationships to
    ``out_path``. Bursts of them can be found there at any time; as nothing is
    ever closed, a row that arrives years late still joins its burst."""
    writer = (registrations(relationships).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start(out_path)


def _versioned_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    return write


def latest_version(spark: SparkSession, out_path: str) -> DataFrame | None:
    """The newest table version written under ``out_path``; None when there is none."""
    try:
        versions = spark.read.parquet(out_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    top = versions.select(F.max("batch").alias("b")).collect()[0]["b"]
    if top is None:
        return None
    return versions.where(F.col("batch") == top).drop("batch")


def start_label_counts(relationships: DataFrame, out_path: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Running row counts per (leak, normalized label), kept in the stream's
    state; each micro-batch writes the full count table as a new version."""
    counts = relationships.groupBy(F.col("sourceid").alias("source"),
                                   normalize_rel_type("rel_type").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out_path))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def resolved_addresses(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """What ``start_address_resolution`` has stored under ``root`` (optionally
    before a batch): the newest version of each bucket, with its ``bucket``;
    None when there is nothing."""
    try:
        versions = spark.read.parquet(f"{root}/result")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest = versions.groupBy("bucket").agg(F.max("batch").alias("batch"))  # one row per bucket
    return versions.join(F.broadcast(newest), ["bucket", "batch"]).select(*TIER_COLUMNS, "bucket")


def start_address_resolution(feeds: Feeds, raw_addresses: DataFrame, root: str, checkpoint: str,
                             opts: A.AddressOptions = A.EXACT, once: bool = True,
                             buckets: int = 256) -> StreamingQuery:
    """Resolve arriving leaked addresses, upserting results per node id.

    The leaked cascade decides each node id from all of that node's rows, so
    a micro-batch re-resolves just the node ids it touches (with every row
    of them seen so far) and replaces their rows in the stored result: a
    fallback row gives way once a later row matches, and a better candidate
    replaces a worse one. Raw rows and results lie in ``buckets`` by node id
    (the same number for all runs on one ``root``). A micro-batch reads and
    rewrites only the buckets that its node ids fall into.
    """
    if opts.scope_by_source:
        raise ValueError("the streamed resolution keys records by node id only")
    spark = feeds.spark
    columns = [f.name for f in INPUTS["icij_nodes_addresses"].fields]

    def store(df: DataFrame, key: str, path: str) -> None:
        (df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(path))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store(batch.select(*columns), "node_id", f"{root}/raw/batch={batch_id}")
        raw = spark.read.parquet(f"{root}/raw")
        arrived = raw.where(F.col("batch") == batch_id)
        hit = F.col("bucket").isin([r["bucket"] for r in arrived.select("bucket").distinct().collect()])
        touched = arrived.select("node_id").distinct()
        rows = raw.where((F.col("batch") <= batch_id) & hit).join(touched, "node_id", "left_semi")
        fresh = A.union_all(A.resolve_leaks(feeds.with_table("icij_nodes_addresses", rows), opts))
        prev = resolved_addresses(spark, root, before=batch_id)
        if prev is not None:
            kept = prev.where(hit).join(touched, prev["source_address_id"] == touched["node_id"], "left_anti")
            fresh = kept.select(*TIER_COLUMNS).unionByName(fresh.select(*TIER_COLUMNS))
        store(fresh.select(*TIER_COLUMNS), "source_address_id", f"{root}/result/batch={batch_id}")

    writer = raw_addresses.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()
