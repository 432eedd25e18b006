"""Keeping the warehouse's node table in step with the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.ids import assign_ids
from atlasgraph.schemas import REGISTER_SOURCE, REGISTRY_SOURCE
from atlasgraph.sources.tables import Feeds

RECORD = ["source", "source_node_id", "node_type"]


def feed_records(feeds: Feeds) -> DataFrame:
    """Every company, person and other party that the feeds hold, once each."""
    def records(df: DataFrame, source, id_col: str, kind) -> DataFrame:
        return df.select(source.alias("source"), F.col(id_col).alias("source_node_id"), kind.alias("node_type"))

    registry = feeds.cyprus_registry
    parts = [
        records(feeds.icij_nodes_jurisdictions, F.col("sourceid"), "node_id", F.col("node_kind")),
        records(feeds.openownership_entities, F.lit(REGISTER_SOURCE), "statementid", F.lit("entity")),
        records(registry.where("record_type = 'organisation'"), F.lit(REGISTRY_SOURCE), "registration_no", F.lit("entity")),
        records(registry.where("record_type = 'official' and person_id is not null"), F.lit(REGISTRY_SOURCE), "person_id",
                F.lit("officer")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def with_missing_nodes(feeds: Feeds) -> DataFrame:
    """The node table with one more row for each feed record that it lacks.

    The registry numbers companies and persons separately, so there a node of
    the other type doesn't stand for a record. New ids follow the largest one.
    """
    records, nodes = feed_records(feeds).alias("r"), feeds.nodes.alias("n")
    known = (F.col("r.source") == F.col("n.source")) & (F.col("r.source_node_id") == F.col("n.source_node_id")) & (
        (F.col("r.source") != REGISTRY_SOURCE) | (F.col("r.node_type") == F.col("n.node_type")))
    missing = records.join(nodes, known, "left_anti").select(*RECORD)
    last = feeds.nodes.agg(F.max("node_id")).head()[0] or 0
    return feeds.nodes.select("node_id", *RECORD).unionByName(assign_ids(missing, "node_id", last + 1))
