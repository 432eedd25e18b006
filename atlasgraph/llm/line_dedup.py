"""Removing boilerplate lines: lines that many different sites share.

What counts is at how many distinct sites a line occurs, not how often: a
refrain within one site is that site's own text. Counting exactly would keep
every (line, site) pair of the corpus. Instead each line gets a HyperLogLog
sketch of its sites; sketches merge during aggregation, so a line that a third
of all documents hold costs one small value per task. Lines whose estimate is
too near the threshold to be sure are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasgraph.operators.stages import materialize
from atlasgraph.sources.tables import bounded_broadcast

# Sketch size as a power of two, and three standard errors of its estimate.
SKETCH_BITS = 10
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                      min_sites: int = 5) -> DataFrame:
    """``line_hash`` of each non-empty line, blanks around it left aside, that
    occurs at ``min_sites`` distinct sites or more. Null sites don't count."""
    return _boilerplate(_shared_lines(docs, None, text_col, site_col), min_sites)


def _shared_lines(docs: DataFrame, id_col: str | None, text_col: str, site_col: str) -> DataFrame:
    """Occurrences of lines that are found at two sites at least; the smallest
    and the largest site of a line tell that without any list of sites. Those
    in documents of no known site are among them, with a null ``site``."""
    kept = [F.col(id_col).alias("id")] if id_col else []
    filled = F.filter(_lines(F.col(text_col)), lambda x: F.length(F.trim(x)) > 0)
    lines = docs.select(*kept, F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col)).alias("site"),
                        F.explode(F.array_distinct(F.transform(filled, _line_hash))).alias("line_hash"))
    shared = lines.groupBy("line_hash").agg(F.min("site").alias("lo"), F.max("site").alias("hi")).where(
        "lo != hi").select("line_hash")
    return materialize(lines.join(shared, "line_hash", "left_semi"), "shared_lines")


def _boilerplate(lines: DataFrame, min_sites: int) -> DataFrame:
    sited = lines.where("site is not null")
    spread = materialize(sited.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")), "line_spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + SKETCH_ERROR)).select("line_hash")
    near = spread.where(F.col("sites").between(min_sites * (1 - SKETCH_ERROR), min_sites * (1 + SKETCH_ERROR)))
    exact = (sited.join(near.select("line_hash"), "line_hash", "left_semi").select("line_hash", "site").distinct()
             .groupBy("line_hash").count().where(F.col("count") >= min_sites).select("line_hash"))
    return sure.unionByName(exact)


def remove_boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             site_col: str = "source", min_sites: int = 5, max_share: float = 0.5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``.

    A document stays whole, for document-level deduplication to judge, if such
    lines make up more than ``max_share`` of it and another document has the
    same text: then its lines are shared because all of it is. Other lines, their order and all
    other columns stay as they are. Null texts stay null. Documents with a null
    site lose boilerplate like all others. Rows with a null id
    stay unchanged; rows that repeat an id lose the same lines.
    """
    lines = _shared_lines(docs, id_col, text_col, site_col)
    found = lines.join(_boilerplate(lines, min_sites), "line_hash").groupBy("id").agg(
        F.collect_set("line_hash").alias("_boilerplate")).withColumnRenamed("id", "_line_doc_id")
    found = found.join(_copied_texts(docs, id_col, text_col), "_line_doc_id", "left")
    joined = docs.join(found, F.col(id_col) == F.col("_line_doc_id"), "left")
    kept = F.array_join(F.filter(_lines(F.col(text_col)), lambda x: ~F.array_contains("_boilerplate", _line_hash(x))),
                        "\n")
    cleaned = F.when(F.col("_boilerplate").isNull(), F.col(text_col)).otherwise(kept)
    enough = F.length(cleaned) >= (1 - max_share) * F.length(F.col(text_col))
    copied = F.coalesce(F.array_contains("_copied", F.xxhash64(text_col)), F.lit(False))
    return joined.withColumn("_cleaned", cleaned).select(
        *[F.when(enough | ~copied, F.col("_cleaned")).otherwise(docs[c]).alias(c) if c == text_col else docs[c]
          for c in docs.columns])


def _copied_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each id, the hashes of its texts that another document has too."""
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("_line_doc_id"), F.xxhash64(text_col).alias("text_hash"))
    copied = materialize(texts.groupBy("text_hash").agg(
        F.min("_line_doc_id").alias("lo"), F.max("_line_doc_id").alias("hi"),
        F.count_if(F.col("_line_doc_id").isNull()).alias("unnamed"))
        .where("lo != hi or unnamed > 0").select("text_hash"), "copied_texts")
    return texts.join(bounded_broadcast(copied, 500_000), "text_hash", "left_semi").groupBy("_line_doc_id").agg(
        F.collect_set("text_hash").alias("_copied"))
