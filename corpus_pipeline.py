"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept and
the folder of the tables, and returns the documents for the next one; the last
returns where each document lies in the training sequences. ``run`` writes
every stage's result as Parquet under the shared checkpoint folder, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasgraph.llm.decontamination import drop_contaminated
from atlasgraph.llm.jobs import labelled_documents
from atlasgraph.llm.line_dedup import remove_boilerplate_lines
from atlasgraph.llm.near_duplicates import Similarity, drop_near_duplicates
from atlasgraph.llm.packing import pack_documents
from atlasgraph.llm.quality import fit_quality, quality_scorer
from atlasgraph.llm.tables import read_table
from atlasgraph.operators.stages import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = fit_quality(labelled_documents(docs, read_table(spark, sf_dir, "labels"), 6000))
    return docs.where(quality_scorer(spark, model)("text") >= 0.5)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without boilerplate lines that five sources share."""
    return remove_boilerplate_lines(docs, min_sites=5).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, near=Similarity(5, 80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in sequences of 2048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_").replace("-", "_"))
    return docs
