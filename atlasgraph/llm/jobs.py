"""The operators of this subpackage, each applied to a whole table.

Every function takes a session and the folder that holds the tables as
``<table>.parquet``, and returns one row per document, vector or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasgraph.llm.decontamination import find_contamination
from atlasgraph.llm.embedding_join import near_vectors
from atlasgraph.llm.html_text import extract_text
from atlasgraph.llm.language import fit_language, identify_language
from atlasgraph.llm.line_dedup import remove_boilerplate_lines
from atlasgraph.llm.near_duplicates import Similarity, near_duplicate_groups
from atlasgraph.llm.packing import pack_documents
from atlasgraph.llm.quality import fit_quality, quality_scorer
from atlasgraph.llm.sharding import assign_shards
from atlasgraph.llm.substring_dedup import remove_repeated_passages
from atlasgraph.llm.tables import read_table
from atlasgraph.llm.window_packing import pack_in_windows


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id: the same on every run."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def substring_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur twice, as a
    digest of the words kept."""
    out = remove_repeated_passages(read_table(spark, location, "documents"), window=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents
    is held out of the fitting, so its accuracy can be measured there."""
    docs = read_table(spark, location, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_language(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                 "ambiguous")


def labelled_documents(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """At most ``sample_size`` quality labels outside the held-out fold, with
    their documents' texts."""
    chosen = (labels.where((fold("doc_id", 3) != 1) & F.col("quality").isNotNull())
              .select("doc_id", F.col("quality").alias("label")).dropDuplicates()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_size))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """The quality score of every document. A third of the documents is held
    out of the fitting, so its accuracy can be measured there."""
    docs = read_table(spark, location, "documents")
    model = fit_quality(labelled_documents(docs, read_table(spark, location, "labels"), 6000))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                         quality_scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, location, "documents"), near=Similarity(3, 85))


def near_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, location, "embeddings"), least_cosine=0.98)


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text in each shard."""
    return assign_shards(read_table(spark, location, "documents"), max_bytes=64 << 20)


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """All documents without lines that five sources or more share."""
    return remove_boilerplate_lines(read_table(spark, location, "documents"), min_sites=5)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return find_contamination(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, location: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, location, "documents"), capacity=2048)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, location, "pages"))


def pack_windows(spark: SparkSession, location: str) -> DataFrame:
    """The place of every document's tokens in full sequences of 1024 tokens."""
    return pack_in_windows(read_table(spark, location, "documents"), capacity=1024)
