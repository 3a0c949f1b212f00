"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus tables, and
returns the documents it keeps with their columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontamination, jobs, line_dedup, near_dedup, piece_encoding, toxicity
from pricelens.plans.stores import stage
from pricelens.session import apply_recommended_conf, new_run_dir
from pricelens.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones; a null id is never rejected."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the severity model finds toxic."""
    apply_recommended_conf(spark)
    return _without(docs, toxicity.score_toxicity(docs, read_table(spark, folder, "labels")).where("is_toxic"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many sources share out of every document."""
    apply_recommended_conf(spark)
    cleaned = line_dedup.remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    apply_recommended_conf(spark)
    return _without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    apply_recommended_conf(spark)
    return _without(docs, decontamination.find_leaks(docs, jobs.benchmark_items(spark, folder)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    apply_recommended_conf(spark)
    return piece_encoding.encode_pieces(docs, piece_encoding.model_path()).select(
        "doc_id", "token_ids", "matches_library")


STAGES = [
    ("toxicity", remove_toxic),
    ("line deduplication", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each to the table that the one before wrote."""
    out = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for k, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, folder), f"{out}/{k}")
    return docs
