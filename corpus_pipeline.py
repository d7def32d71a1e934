"""Prepare a training corpus: filter documents, drop near copies and benchmark leaks, and encode what is left.

Each stage reads the table that the one before it wrote, so a lost executor or a failed stage
costs no finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import decontamination, jobs, pieces, quality_rules, simhash
from tripwright.session import job_path, load


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed and the adaptive quality rules."""
    return quality_rules.keep_good_documents(docs)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likely of good quality; the model learns from the labels of the whole corpus."""
    model = jobs.quality_model(spark, sf_dir)
    return docs.where(model.score(F.col("text")) >= jobs.QUALITY_CUTOFF)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    return pieces.encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_path(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
