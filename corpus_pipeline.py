"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask and mix.

Every stage works on all documents that the one before it kept. ``run`` writes each
stage's result to the shared folder and reads it back, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.llm.benchmark_overlap import drop_contaminated
from farecrest.llm.columns import read_table
from farecrest.llm.near_copies import keep_one_per_group
from farecrest.llm.quality_rules import keep_good_documents
from farecrest.llm.secret_scan import mask_secrets
from farecrest.llm.source_mixing import mix_sources, mixed_texts, with_sizes
from farecrest.session import run_dir


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that pass all quality rules."""
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials masked and lengths to match."""
    return _with_lengths(mask_secrets(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The texts of the mixture: a row for each copy that it takes of a document, with lengths to match."""
    return _with_lengths(mixed_texts(mix_sources(with_sizes(docs))))


STAGES = [
    ("quality rules", filter_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
