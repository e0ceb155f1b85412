"""Jobs of (spark, data folder) that drive the streaming jobs over a folder's tables.

Each job streams one table of the folder to completion into tables under the
session's shared folder, with its own checkpoint, and returns the result read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farecrest.plans.curation import bootstrap_curated
from farecrest.session import run_dir
from farecrest.sources import curated as store
from farecrest.sources.tables import Tables, table_path
from farecrest.streaming import jobs


def stream_staged_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the curated table, stream all staged records into it, return the table."""
    tables = Tables(spark, base_dir)
    work = run_dir(spark, "stream_staged_merge")
    path = f"{work}/booking_analytics"
    bootstrap_curated(spark, tables, path)
    jobs.stream_staged_merge(spark, table_path(base_dir, "booking_records"), path, f"{work}/_checkpoint")
    return store.read_curated(spark, path)


def document_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the curated table, stream all arrivals through intake, return the table."""
    tables = Tables(spark, base_dir)
    work = run_dir(spark, "document_ingest_stream")
    path = f"{work}/booking_analytics"
    bootstrap_curated(spark, tables, path)
    jobs.stream_document_intake(spark, table_path(base_dir, "arrivals"), tables.ocr_documents, path, work,
                                f"{work}/_checkpoint")
    return store.read_curated(spark, path)


def stream_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly error counts per log group after streaming all log lines."""
    work = run_dir(spark, "stream_error_counts")
    out = f"{work}/hourly_errors"
    jobs.stream_error_counts(spark, table_path(base_dir, "log_events"), out, f"{work}/_checkpoint")
    return spark.read.schema("hour timestamp, log_group string, errors bigint").parquet(out)


def stream_metric_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute counter sums after streaming all metric points."""
    work = run_dir(spark, "stream_metric_windows")
    out = f"{work}/metric_windows"
    jobs.stream_metric_windows(spark, table_path(base_dir, "metric_points"), out, f"{work}/_checkpoint")
    return spark.read.schema(
        "window_start timestamp, namespace string, metric string, dims_key string, "
        "total double, points bigint").parquet(out)


