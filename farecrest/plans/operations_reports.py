"""Jobs of (spark, data folder) over the operations tables: logs, metrics, storage listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.operators import history
from farecrest.operators import observability as obs
from farecrest.sources.tables import Tables

# The moment the retention report is evaluated at.
RETENTION_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def log_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.log_errors(Tables(spark, base_dir).log_events, 50)


def log_merge_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.log_merge_activity(Tables(spark, base_dir).log_events, 60)


def log_query_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.log_query_audit(Tables(spark, base_dir).log_events, 60)


def log_run_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines naming the earliest archived document run (ties: smallest eTag)."""
    tables = Tables(spark, base_dir)
    first = tables.ocr_documents.orderBy("archived_at", "etag").select("etag").first()
    run = first["etag"] if first else ""
    return obs.log_run_trace(tables.log_events, run)


def log_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.log_rejected_rows(Tables(spark, base_dir).log_events, 50)


def log_rejected_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.log_rejected_queries(Tables(spark, base_dir).log_events, 50)


def log_scan_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.log_scan_cost(Tables(spark, base_dir).log_events, 50)


def log_cold_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.log_cold_starts(Tables(spark, base_dir).log_events, 30)


def metric_window_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.metric_window_sums(Tables(spark, base_dir).metric_points)


def metric_window_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.metric_window_latency(Tables(spark, base_dir).metric_points)


def metric_window_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.metric_window_p95(Tables(spark, base_dir).metric_points)


def approx_duration_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.approx_duration_p95(Tables(spark, base_dir).metric_points)


def token_usage_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.token_usage_windows(Tables(spark, base_dir).metric_points)


def threshold_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.threshold_alarms(Tables(spark, base_dir).metric_points)


def monitoring_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.monitoring_dashboard(Tables(spark, base_dir).metric_points)


def retention_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.retention_report(Tables(spark, base_dir).object_listing, RETENTION_AS_OF)


def error_counts_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly distinct error lines per log group, as a batch job."""
    return obs.error_counts_by_hour(Tables(spark, base_dir).log_events).select(
        "hour", "log_group", F.col("errors"))


def ledger_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every processing attempt per run, latest first."""
    return history.ledger_history(Tables(spark, base_dir).run_ledger)


def merge_concurrency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges that wrote the same table at the same time; none where merges take turns."""
    return history.merge_overlaps(Tables(spark, base_dir).merge_log)


def run_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications, archiving, attempts, merges and log lines of each document run, in order."""
    t = Tables(spark, base_dir)
    return history.run_timeline(t.ocr_documents, t.arrivals, t.run_ledger, t.merge_log, t.log_events)
