"""Streaming jobs equal their batch counterparts and survive restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farecrest.operators import merge, observability as obs
from farecrest.plans.curation import bootstrap_curated, curated_plan
from farecrest.session import run_dir
from farecrest.sources import curated as store
from farecrest.sources.tables import Tables, table_path
from farecrest.streaming import jobs


def _split(df, folder, parts):
    """Write a table as several Parquet files, one per bucket of a hash of its rows."""
    bucketed = df.withColumn("_b", F.abs(F.hash(*df.columns)) % parts)
    for b in range(parts):
        bucketed.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/p{b}")


def test_stream_merge_equals_batch_and_restart_adds_nothing(spark, small_dir):
    tables = Tables(spark, small_dir)
    work = run_dir(spark, "test-stream-merge")
    inbox = f"{work}/inbox"
    _split(tables.booking_records, inbox, 3)
    path = f"{work}/booking_analytics"
    bootstrap_curated(spark, tables, path)
    checkpoint = f"{work}/_checkpoint"
    os.makedirs(f"{work}/feed")
    for sub in ("p0", "p1", "p2"):
        for name in os.listdir(f"{inbox}/{sub}"):
            if name.endswith(".parquet"):
                os.rename(f"{inbox}/{sub}/{name}", f"{work}/feed/{name}")
        jobs.stream_staged_merge(spark, f"{work}/feed", path, checkpoint)
    streamed = store.read_curated(spark, path)
    batch = merge.merged_table(curated_plan(tables), tables.booking_records)
    assert streamed.count() == batch.count()
    assert sorted(r[0] for r in streamed.select("booking_id").collect()) == \
        sorted(r[0] for r in batch.select("booking_id").collect())
    jobs.stream_staged_merge(spark, f"{work}/feed", path, checkpoint)
    assert store.read_curated(spark, path).count() == batch.count()
    jobs.stream_staged_merge(spark, f"{work}/feed", path, f"{work}/_fresh_checkpoint")
    assert store.read_curated(spark, path).count() == batch.count()


def test_stream_error_counts_equal_batch(spark, small_dir):
    tables = Tables(spark, small_dir)
    work = run_dir(spark, "test-stream-errors")
    _split(tables.log_events, f"{work}/logs", 2)
    out = f"{work}/out"
    checkpoint = f"{work}/_checkpoint"
    os.makedirs(f"{work}/feed")
    for sub in ("p0", "p1"):
        for name in os.listdir(f"{work}/logs/{sub}"):
            if name.endswith(".parquet"):
                os.rename(f"{work}/logs/{sub}/{name}", f"{work}/feed/{name}")
        jobs.stream_error_counts(spark, f"{work}/feed", out, checkpoint)
    want = {tuple(r) for r in obs.error_counts_by_hour(tables.log_events).collect()}
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == want
    jobs.stream_error_counts(spark, f"{work}/feed", out, checkpoint)
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == want


def test_stream_metric_windows_equal_batch(spark, small_dir):
    tables = Tables(spark, small_dir)
    work = run_dir(spark, "test-stream-metrics")
    out = f"{work}/out"
    jobs.stream_metric_windows(spark, table_path(small_dir, "metric_points"), out, f"{work}/_checkpoint")
    got = sorted(map(str, spark.read.parquet(out).collect()))
    want = sorted(map(str, obs.metric_window_sums(tables.metric_points).collect()))
    assert got == want
