"""Cases in which rows, characters or digits could get lost on the way."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from farecrest.functions.text import canonical_key, fold
from farecrest.operators import adhoc, observability as obs
from farecrest.plans import stream_reports
from farecrest.plans.curation import curated_plan
from farecrest.session import run_dir
from farecrest.sources import curated, documents
from farecrest.sources.tables import Tables, table_path


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir):
    tables = Tables(spark, small_dir)
    work = run_dir(spark, "test-folder-table")
    tables.log_events.repartition(3).write.parquet(table_path(work, "log_events"))
    got = {tuple(r) for r in stream_reports.stream_error_counts(spark, work).collect()}
    assert got and got == {tuple(r) for r in obs.error_counts_by_hour(tables.log_events).collect()}


def test_archive_keeps_microseconds(spark, small_dir):
    path = f"{run_dir(spark, 'test-archive')}/raw"
    moment = dt.datetime(2026, 7, 1, 12, 0, 0, 123456)
    few = Tables(spark, small_dir).ocr_documents.limit(2).withColumn("archived_at", F.lit(moment))
    documents.archive_blocks(few, path)
    assert {r["archived_at"] for r in documents.read_blocks(spark, path).collect()} == {moment}


def test_characters_that_become_several_are_folded(spark):
    row = spark.createDataFrame([("oﬁcina № ½ Ñandú 𝐁", "Ｅſﬃciency")], "a string, b string") \
        .select(canonical_key(F.col("a")), fold(F.col("b"))).first()
    assert tuple(row) == ("oficina_no_12_nandu_b", "esfficiency")


def test_writers_at_the_same_time_keep_all_rows(spark, small_dir):
    path = f"{run_dir(spark, 'test-writers')}/booking_analytics"
    rows = curated_plan(Tables(spark, small_dir)).limit(5).cache()
    rows.count()
    with ThreadPoolExecutor(4) as pool:
        parts = list(pool.map(lambda _: curated.publish_curated(spark, rows, path), range(4)))
    assert len(set(parts)) == 4 and curated.read_curated(spark, path).count() == 20


def test_adhoc_statements(spark, small_dir):
    t = curated_plan(Tables(spark, small_dir))
    cut = adhoc.run_adhoc(spark, "SELECT truncate(-2.7), replace('abc', 'b', 'x') FROM booking_analytics LIMIT 1", t)
    assert tuple(cut.first()) == (-2.0, "axc")
    union = "WITH x (c) AS (SELECT status FROM booking_analytics) SELECT c FROM x UNION SELECT 'all' FROM booking_analytics"
    assert "all" in {r[0] for r in adhoc.run_adhoc(spark, union, t).collect()}
    with pytest.raises(ValueError, match="not_select"):
        adhoc.run_adhoc(spark, "DROP VIEW booking_analytics", t)


@pytest.mark.parametrize("size", [1, 2, 27, 39, 55, 79, 100, 101, 150, 200])
def test_approximate_p95_stays_in_its_band(spark, size):
    points = spark.range(size).select(
        F.lit(dt.datetime(2026, 7, 1)).alias("ts"), F.lit("functions").alias("namespace"),
        F.lit("duration_ms").alias("metric"), F.create_map(F.lit("function"), F.lit("f")).alias("dims"),
        (F.col("id") * 10.0).alias("value"))
    low, high = points.select(F.percentile("value", 0.94), F.percentile("value", 0.96)).first()
    assert low <= obs.approx_duration_p95(points).first()["p95"] <= high
