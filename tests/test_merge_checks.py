"""Checks after a merge pass on the stored table and report rows lost or changed on the way."""

from __future__ import annotations

from pyspark.sql import functions as F

from farecrest.operators import merge, quality
from farecrest.operators.curate import dealt_by_key
from farecrest.plans import merge_reports
from farecrest.plans.curation import curated_plan
from farecrest.sources.tables import Tables


def test_delta_holds_for_the_stored_tables(spark, small_dir):
    rows = merge_reports.before_after_delta(spark, small_dir).collect()
    assert rows and all(r["ok"] for r in rows)
    assert any(r["delta"] > 0 for r in rows)


def test_delta_reports_lost_rows(spark, small_dir):
    tables = Tables(spark, small_dir)
    before = curated_plan(tables).cache()
    added = merge.new_curated_rows(before, tables.booking_records).cache()
    lost = added.agg(F.min("booking_id")).first()[0]
    after = merge.union_canonical(before, added.where(F.col("booking_id") != lost))
    failed = quality.before_after_delta(before, after, F.lit("Bogotá"), batch=added).where("NOT ok")
    assert failed.count() > 0


def test_key_check_reports_a_repeated_booking(spark, small_dir):
    table = curated_plan(Tables(spark, small_dir)).cache()
    twice = table.unionByName(table.orderBy("booking_id").limit(1))
    for df, repeated in ((table, 0), (twice, 1)):
        row = quality.check_key_unique(df).first()
        assert row["rows"] - row["distinct_ids"] == repeated


def test_tasks_grow_with_the_rows_however_few_bytes_they_take(spark):
    ids = spark.range(4000).selectExpr("concat('B', id % 2000) AS booking_id")
    found = dealt_by_key(ids, "booking_id", rows_per_task=100).groupBy("booking_id").count()
    in_tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("ids")).collect()
    assert sum(r.ids for r in in_tasks) == 2000
    assert len(in_tasks) == 40 and max(r.ids for r in in_tasks) < 150
