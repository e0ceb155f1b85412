"""Publishing jobs: bootstrap the curated table, merge staged records into it.

These are the steps a scheduled job runs; each returns what it published
read back from storage, plus its counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farecrest.contract import CURATED_TABLE_NAME
from farecrest.operators import curate, merge
from farecrest.session import hashed_joins
from farecrest.sources import curated as store
from farecrest.sources.merge_lock import Turn, merge_lock
from farecrest.sources.tables import Tables

log = logging.getLogger("farecrest")


def curated_plan(tables: Tables, bookings: DataFrame | None = None, whole_rows: bool = False) -> DataFrame:
    """The curated table computed from the five raw entities, lazily.

    ``bookings`` stands in for the folder's own, such as the same rows dealt in another way.
    ``whole_rows`` is for plans that use every column.
    """
    return curate.build_booking_analytics(
        tables.bookings if bookings is None else bookings, tables.customers, tables.flights, tables.hotels, tables.payments, whole_rows
    )


@dataclass
class BootstrapResult:
    table: DataFrame
    path: str
    orphans: int


def bootstrap_curated(spark: SparkSession, tables: Tables, path: str,
                      name: str = CURATED_TABLE_NAME) -> BootstrapResult:
    """Build the curated table, publish it at ``path`` and register it as ``name``.

    Reports the bookings without a customer; fails if the table already exists
    there or nothing was written.
    """
    if store.curated_exists(spark, path):
        raise FileExistsError(f"a curated table already exists at {path}")
    with hashed_joins(spark):
        orphans = curate.orphan_bookings(tables.bookings, tables.customers).first()["orphans"]
        log.info("bookings without customer: %d", orphans)
        # Dealt by id first, whole bookings are sorted once; grouping them would sort them before the shuffle as well.
        store.publish_curated(spark, curated_plan(tables, tables.bookings.repartition("booking_id"), whole_rows=True), path)
    table = store.register_curated(spark, path, name)
    return BootstrapResult(table=table, path=path, orphans=orphans)


@dataclass
class MergeResult:
    table: DataFrame
    audit: dict
    backup: str | None
    part: str | None


def merge_into_curated(spark: SparkSession, path: str, records: DataFrame,
                       name: str = CURATED_TABLE_NAME,
                       order: list[str] | None = None) -> MergeResult:
    """Merge staged records into the published table at ``path``, insert-only.

    The table must exist. Merges of one table take turns, also across processes, so
    each sees what the one before added. When nothing is new, nothing is written and no
    backup is taken. Otherwise a snapshot is recorded, the new rows are written
    to staging, their count is checked against the plan (rows after must equal
    rows before plus inserted) and only then promoted, and the view refreshed.
    """
    store.read_curated(spark, path)  # a merge must never create the table
    with merge_lock(spark, path) as turn:
        current = store.read_curated(spark, path)
        plan = merge.plan_merge(current, records, order)
        audit = plan.audit_row()
        log.info("merge counts: %s", audit)
        if plan.inserted == 0:
            plan.release()
            return MergeResult(table=current, audit=audit, backup=None, part=None)
        backup = store.backup_curated(spark, path)
        try:
            part = store.publish_curated(spark, plan.new_rows, path, plan.inserted, turn.confirm)
        finally:
            plan.release()
        table = store.register_curated(spark, path, name)
        return MergeResult(table=table, audit=audit, backup=backup, part=part)


@dataclass
class RunMergeResult:
    table: DataFrame
    audit: DataFrame         # one row per run: its counts, and its backup if it added rows
    part: str | None


def merge_runs_into_curated(spark: SparkSession, path: str, records: DataFrame,
                            name: str = CURATED_TABLE_NAME) -> RunMergeResult:
    """Merge staged records run by run, in staging order, as one distributed job.

    Runs are ordered by their earliest staging time, then run id. Merging them
    one after another into the table is the same as keeping, per booking id,
    the record of the earliest run (within a run the first staged, then the
    lowest row number) and dropping ids already in the table; this computes
    that in one pass and publishes every run's new rows as one part. Each run gets its
    own audit row, and each that adds rows a backup, which can be read and restored like
    any other. Audit rows are stored beside the table, however many runs there are.
    """
    store.read_curated(spark, path)
    with merge_lock(spark, path) as turn:
        return _merge_runs(spark, path, records, name, turn)


def _running_total(runs: DataFrame, value: Column) -> DataFrame:
    """``runs`` with ``total``, the sum of ``value`` over all runs up to this one.

    The days are added up first, so a task only orders the runs of a day.
    """
    valued = runs.withColumns({"day": F.to_date("run_start"), "value": value})
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = valued.groupBy("day").agg(F.sum("value").alias("of_day"))
    before = days.select("day", F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("value").over(Window.partitionBy("day").orderBy("run_start", "run_id"))
    return valued.withColumn("so_far", so_far).join(before, "day").withColumn(
        "total", (F.col("before") + F.col("so_far")).cast("bigint")).drop("day", "value", "so_far", "before")


def _merge_runs(spark: SparkSession, path: str, records: DataFrame, name: str, turn: Turn) -> RunMergeResult:
    current = store.read_curated(spark, path)
    rows_before = current.count()
    per_run = records.groupBy("run_id").agg(
        F.min("staged_at").alias("run_start"),
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("booking_id").isNull()).alias("null_ids"),
        F.count_distinct("booking_id").alias("_distinct"),
    )
    runs = _running_total(per_run, F.lit(1)).withColumnRenamed("total", "run_seq").cache()
    ordered = records.join(runs.select("run_id", "run_seq"), "run_id")
    survivors = merge.dedupe_batch(ordered, ["run_seq", "staged_at", "row_no"]).cache()
    found = merge.present_ids(current, survivors.select("booking_id"))
    added = merge.new_rows_only(survivors, found).cache()
    inserted = added.groupBy("run_seq").agg(F.count(F.lit(1)).alias("inserted")).cache()
    part = backup = None
    try:
        if inserted.first():
            part, backup = store.publish_runs(spark, merge.records_to_curated(added, keep=("run_seq",)), path, inserted, turn.confirm)
        counted = runs.join(inserted, "run_seq", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("bigint"))
        rows_after = F.lit(rows_before) + F.col("total")
        audit = _running_total(counted, F.col("inserted")).select(
            "run_seq", "run_id", (rows_after - F.col("inserted")).alias("rows_before"), "received", "null_ids",
            (F.col("received") - F.col("null_ids") - F.col("_distinct")).alias("duplicated"),
            (F.col("_distinct") - F.col("inserted")).alias("already_present"),
            "inserted", rows_after.alias("rows_after"),
            F.when(F.col("inserted") > 0, F.concat(F.lit(backup), F.lit("#"), F.col("run_seq"))).alias("backup"))
        stored = f"{path}/_audit/turn-{turn.number:08d}"
        audit.write.parquet(stored)
    finally:
        for df in (inserted, added, survivors, runs):
            df.unpersist()
    table = store.register_curated(spark, path, name)
    return RunMergeResult(table=table, audit=spark.read.parquet(stored), part=part)
