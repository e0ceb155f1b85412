"""Jobs of (spark, data folder) around publishing and merging the curated table.

The publishing jobs (``curated_bootstrap``, ``staged_merge``,
``run_by_run_merge``) write real tables under the session's shared folder and
return what they published, read back. So do ``before_after_delta`` and
``post_merge_validation``, which check the stored table; the other checks after a
merge evaluate the merged table as a lazy plan over the same inputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.operators import merge, metrics, quality
from farecrest.operators.adhoc import bounded_result
from farecrest.operators.curate import dealt_by_key, orphan_bookings
from farecrest.plans.curation import (MergeResult, bootstrap_curated, curated_plan, merge_into_curated,
                                      merge_runs_into_curated)
from farecrest.plans.intake import ingest_documents
from farecrest.session import run_dir
from farecrest.sources import curated as store
from farecrest.sources.merge_lock import merge_lock
from farecrest.sources.tables import Tables

# The booking id prefix of the intake batch checked after a merge.
COHORT_PREFIX = "B007"
# Results of the assistant's query tool are capped at this many rows.
MAX_RESULT_ROWS = 200


def _t(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated_plan(Tables(spark, base_dir))


def _m(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = Tables(spark, base_dir)
    tables.bookings = dealt_by_key(tables.bookings, "booking_id")
    return merge.merged_table(curated_plan(tables), tables.booking_records)


def curated_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, publish and register the curated table; returns it read back."""
    path = f"{run_dir(spark, 'curated_bootstrap')}/booking_analytics"
    return bootstrap_curated(spark, Tables(spark, base_dir), path).table


def staged_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the curated table, merge all staged records into it, return the result."""
    tables = Tables(spark, base_dir)
    path = f"{run_dir(spark, 'staged_merge')}/booking_analytics"
    bootstrap_curated(spark, tables, path)
    return merge_into_curated(spark, path, tables.booking_records).table


def merge_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts accounting for every staged record in a merge into the curated table."""
    tables = Tables(spark, base_dir)
    plan = merge.plan_merge(curated_plan(tables), tables.booking_records)
    plan.release()
    return merge.merge_audit_frame(spark, plan)


def run_by_run_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the curated table and merge staged records one run at a time, in staging order."""
    tables = Tables(spark, base_dir)
    path = f"{run_dir(spark, 'run_by_run_merge')}/booking_analytics"
    bootstrap_curated(spark, tables, path)
    return merge_runs_into_curated(spark, path, tables.booking_records).table


def dual_intake_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged records and document records merged into one table by two writers at once.

    Each writer has a session of its own and they share nothing but the stored table, where
    their merges take turns.
    """
    tables = Tables(spark, base_dir)
    work = run_dir(spark, "dual_intake")
    path = f"{work}/booking_analytics"
    bootstrap_curated(spark, tables, path)

    def merge_records() -> None:
        session = spark.newSession()
        merge_into_curated(session, path, Tables(session, base_dir).booking_records)

    def merge_documents() -> None:
        own = Tables(spark.newSession(), base_dir)
        ingest_documents(own.spark, path, own.arrivals, own.ocr_documents, work)

    with ThreadPoolExecutor(2) as writers:
        for writer in [writers.submit(merge_records), writers.submit(merge_documents)]:
            writer.result()
    return store.register_curated(spark, path)


def backup_restore_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge, restore the table from the merge's snapshot, and compare it with a copy made before.

    The copy is a table of its own, so a snapshot that misses or changes rows shows up.
    """
    tables = Tables(spark, base_dir)
    work = run_dir(spark, "backup_restore")
    path = f"{work}/booking_analytics"
    bootstrap_curated(spark, tables, path).table.write.parquet(f"{work}/copy")
    before = spark.read.parquet(f"{work}/copy")
    result = merge_into_curated(spark, path, tables.booking_records)
    restored = result.table
    if result.backup:
        with merge_lock(spark, path):
            restored = store.restore_curated(spark, path, result.backup)
    return quality.restore_check(before, result.table, restored)


def merge_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields in which staged records differ from the booking that the merge kept."""
    return merge.merge_conflicts(_m(spark, base_dir), Tables(spark, base_dir).booking_records)


def cohort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The intake batch's rows after a merge, for row-by-row checking."""
    return metrics.cohort_rows(_m(spark, base_dir), COHORT_PREFIX)


def cohort_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and money totals of the intake batch after a merge."""
    return metrics.cohort_totals(_m(spark, base_dir), COHORT_PREFIX)


def cohort_unpaid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The intake batch's bookings without an approved payment method."""
    return metrics.cohort_unpaid(_m(spark, base_dir), COHORT_PREFIX)


def key_uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking key uniqueness of the merged table."""
    return quality.check_key_unique(_m(spark, base_dir))


def supplier_coherence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product/supplier rule violations of the merged table."""
    return quality.check_supplier_coherence(_m(spark, base_dir))


def _anchor(before: DataFrame) -> DataFrame:
    """The rank-1 destination by confirmed revenue, as a one-row frame."""
    return metrics.top_destinations(before, 1).select(F.col("destination_city").alias("_anchor"))


def _published_merge(spark: SparkSession, base_dir: str) -> tuple[DataFrame, MergeResult]:
    """Publish the curated table and merge all staged records; the table before, from its snapshot, and the merge."""
    tables = Tables(spark, base_dir)
    path = f"{run_dir(spark, 'checked_merge')}/booking_analytics"
    bootstrap_curated(spark, tables, path)
    result = merge_into_curated(spark, path, tables.booking_records)
    return (store.read_backup(spark, result.backup) if result.backup else result.table), result


def _stored_delta(spark: SparkSession, base_dir: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """The moves between two stored states of the table against what the staged records should add."""
    expected = merge.new_curated_rows(before, Tables(spark, base_dir).booking_records)
    anchor = _anchor(before).first()
    city = F.lit(anchor["_anchor"] if anchor else None).cast("string")
    return quality.before_after_delta(before, after, city, batch=expected)


def before_after_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, sums and statuses must move by exactly what the merged batch added."""
    before, merged = _published_merge(spark, base_dir)
    return _stored_delta(spark, base_dir, before, merged.table)


def date_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest booking date and unparsed dates."""
    return quality.check_date_range(_t(spark, base_dir))


def flag_coherence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose flags contradict their status."""
    return quality.check_flag_coherence(_t(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the optional columns."""
    return quality.null_profile(_t(spark, base_dir))


def contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column order, types and closed domains of the curated table."""
    return quality.check_contract(spark, _t(spark, base_dir))


def reconcile_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated headline figures against figures computed from the raw exports."""
    tables = Tables(spark, base_dir)
    return quality.reconcile_results(curated_plan(tables), tables.bookings, tables.payments)


def _is_zero(value):
    return value == 0


def _check_rows(one_row: DataFrame, checks: dict) -> DataFrame:
    """Turn a one-row frame of values into (check, value, passed) rows.

    ``checks`` maps a check name to a pass condition on its value, or None
    for informational checks.
    """
    values = one_row.select(*[F.col(c).cast("double").alias(c) for c in checks])
    long = values.unpivot([], list(checks), "check", "value")
    passed = F.lit(None).cast("boolean")
    for name, rule in checks.items():
        if rule is not None:
            passed = F.when(F.col("check") == name, rule(F.col("value"))).otherwise(passed)
    return long.select("check", "value", passed.alias("passed"))


def post_bootstrap_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invariant suite after building the curated table, one row per check."""
    tables = Tables(spark, base_dir)
    t = curated_plan(tables)
    keys = quality.check_key_unique(t).select(
        (F.col("rows") - F.col("distinct_ids")).alias("duplicate_keys"))
    summary = t.agg(
        F.count_if(quality.incoherent_flags(t)).alias("incoherent_flags"),
        F.count_if(F.col("booking_date").isNull()).alias("null_dates"),
        F.round(F.sum(F.col("total_amount").cast("decimal(28,6)")), 2).alias("booked_total"),
        F.round(F.sum(F.col("confirmed_revenue").cast("decimal(28,6)")), 2).alias("confirmed_revenue"),
        F.round(F.sum(F.col("approved_paid_amount").cast("decimal(28,6)")), 2).alias("approved_paid"),
        F.round(F.avg("payment_coverage_pct"), 2).alias("avg_coverage_pct"),
    )
    statuses = metrics.status_distribution(t).agg(F.count(F.lit(1)).alias("statuses"))
    destinations = metrics.destination_distribution(t).agg(
        F.count(F.lit(1)).alias("destinations"))
    orphans = orphan_bookings(tables.bookings, tables.customers).select("orphans")
    zero = _is_zero
    checks = {
        "duplicate_keys": zero, "incoherent_flags": zero, "null_dates": None, "orphans": None,
        "booked_total": None, "confirmed_revenue": None, "approved_paid": None,
        "avg_coverage_pct": None, "statuses": None, "destinations": None,
    }
    stacked = keys
    for part in (summary, orphans, statuses, destinations):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    one_row = stacked.agg(*[F.max(c).alias(c) for c in checks])
    return _check_rows(one_row, checks)


def post_merge_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invariant suite on the published table after a merge, one row per check."""
    before, result = _published_merge(spark, base_dir)
    after = result.table
    keys = quality.check_key_unique(after).select(
        (F.col("rows") - F.col("distinct_ids")).alias("duplicate_keys"),
        (F.col("rows") - F.lit(result.audit["rows_before"]) - F.lit(result.audit["inserted"])).alias("row_delta"))
    suppliers = quality.check_supplier_coherence(after).select(
        F.col("violations").alias("supplier_violations"))
    delta = _stored_delta(spark, base_dir, before, after).agg(
        F.count_if(~F.col("ok")).alias("delta_mismatches"))
    cohort = metrics.cohort_totals(after, COHORT_PREFIX).select(F.col("rows").alias("cohort_rows"))
    zero = _is_zero
    checks = {"duplicate_keys": zero, "row_delta": zero, "supplier_violations": zero,
              "delta_mismatches": zero, "cohort_rows": None}
    parts = [keys, suppliers, delta, cohort]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    one_row = merged.agg(*[F.max(c).alias(c) for c in checks])
    return _check_rows(one_row, checks)


def bounded_destination_list(spark: SparkSession, base_dir: str,
                             requested: int | None = 50) -> DataFrame:
    """A capped result with its group count and a truncation flag, as the query tool returns."""
    base = metrics.destination_distribution(_t(spark, base_dir))
    return bounded_result(base, [F.desc("bookings"), F.asc_nulls_last("destination_city")],
                          requested, MAX_RESULT_ROWS).select(
        "rank", "destination_city", "bookings", "total_groups", "truncated")
