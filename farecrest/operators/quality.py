"""Data-quality checks over the curated table.

Each check is one aggregate (a single pass, partially aggregated) and returns
a small DataFrame; suites gather several checks into one row per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.contract import CURATED_COLUMNS, CURATED_SCHEMA
from farecrest.functions.money import as_money
from farecrest.operators.curate import curated_domain_violations


def check_key_unique(t: DataFrame, key: str = "booking_id") -> DataFrame:
    """Rows against distinct keys, NULL keys, and keys seen on more than one row."""
    per_key = t.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col(key).isNotNull()).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
    )
    return out.withColumn(
        "passed", (F.col("rows") == F.col("distinct_ids")) & (F.col("null_ids") == 0))


def check_date_range(t: DataFrame) -> DataFrame:
    """Earliest and latest booking date, and bookings whose date did not parse."""
    return t.agg(
        F.min("booking_date").alias("min_date"),
        F.max("booking_date").alias("max_date"),
        F.count_if(F.col("booking_date").isNull()).alias("null_dates"),
    )


def incoherent_flags(t: DataFrame) -> Column:
    """Rows with a status whose flags contradict it (a NULL status is not counted)."""
    status = F.col("status")
    return status.isNotNull() & (
        (F.col("is_confirmed") != (status == "confirmed"))
        | (F.col("is_cancelled") != (status == "cancelled"))
    )


def check_flag_coherence(t: DataFrame) -> DataFrame:
    """Count of rows whose flags contradict the status; always one row."""
    return t.agg(F.count_if(incoherent_flags(t)).alias("incoherent"))


def null_profile(t: DataFrame) -> DataFrame:
    """NULL counts of the optional columns."""
    cols = ["airline", "hotel_name", "customer_name", "last_payment_method"]
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
    )


def check_supplier_coherence(t: DataFrame) -> DataFrame:
    """Rows breaking the product/supplier rule, and rows with neither supplier."""
    product = F.col("product_type")
    violation = ((product == "flight") & F.col("hotel_name").isNotNull()) | (
        (product == "hotel") & F.col("airline").isNotNull())
    return t.agg(
        F.count_if(F.coalesce(violation, F.lit(False))).alias("violations"),
        F.count_if(F.col("airline").isNull() & F.col("hotel_name").isNull()).alias("both_null"),
    )


DELTA_METRICS = ["rows", "booked_total", "confirmed_revenue", "approved_paid",
                 "confirmed", "cancelled", "pending", "dest_top"]


def _delta_metrics(t: DataFrame, anchor: Column) -> DataFrame:
    """The before/after metrics of one table as one row of doubles."""
    def money(c):
        return F.coalesce(F.sum(as_money(F.col(c))), F.lit(0)).cast("double")
    return t.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        money("total_amount").alias("booked_total"),
        money("confirmed_revenue").alias("confirmed_revenue"),
        money("approved_paid_amount").alias("approved_paid"),
        F.count_if(F.col("status") == "confirmed").cast("double").alias("confirmed"),
        F.count_if(F.col("status") == "cancelled").cast("double").alias("cancelled"),
        F.count_if(F.col("status") == "pending").cast("double").alias("pending"),
        F.count_if(F.col("destination_city").eqNullSafe(anchor)).cast("double").alias("dest_top"),
    )


def _as_metric_rows(one_row: DataFrame, value_name: str) -> DataFrame:
    return one_row.unpivot([], DELTA_METRICS, "metric", value_name)


def before_after_delta(before: DataFrame, after: DataFrame, anchor_city: Column,
                       batch: DataFrame | None = None, tol: float = 0.005) -> DataFrame:
    """Check that every metric moved by exactly what the batch added.

    ``batch`` is the rows added by the merge; when not given it is computed as
    the rows of ``after`` whose id is not in ``before``. ``anchor_city`` is a
    column holding the destination whose count must move by the batch's.
    """
    if batch is None:
        batch = after.join(before.select("booking_id"), "booking_id", "left_anti")
    b = _as_metric_rows(_delta_metrics(before, anchor_city), "before")
    a = _as_metric_rows(_delta_metrics(after, anchor_city), "after")
    d = _as_metric_rows(_delta_metrics(batch, anchor_city), "batch")
    joined = b.join(a, "metric").join(d, "metric")
    delta = F.col("after") - F.col("before")
    return joined.select(
        "metric", "before", "after", "batch", delta.alias("delta"),
        (F.abs(delta - F.col("batch")) <= tol).alias("ok"),
    )


def check_contract(spark: SparkSession, t: DataFrame) -> DataFrame:
    """Column order, types and closed domains of the curated table, one row per check."""
    want_names = [f.name for f in CURATED_SCHEMA.fields]
    got_names = [f.name for f in t.schema.fields]
    names_ok = got_names == want_names
    got_types = {f.name: f.dataType for f in t.schema.fields}
    types_ok = all(got_types.get(f.name) == f.dataType for f in CURATED_SCHEMA.fields)
    schema_rows = spark.createDataFrame(
        [("columns", names_ok, 0 if names_ok else 1), ("types", types_ok, 0 if types_ok else 1)],
        "check string, passed boolean, violations bigint",
    )
    domains = curated_domain_violations(t).unpivot(
        [], ["product_type_domain", "status_domain", "payment_method_domain"],
        "check", "violations",
    ).select("check", (F.col("violations") == 0).alias("passed"), "violations")
    return schema_rows.unionByName(domains)


def reconcile_results(t: DataFrame, bookings: DataFrame, payments: DataFrame,
                      tol: float = 0.01) -> DataFrame:
    """Headline figures of the curated table against ones computed from the raw exports."""
    def money(c):
        return F.coalesce(F.sum(as_money(c)), F.lit(0)).cast("double")

    reported = t.agg(
        F.count(F.lit(1)).cast("double").alias("bookings"),
        money(F.col("total_amount")).alias("booked_total"),
        money(F.col("confirmed_revenue")).alias("confirmed_revenue"),
        money(F.col("approved_paid_amount")).alias("approved_paid"),
    )
    b = bookings.filter(F.col("booking_id").isNotNull()).dropDuplicates(["booking_id"])
    raw_bookings = b.agg(
        F.count(F.lit(1)).cast("double").alias("bookings"),
        money(F.col("total_amount")).alias("booked_total"),
        money(F.when(F.col("status") == "confirmed", F.col("total_amount"))).alias("confirmed_revenue"),
    )
    p = (payments.filter(F.col("payment_id").isNotNull()).dropDuplicates(["payment_id"])
         .filter(F.col("payment_status") == "approved")
         .join(b.select("booking_id"), "booking_id", "left_semi"))
    raw_paid = p.agg(money(F.col("amount")).alias("approved_paid"))
    metrics = ["bookings", "booked_total", "confirmed_revenue", "approved_paid"]
    rep = reported.unpivot([], metrics, "metric", "reported")
    ind = raw_bookings.unpivot([], metrics[:3], "metric", "independent").unionByName(
        raw_paid.unpivot([], ["approved_paid"], "metric", "independent"))
    diff = F.col("reported") - F.col("independent")
    return rep.join(ind, "metric").select(
        "metric", "reported", "independent", diff.alias("diff"), (F.abs(diff) <= tol).alias("ok"))


def restore_check(before: DataFrame, merged: DataFrame, restored: DataFrame) -> DataFrame:
    """One row comparing a restored table with a copy from before the merge that it undid.

    Rows are compared in all columns, NULL equal to NULL, and repeated rows by their number.
    Only a digest of each row is shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CURATED_COLUMNS), {"ignoreNullFields": "false"}), 256))

    def rows(df: DataFrame, state: str, sign: int) -> DataFrame:
        return df.select(digest.alias("row"), F.lit(state).alias("state"), F.lit(sign).alias("sign"))

    both = rows(before, "before", 1).union(rows(restored, "restored", -1))
    moved = both.groupBy("row").agg(
        F.sum("sign").alias("more"), F.count_if(F.col("state") == "before").alias("was"), F.count_if(F.col("state") == "restored").alias("now"))
    counts = moved.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in (
        ("rows_before", F.col("was")), ("rows_restored", F.col("now")),
        ("missing", F.greatest("more", F.lit(0))), ("unexpected", F.greatest(-F.col("more"), F.lit(0))))])
    kept = merged.select("booking_id").join(restored.select("booking_id", F.lit(True).alias("kept")), "booking_id", "left")
    after = kept.agg(F.count(F.lit(1)).alias("rows_merged"), F.count_if(F.col("kept").isNull()).alias("undone"))
    names = [*counts.columns, *after.columns]
    return counts.unionByName(after, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in names]).select(
        "rows_before", "rows_merged", "rows_restored", "missing", "unexpected", "undone",
        ((F.col("missing") == 0) & (F.col("unexpected") == 0)).alias("restored"))
