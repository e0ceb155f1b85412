"""Build the curated booking table: one row per booking from the five raw entities.

The plan is four left equi-joins from bookings to a per-booking rollup of
approved payments, customers, flights and hotels. Payments are aggregated before
the join, so the join grain stays one row per booking, and joined first, while
bookings are still dealt by their id. Spark picks the join algorithm: dimensions
below the broadcast threshold (measured at runtime by AQE) are broadcast, larger
ones are sort-merge joined. Then bookings without a flight or hotel are spread
over all tasks (see ``names_row``), and AQE splits large partitions such as the one
of the corporate customer holding a large share of all bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecrest.contract import CURATED_COLUMNS, PAYMENT_METHODS, PRODUCT_TYPES, STATUSES
from farecrest.functions.money import as_money
from farecrest.functions.parsing import parse_iso_date

# Rows of a table that one task sorts or groups by their key, where the plan sets the number of tasks.
ROWS_PER_TASK = 500_000


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key; NULL keys are dropped.

    Of rows sharing a key the survivor is the smallest whole row, so the result
    does not depend on file or partition order. The grouping aggregates
    partially before the shuffle, so repeated rows cost nothing to move.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.filter(F.col(key).isNotNull()).distinct()
    picked = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*others)).alias("_row"))
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def dedupe_copies(df: DataFrame, key: str, whole_rows: bool = False) -> DataFrame:
    """One row per non-NULL key, for tables where rows sharing a key are copies.

    ``whole_rows`` picks a row at once instead of column by column. That is faster
    if all columns are used, but unused ones are read as well.
    """
    keyed = df.filter(F.col(key).isNotNull())
    if not whole_rows:
        return keyed.dropDuplicates([key])
    others = [c for c in df.columns if c != key]
    picked = keyed.groupBy(key).agg(F.first(F.struct(*others)).alias("_row"))
    return picked.select(*[key if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def dealt_by_key(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` shuffled by ``key`` into as many partitions as its number of rows needs.

    Spark joins small partitions up to a size in compressed bytes. Ids compress so well that a
    task would sort and group many millions of them at once; a given number of partitions is kept.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, key)


def names_row(reference: str, key: str) -> Column:
    """Join condition: a booking's ``reference`` is the ``key`` of the other table.

    The second comparison never decides, but it is part of what rows are dealt by. On
    ``reference`` alone, all bookings without one, often a third of them, would meet in one task.
    """
    return (F.col(reference) == F.col(key)) & (F.coalesce(reference, "booking_id") == F.col(key))


def orphan_bookings(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Bookings without a customer: NULL customer ids and ids matching no customer.

    Only the bookings that no customer matches are deduplicated by id and counted.
    """
    known = customers.select(F.col("customer_id").alias("_known"))
    lost = bookings.select("booking_id", "customer_id").join(known, names_row("customer_id", "_known"), "left_anti")
    counts = dedupe_copies(lost, "booking_id").agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("customer_id").isNotNull()).alias("unknown_customer"),
    )
    return counts.select(
        (F.col("null_customer") + F.col("unknown_customer")).alias("orphans"),
        "null_customer",
        "unknown_customer",
    )


def approved_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per booking, over approved payments: exact sum of amounts and the greatest method.

    Rows sharing a payment id are copies and count once. The filter runs before
    the dedupe and is pushed to the scan. Copies name the same booking, so one shuffle
    by booking id serves the dedupe, the rollup and the join to bookings.
    """
    approved = (
        payments.filter(F.col("payment_status") == "approved")
        .filter(F.col("booking_id").isNotNull() & F.col("payment_id").isNotNull())
        .select("booking_id", "payment_id", "payment_method", "amount")
    )
    once = approved.repartition("booking_id").groupBy("booking_id", "payment_id").agg(
        F.first("payment_method").alias("payment_method"), F.first("amount").alias("amount"))
    return once.groupBy("booking_id").agg(
        F.sum(as_money(F.col("amount"))).alias("approved_paid_money"),
        F.max("payment_method").alias("last_payment_method"),
    )


def derive_booking_columns(df: DataFrame, approved_money: Column,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the derived curated columns and select the canonical 20 in order.

    ``df`` carries the raw booking fields with ``booking_date`` already a date;
    ``approved_money`` is the approved amount as an exact decimal (NULL stays NULL).
    Revenue counts only confirmed bookings; the gap is negative when overpaid;
    coverage is uncapped and 0 when the total is not positive; the two flags are
    never NULL. Columns named in ``keep`` are carried after the canonical ones.
    """
    total = F.col("total_amount")
    confirmed = F.coalesce(F.col("status") == "confirmed", F.lit(False))
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    out = df.select(
        "*",
        F.year("booking_date").alias("booking_year"),
        F.month("booking_date").alias("booking_month"),
        F.when(confirmed, total).otherwise(F.lit(0.0)).alias("confirmed_revenue"),
        approved_money.cast("double").alias("approved_paid_amount"),
        (as_money(total) - approved_money).cast("double").alias("payment_gap"),
        F.when(total > 0, approved_money.cast("double") * 100.0 / total)
        .otherwise(F.lit(0.0)).alias("payment_coverage_pct"),
        confirmed.alias("is_confirmed"),
        cancelled.alias("is_cancelled"),
    )
    return out.select(*CURATED_COLUMNS, *keep)


def build_booking_analytics(bookings: DataFrame, customers: DataFrame, flights: DataFrame,
                            hotels: DataFrame, payments: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The curated booking_analytics table as one lazy plan.

    Entities are deduplicated by key (NULL keys dropped); every distinct booking
    appears exactly once. Customer fields come from the matching customer, so an
    orphan booking has all three NULL. Joins whose columns a query does not use
    are removed by the optimizer, since each dimension is unique on its key. Set
    ``whole_rows`` where every column is used (see ``dedupe_copies``).
    """
    b = dedupe_copies(bookings, "booking_id", whole_rows)
    c = dedupe_by_key(customers.select("customer_id", "customer_name", "country"), "customer_id")
    f = dedupe_by_key(flights.select("flight_id", "airline"), "flight_id")
    h = dedupe_by_key(hotels.select("hotel_id", "hotel_name"), "hotel_id")
    p = approved_payment_rollup(payments)

    joined = (
        b.join(p, "booking_id", "left")
        .join(c.withColumnRenamed("customer_id", "c_customer_id"), names_row("customer_id", "c_customer_id"), "left")
        .join(f.withColumnRenamed("flight_id", "f_flight_id"), names_row("flight_id", "f_flight_id"), "left")
        .join(h.withColumnRenamed("hotel_id", "h_hotel_id"), names_row("hotel_id", "h_hotel_id"), "left")
    )
    base = joined.select(
        "booking_id",
        parse_iso_date(F.col("booking_date")).alias("booking_date"),
        "destination_city",
        "product_type",
        "status",
        F.col("c_customer_id").alias("customer_id"),
        "customer_name",
        F.col("country").alias("customer_country"),
        "airline",
        "hotel_name",
        "total_amount",
        "last_payment_method",
        "approved_paid_money",
    )
    return derive_booking_columns(
        base, F.coalesce(F.col("approved_paid_money"), F.lit(0).cast("decimal(38,6)"))
    )


def curated_domain_violations(t: DataFrame) -> DataFrame:
    """Counts of non-NULL values outside each closed domain of the curated table."""
    checks = {
        "product_type_domain": ("product_type", PRODUCT_TYPES),
        "status_domain": ("status", STATUSES),
        "payment_method_domain": ("last_payment_method", PAYMENT_METHODS),
    }
    return t.agg(*[
        F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(domain))).alias(name)
        for name, (col, domain) in checks.items()
    ])
