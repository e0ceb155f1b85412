"""Business reports over the curated table, each a job of (spark, data folder).

Every report builds the curated table from the raw entity tables in the folder
as one lazy plan and aggregates it; the optimizer drops the joins a report
does not need (a revenue report never touches customers, flights or hotels).
Against a published table, call the functions of ``farecrest.operators.metrics``
on ``read_curated(...)`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.operators import curate, metrics
from farecrest.plans.curation import curated_plan
from farecrest.sources.tables import Tables

# Default parameters of the parameterized reports.
DESTINATION_LOOKUP_VALUE = "medellin"
DESTINATION_LOOKUP_PREFIX = "san"


def _t(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated_plan(Tables(spark, base_dir))


def confirmed_revenue_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total confirmed revenue and the number of bookings."""
    return metrics.confirmed_revenue(_t(spark, base_dir))


def top_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten destinations with the most confirmed revenue."""
    return metrics.top_destinations(_t(spark, base_dir), 10)


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed revenue and bookings per product type."""
    return metrics.revenue_by_product(_t(spark, base_dir))


def booking_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, cancelled, confirmed and other."""
    return metrics.booking_counts(_t(spark, base_dir))


def cancellation_rate_by_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancelled share of all bookings per destination."""
    return metrics.cancellation_rate(_t(spark, base_dir), ["destination_city"]).select(
        "destination_city", "bookings", "cancelled", "cancellation_rate_pct")


def payment_coverage_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and global payment coverage per product type."""
    return metrics.payment_coverage(_t(spark, base_dir), ["product_type"]).select(
        "product_type", "avg_coverage_pct", "global_coverage_pct")


def outstanding_balance_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money still owed on confirmed bookings per customer country."""
    return metrics.outstanding_balance(_t(spark, base_dir), ["customer_country"]).select(
        "customer_country", "outstanding", "bookings")


def average_ticket_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean booked value of confirmed bookings per product type."""
    return metrics.average_ticket(_t(spark, base_dir), ["product_type"]).select(
        "product_type", "average_ticket", "bookings")


def customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct customers per country, ranked."""
    return metrics.customers_by_country(_t(spark, base_dir))


def approx_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated distinct customers per country."""
    return metrics.approx_customers_by_country(_t(spark, base_dir))


def financial_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked, confirmed and collected money and mean coverage, rounded."""
    return metrics.financial_totals(_t(spark, base_dir))


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per status."""
    return metrics.status_distribution(_t(spark, base_dir))


def destination_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per destination city."""
    return metrics.destination_distribution(_t(spark, base_dir))


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed revenue and bookings per calendar month."""
    return metrics.revenue_by_period(_t(spark, base_dir), "month")


def payment_method_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per final approved payment method."""
    return metrics.payment_method_usage(_t(spark, base_dir))


def bookings_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, confirmed revenue and first booking per customer."""
    return metrics.bookings_per_customer(_t(spark, base_dir))


def product_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of bookings and of confirmed revenue per product type."""
    return metrics.product_mix(_t(spark, base_dir))


def airline_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, revenue and coverage per airline."""
    return metrics.supplier_breakdown(_t(spark, base_dir), "airline")


def hotel_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, revenue and coverage per hotel name."""
    return metrics.supplier_breakdown(_t(spark, base_dir), "hotel_name")


def collection_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivables and refund candidates."""
    return metrics.collection_exceptions(_t(spark, base_dir))


def distinct_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct destination names as stored, with booking counts."""
    return metrics.distinct_values(_t(spark, base_dir), "destination_city")


def destination_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings whose destination matches 'medellin' or starts with 'san', ignoring accents."""
    return metrics.text_lookup(_t(spark, base_dir), "destination_city",
                               DESTINATION_LOOKUP_VALUE, DESTINATION_LOOKUP_PREFIX)


def customer_self_join_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs of bookings by the same customer."""
    return metrics.customer_pair_count(_t(spark, base_dir))


def orphan_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings with a NULL or unknown customer."""
    tables = Tables(spark, base_dir)
    return curate.orphan_bookings(tables.bookings, tables.customers)


def golden_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top destination, cancellations, revenue by product and the top country, in one row.

    Four small aggregates over the same pruned plan, gathered into one row.
    """
    t = _t(spark, base_dir).select(
        "destination_city", "confirmed_revenue", "is_cancelled", "product_type",
        "customer_id", "customer_country")
    top = metrics.top_destinations(t, 1).select(
        F.col("destination_city").alias("top_destination"),
        F.col("confirmed_revenue").alias("top_destination_revenue"))
    counts = metrics.cancellation_rate(t).select("cancelled", "cancellation_rate_pct")
    products = metrics.revenue_by_product(t)
    by_product = products.agg(*[
        F.coalesce(F.max(F.when(F.col("product_type") == p, F.col("confirmed_revenue"))),
                   F.lit(0.0)).alias(f"revenue_{p}")
        for p in ("flight", "hotel", "package")
    ])
    country = metrics.customers_by_country(t).filter("rank = 1").select(
        F.col("customer_country").alias("top_country"),
        F.col("customers").alias("top_country_customers"))
    parts = {"top": top, "counts": counts, "products": by_product, "country": country}
    tagged = None
    for tag, part in parts.items():
        part = part.withColumn("_part", F.lit(tag))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    columns = [c for part in parts.values() for c in part.columns]
    return tagged.agg(*[
        F.max(F.when(F.col("_part") == tag, F.col(c))).alias(c)
        for tag, part in parts.items() for c in part.columns
    ]).select(*columns)


def metrics_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every standing metric for each combination of destination, product, country and year."""
    return metrics.metrics_cube(_t(spark, base_dir))
