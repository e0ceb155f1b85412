"""Business metrics over the curated booking table.

Each function takes the curated table ``t`` and returns a small DataFrame.
Grouping happens with partial (map-side) aggregation, so a hot group such as
the corporate customer is combined inside each task before the shuffle.
Money sums are exact (see ``farecrest.functions.money``). Group values compare
exactly; NULL forms a group of its own, as Spark's groupBy does.

Ranked outputs order by the measure and then by the group value with NULL
last, so ties always resolve the same way. Ranks over all groups are computed
on the aggregated result, whose size is the number of distinct group values
(countries, destinations), not the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecrest.functions.money import as_money, money_sum, money_sum_rounded
from farecrest.functions.text import fold


def _rank_all(df: DataFrame, *order: Column) -> DataFrame:
    """Number the aggregated groups 1..n in the given order."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k groups in the given order, numbered from 1 (a top-k, not a full sort)."""
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def confirmed_revenue(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """SUM(confirmed_revenue) and bookings, overall or grouped by ``by``."""
    aggs = [money_sum(F.col("confirmed_revenue")).alias("confirmed_revenue"),
            F.count(F.lit(1)).alias("bookings")]
    return t.groupBy(*(by or [])).agg(*aggs)


def top_destinations(t: DataFrame, k: int = 10) -> DataFrame:
    """The k destinations with the most confirmed revenue, ranked from 1."""
    grouped = confirmed_revenue(t, ["destination_city"])
    top = _top(grouped, k, F.desc("confirmed_revenue"), F.asc_nulls_last("destination_city"))
    return top.select(F.col("rank").cast("int"), "destination_city", "confirmed_revenue")


def revenue_by_product(t: DataFrame) -> DataFrame:
    """Confirmed revenue and bookings per product type; the groups add up to the total."""
    return confirmed_revenue(t, ["product_type"]).select(
        "product_type", "confirmed_revenue", "bookings")


def booking_counts(t: DataFrame) -> DataFrame:
    """Bookings overall, cancelled, confirmed, and the rest (pending, NULL, other)."""
    counts = t.agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if("is_cancelled").alias("cancelled"),
        F.count_if("is_confirmed").alias("confirmed"),
    )
    return counts.withColumn("other", F.col("bookings") - F.col("cancelled") - F.col("confirmed"))


def booking_count(t: DataFrame, where: Column | None = None) -> DataFrame:
    """Bookings matching an optional condition."""
    rows = t if where is None else t.filter(where)
    return rows.agg(F.count(F.lit(1)).alias("bookings"))


def cancellation_rate(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Cancelled × 100 over all bookings (pending included), overall or grouped."""
    counts = t.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if("is_cancelled").alias("cancelled"),
    )
    return counts.withColumn(
        "cancellation_rate_pct",
        F.try_divide(F.col("cancelled") * 100.0, F.col("bookings")).cast("double"),
    )


def payment_coverage(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean per-booking coverage and global coverage (sum approved × 100 / sum total).

    The two differ: the first weighs every booking alike, the second by value.
    Global coverage is NULL when the total sum is 0 or NULL.
    """
    sums = t.groupBy(*(by or [])).agg(
        F.avg("payment_coverage_pct").alias("avg_coverage_pct"),
        F.sum(as_money(F.col("approved_paid_amount"))).alias("_approved"),
        F.sum(as_money(F.col("total_amount"))).alias("_total"),
    )
    global_pct = F.when(
        F.col("_total") != 0,
        F.col("_approved").cast("double") * 100.0 / F.col("_total").cast("double"),
    )
    return sums.withColumn("global_coverage_pct", global_pct).drop("_approved", "_total")


def outstanding_balance(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """SUM(payment_gap) over confirmed bookings; overpayments net off."""
    return t.filter("is_confirmed").groupBy(*(by or [])).agg(
        money_sum(F.col("payment_gap")).alias("outstanding"),
        F.count(F.lit(1)).alias("bookings"),
    )


def average_ticket(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean booked value of confirmed bookings (NULL totals skipped)."""
    return t.filter("is_confirmed").groupBy(*(by or [])).agg(
        F.avg(as_money(F.col("total_amount"))).cast("double").alias("average_ticket"),
        F.count(F.lit(1)).alias("bookings"),
    )


def customers_by_country(t: DataFrame) -> DataFrame:
    """Exact distinct customers per country, ranked by count then country (NULL last)."""
    counts = (
        t.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_country")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    ranked = _rank_all(counts, F.desc("customers"), F.asc_nulls_last("customer_country"))
    return ranked.select("customer_country", "customers", F.col("rank").cast("int"))


def customer_count(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact distinct customers, overall or grouped."""
    return (
        t.filter(F.col("customer_id").isNotNull())
        .groupBy(*(by or []))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def approx_customers_by_country(t: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per country from mergeable HLL sketches.

    A sketch with 2^14 buckets has about 0.8% standard error, so 5% is several
    standard deviations; small groups stay in the sketch's exact list mode.
    Memory per group is fixed, whatever the number of customers.
    """
    sketches = (
        t.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_country")
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
    )
    return sketches.select(
        "customer_country", F.hll_sketch_estimate("_sketch").cast("double").alias("customers"))


def financial_totals(t: DataFrame) -> DataFrame:
    """Booked, confirmed and collected money and mean coverage, rounded to 2 decimals."""
    return t.agg(
        money_sum_rounded(F.col("total_amount")).alias("booked_total"),
        money_sum_rounded(F.col("confirmed_revenue")).alias("confirmed_revenue"),
        money_sum_rounded(F.col("approved_paid_amount")).alias("approved_paid"),
        F.round(F.avg("payment_coverage_pct"), 2).alias("avg_coverage_pct"),
    )


def status_distribution(t: DataFrame) -> DataFrame:
    """Bookings per status."""
    return t.groupBy("status").agg(F.count(F.lit(1)).alias("bookings"))


def destination_distribution(t: DataFrame) -> DataFrame:
    """Bookings per destination city; 'Lima' and 'Lima ' are different groups."""
    return t.groupBy("destination_city").agg(F.count(F.lit(1)).alias("bookings"))


def revenue_by_period(t: DataFrame, grain: str = "month") -> DataFrame:
    """Confirmed revenue and bookings by 'year', 'month' (year and month) or 'month_of_year'."""
    keys = {
        "year": ["booking_year"],
        "month": ["booking_year", "booking_month"],
        "month_of_year": ["booking_month"],
    }[grain]
    return confirmed_revenue(t, keys).select(*keys, "confirmed_revenue", "bookings")


def payment_method_usage(t: DataFrame) -> DataFrame:
    """Bookings per final approved payment method (NULL, meaning none, left out)."""
    return (
        t.filter(F.col("last_payment_method").isNotNull())
        .groupBy("last_payment_method")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def bookings_per_customer(t: DataFrame) -> DataFrame:
    """Bookings, confirmed revenue and first booking date per customer."""
    return (
        t.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            money_sum(F.col("confirmed_revenue")).alias("confirmed_revenue"),
            F.min("booking_date").alias("first_booking"),
        )
    )


def product_mix(t: DataFrame) -> DataFrame:
    """Each product type's share of bookings and of confirmed revenue, in percent.

    The overall totals come from a window over the few product groups.
    """
    grouped = t.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(as_money(F.col("confirmed_revenue"))).alias("_revenue"),
    )
    everything = Window.partitionBy()
    all_bookings = F.sum("bookings").over(everything)
    all_revenue = F.sum("_revenue").over(everything)
    return grouped.select(
        "product_type",
        "bookings",
        (F.col("bookings") * 100.0 / all_bookings).cast("double").alias("booking_share_pct"),
        F.col("_revenue").cast("double").alias("confirmed_revenue"),
        F.when(all_revenue != 0,
               F.col("_revenue").cast("double") * 100.0 / all_revenue.cast("double"))
        .alias("revenue_share_pct"),
    )


def supplier_breakdown(t: DataFrame, supplier: str) -> DataFrame:
    """Bookings, confirmed revenue and mean coverage per airline or hotel name.

    Bookings without that supplier are left out.
    """
    if supplier not in ("airline", "hotel_name"):
        raise ValueError("supplier must be 'airline' or 'hotel_name'")
    return (
        t.filter(F.col(supplier).isNotNull())
        .groupBy(supplier)
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            money_sum(F.col("confirmed_revenue")).alias("confirmed_revenue"),
            F.avg("payment_coverage_pct").alias("avg_coverage_pct"),
        )
    )


def collection_exceptions(t: DataFrame) -> DataFrame:
    """Receivables (confirmed, gap > 0) and refund candidates (cancelled, money approved)."""
    receivable = F.col("is_confirmed") & (F.col("payment_gap") > 0)
    refund = F.col("is_cancelled") & (F.col("approved_paid_amount") > 0)
    labelled = t.select(
        "booking_id",
        F.when(receivable, F.lit("receivable")).when(refund, F.lit("refund_candidate"))
        .alias("exception"),
        F.when(receivable, F.col("payment_gap")).when(refund, F.col("approved_paid_amount"))
        .alias("amount"),
        "customer_id",
        "destination_city",
    )
    return labelled.filter(F.col("exception").isNotNull())


def distinct_values(t: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of an open-domain column, exactly as stored, with counts."""
    return t.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("bookings"))


def text_lookup(t: DataFrame, col: str, value: str | None = None,
                prefix: str | None = None) -> DataFrame:
    """Rows whose column matches a value or a prefix regardless of accents and case.

    ``match`` says which one matched; an exact value match wins over a prefix.
    """
    folded = fold(F.col(col))
    is_value = folded == fold(F.lit(value)) if value is not None else F.lit(False)
    is_prefix = folded.startswith(fold(F.lit(prefix))) if prefix is not None else F.lit(False)
    label = F.when(is_value, F.lit("value")).when(is_prefix, F.lit("prefix"))
    return t.select("booking_id", col, label.alias("match")).filter(F.col("match").isNotNull())


def cohort(t: DataFrame, id_prefix: str) -> DataFrame:
    """Rows of one intake batch, selected by a case-sensitive booking id prefix."""
    return t.filter(F.col("booking_id").startswith(id_prefix))


def cohort_rows(t: DataFrame, id_prefix: str) -> DataFrame:
    """A batch's rows for row-by-row checking, coverage rounded half-up to 2 decimals."""
    return cohort(t, id_prefix).select(
        "booking_id", "destination_city", "product_type", "status", "total_amount",
        "approved_paid_amount", "payment_gap",
        F.round(F.col("payment_coverage_pct"), 2).alias("coverage_pct"),
        "last_payment_method",
    )


def cohort_totals(t: DataFrame, id_prefix: str) -> DataFrame:
    """Row count and rounded money totals of a batch (sums NULL when nothing matches)."""
    return cohort(t, id_prefix).agg(
        F.count(F.lit(1)).alias("rows"),
        *[money_sum_rounded(F.col(c)).alias(c) for c in
          ("total_amount", "confirmed_revenue", "approved_paid_amount", "payment_gap")],
    )


def cohort_unpaid(t: DataFrame, id_prefix: str) -> DataFrame:
    """A batch's bookings without any approved payment method."""
    return (
        cohort(t, id_prefix)
        .filter(F.col("last_payment_method").isNull())
        .select("booking_id", "status", "payment_gap")
    )


def customer_pair_count(t: DataFrame) -> DataFrame:
    """Ordered pairs of bookings sharing a customer, without materializing the pairs.

    A self-join on customer_id would emit n² rows for a customer with n
    bookings; counting per customer and summing n² gives the same number with
    one partially aggregated shuffle.
    """
    per_customer = (
        t.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0))
                            .cast("bigint").alias("pairs"))


CUBE_DIMENSIONS = ("destination_city", "product_type", "customer_country", "booking_year")


# Pairs of customer and finest group that one task sorts at a time, about.
PAIRS_PER_TASK = 500_000


def first_of_customer(t: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Per finest group, how many customers it has that no earlier group of a coarser grouping had.

    Column ``first_<k>`` is for the grouping whose ``grouping_id`` is k. Added up over the finest
    groups inside one of its groups, it gives that group's distinct customers.
    """
    tasks = max(t.sparkSession.sparkContext.defaultParallelism, 1 + t.count() // PAIRS_PER_TASK)
    pairs = t.where("customer_id IS NOT NULL").select("customer_id", *dimensions).distinct().repartition(tasks, "customer_id")
    flags = {}
    for k in range(2 ** len(dimensions)):
        inside = [d for i, d in enumerate(reversed(dimensions)) if not k >> i & 1]
        rest = [d for d in dimensions if d not in inside]
        own = Window.partitionBy("customer_id", *inside).orderBy(*rest or ["customer_id"])
        flags[f"first_{k}"] = (F.row_number().over(own) == 1).cast("int")
    return pairs.select(*dimensions, *[f.alias(c) for c, f in flags.items()]).groupBy(*dimensions).agg(
        *[F.sum(c).alias(c) for c in flags])


def metrics_cube(t: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS) -> DataFrame:
    """All standing metrics for every combination of ``dimensions``, totals included.

    ``grouped_by`` names the dimensions of a row's grouping, so a NULL value in one of them
    differs from a total over it. Bookings and customers are added up per finest group first:
    only these sums are copied for each of the groupings, never a row per customer. An empty
    table gives no rows.
    """
    confirmed = F.col("is_confirmed")
    sums = t.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_cancelled").alias("cancelled"),
        F.sum(as_money(F.col("confirmed_revenue"))).alias("revenue"),
        F.sum("payment_coverage_pct").alias("coverage"), F.count("payment_coverage_pct").alias("covered"),
        F.sum(as_money(F.col("approved_paid_amount"))).alias("approved"),
        F.sum(as_money(F.col("total_amount"))).alias("total"),
        F.sum(F.when(confirmed, as_money(F.col("payment_gap")))).alias("gap"),
        F.sum(F.when(confirmed, as_money(F.col("total_amount")))).alias("tickets"),
        F.count(F.when(confirmed, F.col("total_amount"))).alias("ticketed"))
    parts = sums.unionByName(first_of_customer(t, dimensions), allowMissingColumns=True)

    def double_sum(name: str) -> Column:
        return F.sum(name).cast("double")

    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    customers = F.coalesce(*[F.when(F.grouping_id() == k, F.sum(f"first_{k}")) for k in range(2 ** len(dimensions))], F.lit(0))
    return parts.cube(*dimensions).agg(
        named.alias("grouped_by"),
        F.sum("n").alias("bookings"),
        customers.cast("bigint").alias("customers"),
        double_sum("revenue").alias("confirmed_revenue"),
        (F.sum("cancelled") * F.lit(100.0) / F.sum("n")).cast("double").alias("cancellation_rate_pct"),
        F.try_divide(F.sum("coverage"), F.sum("covered")).alias("avg_coverage_pct"),
        F.try_divide(double_sum("approved") * 100.0, double_sum("total")).alias("global_coverage_pct"),
        F.round(F.sum("gap"), 2).cast("double").alias("outstanding"),
        F.try_divide(double_sum("tickets"), F.sum("ticketed")).alias("average_ticket"),
    ).select("grouped_by", *dimensions, "bookings", "customers", "confirmed_revenue", "cancellation_rate_pct",
             "avg_coverage_pct", "global_coverage_pct", "outstanding", "average_ticket")
