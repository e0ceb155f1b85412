"""Jobs of (spark, data folder) for ad hoc SQL, result typing and statement screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.operators import adhoc, metrics
from farecrest.plans.curation import curated_plan
from farecrest.sources.tables import Tables

# A representative assistant query: chained CTEs, an IN subquery, a UNION and
# ordinal ORDER BY, all over the curated view.
SAMPLE_ADHOC_SQL = """
WITH confirmed AS (
    SELECT destination_city, customer_id, confirmed_revenue
    FROM booking_analytics
    WHERE is_confirmed
),
by_city AS (
    SELECT destination_city, SUM(confirmed_revenue) AS revenue, COUNT(DISTINCT customer_id) AS customers
    FROM confirmed
    GROUP BY destination_city
)
SELECT destination_city, revenue, customers
FROM by_city
WHERE destination_city IN (SELECT destination_city FROM booking_analytics WHERE is_cancelled)
UNION
SELECT 'ALL DESTINATIONS', SUM(confirmed_revenue), COUNT(DISTINCT customer_id)
FROM booking_analytics
WHERE is_confirmed
ORDER BY 2 DESC, 1
"""


def adhoc_sql(spark: SparkSession, base_dir: str, sql: str = SAMPLE_ADHOC_SQL) -> DataFrame:
    """Run a read-only SELECT over the curated table registered as booking_analytics."""
    return adhoc.run_adhoc(spark, sql, curated_plan(Tables(spark, base_dir)))


# Submitted statements of every kind: long and short results, a verb, two statements, another table.
SAMPLE_STATEMENTS = (
    "SELECT booking_id, truncate(total_amount) FROM booking_analytics ORDER BY 1",
    "WITH c (k, n) AS (SELECT status, COUNT(*) FROM booking_analytics GROUP BY 1) "
    "SELECT replace(k, 'e', '_'), n FROM c ORDER BY k NULLS LAST LIMIT 3",
    "DROP TABLE booking_analytics",
    "SELECT 'x', 1 FROM booking_analytics; DELETE FROM booking_analytics",
    "SELECT name, 1 FROM payments_raw",
)


def guarded_adhoc_answers(spark: SparkSession, base_dir: str, statements: tuple[str, ...] = SAMPLE_STATEMENTS) -> DataFrame:
    """The query tool's answers to submitted statements: capped rows, or a refusal."""
    return adhoc.answer_statements(spark, list(statements), curated_plan(Tables(spark, base_dir)))


def result_typing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the product-mix report back from an all-text rendering of it.

    Every value is rendered as text the way a query service returns rows; the
    declared types bring back numbers and flags, keeping unparsable text.
    """
    mix = metrics.product_mix(curated_plan(Tables(spark, base_dir)))
    text = mix.select(
        F.col("product_type").cast("string").alias("product_type"),
        F.col("bookings").cast("string").alias("bookings"),
        F.col("booking_share_pct").cast("string").alias("booking_share_pct"),
        F.col("confirmed_revenue").cast("string").alias("confirmed_revenue"),
        F.coalesce(F.col("revenue_share_pct").cast("string"), F.lit("N/A")).alias("revenue_share_pct"),
        (F.col("confirmed_revenue") > 0).cast("string").alias("has_revenue"),
    )
    types = {"product_type": "string", "bookings": "integer", "booking_share_pct": "float",
             "confirmed_revenue": "float", "revenue_share_pct": "float", "has_revenue": "boolean"}
    return adhoc.type_result_table(text, types)


def statement_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every statement of the query log as allowed or with the first rule it breaks."""
    log = Tables(spark, base_dir).query_log
    return adhoc.screen_statements(log).select("query_id", "verdict")
