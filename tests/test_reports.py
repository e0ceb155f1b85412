"""Each business report against its own SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from farecrest.plans import booking_reports
from farecrest.plans.sql import available, report_sql

from conftest import duckdb_rows, same_rows

REPORTS = [n for n in available() if hasattr(booking_reports, n)]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_report_sql(spark, medium_dir, name):
    got = [tuple(r) for r in getattr(booking_reports, name)(spark, medium_dir).collect()]
    want = duckdb_rows(medium_dir, report_sql(name))
    ok, why = same_rows(got, want)
    assert ok, why


def test_curated_table_matches_report_sql(spark, medium_dir):
    from farecrest.plans.curation import curated_plan
    from farecrest.sources.tables import Tables

    got = [tuple(r) for r in curated_plan(Tables(spark, medium_dir)).collect()]
    want = duckdb_rows(medium_dir, report_sql("curated_bookings"))
    ok, why = same_rows(got, want)
    assert ok, why


def test_revenue_groups_add_up(spark, medium_dir):
    total = booking_reports.confirmed_revenue_total(spark, medium_dir).first()["confirmed_revenue"]
    groups = booking_reports.revenue_by_product(spark, medium_dir).collect()
    assert abs(sum(r["confirmed_revenue"] for r in groups) - total) < 0.01


def test_approx_customers_within_five_percent(spark, medium_dir):
    exact = {r["customer_country"]: r["customers"]
             for r in booking_reports.customers_by_country(spark, medium_dir).collect()}
    approx = {r["customer_country"]: r["customers"]
              for r in booking_reports.approx_customers_by_country(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    for country, n in exact.items():
        if n <= 100:
            assert approx[country] == n
        else:
            assert abs(approx[country] - n) <= 0.05 * n
