"""Each data-quality check is shown a small table, made up here, that breaks its rule."""

from __future__ import annotations

import datetime as dt

from farecrest.operators import quality

SCHEMA = ("booking_id string, booking_date date, status string, is_confirmed boolean, is_cancelled boolean, "
          "product_type string, airline string, hotel_name string, customer_name string, last_payment_method string")
DAY = dt.date(2026, 3, 1)
ROWS = [
    ("K1", DAY, "confirmed", True, False, "flight", "Andes Air", None, "Ana", "cash"),
    ("K1", None, "cancelled", True, True, "flight", "Andes Air", "Hotel Sol", None, None),
    (None, dt.date(2026, 1, 9), None, False, False, "hotel", "Andes Air", None, "Leo", None),
    ("K2", DAY, "pending", False, False, None, None, None, None, "wallet"),
]


def test_checks_report_broken_rows(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert quality.check_key_unique(table).first().asDict() == {
        "rows": 4, "distinct_ids": 2, "null_ids": 1, "repeated_ids": 1, "passed": False}
    assert tuple(quality.check_date_range(table).first()) == (dt.date(2026, 1, 9), DAY, 1)
    assert quality.check_flag_coherence(table).first()["incoherent"] == 1
    assert tuple(quality.check_supplier_coherence(table).first()) == (2, 1)
    assert quality.null_profile(table).first().asDict() == {
        "rows": 4, "null_airline": 1, "null_hotel_name": 3, "null_customer_name": 2, "null_last_payment_method": 2}


def test_checks_pass_on_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.check_key_unique(empty).first()["passed"]
    assert tuple(quality.check_date_range(empty).first()) == (None, None, 0)
    assert quality.check_flag_coherence(empty).first()["incoherent"] == 0
