"""Value parsers and text functions on small hand-made columns, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farecrest.contract import PAYMENT_METHODS
from farecrest.functions.money import money_sum
from farecrest.functions.parsing import (parse_amount, parse_document_date, parse_domain,
                                         parse_iso_date)
from farecrest.functions.text import canonical_key, clean_text, fold


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


AMOUNTS = [
    (None, None), ("", None), ("pendiente", None), ("415", 415.0), ("EUR 96.20", 96.2), ("€ 12,310.75", 12310.75),
    ("12.310,75", 12310.75), ("\t77,5", 77.5), ("0", 0.0),
    ("1.850", 1.85), ("1,850", 1850.0), ("1.234.567", None), ("1,234,56", None), ("5-", None),
    ("(100)", 100.0), ("-20", -20.0), ("-", None), (".", None), (",", None), ("2.675", 2.68),
]


@pytest.mark.parametrize("raw,want", AMOUNTS)
def test_parse_amount(spark, raw, want):
    assert one_column(spark, [raw], parse_amount) == [want]


# Every accepted order and separator, with and without leading zeros, then texts that are no such date.
DATES = [(text.format(y=d.year, m=d.month, d=d.day), d) for d in (dt.date(2023, 2, 7), dt.date(2024, 2, 29))
         for text in ("{y}-{m:02}-{d:02}", "{d:02}/{m:02}/{y}", "{d}/{m}/{y}", "{d}-{m}-{y}", "{y}/{m}/{d}", "{d:02}.{m:02}.{y}",
                      "\t{y}-{m}-{d} ")]
DATES += [(text, None) for text in ("29/02/2023", "12/31/2023", "7 Feb 2023", "31.04.2024", "2023.02.07", "07-02-23", "0000-05-05", " ", None)]


@pytest.mark.parametrize("raw,want", DATES)
def test_parse_document_date(spark, raw, want):
    assert one_column(spark, [raw], parse_document_date) == [want]


def test_parse_iso_date_is_strict(spark):
    got = one_column(spark, ["2024-01-05", "2024-1-5", "05/01/2024", "2024-02-30", "", None],
                     parse_iso_date)
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None]


def test_canonical_key(spark):
    got = one_column(spark, ["Booking ID", "BOOKING-DATE", "customer_name", " País ",
                             "Monto.Total", "pay/status", "__x__", None, "Ñuñoa 2"],
                     canonical_key)
    assert got == ["booking_id", "booking_date", "customer_name", "pais", "monto_total",
                   "pay_status", "x", "", "nunoa_2"]


def test_parse_domain(spark):
    got = one_column(spark, ["Credit Card", "DEBIT-CARD", "cripto", None, "bank transfer"],
                     lambda c: parse_domain(c, PAYMENT_METHODS))
    assert got == ["credit_card", "debit_card", None, None, "bank_transfer"]


def test_clean_text_keeps_case_and_accents(spark):
    got = one_column(spark, ["  Gran   Vía ", "\tLima\n", "", "   ", None, "a b"], clean_text)
    assert got == ["Gran Vía", "Lima", None, None, None, "a b"]


def test_fold(spark):
    got = one_column(spark, ["Medellín", "MEDELLIN ", "Ñuñoa", "São Paulo"], fold)
    assert got == ["medellin", "medellin", "nunoa", "sao paulo"]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)], "v double")
    assert df.agg(money_sum(F.col("v"))).first()[0] == 1.0
