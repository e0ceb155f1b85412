"""Exact money arithmetic over double columns.

Money is stored as double, but summing doubles gives results that depend on
the order rows arrive in. Sums here run in decimal, which is exact and
order-independent, and are cast back to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision: up to 10^22 with 6 decimals per value; a sum widens to 38 digits.
MONEY_DECIMAL = "decimal(28,6)"


def as_money(col: Column) -> Column:
    """The value as an exact decimal."""
    return col.cast(MONEY_DECIMAL)


def money_sum(col: Column) -> Column:
    """Exact SUM of a double money column (NULLs skipped), returned as double."""
    return F.sum(as_money(col)).cast("double")


def money_round(col: Column, digits: int = 2) -> Column:
    """Round half-up on the decimal value, as a double."""
    return F.round(as_money(col), digits).cast("double")


def money_sum_rounded(col: Column, digits: int = 2) -> Column:
    """Exact SUM rounded half-up, for reports."""
    return F.round(F.sum(as_money(col)), digits).cast("double")
