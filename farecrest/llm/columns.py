"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.sources.tables import table_path

# ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OTHER_UPPER = r"[\p{javaUpperCase}\p{Lt}&&[^\x00-\x7F]]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, with the columns it has."""
    return spark.read.parquet(table_path(base_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy an expression to every place that uses it, also into
    functions that run per array element; a lambda variable cannot be copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The blank-separated words of a text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def lower_ascii(text: Column) -> Column:
    """A text with A-Z in lower case and all else as it is.

    Lower-casing everything is faster and the same for the many texts that have no
    other capital letter.
    """
    return F.when(text.rlike(_OTHER_UPPER), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))


def compared_words(text: Column) -> Column:
    """Words of a text for comparison: ASCII letters in lower case, digits, and all beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def covered(spans: Column) -> Column:
    """Number of positions inside any of the ``(start, end)`` structs, sorted by start."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("until"), F.lit(0).alias("total")),
        lambda acc, s: F.struct(
            F.greatest(acc["until"], s["end"]).alias("until"),
            (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["until"]))).alias("total")),
        lambda acc: acc["total"])
