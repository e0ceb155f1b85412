"""Value parsers for dates, amounts and closed domains, as Spark Column functions.

Spark 4 runs with ANSI mode on, so a bad cast raises; every parser here uses
try_* functions or a guarding pattern and yields NULL for text that does not
parse, which is what the record contract asks for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from farecrest.functions.text import canonical_key, trim_unicode

# Year, month and day capture groups of the accepted document date layouts, in
# the order they are tried: Y-M-D, D/M/Y, D-M-Y, Y/M/D, D.M.Y (never month first).
DOCUMENT_DATE_LAYOUTS = (
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (1, 2, 3)),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 2, 1)),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", (3, 2, 1)),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", (1, 2, 3)),
    (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", (3, 2, 1)),
)


def _ymd_date(year: Column, month: Column, day: Column) -> Column:
    """A real calendar date from text parts, else NULL (year 0 is refused)."""
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "0000", iso.try_cast("date"))


def parse_iso_date(col: Column) -> Column:
    """Date of a strict ISO yyyy-mm-dd text; other layouts and impossible dates are NULL."""
    return F.when(col.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), col.try_cast("date"))


def parse_document_date(col: Column) -> Column:
    """Date of a document cell: the first layout that fits and gives a real date.

    Four-digit years, one- or two-digit day and month. Surrounding whitespace is
    ignored.
    """
    value = trim_unicode(col)
    tries = []
    for pattern, (y, m, d) in DOCUMENT_DATE_LAYOUTS:
        parts = {i: F.regexp_extract(value, pattern, i) for i in (1, 2, 3)}
        tries.append(F.when(value.rlike(pattern), _ymd_date(parts[y], parts[m], parts[d])))
    return F.coalesce(*tries)


def parse_amount(col: Column) -> Column:
    """Money amount of a cell such as '$1,850.00', '1.850,00', 'USD 740.50' or '(100)'.

    Only digits, ',', '.' and '-' are kept. With both separators the last one is
    the decimal mark and the other is dropped. With commas only, a comma is the
    decimal mark when at most two characters follow the last one, else commas
    are thousands separators. Dots alone are left as they are. The result is
    rounded half-up to 2 decimals; text that is not a number is NULL.
    """
    s = F.regexp_replace(col, r"[^0-9,.\-]", "")
    has_comma = F.instr(s, ",") > 0
    has_dot = F.instr(s, ".") > 0
    comma_last = s.rlike(r",[^.]*$")
    after_last_comma = F.length(F.regexp_extract(s, r",([^,]*)$", 1))
    normalized = (
        F.when(has_comma & has_dot & comma_last,
               F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", "."))
        .when(has_comma & has_dot, F.regexp_replace(s, ",", ""))
        .when(has_comma & (after_last_comma <= 2), F.regexp_replace(s, ",", "."))
        .when(has_comma, F.regexp_replace(s, ",", ""))
        .otherwise(s)
    )
    number = F.when(normalized.rlike(r"^-?(\d+\.?\d*|\.\d+)$"),
                    normalized.try_cast("double"))
    return F.round(number, 2)


def parse_domain(col: Column, allowed: Iterable[str]) -> Column:
    """Canonical key of the value when it belongs to the closed domain, else NULL."""
    key = canonical_key(col)
    return F.when(key.isin(list(allowed)), key)
