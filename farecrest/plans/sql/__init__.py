"""SQL (DuckDB dialect) stating what each report returns, used to test the reports.

Each file states what one report returns, over the raw tables registered as
views under their names. Files that read ``booking_analytics`` get the curated
table's own SQL prepended as a common table expression.
"""

from __future__ import annotations

from importlib import resources

CURATED_VIEW = "booking_analytics"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have SQL of their own."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "curated_bookings.sql")


def report_sql(name: str) -> str:
    """Runnable SQL of one report."""
    body = _read(name)
    if CURATED_VIEW in body and name != "curated_bookings":
        return f"WITH {CURATED_VIEW} AS (\n{_read('curated_bookings')}\n)\n{body}"
    return body
