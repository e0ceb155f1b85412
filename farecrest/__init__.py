"""Booking ingestion and analytics as Spark DataFrame jobs.

Builds the curated booking table from raw exports, rebuilds and normalizes
tables from OCR blocks, merges new records insert-only, and answers business,
data-quality and operations questions over the result.
"""

__version__ = "0.1.0"
