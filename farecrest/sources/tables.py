"""Declared schemas of the intake and operations tables, and a loader.

Every table is read with its declared schema so a changed file fails loudly
instead of silently re-typing a column; Parquet still prunes columns and
pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farecrest.contract import ENTITY_SCHEMAS, STAGED_SCHEMA

RELATIONSHIP = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ids", T.ArrayType(T.StringType())),
])
BLOCK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("block_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("column_index", T.IntegerType()),
    T.StructField("selection_status", T.StringType()),
    T.StructField("relationships", T.ArrayType(RELATIONSHIP)),
])
# One archived OCR response per row; block ids are unique within a document only.
OCR_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("etag", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("archived_at", T.TimestampType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("blocks", T.ArrayType(BLOCK)),
])
# Object-created notifications; the body is JSON text.
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
LOG_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("log_group", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("init_duration_ms", T.DoubleType()),
    T.StructField("max_memory_bytes", T.LongType()),
])
METRIC_POINTS_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("dims", T.MapType(T.StringType(), T.StringType())),
    T.StructField("value", T.DoubleType()),
])
OBJECT_LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("size", T.LongType()),
])
QUERY_LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("sql_text", T.StringType()),
])
# One row per processing attempt of a document run.
RUN_LEDGER_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("inserted", T.LongType()),
])
# Log lines of the merge jobs; a job run is one execution.
MERGE_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("job_run", T.StringType()),
    T.StructField("message", T.StringType()),
])

TABLE_SCHEMAS = {
    **ENTITY_SCHEMAS,
    "booking_records": STAGED_SCHEMA,
    "ocr_documents": OCR_DOCUMENTS_SCHEMA,
    "arrivals": ARRIVALS_SCHEMA,
    "log_events": LOG_EVENTS_SCHEMA,
    "metric_points": METRIC_POINTS_SCHEMA,
    "object_listing": OBJECT_LISTING_SCHEMA,
    "query_log": QUERY_LOG_SCHEMA,
    "run_ledger": RUN_LEDGER_SCHEMA,
    "merge_log": MERGE_LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return load_table(self.spark, self.base_dir, name)
