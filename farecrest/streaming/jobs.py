"""Structured Streaming jobs: staged-record merge, document intake, error and metric windows.

Every job reads files with a declared schema (names starting with ``_`` or
``.`` are skipped by Spark's file source), keeps its progress in a checkpoint
folder, and writes through ``foreachBatch``. ``foreachBatch`` is at-least-once;
the sinks make a replayed micro-batch harmless:

* the merge is insert-only and drops ids already in the table, so a replay adds nothing;
* windowed counts are kept as Spark state and each micro-batch replaces the
  result table with the complete current counts, so a replay rewrites the same rows.

A source is one table: a folder of Parquet files, or a single file. A stream with ``availableNow`` processes what is there and stops; running it
again with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.contract import STAGED_SCHEMA
from farecrest.operators import observability as obs
from farecrest.plans.curation import merge_into_curated
from farecrest.plans.intake import ingest_documents
from farecrest.sources.tables import ARRIVALS_SCHEMA, LOG_EVENTS_SCHEMA, METRIC_POINTS_SCHEMA


def _run(query_builder, checkpoint: str):
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _file_stream(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    """Parquet files arriving in the table at ``path``, a folder or a single file.

    Spark streams a single file only when a pattern names it, so the last
    character is given as one.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_staged_merge(spark: SparkSession, records_path: str, curated_path: str,
                        checkpoint: str, max_files: int | None = None) -> None:
    """Merge staged records arriving as Parquet files into the curated table.

    Each micro-batch is one insert-only merge (with its audit and, when rows
    are added, a backup); a restart or replay adds no row.
    """
    records = _file_stream(spark, STAGED_SCHEMA, records_path, max_files)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_into_curated(batch.sparkSession, curated_path, batch)

    _run(records.writeStream.foreachBatch(merge_batch), checkpoint)


def stream_document_intake(spark: SparkSession, arrivals_path: str, documents: DataFrame,
                           curated_path: str, work_dir: str, checkpoint: str,
                           max_files: int | None = None) -> None:
    """Continuous intake: each micro-batch of arrivals is extracted, normalized and merged.

    ``documents`` is the archive of OCR responses the runs are looked up in.
    Bad documents get ledger rows and never stop the stream; repeated events
    for a run add nothing to the table.
    """
    arrivals = _file_stream(spark, ARRIVALS_SCHEMA, arrivals_path, max_files)

    def ingest_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_documents(batch.sparkSession, curated_path, batch, documents, work_dir)

    _run(arrivals.writeStream.foreachBatch(ingest_batch), checkpoint)


def _replace_table(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_error_counts(spark: SparkSession, logs_path: str, out_path: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Hourly error-line counts per log group, kept up to date as log lines stream in.

    Error lines are deduplicated by event id in streaming state (only error
    lines' ids are kept), and counted in their own hour however late they arrive.
    """
    logs = _file_stream(spark, LOG_EVENTS_SCHEMA, logs_path, max_files)
    errors = logs.filter(obs.is_error_line(F.col("message"))).dropDuplicates(["event_id"])
    counts = errors.groupBy(F.date_trunc("hour", "ts").alias("hour"), "log_group").agg(
        F.count(F.lit(1)).alias("errors"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_table(out_path)),
         checkpoint)


def stream_metric_windows(spark: SparkSession, points_path: str, out_path: str, checkpoint: str,
                          max_files: int | None = None) -> None:
    """Five-minute counter sums kept up to date as metric points stream in, late ones included."""
    points = _file_stream(spark, METRIC_POINTS_SCHEMA, points_path, max_files)
    sums = obs.metric_window_sums(points)
    _run(sums.writeStream.outputMode("complete").foreachBatch(_replace_table(out_path)),
         checkpoint)
