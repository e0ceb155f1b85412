"""Staged records and quarantined rows as JSON Lines.

Every write adds one folder, ``batch=<UTC time>``, whose rows name their run.
Readers take each run from the last batch that has it, so rerunning a document
replaces only that run, and the number of files does not grow with the runs.
Rejected rows go to a separate quarantine folder that the record reader never reads.

Spark's file listing skips names starting with ``_`` or ``.``, so commit
markers and half-written temporary files are never read as records.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.contract import RECORD_FIELDS, STAGED_SCHEMA
from farecrest.sources.curated import FileSystem

# JSON output cuts timestamps to milliseconds unless told otherwise.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def new_batch(path: str) -> str:
    """The folder of a new batch under ``path``; later ones sort after it."""
    return f"{path}/batch={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


def latest_of_runs(spark: SparkSession, df: DataFrame, path: str, run: str = "run_id") -> DataFrame:
    """Of ``df``, read from the batches under ``path``, each run's rows of its last batch, and rows without a run."""
    if sum(d.startswith("batch=") for d in FileSystem(spark, path).list_dirs(path)) < 2:
        return df
    last = df.groupBy(F.col(run).alias("_run")).agg(F.max("batch").alias("_last"))
    return df.join(last, F.col(run) == F.col("_run"), "left").where("_last IS NULL OR batch = _last").drop("_run", "_last")


def read_staged_records(spark: SparkSession, path: str) -> DataFrame:
    """Read staged JSON Lines with the declared schema.

    An unreadable line becomes a row of NULLs, which the merge counts and
    drops (its booking id is NULL).
    """
    rows = (
        spark.read.schema(STAGED_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .json(path)
    )
    return latest_of_runs(spark, rows, path).select(*[f.name for f in STAGED_SCHEMA.fields])


def write_staged_records(records: DataFrame, path: str) -> str:
    """Write accepted records as UTF-8 JSON Lines; returns the folder of this batch.

    Only the runs present in ``records`` are replaced.
    """
    batch = new_batch(path)
    (
        records.select("run_id", "row_no", "staged_at", *RECORD_FIELDS)
        .write.option("encoding", "UTF-8")
        .option("timestampFormat", MICROSECONDS)
        .json(batch)
    )
    return batch


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write rejected rows (reason and raw values) to the quarantine folder; only their runs are replaced."""
    rejects.write.json(new_batch(path))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined rows back."""
    schema = "run_id string, row_no int, reason string, missing array<string>, raw map<string,string>"
    df = latest_of_runs(spark, spark.read.schema(schema).json(path), path)
    return df.select("run_id", "row_no", "reason", "missing", "raw").withColumn(
        "row_no", F.col("row_no").cast("int"))
