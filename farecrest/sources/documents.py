"""Input documents and archived OCR responses.

Documents are selected by extension in any case; Spark's ``pathGlobFilter``
is case-sensitive, so the filter runs on the lower-cased path instead.
Raw OCR responses are archived per run before they are interpreted, so any
run can be replayed from the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.operators.extract import DOCUMENT_EXTENSIONS, is_document, last_extension
from farecrest.sources.staged import MICROSECONDS, latest_of_runs, new_batch
from farecrest.sources.tables import OCR_DOCUMENTS_SCHEMA

# An archived batch is split by run into this many folders, so replaying one run reads one of them.
ARCHIVE_SLICES = 32


def _slice(run_id: Column) -> Column:
    return F.crc32(run_id) % ARCHIVE_SLICES


def scan_listing(listing: DataFrame, prefix: str, extensions=DOCUMENT_EXTENSIONS) -> DataFrame:
    """Entries of a storage listing under ``prefix`` (case-sensitive) that are documents."""
    under = listing.filter(F.col("path").startswith(prefix))
    return under.filter(is_document(F.col("path"), extensions)).select(
        "path", last_extension(F.col("path")).alias("extension"), "size", "modified")


def scan_documents(spark: SparkSession, path: str, extensions=DOCUMENT_EXTENSIONS) -> DataFrame:
    """Document files under ``path`` as (path, modificationTime, length, content)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.filter(is_document(F.col("path"), extensions))


def archive_blocks(documents: DataFrame, path: str) -> None:
    """Keep the raw OCR responses before interpreting them.

    Archiving a run again replaces only that run's response.
    """
    (documents.withColumn("slice", _slice(F.col("etag")))
     .repartition("slice")
     .write.partitionBy("slice").option("timestampFormat", MICROSECONDS).json(new_batch(path)))


def read_blocks(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Replay archived OCR responses with their declared schema; for one run only its slice is read."""
    df = spark.read.schema(OCR_DOCUMENTS_SCHEMA).json(path)
    if run_id is not None:
        number = spark.range(1).select(_slice(F.lit(run_id))).first()[0]
        df = df.where((F.col("slice") == number) & (F.col("etag") == run_id))
    return latest_of_runs(spark, df, path, "etag").select(*[f.name for f in OCR_DOCUMENTS_SCHEMA.fields])
