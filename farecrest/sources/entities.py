"""Raw entity exports as CSV files with a header row and a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farecrest.contract import ENTITY_SCHEMAS


def read_raw_csv(spark: SparkSession, path: str, entity: str,
                 corrupt_column: str | None = None) -> DataFrame:
    """Read one entity's CSV files with its declared schema, never inferred.

    Fields that do not fit their type become NULL. With ``corrupt_column`` the
    raw text of malformed lines is kept in that extra column so they can be
    counted and inspected.
    """
    schema = ENTITY_SCHEMAS[entity]
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE") \
        .option("encoding", "UTF-8").option("multiLine", False)
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write an entity as CSV with a header row (for exports and round trips)."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
