"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecrest.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all nodes of ``edges`` (a, b).

    Every node takes the smallest label among its neighbours, then the label of
    that label, which halves the distance to the smallest node each time. Labels
    are written after each step, so lost executors cost one step at most.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")) \
        .write.parquet(f"{folder}/0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{step}")
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                 F.least("component", "near").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("beyond"))
        step += 1
        lower.join(jump, "step", "left").select(
            "node", F.coalesce(F.least("step", "beyond"), "step").alias("component"), "before") \
            .write.parquet(f"{folder}/{step}")
        labels = spark.read.parquet(f"{folder}/{step}")
        if labels.where("component <> before").isEmpty():
            return labels.select("node", "component")
