"""Session settings and the shared working folder.

Jobs that publish tables, stage records, keep backups or checkpoint streams
write under one shared folder. On a cluster that is the folder named by
``spark.checkpoint.dir``, which every executor can reach. Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: AQE re-plans joins and partition counts at
# runtime and splits skewed join partitions (one customer holds a large share
# of bookings); timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Largest partition, in shuffled bytes, that a join may hold in memory as a hash table.
HASHED_PARTITION = "64m"


@contextmanager
def hashed_joins(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, joins look rows up in a hash table if each partition of the smaller side is small.

    Otherwise Spark sorts both sides, which takes long for wide rows that several joins
    deal out one after another. A limit that the session sets itself is kept.
    """
    limit = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    if spark.conf.get(limit, None) is not None:
        yield
        return
    spark.conf.set(limit, HASHED_PARTITION)
    try:
        yield
    finally:
        spark.conf.unset(limit)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "farecrest", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the recommended settings and the web UI off.

    In local mode the driver runs every task, so its memory is the executor memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    folder, set as its checkpoint folder so later jobs of the session reuse it; any
    other session must name one, because executors cannot see a machine-local
    folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farecrest-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
