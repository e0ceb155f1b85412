"""Reading, publishing, snapshotting and registering the curated table.

Layout: the table folder holds one sub-folder per published batch,
``part=<n>``, each written in parallel by Spark. A batch is written to a
staging folder first and promoted with one folder rename, so readers see
either none or all of it, and a failed write leaves the table as it was.
Bootstrap publishes ``part=0``; a merge only adds a new part with its new
rows, so publishing costs the size of the batch, not of the table.

Parts are never rewritten, so a backup is a UTC-stamped manifest listing the
parts that made up the table. Restoring one publishes a note that says which of
the parts so far count; parts added later count as always. Readers see the table
before or after that one rename, nothing in between.

A merge of many runs adds one part, whose rows carry the number of their run. The
table before run 7 then has the part ``part=3<7``: only its rows of earlier runs.
So a snapshot before each run costs one line, not a file or folder of its own.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farecrest.contract import CURATED_COLUMNS, CURATED_SCHEMA, CURATED_TABLE_NAME

RUN_NUMBER = "run_seq"


class FileSystem:
    """The Hadoop file system of a path, as Spark itself sees it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self.path(src), self.path(dst)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self.path(p))
                      if s.isDirectory())

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self.path(p)) if s.isFile())

    def has_data_files(self, p: str) -> bool:
        if not self.exists(p):
            return False
        return any(s.getPath().getName().endswith(".parquet")
                   for s in self._fs.listStatus(self.path(p)))

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def delete_own(self, p: str) -> None:
        """Remove a staging folder this module created in the same run."""
        self._fs.delete(self.path(p), True)


def create_new(fs: FileSystem, path: str) -> bool:
    """Create an empty file; false when it exists. Of several writers only one gets true."""
    try:
        fs.write_text(path, "")
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def _claim_part(fs: FileSystem, path: str, number: int) -> str:
    """The first free part from ``number`` on, taken by creating a file that only one writer can create."""
    while not create_new(fs, f"{path}/_claims/part={number}") or fs.exists(f"{path}/part={number}"):
        number += 1
    return f"part={number}"


def _folder(part: str) -> str:
    return part.partition("<")[0]


def _number(part: str) -> int:
    return int(_folder(part).split("=", 1)[1])


def _part_names(spark: SparkSession, path: str) -> list[str]:
    """The parts that make up the table: those of the last restore, if any, and all added since."""
    fs = FileSystem(spark, path)
    parts = [d for d in fs.list_dirs(path) if d.startswith("part=")]
    restores = [f for f in fs.list_files(f"{path}/_restores") if f.startswith("restore-")]
    if not restores:
        return parts
    note = json.loads(fs.read_text(f"{path}/_restores/{restores[-1]}"))
    restored = {_folder(p): p for p in note["parts"]}
    return [restored.get(p, p) for p in parts if p in restored or _number(p) > note["last_part"]]


def curated_exists(spark: SparkSession, path: str) -> bool:
    """Whether a published curated table lives at ``path``."""
    return bool(_part_names(spark, path))


def read_curated(spark: SparkSession, path: str, parts: list[str] | None = None) -> DataFrame:
    """The curated table at ``path`` (or the listed parts of it), in canonical order.

    Fails when no table was ever published there: a merge must never create it.
    """
    names = parts if parts is not None else _part_names(spark, path)
    if not names:
        raise FileNotFoundError(f"no curated table at {path}")
    whole = [f"{path}/{n}" for n in names if "<" not in n]
    tables = [spark.read.schema(CURATED_SCHEMA).parquet(*whole)] if whole else []
    for folder, _, run in (n.partition("<") for n in names if "<" in n):
        rows = spark.read.schema(_numbered_schema()).parquet(f"{path}/{folder}")
        tables.append(rows.where(F.col(RUN_NUMBER) < int(run)))
    return reduce(DataFrame.unionByName, [t.select(*CURATED_COLUMNS) for t in tables])


def _numbered_schema() -> T.StructType:
    return T.StructType([*CURATED_SCHEMA.fields, T.StructField(RUN_NUMBER, T.LongType())])


def publish_curated(spark: SparkSession, df: DataFrame, path: str,
                    expected_rows: int | None = None, before_promotion: Callable[[], None] | None = None) -> str:
    """Write ``df`` as a new part of the table at ``path``; returns the part name.

    The rows go to a staging folder beside the table and are promoted with one
    rename. If nothing was written, or ``expected_rows`` is given and the
    staged row count differs, the staging folder is removed and the call fails,
    leaving the table untouched. So does an error of ``before_promotion``, called last.
    """
    fs = FileSystem(spark, path)
    fs.mkdirs(path)
    existing = _part_names(spark, path)
    number = 1 + max(map(_number, existing), default=-1)
    staging = f"{path}/_staging-{uuid.uuid4().hex[:12]}"
    df.select(*CURATED_COLUMNS).write.mode("errorifexists").parquet(staging)
    if not fs.has_data_files(staging):
        fs.delete_own(staging)
        raise RuntimeError(f"nothing was written for {path}")
    if expected_rows is not None:
        staged = spark.read.schema(CURATED_SCHEMA).parquet(staging).count()
        if staged != expected_rows:
            fs.delete_own(staging)
            raise RuntimeError(f"staged {staged} rows, expected {expected_rows}; table unchanged")
    if before_promotion:
        before_promotion()
    part = _claim_part(fs, path, number)
    if not fs.rename(staging, f"{path}/{part}"):
        raise RuntimeError(f"could not promote {staging}")
    return part


def publish_runs(spark: SparkSession, df: DataFrame, path: str, expected: DataFrame,
                 before_promotion: Callable[[], None]) -> tuple[str, str]:
    """Write the new rows of many runs, numbered by ``run_seq``, as one part; returns its name and a backup.

    ``expected`` has each run's number of new rows (run_seq, inserted); unless exactly these
    were written, the staging folder is removed and the call fails. The backup is the table
    before the first run; followed by ``#<run_seq>`` it is the table before that run.
    """
    fs = FileSystem(spark, path)
    staging = f"{path}/_staging-{uuid.uuid4().hex[:12]}"
    df.select(*CURATED_COLUMNS, F.col(RUN_NUMBER).cast("bigint")).write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(_numbered_schema()).parquet(staging).groupBy(RUN_NUMBER).agg(F.count(F.lit(1)).alias("staged"))
    wrong = expected.join(staged, RUN_NUMBER, "full").where(~F.col("staged").eqNullSafe(F.col("inserted"))).first()
    if wrong:
        fs.delete_own(staging)
        raise RuntimeError(f"staged {wrong['staged']} rows of run {wrong[RUN_NUMBER]}, expected {wrong['inserted']}; table unchanged")
    before_promotion()
    existing = part_names(spark, path)
    part = _claim_part(fs, path, 1 + max(map(_number, existing)))
    backup = backup_curated(spark, path, "runs", existing, part)
    if not fs.rename(staging, f"{path}/{part}"):
        raise RuntimeError(f"could not promote {staging}")
    return part, backup


def part_names(spark: SparkSession, path: str) -> list[str]:
    """The parts that make up the table at ``path``, in publishing order."""
    return sorted(_part_names(spark, path), key=_number)


def backup_curated(spark: SparkSession, path: str, label: str = "merge",
                   parts: list[str] | None = None, runs_part: str | None = None) -> str:
    """Record a UTC-stamped snapshot of the table's parts; returns the manifest path.

    ``parts`` is the current part list when the caller already knows it, ``runs_part``
    the part that the runs of this merge are about to add.
    """
    fs = FileSystem(spark, path)
    parts = part_names(spark, path) if parts is None else parts
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    folder = f"{path}/_backup"
    if not fs.exists(folder):
        fs.mkdirs(folder)
    manifest = f"{folder}/{label}-{stamp}.json"
    fs.write_text(manifest, json.dumps({"created_utc": stamp, "parts": parts, "runs_part": runs_part}))
    return manifest


def _backup_parts(fs: FileSystem, backup: str) -> list[str]:
    """The parts that a backup lists; one that ends in ``#<run_seq>`` includes the runs before that one."""
    manifest, run = re.fullmatch(r"(.*\.json)(?:#(\d+))?", backup, re.DOTALL).groups()
    info = json.loads(fs.read_text(manifest))
    return [*info["parts"], f"{info['runs_part']}<{run}"] if run else info["parts"]


def read_backup(spark: SparkSession, manifest: str) -> DataFrame:
    """The table as it was when the manifest was written."""
    table = manifest.rsplit("/_backup/", 1)[0]
    return read_curated(spark, table, _backup_parts(FileSystem(spark, table), manifest))


def restore_curated(spark: SparkSession, path: str, manifest: str) -> DataFrame:
    """Make the snapshot ``manifest`` the published table again; returns it.

    All its parts must still be there, else the call fails and the table stays as it
    is. Nothing is copied or removed, so the state before can be restored in turn
    from a backup taken before. Call it while no merge runs (see ``merge_lock``).
    """
    fs = FileSystem(spark, path)
    parts = _backup_parts(fs, manifest)
    lost = [p for p in parts if not fs.has_data_files(f"{path}/{_folder(p)}")]
    if lost or not parts:
        raise RuntimeError(f"cannot restore {manifest}: {lost or 'no parts'} missing")
    last = max(_number(d) for d in fs.list_dirs(path) if d.startswith("part="))
    note = f"{path}/_restores/new-{uuid.uuid4().hex[:12]}"
    fs.write_text(note, json.dumps({"parts": parts, "last_part": last}))
    number = len([f for f in fs.list_files(f"{path}/_restores") if f.startswith("restore-")])
    if not fs.rename(note, f"{path}/_restores/restore-{number:08d}.json"):
        raise RuntimeError(f"could not publish the restore of {manifest}")
    spark.catalog.refreshByPath(path)
    return read_curated(spark, path)


def register_curated(spark: SparkSession, path: str, name: str = CURATED_TABLE_NAME) -> DataFrame:
    """Make the table at ``path`` queryable by name; call again after a merge to refresh."""
    spark.catalog.refreshByPath(path)
    df = read_curated(spark, path)
    df.createOrReplaceTempView(name)
    return df
