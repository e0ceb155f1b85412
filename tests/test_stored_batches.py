"""Archived responses, staged records and rejects: few folders for many runs, and the last batch of a run counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farecrest.contract import STAGED_SCHEMA
from farecrest.sources import staged
from farecrest.sources.curated import FileSystem


def test_many_runs_share_a_folder_and_a_rerun_replaces_its_own(spark, tmp_path):
    empty = {f.name: None for f in STAGED_SCHEMA.fields} | {"staged_at": dt.datetime(2024, 1, 1)}
    rows = [tuple((empty | {"run_id": f"r{i}", "row_no": k, "booking_id": f"B{i}-{k}"}).values()) for i in range(50) for k in (1, 2)]
    records = spark.createDataFrame(rows, STAGED_SCHEMA)  # made-up records
    path = f"{tmp_path}/staged"
    staged.write_staged_records(records, path)
    assert len(FileSystem(spark, path).list_dirs(path)) == 1
    staged.write_staged_records(records.where("run_id = 'r7' AND row_no = 2"), path)
    back = staged.read_staged_records(spark, path)
    assert back.count() == 99
    assert [r["row_no"] for r in back.where(F.col("run_id") == "r7").collect()] == [2]
