"""Runs merged in staging order: counts and a backup for each, at the cost of one part."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farecrest.contract import CURATED_COLUMNS, CURATED_SCHEMA, STAGED_SCHEMA
from farecrest.plans.curation import merge_into_curated, merge_runs_into_curated
from farecrest.sources import curated as store


def test_many_runs_add_one_part_and_keep_a_backup_each(spark, tmp_path):
    path = f"{tmp_path}/booking_analytics"
    first = {c: None for c in CURATED_COLUMNS} | {"booking_id": "B0", "is_confirmed": False, "is_cancelled": False}
    store.publish_curated(spark, spark.createDataFrame([tuple(first.values())], CURATED_SCHEMA), path)
    # Made-up records: run i brings the ids Bi and B(i + 1), so all but one id of each run is taken.
    start = dt.datetime(2024, 1, 1)
    empty = {f.name: None for f in STAGED_SCHEMA.fields}
    rows = [empty | {"run_id": f"r{i:02d}", "row_no": k, "staged_at": start + dt.timedelta(hours=7 * i), "booking_id": f"B{i + k}", "total_amount": float(i)}
            for i in range(30) for k in (0, 1)]
    records = spark.createDataFrame([tuple(r.values()) for r in rows], STAGED_SCHEMA)

    result = merge_runs_into_curated(spark, path, records)
    assert store.part_names(spark, path) == ["part=0", "part=1"]
    audit = result.audit.orderBy("run_seq").collect()
    assert [(r["run_id"], r["run_seq"], r["rows_before"], r["already_present"], r["inserted"]) for r in audit] == [
        (f"r{i:02d}", i + 1, i + 1, 1, 1) for i in range(30)]
    assert {r["booking_id"]: r["total_amount"] for r in result.table.where("booking_id != 'B0'").collect()} == {
        f"B{i + 1}": float(i) for i in range(30)}

    before_tenth = audit[9]["backup"]
    assert store.read_backup(spark, before_tenth).count() == 10
    assert store.restore_curated(spark, path, before_tenth).count() == 10
    assert merge_into_curated(spark, path, records.where(F.col("run_id") == "r20")).table.count() == 12
    again = merge_runs_into_curated(spark, path, records)
    assert again.table.count() == 31 and again.audit.where("backup IS NOT NULL").count() == 19
    assert merge_runs_into_curated(spark, path, records).part is None
