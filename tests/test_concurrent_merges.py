"""Merges take turns on a table, also between processes, and a snapshot can become the table again."""

from __future__ import annotations

import os
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from farecrest.operators import quality
from farecrest.plans import merge_reports
from farecrest.plans.curation import bootstrap_curated, merge_into_curated
from farecrest.sources import curated as store
from farecrest.sources.merge_lock import merge_lock
from farecrest.sources.tables import Tables

OTHER_PROCESS = """
import sys
from farecrest.plans.curation import merge_into_curated
from farecrest.session import build_session
from farecrest.sources.tables import Tables
spark = build_session("local[2]", driver_memory="2g")
print("inserted", merge_into_curated(spark, sys.argv[1], Tables(spark, sys.argv[2]).booking_records).audit["inserted"])
"""


@pytest.fixture
def published(spark, small_dir, tmp_path):
    path = f"{tmp_path}/booking_analytics"
    return path, bootstrap_curated(spark, Tables(spark, small_dir), path).table.count()


def test_two_processes_store_every_booking_once(spark, small_dir, published):
    path, before = published
    env = os.environ | {"PYTHONPATH": os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), *sys.path])}
    records = Tables(spark, small_dir).booking_records
    with merge_lock(spark, path):  # the other process is up and waiting before this one merges
        other = subprocess.Popen([sys.executable, "-c", OTHER_PROCESS, path, small_dir], env=env, stdout=subprocess.PIPE, text=True)
        time.sleep(12)
        assert store.part_names(spark, path) == ["part=0"]
    own = merge_into_curated(spark, path, records).audit["inserted"]
    told, _ = other.communicate(timeout=120)
    table = store.read_curated(spark, path)
    ids = table.agg(F.count("*").alias("n"), F.count_distinct("booking_id").alias("ids")).first()
    assert ids["n"] == ids["ids"] == before + own + int(told.split()[-1])
    assert min(own, int(told.split()[-1])) == 0 < max(own, int(told.split()[-1]))


def test_an_abandoned_turn_expires_and_a_held_one_does_not(spark, published):
    path, _ = published
    store.create_new(store.FileSystem(spark, path), f"{path}/_turns/00000001")  # a merge that crashed
    with merge_lock(spark, path, lease=1.0) as turn:
        assert turn.number == 2
        with pytest.raises(TimeoutError):  # it lives longer than the lease
            with merge_lock(spark, path, lease=1.0, patience=3.0):
                pass
        turn.confirm()
        store.create_new(store.FileSystem(spark, path), f"{path}/_turns/00000003")  # someone took over
        with pytest.raises(RuntimeError, match="expired"):
            turn.confirm()


def test_restore_and_merge_again(spark, small_dir, published):
    path, before = published
    records = Tables(spark, small_dir).booking_records
    first = merge_into_curated(spark, path, records)
    assert store.restore_curated(spark, path, first.backup).count() == before
    again = merge_into_curated(spark, path, records)
    assert again.audit == first.audit
    assert store.read_curated(spark, path).count() == before + first.audit["inserted"]


def test_a_failed_restore_changes_nothing(spark, small_dir, published):
    path, before = published
    manifest = store.backup_curated(spark, path, "lost", ["part=0", "part=77"])
    with pytest.raises(RuntimeError, match="part=77"):
        store.restore_curated(spark, path, manifest)
    assert store.read_curated(spark, path).count() == before


def test_restore_check_sees_lost_changed_and_extra_rows(spark, published):
    table = store.read_curated(spark, published[0])
    some = [r[0] for r in table.select("booking_id").orderBy("booking_id").limit(3).collect()]
    changed = table.where(F.col("booking_id") != some[0]).withColumn(
        "airline", F.when(F.col("booking_id") == some[1], F.lit("other")).otherwise(F.col("airline")))
    row = quality.restore_check(table, table, changed.unionByName(table.where(F.col("booking_id") == some[2]))).first()
    assert (row["missing"], row["unexpected"], row["undone"], row["restored"]) == (2, 2, 1, False)


def test_jobs(spark, small_dir):
    both = merge_reports.dual_intake_merge(spark, small_dir)
    staged = merge_reports.staged_merge(spark, small_dir)
    assert both.count() == both.select("booking_id").distinct().count() > staged.count()
    assert staged.join(both, "booking_id", "left_anti").count() == 0
    row = merge_reports.backup_restore_check(spark, small_dir).first()
    assert row["restored"] and row["rows_restored"] == row["rows_before"] == row["rows_merged"] - row["undone"]
