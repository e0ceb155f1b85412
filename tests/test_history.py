"""Ledger, merge and run histories, and disagreements with merged bookings. All log lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from farecrest.operators import history, merge
from farecrest.plans import adhoc_reports, merge_reports, operations_reports
from farecrest.plans.curation import curated_plan
from farecrest.plans.sql import report_sql
from farecrest.sources import tables as t
from farecrest.sources.documents import archive_blocks, read_blocks

from conftest import duckdb_rows, same_rows

T0 = dt.datetime(2026, 7, 1, 12)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("name", ["ledger_history", "merge_concurrency_report"])
def test_report_matches_report_sql(spark, medium_dir, name):
    got = [tuple(r) for r in getattr(operations_reports, name)(spark, medium_dir).collect()]
    ok, why = same_rows(got, duckdb_rows(medium_dir, report_sql(name)))
    assert got and ok, why


def test_overlaps_across_slices_and_at_the_edges(spark):
    jobs = {"a": ("x", 0, 600), "b": ("x", 590, 700), "c": ("x", 700, 710), "d": ("y", 0, 600), "e": ("x", 590, 591), "f": ("x", 300, 300)}
    lines = [(i * 10 + k, at(minute), job, text) for i, (job, (table, began, ended)) in enumerate(jobs.items())
             for k, (minute, text) in enumerate([(began - 5, f"waiting for another merge: table={table}"), (began, f"merge started: table={table} run=1"),
                                                 (ended, "failed")])]
    got = {(r.first_run, r.second_run, r.overlap_start, r.overlap_end)
           for r in history.merge_overlaps(spark.createDataFrame(lines, t.MERGE_LOG_SCHEMA)).collect()}
    assert got == {("a", "b", at(590), at(600)), ("a", "e", at(590), at(591)), ("b", "e", at(590), at(591))}


def test_timeline(spark):
    documents = spark.createDataFrame([("run1", "inbox/a b.pdf", at(2), 1, []), ("RUN1", "k", at(3), 1, [])], t.OCR_DOCUMENTS_SCHEMA)
    arrivals = [("e1", at(1), '{"bucket": "b", "key": "inbox/a+b.pdf"}'), ("e2", at(0), '{"bucket": "b", "key": "k", "etag": "\\"RUN1\\""}'), ("e3", at(0), "{")]
    attempts = [(7, "run1", at(4), at(6), "merged", None, 1, 0, 1), (8, "older", at(4), at(6), "merged", None, 1, 0, 1)]
    merges = [(1, at(5), "jr", "merge started: table=x run=run1"), (2, at(5), "jr", "run=run12 xrun1")]
    logs = [(10, at(5), "/svc", "run1,RUN1 run1", None, None, None, None), (9, at(5), "/svc", "(run1)", None, None, None, None)]
    frames = [spark.createDataFrame(rows * 2, schema) for rows, schema in (
        (arrivals, t.ARRIVALS_SCHEMA), (attempts, t.RUN_LEDGER_SCHEMA), (merges, t.MERGE_LOG_SCHEMA), (logs, t.LOG_EVENTS_SCHEMA))]
    got = history.run_timeline(documents, *frames).orderBy("run_id", "seq").collect()
    assert [(r.run_id, r.seq, r.kind, r.source_id, r.detail, r.elapsed_s) for r in got] == [
        ("RUN1", 1, "notified", "e2", None, 0.0), ("RUN1", 2, "archived", None, "k", 180.0), ("RUN1", 3, "log", "10", "/svc", 300.0),
        ("run1", 1, "notified", "e1", None, 0.0), ("run1", 2, "archived", None, "inbox/a b.pdf", 60.0), ("run1", 3, "started", "7", None, 180.0),
        ("run1", 4, "log", "10", "/svc", 240.0), ("run1", 5, "log", "9", "/svc", 240.0), ("run1", 6, "merge", "1", "jr", 240.0),
        ("run1", 7, "ended", "7", "merged", 300.0)]


def test_conflicts_are_the_fields_that_differ(spark, small_dir):
    tables = t.Tables(spark, small_dir)
    merged = merge.merged_table(curated_plan(tables), tables.booking_records).toPandas().set_index("booking_id")
    records = merge.records_to_curated(tables.booking_records.where("booking_id IS NOT NULL").distinct(), keep=("run_id", "row_no")).collect()
    want = set()
    for r in records:
        kept = merged.loc[r.booking_id]
        for name in (*merge.CONFLICT_TEXTS, *merge.CONFLICT_AMOUNTS):
            ours, theirs = kept[name], r[name]
            ours = None if ours != ours else ours
            if name in merge.CONFLICT_AMOUNTS and None not in (ours, theirs):
                differs = abs(ours - theirs) > 0.005
            else:
                differs = ours != theirs
            if differs:
                want.add((r.booking_id, r.run_id, r.row_no, name, ours and str(ours), theirs and str(theirs)))
    got = merge_reports.merge_conflicts(spark, small_dir).collect()

    def shown(text, amount):
        return text if text is not None else amount and str(amount)
    assert {(r.booking_id, r.run_id, r.row_no, r.field, shown(r.kept_text, r.kept_amount), shown(r.ignored_text, r.ignored_amount))
            for r in got} == want
    assert len(got) == len(want) > 0


def test_sources_of_bookings(spark):
    current = spark.createDataFrame([("old",), ("both",)], "booking_id string")
    staged = spark.createDataFrame([("both", at(1), "r1", 1), ("new", at(2), "r2", 1), ("new", at(1), "r1", 3), ("new", at(1), "r1", 2)],
                                   "booking_id string, staged_at timestamp, run_id string, row_no int")
    documents = spark.createDataFrame([("r1", "a.pdf", at(1), 1, []), ("r2", "b.pdf", at(2), 1, [])], t.OCR_DOCUMENTS_SCHEMA)
    got = {tuple(r) for r in history.booking_sources(current, staged, documents).collect()}
    assert got == {("old", "export", None, None, None, None, 0), ("both", "export", None, None, None, None, 1),
                   ("new", "document", "r1", 2, "a.pdf", at(1), 2)}


def test_answers_and_refusals(spark, small_dir):
    rows = adhoc_reports.guarded_adhoc_answers(spark, small_dir).collect()
    long = [r for r in rows if r["statement"] == 1]
    table = {r["booking_id"]: r["total_amount"] for r in curated_plan(t.Tables(spark, small_dir)).collect()}
    assert [(r["row_no"], r["label"], r["value"], r["truncated"]) for r in long] == [
        (i, b, None if table[b] is None else float(int(table[b])), True) for i, b in enumerate(sorted(table)[:200], 1)]
    short = [r for r in rows if r["statement"] == 2]
    assert [r["row_no"] for r in short] == [1, 2, 3] and not any(r["truncated"] for r in short)
    assert [tuple(r)[:5] for r in rows if r["row_no"] == 0] == [
        (3, 0, "not_select", None, None), (4, 0, "stacked", None, None), (5, 0, "foreign_table", None, None)]
    broken = adhoc_reports.guarded_adhoc_answers(spark, small_dir, ("SELECT nothing FROM booking_analytics", "SELECT count(*) FROM booking_analytics"))
    assert [tuple(r) for r in broken.collect()] == [(1, 0, "error", None, None, False), (2, 1, "ok", str(len(table)), None, False)]
