"""Statement screening, capped results, result typing, log and metric reports.

The statements, log lines and metric points are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farecrest.operators import adhoc, observability as obs
from farecrest.sources.tables import LOG_EVENTS_SCHEMA, METRIC_POINTS_SCHEMA

STATEMENTS = [
    ("SELECT * FROM booking_analytics", "ok"),
    ("select count(*) from booking_analytics;", "ok"),
    ("WITH x AS (SELECT * FROM booking_analytics), y AS (SELECT * FROM x) SELECT * FROM y", "ok"),
    ("SELECT * FROM booking_analytics a JOIN booking_analytics b ON a.customer_id = b.customer_id", "ok"),
    ("SELECT booking_id FROM lake.booking_analytics WHERE hotel_name IN ('drop', 'from payments', '/*')", "ok"),
    ("SELECT airline FROM booking_analytics WHERE airline > ';' AND airline < '--'", "ok"),
    ("SELECT status || ''';''' FROM booking_analytics", "ok"),
    ("SELECT replace(destination_city, 'a', 'b') FROM booking_analytics ORDER BY 1 DESC", "ok"),
    ("WITH x (a, b) AS (SELECT 1, 2 FROM booking_analytics) SELECT * FROM x", "ok"),
    ("WITH RECURSIVE x AS (SELECT 1 FROM booking_analytics) SELECT * FROM x JOIN x y ON true", "ok"),
    ("DELETE FROM booking_analytics", "not_select"),
    ("SELECT 1; DROP TABLE booking_analytics", "stacked"),
    ("SELECT 1 /* ; */ FROM booking_analytics -- ;\n", "ok"),
    ("SELECT * FROM booking_analytics; -- trailing\n;", "stacked"),
    ("SELECT * FROM customers", "foreign_table"),
    ("SELECT * FROM booking_analytics WHERE booking_id IN (SELECT booking_id FROM payments)",
     "foreign_table"),
    ("SELECT * FROM booking_analytics UNION SELECT * FROM other", "foreign_table"),
    ("SELECT 1", "no_table"),
    ("", "empty"),
    ("   -- only a comment", "empty"),
    (None, "empty"),
    ("SELECT * FROM booking_analytics WHERE x = 'unterminated", "ok"),
    ("SELECT * FROM booking_analytics CREATE", "forbidden"),
    ("SELECT truncate(total_amount) FROM booking_analytics", "ok"),
]


def test_statement_screening(spark):
    log = spark.createDataFrame([(str(i), s) for i, (s, _) in enumerate(STATEMENTS)],
                                "query_id string, sql_text string")
    got = {r["query_id"]: r["verdict"] for r in adhoc.screen_statements(log).collect()}
    assert [got[str(i)] for i in range(len(STATEMENTS))] == [v for _, v in STATEMENTS]


@pytest.mark.parametrize("requested,limit", [(None, 200), (999999, 200), (5, 5), (0, 0)])
def test_effective_limit(requested, limit):
    assert adhoc.effective_limit(requested) == limit


def test_bounded_result(spark):
    df = spark.createDataFrame([(f"c{i:03d}", i) for i in range(250)], "city string, n int")
    out = adhoc.bounded_result(df, [F.desc("n"), F.asc("city")], 10).collect()
    assert [r["rank"] for r in out] == list(range(1, 11))
    assert out[0]["n"] == 249 and all(r["truncated"] and r["total_groups"] == 250 for r in out)
    small = adhoc.bounded_result(df.limit(3), [F.desc("n")], 50).collect()
    assert len(small) == 3 and not small[0]["truncated"]


def test_type_result_table(spark):
    text = spark.createDataFrame([("-4.25e3", "12", "TRUE", "x"),
                                  (None, "n/a", "false", None), ("N/A", "3", "yes", "y")],
                                 "v string, n string, b string, s string")
    out = adhoc.type_result_table(text, {"v": "float", "n": "integer", "b": "boolean"}).collect()
    assert out[0]["v"] == -4250.0 and out[0]["n"] == 12 and out[0]["b"] is True
    assert out[1]["v"] is None and out[1]["unparsed"] == {"n": "n/a"}
    assert out[2]["b"] is False and out[2]["unparsed"] == {"v": "N/A"}


T0 = dt.datetime(2026, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def logs_frame(spark):
    rows = [
        (1, T0, "/svc/a", "ERROR boom", None, None, None, None),
        (1, T0, "/svc/a", "ERROR boom", None, None, None, None),          # repeated row
        (2, T0 + dt.timedelta(minutes=1), "/svc/b", "all good", None, None, None, None),
        (3, T0 + dt.timedelta(minutes=2), "/svc/b", "Traceback (most recent)", None, None, None, None),
        (4, T0 + dt.timedelta(hours=2), "/svc/b", "ROW REJECTED run=abc row=7 reason=missing:x y",
         None, None, None, None),
        (5, T0 + dt.timedelta(hours=3), "/svc/q", "QUERY REJECTED: table not allowed", None, None,
         None, None),
        (6, T0 + dt.timedelta(hours=3), "/svc/q", "bytes scanned: 123KB", None, None, None, None),
        (7, T0 + dt.timedelta(hours=4), "/svc/q", "REPORT", "REPORT", 10.0, 300.0, 2_500_000),
        (8, T0 + dt.timedelta(hours=4), "/svc/q", "REPORT", "REPORT", 10.0, None, 2_500_000),
    ]
    return spark.createDataFrame(rows, LOG_EVENTS_SCHEMA)


def test_log_reports(spark):
    logs = logs_frame(spark)
    errors = obs.log_errors(logs, 50).collect()
    assert [r["event_id"] for r in errors] == [5, 4, 3, 1]
    assert [r["rank"] for r in errors] == [1, 2, 3, 4]
    rejected = obs.log_rejected_rows(logs).first()
    assert (rejected["run_id"], rejected["row_no"], rejected["reason"]) == ("abc", 7, "missing:x y")
    assert obs.log_rejected_queries(logs).first()["reason"] == "table not allowed"
    assert obs.log_scan_cost(logs).first()["bytes"] == 123
    cold = obs.log_cold_starts(logs).collect()
    assert len(cold) == 1 and cold[0]["memory_mb"] == 2.5
    trace = obs.log_run_trace(logs, "abc").collect()
    assert [r["seq"] for r in trace] == [1]
    hours = {(r["hour"].hour, r["log_group"]): r["errors"]
             for r in obs.error_counts_by_hour(logs).collect()}
    assert hours == {(12, "/svc/a"): 1, (12, "/svc/b"): 1, (14, "/svc/b"): 1, (15, "/svc/q"): 1}


def points_frame(spark):
    def p(minute, ns, metric, dims, value):
        return (T0 + dt.timedelta(minutes=minute), ns, metric, dims, value)
    rows = [
        p(0, "functions", "duration_ms", {"function": "f"}, float(v)) for v in range(1, 11)
    ] + [
        p(1, "functions", "errors", {"function": "f"}, 1.0),
        p(2, "functions", "errors", {"function": "g"}, 2.0),
        p(6, "workflow", "runs_failed", {}, 0.0),
        p(6, "workflow", "runs_failed", {}, None),
        p(7, "agent", "token_usage", {"token_type": "input", "operation": "chat"}, 5.0),
        p(7, "agent", "token_usage", {"token_type": "output", "operation": "chat"}, 7.0),
    ]
    return spark.createDataFrame(rows, METRIC_POINTS_SCHEMA)


def test_metric_windows(spark):
    points = points_frame(spark)
    sums = {(r["window_start"].minute, r["metric"], r["dims_key"]): (r["total"], r["points"])
            for r in obs.metric_window_sums(points).collect()}
    assert sums[(0, "errors", "function=f")] == (1.0, 1)
    assert sums[(5, "runs_failed", "")] == (0.0, 2)
    assert sums[(5, "token_usage", "operation=chat,token_type=input")] == (5.0, 1)
    assert all(not k[1].endswith("_ms") for k in sums)
    p95 = obs.metric_window_p95(points).first()
    assert p95["count"] == 10 and p95["p95"] == pytest.approx(1 + 0.95 * 9)
    approx = obs.approx_duration_p95(points).first()
    assert approx["p95"] == pytest.approx(p95["p95"])
    alarms = {(r["window_start"].minute, r["alarm"]): r["value"]
              for r in obs.threshold_alarms(points).collect()}
    assert alarms == {(0, "function_errors"): 3.0}
    tokens = obs.token_usage_windows(points).first()
    assert (tokens["input_tokens"], tokens["output_tokens"], tokens["total_tokens"]) == (5.0, 7.0, 12.0)
    board = {r["window_start"].minute: r for r in obs.monitoring_dashboard(points).collect()}
    assert board[0]["errors"] == 3.0 and board[0]["alarm"] is True and board[5]["alarm"] is False


def test_retention_report(spark):
    objects = spark.createDataFrame([
        ("inbox/a.pdf", dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), 1),
        ("inbox/b.pdf", dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc), 1),
        ("curated/booking_analytics/x.parquet", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), 1),
        ("Inbox/c.pdf", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), 1),
    ], "path string, modified timestamp, size bigint")
    got = {r["path"]: r for r in obs.retention_report(
        objects, dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert set(got) == {"inbox/a.pdf", "inbox/b.pdf", "curated/booking_analytics/x.parquet"}
    assert got["inbox/a.pdf"]["expired"] is True and got["inbox/b.pdf"]["expired"] is False
    assert got["curated/booking_analytics/x.parquet"]["expires_at"] is None
