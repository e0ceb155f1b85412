"""Log and metric analytics: latest-line reports, five-minute windows, alarms, retention.

Log reports filter first (the predicate reaches the Parquet scan as far as
it can), count each event id once, and keep the latest n lines with a
distributed top-k. Metric windows are tumbling five-minute intervals aligned
to the Unix epoch; every point counts, repeated ones included, and sums use
partial aggregation, so a window with millions of points costs one combined
row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = "5 minutes"

# Words that mark an error line, matched in any case.
ERROR_WORDS = ("error", "exception", "traceback", "reject", "discard", "fail")
# Progress lines of the merge job, matched as written.
MERGE_MARKERS = ("curated rows before", "batch received", "dropped in batch", "already present",
                 "to insert", "backup written", "merge run")
# Lines of the query service about executed, refused and identified queries.
QUERY_MARKERS = ("SQL executed", "QUERY REJECTED", "query id")
MERGE_LOG_GROUP = "/jobs/merge/output"

# Retention by path prefix, in days; None means kept forever.
RETENTION_RULES = (
    ("inbox/", 30),
    ("staged/", 14),
    ("ocr-raw/", 14),
    ("curated/_backup/", 7),
    ("query-results/", 7),
    ("curated/booking_analytics/", None),
)


def _contains_any(col: Column, needles, ignore_case: bool = False) -> Column:
    target = F.lower(col) if ignore_case else col
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.contains(target, F.lit(n.lower() if ignore_case else n))
    return cond


def latest(lines: DataFrame, n: int, *columns) -> DataFrame:
    """The latest n distinct events (by ts, then event_id, descending), ranked from 1."""
    once = lines.dropDuplicates(["event_id"])
    order = [F.desc("ts"), F.desc("event_id")]
    ranked = once.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("rank", *columns)


def is_error_line(message: Column) -> Column:
    """Whether a message carries one of the error words, in any case."""
    return _contains_any(message, ERROR_WORDS, ignore_case=True)


def log_errors(logs: DataFrame, n: int = 50) -> DataFrame:
    """Latest error lines across all log groups."""
    return latest(logs.filter(is_error_line(F.col("message"))), n,
                  "event_id", "ts", "log_group", "message")


def log_merge_activity(logs: DataFrame, n: int = 60) -> DataFrame:
    """Latest progress lines of the merge job."""
    lines = logs.filter((F.col("log_group") == MERGE_LOG_GROUP)
                        & _contains_any(F.col("message"), MERGE_MARKERS))
    return latest(lines, n, "event_id", "ts", "message")


def log_query_audit(logs: DataFrame, n: int = 60) -> DataFrame:
    """Latest executed statements, rejections and query ids."""
    return latest(logs.filter(_contains_any(F.col("message"), QUERY_MARKERS)), n,
                  "event_id", "ts", "log_group", "message")


def log_run_trace(logs: DataFrame, run_id: Column | str) -> DataFrame:
    """Every distinct line naming a run, oldest first, numbered from 1; no limit."""
    run = F.lit(run_id) if isinstance(run_id, str) else run_id
    lines = logs.filter(F.contains(F.col("message"), run)).dropDuplicates(["event_id"])
    seq = F.row_number().over(Window.orderBy("ts", "event_id")).cast("int")
    return lines.select(seq.alias("seq"), "event_id", "ts", "log_group", "message")


def _after(message: Column, pattern: str, marker: str) -> Column:
    return F.when(F.contains(message, F.lit(marker)), F.regexp_extract(message, pattern, 1))


def log_rejected_rows(logs: DataFrame, n: int = 50) -> DataFrame:
    """Latest rows discarded by normalization, with run, row number and reason parsed out."""
    msg = F.col("message")
    lines = logs.filter(F.contains(msg, F.lit("ROW REJECTED"))).select(
        "event_id", "ts",
        _after(msg, r"run=([^ ]*)", "run=").alias("run_id"),
        _after(msg, r"row=(\d*)", "row=").try_cast("int").alias("row_no"),
        _after(msg, r"(?s)reason=(.*)$", "reason=").alias("reason"),
    )
    return latest(lines, n, "event_id", "ts", "run_id", "row_no", "reason")


def log_rejected_queries(logs: DataFrame, n: int = 50) -> DataFrame:
    """Latest statements refused by the SQL guard, with the stated reason."""
    msg = F.col("message")
    lines = logs.filter(F.contains(msg, F.lit("QUERY REJECTED"))).select(
        "event_id", "ts",
        _after(msg, r"(?s)QUERY REJECTED: (.*)$", "QUERY REJECTED: ").alias("reason"))
    return latest(lines, n, "event_id", "ts", "reason")


def log_scan_cost(logs: DataFrame, n: int = 50) -> DataFrame:
    """Bytes scanned by recent queries: the digits right after 'bytes scanned: '."""
    msg = F.col("message")
    lines = logs.filter(F.contains(msg, F.lit("bytes scanned: "))).select(
        "event_id", "ts",
        F.regexp_extract(msg, r"bytes scanned: (\d*)", 1).try_cast("bigint").alias("bytes"))
    return latest(lines, n, "event_id", "ts", "bytes")


def log_cold_starts(logs: DataFrame, n: int = 30) -> DataFrame:
    """Recent cold starts: report lines with an init duration, memory in MB."""
    lines = logs.filter((F.col("type") == "REPORT") & F.col("init_duration_ms").isNotNull()).select(
        "event_id", "ts", "log_group", "duration_ms", "init_duration_ms",
        (F.col("max_memory_bytes") / 1_000_000).cast("double").alias("memory_mb"))
    return latest(lines, n, "event_id", "ts", "log_group", "duration_ms", "init_duration_ms",
                  "memory_mb")


def error_counts_by_hour(logs: DataFrame) -> DataFrame:
    """Distinct error lines per (UTC hour, log group)."""
    errors = logs.filter(is_error_line(F.col("message"))).dropDuplicates(["event_id"])
    return errors.groupBy(F.date_trunc("hour", "ts").alias("hour"), "log_group").agg(
        F.count(F.lit(1)).alias("errors"))


def window_start(ts: Column) -> Column:
    """Start of the five-minute tumbling window holding ``ts``."""
    return F.window(ts, WINDOW).start


def dims_key(dims: Column) -> Column:
    """Dimensions rendered as key=value pairs sorted by key, joined with ','."""
    pairs = F.transform(F.array_sort(F.map_entries(dims)),
                        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))))
    return F.coalesce(F.array_join(pairs, ","), F.lit(""))


def is_counter(metric: Column) -> Column:
    """Counters are all metrics whose name does not end in '_ms'."""
    return ~metric.endswith("_ms")


def metric_window_sums(points: DataFrame) -> DataFrame:
    """Five-minute sums and point counts of every counter series."""
    counters = points.filter(is_counter(F.col("metric")))
    return counters.groupBy(
        window_start(F.col("ts")).alias("window_start"), "namespace", "metric",
        dims_key(F.col("dims")).alias("dims_key"),
    ).agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("points"))


def metric_window_latency(points: DataFrame) -> DataFrame:
    """Five-minute mean and max of workflow run time and of successful queries' times."""
    ns, metric = F.col("namespace"), F.col("metric")
    succeeded = F.col("dims").getItem("state") == "SUCCEEDED"
    series = (
        F.when((ns == "workflow") & (metric == "run_time_ms"), F.lit("run_time_ms"))
        .when((ns == "sql") & (metric == "engine_time_ms") & succeeded, F.lit("engine_time_ms"))
        .when((ns == "sql") & (metric == "queue_time_ms") & succeeded, F.lit("queue_time_ms"))
    )
    tagged = points.select(window_start(F.col("ts")).alias("window_start"),
                           series.alias("series"), "value")
    kept = tagged.filter(F.col("series").isNotNull() & F.col("value").isNotNull())
    return kept.groupBy("window_start", "series").agg(
        F.avg("value").alias("avg_value"), F.max("value").alias("max_value"))


def _durations(points: DataFrame) -> DataFrame:
    return points.filter((F.col("namespace") == "functions") & (F.col("metric") == "duration_ms")
                         & F.col("value").isNotNull()).select(
        window_start(F.col("ts")).alias("window_start"),
        F.col("dims").getItem("function").alias("function"), "value")


def metric_window_p95(points: DataFrame) -> DataFrame:
    """Exact five-minute 95th percentile (linear interpolation) of duration per function."""
    return _durations(points).groupBy("window_start", "function").agg(
        F.percentile("value", 0.95).alias("p95"), F.count(F.lit(1)).alias("count"))


def approx_duration_p95(points: DataFrame, exact_up_to: int = 100,
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate five-minute p95 per function, exact for small groups.

    Large groups use a mergeable quantile sketch with rank error 1/accuracy,
    so memory per group is bounded whatever the number of points; groups of at
    most ``exact_up_to`` values are recomputed exactly, since a sketch returns one of
    the values and so few may have none near the percentile.
    """
    values = _durations(points)
    sketched = values.groupBy("window_start", "function").agg(
        F.percentile_approx("value", 0.95, accuracy).cast("double").alias("p95"),
        F.count(F.lit(1)).alias("count"))
    small = sketched.filter(F.col("count") <= exact_up_to).select("window_start", "function")
    exact = values.join(small, ["window_start", "function"], "left_semi") \
        .groupBy("window_start", "function").agg(F.percentile("value", 0.95).alias("exact"))
    return sketched.join(exact, ["window_start", "function"], "left").select(
        "window_start", "function", F.coalesce("exact", "p95").alias("p95"), "count")


def _windowed(points: DataFrame) -> DataFrame:
    return points.select(window_start(F.col("ts")).alias("window_start"), "namespace", "metric",
                         "dims", "value")


def _sum_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("value"))), F.lit(0.0))


def token_usage_windows(points: DataFrame) -> DataFrame:
    """Five-minute token use of the assistant: input, output and all tokens."""
    tokens = _windowed(points).filter((F.col("namespace") == "agent")
                                      & (F.col("metric") == "token_usage"))
    kind = F.col("dims").getItem("token_type")
    return tokens.groupBy("window_start").agg(
        _sum_where(kind == "input").alias("input_tokens"),
        _sum_where(kind == "output").alias("output_tokens"),
        F.sum("value").alias("total_tokens"),
    )


DASHBOARD_SERIES = {
    "runs_started": ("workflow", "runs_started"),
    "runs_succeeded": ("workflow", "runs_succeeded"),
    "runs_failed": ("workflow", "runs_failed"),
    "invocations": ("functions", "invocations"),
    "errors": ("functions", "errors"),
    "throttles": ("functions", "throttles"),
    "ocr_requests": ("ocr", "successful_requests"),
    "processed_bytes": ("sql", "processed_bytes"),
    "tokens": ("agent", "token_usage"),
}


def monitoring_dashboard(points: DataFrame) -> DataFrame:
    """One row per five-minute window with the headline counters and an alarm flag."""
    w = _windowed(points)
    sums = [
        _sum_where((F.col("namespace") == ns) & (F.col("metric") == m)).alias(name)
        for name, (ns, m) in DASHBOARD_SERIES.items()
    ]
    out = w.groupBy("window_start").agg(*sums)
    return out.withColumn("alarm", (F.col("runs_failed") > 0) | (F.col("errors") > 0))


def threshold_alarms(points: DataFrame) -> DataFrame:
    """Windows with failed workflow runs, or with service errors summed over all functions."""
    w = _windowed(points).filter(
        ((F.col("namespace") == "workflow") & (F.col("metric") == "runs_failed"))
        | ((F.col("namespace") == "functions") & (F.col("metric") == "errors")))
    per = w.groupBy("window_start").agg(
        F.sum(F.when(F.col("namespace") == "workflow", F.col("value"))).alias("failed_runs"),
        F.sum(F.when(F.col("namespace") == "functions", F.col("value"))).alias("function_errors"),
    )
    long = per.unpivot(["window_start"], ["failed_runs", "function_errors"], "alarm", "value")
    return long.filter(F.col("value") > 0)


def retention_report(objects: DataFrame, as_of: dt.datetime,
                     rules=RETENTION_RULES) -> DataFrame:
    """Which stored objects have expired under the retention rules; deletes nothing.

    The few rules become one CASE expression evaluated in the scan, not a join.
    """
    path = F.col("path")
    rule = F.lit(None).cast("string")
    days = F.lit(None).cast("int")
    for prefix, keep_days in reversed(rules):
        hit = path.startswith(prefix)
        rule = F.when(hit, F.lit(prefix)).otherwise(rule)
        days = F.when(hit, F.lit(keep_days).cast("int")).otherwise(days)
    tagged = objects.select("path", "size", "modified", rule.alias("rule"), days.alias("_days"))
    kept = tagged.filter(F.col("rule").isNotNull())
    expires = F.when(F.col("_days").isNotNull(),
                     F.col("modified") + F.make_dt_interval(days=F.col("_days")))
    limit = F.lit(as_of).cast("timestamp")
    return kept.select("path", "rule", "size", expires.alias("expires_at")).withColumn(
        "expired", F.coalesce(F.col("expires_at") <= limit, F.lit(False)))
