"""What happened to document runs and merges, from the ledger, notifications and log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecrest.contract import RECORD_FIELDS
from farecrest.operators.extract import assign_run_id, parse_arrival_events

MERGE_START = "merge started: table="
# Length of the time slices in which overlapping merges are looked for.
SLICE_SECONDS = 900


def ledger_history(ledger: DataFrame) -> DataFrame:
    """Every attempt of every run, numbered from the latest, with the run's number of attempts.

    Rows that share an ``entry_id`` are one attempt.
    """
    own = Window.partitionBy("run_id")
    return ledger.dropDuplicates(["entry_id"]).select(
        "run_id", F.row_number().over(own.orderBy(F.desc("ended_at"), F.desc("entry_id"))).cast("bigint").alias("recency"),
        F.count(F.lit(1)).over(own).alias("attempts"),
        "entry_id", "started_at", "ended_at", "outcome", "error", "accepted", "rejected", "inserted")


def merges(lines: DataFrame) -> DataFrame:
    """One row per merge job that started: its table, begin and end.

    The earliest start line counts, as a job that lost an executor starts anew. A merge ends
    with its last line, whatever that says, so failed and killed ones count as well.
    """
    started = F.startswith("message", F.lit(MERGE_START))
    first = F.min(F.when(started, F.struct("ts", "event_id", "message"))).alias("first")
    return (lines.groupBy("job_run").agg(first, F.max("ts").alias("ended")).where("first IS NOT NULL")
            .select("job_run", F.substring_index(F.substr("first.message", F.lit(len(MERGE_START) + 1)), " ", 1).alias("curated_table"),
                    F.col("first.ts").alias("began"), "ended"))


def merge_overlaps(lines: DataFrame) -> DataFrame:
    """Every pair of merges that wrote the same table at the same time, once.

    A merge stands in every time slice it covers, and is looked up in the slice in which
    another one begins. So a merge only meets those around it, not all of its table.
    """
    found = merges(lines).where("began < ended")
    number = {c: F.floor(F.unix_seconds(c) / SLICE_SECONDS) for c in ("began", "ended")}
    running = found.select(
        F.col("job_run").alias("first_run"), "curated_table", F.col("began").alias("first_began"), F.col("ended").alias("first_ended"),
        F.explode(F.sequence(number["began"], number["ended"])).alias("slice"))
    earlier = (F.col("first_began") < F.col("began")) | ((F.col("first_began") == F.col("began")) & (F.col("first_run") < F.col("job_run")))
    return (found.withColumn("slice", number["began"]).join(running, ["curated_table", "slice"])
            .where(earlier & (F.col("began") < F.col("first_ended")))
            .select("curated_table", "first_run", F.col("job_run").alias("second_run"), F.col("began").alias("overlap_start"),
                    F.least("ended", "first_ended").alias("overlap_end")))


def lines_of_runs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The log lines that name a run of ``runs`` (run_id), once for each run they name.

    A line names a run when one of its words, a stretch of letters and digits, is the run's
    id. The words are joined with the ids, so no line is compared with every run.
    """
    words = F.array_distinct(F.regexp_extract_all("message", F.lit("[A-Za-z0-9]+"), F.lit(0)))
    return lines.withColumn("run_id", F.explode(words)).join(runs.select("run_id").distinct(), "run_id")


def run_timeline(documents: DataFrame, arrivals: DataFrame, ledger: DataFrame, merge_lines: DataFrame,
                 log_lines: DataFrame) -> DataFrame:
    """All events of every archived document run in order, with the seconds since its first one."""
    runs = documents.select(F.col("etag").alias("run_id"))
    nothing = F.lit(None).cast("string")

    def events(rows: DataFrame, kind: str, ts: str, source: Column, detail: Column) -> DataFrame:
        return rows.select("run_id", F.col(ts).alias("ts"), F.lit(kind).alias("kind"), source.cast("string").alias("source_id"),
                           detail.alias("detail"))

    received = assign_run_id(parse_arrival_events(arrivals.dropDuplicates(["event_id"])).where("status = 'ok'"), documents)
    attempts = ledger.dropDuplicates(["entry_id"]).join(runs, "run_id", "left_semi")
    all_events = [
        events(received.join(runs, "run_id", "left_semi"), "notified", "received_at", F.col("event_id"), nothing),
        events(documents.withColumnRenamed("etag", "run_id"), "archived", "archived_at", nothing, F.col("object_key")),
        events(attempts, "started", "started_at", F.col("entry_id"), nothing),
        events(attempts, "ended", "ended_at", F.col("entry_id"), F.col("outcome")),
        events(lines_of_runs(merge_lines.dropDuplicates(["event_id"]), runs), "merge", "ts", F.col("event_id"), F.col("job_run")),
        events(lines_of_runs(log_lines.dropDuplicates(["event_id"]), runs), "log", "ts", F.col("event_id"), F.col("log_group")),
    ]
    stacked = all_events[0]
    for more in all_events[1:]:
        stacked = stacked.union(more)
    own = Window.partitionBy("run_id")
    return stacked.select(
        "run_id", F.row_number().over(own.orderBy("ts", "kind", "source_id")).cast("bigint").alias("seq"), "ts", "kind", "source_id", "detail",
        ((F.unix_micros("ts") - F.min(F.unix_micros("ts")).over(own)) / 1e6).alias("elapsed_s"))


def replay_differences(first: DataFrame, replayed: DataFrame, archived: DataFrame) -> DataFrame:
    """Records of two passes over the same documents, side by side, with what the archive holds of each run.

    ``match`` is 'equal', 'changed' when a field differs, 'lost' when only the first pass has the
    record and 'new' when only the replay has it. The fields are those of the replay.
    """
    keys, fields = ["run_id", "row_no"], list(RECORD_FIELDS)
    old = first.select(*keys, F.struct(*fields).alias("old"))
    new = replayed.select(*keys, F.struct(*fields).alias("new"))
    match = (F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "new")
             .when(F.col("old").eqNullSafe(F.col("new")), "equal").otherwise("changed"))
    runs = archived.select(F.col("etag").alias("run_id"), "archived_at", F.size("blocks").cast("bigint").alias("block_count"))
    return old.join(new, keys, "full").join(runs, "run_id", "left").select(
        *keys, "archived_at", "block_count", *[F.col("new")[f].alias(f) for f in fields], match.alias("match"))


def booking_sources(current: DataFrame, staged: DataFrame, documents: DataFrame) -> DataFrame:
    """Where each booking comes from once ``staged`` document records are merged into ``current``.

    ``ignored`` counts the records of a booking that changed nothing, because the table or an
    earlier record had it already.
    """
    origin = F.min(F.struct("staged_at", "run_id", "row_no")).alias("first")
    brought = staged.where("booking_id IS NOT NULL").groupBy("booking_id").agg(origin, F.count(F.lit(1)).alias("records"))
    both = current.select("booking_id", F.lit("export").alias("source")).join(brought, "booking_id", "full")
    new = F.col("source").isNull()
    traced = both.select(
        "booking_id", F.coalesce("source", F.lit("document")).alias("source"), F.when(new, F.col("first.run_id")).alias("run_id"),
        F.when(new, F.col("first.row_no")).alias("row_no"),
        (F.coalesce("records", F.lit(0)) - new.cast("int")).cast("bigint").alias("ignored"))
    runs = documents.select(F.col("etag").alias("run_id"), "object_key", "archived_at")
    return traced.join(runs, "run_id", "left").select(
        "booking_id", "source", "run_id", "row_no", "object_key", "archived_at", "ignored")
