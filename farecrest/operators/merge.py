"""Insert-only, idempotent merge of staged booking records into the curated table.

Existing bookings are never changed: a record whose id is already in the
table is dropped. Among records sharing an id, the first staged survives.
Merging the same records twice adds nothing, which is what makes replays and
restarts harmless.

Scale: the batch is small next to the table. The ids already present are
found by scanning only the table's key column against the batch ids. Spark
broadcasts those ids when it measures them to be small, so the table is not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecrest.contract import CURATED_COLUMNS
from farecrest.functions.money import as_money
from farecrest.functions.parsing import parse_iso_date
from farecrest.operators.curate import derive_booking_columns


def approved_payment_amount(records: DataFrame) -> Column:
    """A document row's approved amount: its payment amount when approved, else 0."""
    return F.when(F.col("payment_status") == "approved", as_money(F.col("payment_amount"))) \
        .otherwise(F.lit(0).cast("decimal(28,6)"))


def mask_suppliers(records: DataFrame) -> DataFrame:
    """Keep airline only for flights and packages, hotel only for hotels and packages."""
    product = F.col("product_type")
    return records.withColumn(
        "airline", F.when(product.isin("flight", "package"), F.col("airline"))
    ).withColumn(
        "hotel_name", F.when(product.isin("hotel", "package"), F.col("hotel_name"))
    )


def records_to_curated(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows from normalized records, derived exactly as the bootstrap derives them.

    Columns named in ``keep`` (such as the run) are carried along.
    """
    masked = mask_suppliers(records)
    base = masked.select(
        "booking_id",
        parse_iso_date(F.col("booking_date")).alias("booking_date"),
        "destination_city", "product_type", "status",
        "customer_id", "customer_name", "customer_country",
        "airline", "hotel_name", "total_amount",
        F.when(F.col("payment_status") == "approved", F.col("payment_method"))
        .alias("last_payment_method"),
        approved_payment_amount(masked).alias("_approved"),
        *keep,
    )
    return derive_booking_columns(base, F.col("_approved"), keep)


def dedupe_batch(records: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One record per non-NULL booking id: the smallest by ``order``.

    The default order is (staged_at, run_id, row_no), i.e. first staged wins.
    The pick is a grouped min over a struct, aggregated partially before the
    shuffle.
    """
    order = order or ["staged_at", "run_id", "row_no"]
    rest = [c for c in records.columns if c not in order and c != "booking_id"]
    picked = (
        records.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.min(F.struct(*order, *rest)).alias("_r"))
    )
    return picked.select("booking_id", *[F.col(f"_r.{c}").alias(c) for c in order + rest])


def present_ids(current: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Batch ids already in the table, scanning only the table's key column."""
    return current.select("booking_id").join(batch_ids, "booking_id", "left_semi").distinct()


def new_rows_only(batch: DataFrame, present: DataFrame) -> DataFrame:
    """Batch records whose id is not in the table."""
    return batch.join(present, "booking_id", "left_anti")


def union_canonical(current: DataFrame, added: DataFrame) -> DataFrame:
    """UNION ALL by name over the 20 canonical columns."""
    return current.select(*CURATED_COLUMNS).unionByName(added.select(*CURATED_COLUMNS))


@dataclass
class MergePlan:
    """The pieces of one merge: new curated rows and the counts that explain them."""

    new_rows: DataFrame
    cached: tuple
    rows_before: int
    received: int
    null_ids: int
    duplicated: int
    already_present: int
    inserted: int

    def release(self) -> None:
        """Drop the cached batch pieces once the new rows are written (or not needed)."""
        for df in self.cached:
            df.unpersist()

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.inserted

    def audit_row(self) -> dict:
        return {
            "rows_before": self.rows_before,
            "received": self.received,
            "null_ids": self.null_ids,
            "duplicated": self.duplicated,
            "already_present": self.already_present,
            "inserted": self.inserted,
            "rows_after": self.rows_after,
        }


AUDIT_SCHEMA = ("rows_before bigint, received bigint, null_ids bigint, duplicated bigint, "
                "already_present bigint, inserted bigint, rows_after bigint")


def plan_merge(current: DataFrame, records: DataFrame, order: list[str] | None = None) -> MergePlan:
    """Work out a merge without writing anything.

    Three small actions measure the batch: one aggregate over the records, one
    over the deduplicated ids, one over the ids found in the table, plus a
    row count of the table. The deduplicated batch is cached, since every step
    reads it.
    """
    counts = records.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("booking_id").isNull()).alias("null_ids"),
    ).first()
    survivors = dedupe_batch(records, order).cache()
    distinct_ids = survivors.count()
    found = present_ids(current, survivors.select("booking_id")).cache()
    already = found.count()
    rows_before = current.count()
    new_rows = records_to_curated(new_rows_only(survivors, found))
    return MergePlan(
        new_rows=new_rows,
        cached=(survivors, found),
        rows_before=rows_before,
        received=counts["received"],
        null_ids=counts["null_ids"],
        duplicated=counts["received"] - counts["null_ids"] - distinct_ids,
        already_present=already,
        inserted=distinct_ids - already,
    )


def merge_audit_frame(spark: SparkSession, plan: MergePlan) -> DataFrame:
    """The merge counts as a one-row DataFrame."""
    return spark.createDataFrame([plan.audit_row()], AUDIT_SCHEMA)



def merged_table(current: DataFrame, records: DataFrame,
                 order: list[str] | None = None) -> DataFrame:
    """The table after merging ``records``, as one lazy plan (no writes, no counts).

    The ids already present are found with a semi join of the table's key
    column against the batch ids, which AQE broadcasts at runtime when the
    batch turns out small, so the table itself is not shuffled.
    """
    survivors = dedupe_batch(records, order)
    found = current.select("booking_id").join(
        survivors.select("booking_id"), "booking_id", "left_semi")
    added = survivors.join(found, "booking_id", "left_anti")
    return union_canonical(current, records_to_curated(added))


def new_curated_rows(current: DataFrame, records: DataFrame,
                     order: list[str] | None = None) -> DataFrame:
    """Only the rows a merge of ``records`` would add."""
    survivors = dedupe_batch(records, order)
    found = current.select("booking_id").join(
        survivors.select("booking_id"), "booking_id", "left_semi")
    return records_to_curated(survivors.join(found, "booking_id", "left_anti"))


CONFLICT_TEXTS = ("booking_date", "destination_city", "product_type", "status", "customer_id", "customer_name",
                  "customer_country", "airline", "hotel_name", "last_payment_method")
CONFLICT_AMOUNTS = ("total_amount", "approved_paid_amount")


def merge_conflicts(merged: DataFrame, records: DataFrame) -> DataFrame:
    """Where records disagree with the booking of the same id in the ``merged`` table.

    One row per record and differing field, as text or as amount; a record that the merge
    inserted agrees with itself. Equal records count once, and amounts may differ by half a cent.
    """
    fields = [*CONFLICT_TEXTS, *CONFLICT_AMOUNTS]
    ignored = records_to_curated(records.where("booking_id IS NOT NULL").distinct(), keep=("run_id", "row_no"))
    kept = merged.select("booking_id", F.struct(*fields).alias("kept"))
    pairs = ignored.select("booking_id", "run_id", "row_no", F.struct(*fields).alias("ignored")).join(kept, "booking_id")

    def difference(name: str) -> Column:
        ours, theirs = F.col("kept")[name], F.col("ignored")[name]
        differs, kind = ~ours.eqNullSafe(theirs), "text"
        if name in CONFLICT_AMOUNTS:
            differs, kind = F.coalesce(F.abs(ours - theirs) > 0.005, differs), "amount"
        values = {f"{who}_{k}": F.lit(None).cast(t) for k, t in (("text", "string"), ("amount", "double")) for who in ("kept", "ignored")}
        values |= {f"kept_{kind}": ours.cast("string" if kind == "text" else "double"),
                   f"ignored_{kind}": theirs.cast("string" if kind == "text" else "double")}
        return F.when(differs, F.struct(F.lit(name).alias("field"), *[v.alias(k) for k, v in values.items()]))

    return (pairs.select("booking_id", "run_id", "row_no", F.explode(F.array_compact(F.array(*map(difference, fields)))).alias("d"))
            .select("booking_id", "run_id", "row_no", "d.*"))
