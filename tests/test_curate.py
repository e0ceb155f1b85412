"""Building the curated table: how its rows are dealt, and what counts once."""

from __future__ import annotations

from pyspark.sql import functions as F

from farecrest.contract import ENTITY_SCHEMAS
from farecrest.operators import curate
from farecrest.plans.curation import bootstrap_curated
from farecrest.session import hashed_joins
from farecrest.sources import curated as store

# Tables are as if too large to broadcast, and every task stays visible.
LARGE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _rows(spark, entity, rows):
    names = [f.name for f in ENTITY_SCHEMAS[entity]]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], ENTITY_SCHEMAS[entity])


def test_bookings_without_a_flight_are_spread_over_tasks(spark):
    bookings = _rows(spark, "bookings", [{"booking_id": f"B{i}", "flight_id": None if i % 10 else "F1"} for i in range(400)])
    flights = _rows(spark, "flights", [{"flight_id": "F1", "airline": "Andes Air"}, {"flight_id": "F2", "airline": "Vireo"}])
    others = [_rows(spark, e, []) for e in ("customers", "hotels", "payments")]
    before = {k: spark.conf.get(k) for k in LARGE}
    try:
        for k, v in LARGE.items():
            spark.conf.set(k, v)
        table = curate.build_booking_analytics(bookings, others[0], flights, *others[1:])
        rows = table.select("booking_id", "airline").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["airline"] == "Andes Air" for r in rows) == 40 and len(rows) == 400
    without = [r["task"] for r in rows if r["airline"] is None]
    assert max(map(without.count, set(without))) < 120


def test_copies_of_payments_and_of_lost_bookings_count_once(spark):
    bookings = _rows(spark, "bookings", [
        {"booking_id": "B1", "customer_id": "C1"}, {"booking_id": "B2", "customer_id": "C9"},
        {"booking_id": "B2", "customer_id": "C9"}, {"booking_id": "B3"}, {"booking_id": "B3"}])
    customers = _rows(spark, "customers", [{"customer_id": "C1"}, {"customer_id": "C1"}, {"customer_name": "Ana"}])
    paid = {"booking_id": "B1", "payment_status": "approved", "payment_method": "cash", "amount": 5.0}
    payments = _rows(spark, "payments", [{**paid, "payment_id": i} for i in ("P1", "P1", "P2", None)])
    assert tuple(curate.orphan_bookings(bookings, customers).first()) == (2, 1, 1)
    rollup = curate.approved_payment_rollup(payments).collect()
    assert [(r["booking_id"], float(r["approved_paid_money"]), r["last_payment_method"]) for r in rollup] == [("B1", 10.0, "cash")]


def test_publishing_sorts_no_bookings_to_find_their_customer_flight_and_hotel(spark, tmp_path, monkeypatch):
    class tables:
        bookings = _rows(spark, "bookings", [{"booking_id": f"B{i % 90}", "customer_id": "C1", "flight_id": "F1", "hotel_id": "H1"} for i in range(100)])
        customers = _rows(spark, "customers", [{"customer_id": "C1", "customer_name": "Ana"}])
        flights = _rows(spark, "flights", [{"flight_id": "F1", "airline": "Andes Air"}])
        hotels = _rows(spark, "hotels", [{"hotel_id": "H1", "hotel_name": "Posada"}])
        payments = _rows(spark, "payments", [])

    plans = []

    def publish(session, table, path):
        rows = table.collect()
        plans.append(table._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0])
        assert len(rows) == 90 and {(r["customer_name"], r["airline"], r["hotel_name"]) for r in rows} == {("Ana", "Andes Air", "Posada")}

    monkeypatch.setattr(store, "publish_curated", publish)
    monkeypatch.setattr(store, "register_curated", lambda *args: None)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert bootstrap_curated(spark, tables, str(tmp_path / "table")).orphans == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans[0].count("ShuffledHashJoin") == 3


def test_a_limit_of_the_session_on_hashed_joins_is_kept(spark):
    limit = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    with hashed_joins(spark):
        assert spark.conf.get(limit) == "64m"
    assert spark.conf.get(limit, None) is None
    spark.conf.set(limit, "1m")
    try:
        with hashed_joins(spark):
            assert spark.conf.get(limit) == "1m"
        assert spark.conf.get(limit) == "1m"
    finally:
        spark.conf.unset(limit)


def test_whole_rows_are_picked_without_another_shuffle(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, 5), (None, "b", 6)], "k int, x string, y int")
    once = curate.dedupe_copies(rows.select("x", "k", "y").repartition("k"), "k", whole_rows=True)
    assert once.columns == ["x", "k", "y"]
    assert sorted(once.collect(), key=lambda r: r["k"]) == [("a", 1, None), (None, 2, 5)]
    counted = once.groupBy("k").count()
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
