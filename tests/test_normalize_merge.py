"""Normalization of document rows and the insert-only merge, on small batches built here.

The batch is made up by rule: every product with every status, while amount
formats, payment statuses and methods take turns.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from farecrest.contract import CURATED_SCHEMA, STAGED_SCHEMA
from farecrest.operators import merge
from farecrest.sources.staged import read_staged_records, write_staged_records
from farecrest.sources.tables import Tables

from blocks import document

HEADER = ["Booking ID", "Fecha", "Customer ID", "Cliente", "País", "Destino", "Tipo Producto",
          "Estado", "Aerolínea", "Hotel", "Monto Total", "Monto Pagado", "Estado Pago",
          "Método Pago"]
PRODUCTS, STATUSES = ("flight", "hotel", "package"), ("confirmed", "cancelled", "pending")
PAYMENTS = ("approved", "refunded", "approved", "rejected", "approved", "pending", "approved")
WRITTEN = (lambda x: f"$ {x:,.2f}", lambda x: f"{x:.2f}".replace(".", ","), lambda x: f"EUR {x:.2f}", lambda x: f"{x:.1f}")
METHODS = {"Wallet": "wallet", "BANK TRANSFER": "bank_transfer", "debit-card": "debit_card", "cash": "cash", "Credit.Card": "credit_card"}


def made_batch():
    """Nine bookings: how the document writes them, and the values they stand for."""
    for i, (product, status) in enumerate(itertools.product(PRODUCTS, STATUSES)):
        payment, (written, method) = PAYMENTS[i % len(PAYMENTS)], list(METHODS.items())[i % len(METHODS)]
        total, write = 75.5 * (i + 3), WRITTEN[i % len(WRITTEN)]
        paid = total * (i % 3) / 2
        yield {"id": f"N{i}", "product": product, "status": status, "payment": payment, "written": written, "method": method,
               "total": total, "paid": round(paid, 1), "total_text": write(total), "paid_text": WRITTEN[3](paid)}


BATCH = list(made_batch())


def batch_grid(extra_rows=()):
    rows = []
    for i, b in enumerate(BATCH):
        airline = "Zonda Sur" if b["product"] != "hotel" else ""
        hotel = "Posada Lila" if b["product"] != "flight" else ""
        rows.append([b["id"], f"{i + 3}/11/2025", f"C{i:08d}", "Noa  Vidal", "Perú", f"City {i}", b["product"].upper(),
                     b["status"], airline, hotel, b["total_text"], b["paid_text"], b["payment"], b["written"]])
    return [HEADER] + rows + [list(r) for r in extra_rows]


def _records_frame(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def test_merge_plan_counts_add_up(spark):
    t = spark.createDataFrame([], CURATED_SCHEMA)
    base = dict(zip([f.name for f in STAGED_SCHEMA.fields], [None] * len(STAGED_SCHEMA.fields)))
    t0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, bid in enumerate(["X1", "X1", None, "X2", "X1"]):
        r = dict(base, run_id=f"r{i}", row_no=i, staged_at=t0 + dt.timedelta(minutes=i),
                 booking_id=bid, status="confirmed", total_amount=float(i + 1),
                 payment_amount=1.0, payment_status="approved", product_type="flight")
        rows.append(r)
    records = _records_frame(spark, rows)
    plan = merge.plan_merge(t, records)
    a = plan.audit_row()
    assert a["received"] == a["null_ids"] + a["duplicated"] + a["already_present"] + a["inserted"]
    assert (a["null_ids"], a["duplicated"], a["inserted"]) == (1, 2, 2)
    added = {r["booking_id"]: r["total_amount"] for r in plan.new_rows.collect()}
    assert added == {"X1": 1.0, "X2": 4.0}
