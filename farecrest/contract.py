"""Declared schemas and the record contract.

Every reader passes one of these schemas; nothing is inferred. The record
contract (fields, header aliases, closed domains, required fields and the
supplier rule) lives in one object so the normalizer can serve other tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw booking-system exports, one schema per entity; the first column is the key.
CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.StringType()),
])
FLIGHTS_SCHEMA = T.StructType([
    T.StructField("flight_id", T.StringType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("price", T.DoubleType()),
])
HOTELS_SCHEMA = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("price_per_night", T.DoubleType()),
])
BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("booking_date", T.StringType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("flight_id", T.StringType()),
    T.StructField("hotel_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
])
PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_status", T.StringType()),
])

ENTITY_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "hotels": HOTELS_SCHEMA,
    "bookings": BOOKINGS_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
}
ENTITY_KEYS = {
    "customers": "customer_id",
    "flights": "flight_id",
    "hotels": "hotel_id",
    "bookings": "booking_id",
    "payments": "payment_id",
}

# The 14-field normalized record, as staged between intake and merge.
RECORD_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("booking_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_country", T.StringType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_amount", T.DoubleType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

# Staged records carry their run, row number and staging time in front.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("staged_at", T.TimestampType()),
    ]
    + RECORD_SCHEMA.fields
)

# The curated booking_analytics table, in its canonical column order.
CURATED_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("booking_year", T.IntegerType()),
    T.StructField("booking_month", T.IntegerType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_country", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("confirmed_revenue", T.DoubleType()),
    T.StructField("approved_paid_amount", T.DoubleType()),
    T.StructField("payment_gap", T.DoubleType()),
    T.StructField("payment_coverage_pct", T.DoubleType()),
    T.StructField("is_confirmed", T.BooleanType()),
    T.StructField("is_cancelled", T.BooleanType()),
    T.StructField("last_payment_method", T.StringType()),
])
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]
CURATED_TABLE_NAME = "booking_analytics"

# Closed domains of the booking data.
PRODUCT_TYPES = ("flight", "hotel", "package")
STATUSES = ("confirmed", "cancelled", "pending")
PAYMENT_STATUSES = ("approved", "rejected", "pending", "refunded")
PAYMENT_METHODS = ("credit_card", "debit_card", "wallet", "bank_transfer", "cash")

# Header aliases of document tables: canonical header key -> record field.
HEADER_ALIASES = {
    "id_reserva": "booking_id",
    "reserva": "booking_id",
    "fecha": "booking_date",
    "fecha_reserva": "booking_date",
    "id_cliente": "customer_id",
    "cliente": "customer_name",
    "nombre_cliente": "customer_name",
    "pais": "customer_country",
    "pais_cliente": "customer_country",
    "destino": "destination_city",
    "ciudad_destino": "destination_city",
    "tipo_producto": "product_type",
    "estado": "status",
    "aerolinea": "airline",
    "linea_aerea": "airline",
    "hotel": "hotel_name",
    "nombre_hotel": "hotel_name",
    "monto_total": "total_amount",
    "importe": "total_amount",
    "amount": "total_amount",
    "monto_pagado": "payment_amount",
    "paid_amount": "payment_amount",
    "estado_pago": "payment_status",
    "metodo_pago": "payment_method",
}

# Fields without which a document row cannot become a booking.
REQUIRED_FIELDS = (
    "booking_id",
    "booking_date",
    "product_type",
    "status",
    "total_amount",
    "payment_amount",
    "payment_status",
)

# Which supplier columns each product needs, in warning order.
SUPPLIER_NEEDS = {
    "flight": ("airline",),
    "hotel": ("hotel_name",),
    "package": ("airline", "hotel_name"),
}


@dataclass(frozen=True)
class RecordContract:
    """What a normalized record is: its fields, how headers map, what is valid."""

    fields: tuple[str, ...] = tuple(RECORD_FIELDS)
    aliases: dict[str, str] = field(default_factory=lambda: dict(HEADER_ALIASES))
    required: tuple[str, ...] = REQUIRED_FIELDS
    text_fields: tuple[str, ...] = (
        "booking_id",
        "customer_id",
        "customer_name",
        "customer_country",
        "destination_city",
        "airline",
        "hotel_name",
    )
    date_fields: tuple[str, ...] = ("booking_date",)
    amount_fields: tuple[str, ...] = ("total_amount", "payment_amount")
    domains: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "product_type": PRODUCT_TYPES,
            "status": STATUSES,
            "payment_status": PAYMENT_STATUSES,
            "payment_method": PAYMENT_METHODS,
        }
    )
    supplier_needs: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: dict(SUPPLIER_NEEDS)
    )

    def header_lookup(self) -> dict[str, str]:
        """Canonical header key -> field: field names map to themselves, then aliases."""
        lookup = dict(self.aliases)
        lookup.update({f: f for f in self.fields})
        return lookup


BOOKING_CONTRACT = RecordContract()
