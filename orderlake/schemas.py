"""Declared schemas of the four feeds and of the tables the library writes.

The feeds are read with these schemas and never inferred, so a clean delivery can
not change ``event_ts`` or ``unit_price`` from text to another type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, D = T.StringType(), T.LongType(), T.BooleanType(), T.DateType()
MONEY = T.DecimalType(18, 2)
TS, NTZ, DBL = T.TimestampType(), T.TimestampNTZType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_EVENTS = _schema(
    ("order_id", S), ("store_id", S), ("customer_id", S), ("event_seq", L),
    ("event_ts", S), ("op", S), ("order_status", S), ("ingest_ts", TS),
)
ORDER_ITEMS = _schema(
    ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", L),
    ("unit_price", S), ("discount_amount", MONEY),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("category", S), ("base_price", MONEY), ("is_active", B),
)
STORES = _schema(("store_id", S), ("store_name", S), ("state", S), ("tenant_id", S))

FEEDS: dict[str, T.StructType] = {
    "order_events": ORDER_EVENTS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "stores": STORES,
}

CURRENT_ORDERS = _schema(
    ("order_id", S), ("store_id", S), ("customer_id", S), ("latest_event_seq", L),
    ("latest_op", S), ("current_status", S), ("latest_event_ts", NTZ), ("create_ts", NTZ),
    ("create_month", D),
)
CLEAN_ORDER_ITEMS = _schema(
    ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", L),
    ("unit_price", DBL), ("discount_amount", DBL), ("category", S), ("is_active", B),
    ("is_orphan_product", B), ("has_zero_qty", B), ("has_zero_price", B),
    ("has_negative_price", B), ("net_revenue", DBL),
)
FACT_ORDER_REVENUE = _schema(
    ("order_item_id", S), ("order_id", S), ("store_id", S), ("store_name", S), ("state", S),
    ("tenant_id", S), ("customer_id", S), ("current_status", S), ("create_month", D),
    ("product_id", S), ("product_name", S), ("category", S), ("is_active", B),
    ("is_orphan_product", B), ("has_zero_qty", B), ("has_zero_price", B),
    ("has_negative_price", B), ("discount_was_null", B), ("quantity", L), ("unit_price", DBL),
    ("discount_amount", DBL), ("net_revenue", DBL),
)


def as_text(schema: T.StructType, keep: tuple[str, ...] = ()) -> T.StructType:
    """The same columns, all as text except those in ``keep``."""
    return T.StructType([
        f if f.name in keep else T.StructField(f.name, S, True) for f in schema.fields
    ])
