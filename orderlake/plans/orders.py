"""Order change log to current state.

``order_events`` holds one full row image per change of an order. The current state
of an order is decided by its latest change, the one with the highest ``event_seq``;
times never decide. Among rows sharing that sequence number a delete wins, then the
later ingestion, then the greatest ``(order_status, event_ts, store_id, customer_id)``
as strings with NULL lowest. A delete is a status: the order keeps its row. The
order's month is that of its earliest readable create.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import normalize_label
from orderlake.functions.time import month_of, parse_event_time
from orderlake.operators.cdc import ChangeLogSpec, compact, latest_col

ORDER_LOG = ChangeLogSpec(
    key="order_id",
    seq="event_seq",
    op="op",
    ingest="ingest_ts",
    time="event_ts",
    tie_break=("order_status", "event_ts", "store_id", "customer_id"),
    payload=("store_id", "customer_id", "event_ts", "op", "order_status"),
)

CURRENT_ORDER_COLUMNS = [
    "order_id", "store_id", "customer_id", "latest_event_seq", "latest_op",
    "current_status", "latest_event_ts", "create_ts", "create_month",
]
EVENT_COLUMNS = [
    "order_id", "store_id", "customer_id", "event_seq", "event_ts", "op", "order_status", "ingest_ts",
]


def parsed_events(events: DataFrame) -> DataFrame:
    """Every change row with its status folded and its event time read."""
    return events.select(
        "order_id", "store_id", "customer_id", "event_seq", "op",
        normalize_label("order_status").alias("status_norm"),
        parse_event_time("event_ts").alias("event_time"),
        "ingest_ts",
    )


def create_events(events: DataFrame) -> DataFrame:
    """Every create row (``op`` exactly ``c``) with its readable create time."""
    return events.where(F.col("op") == "c").select(
        "order_id", "event_seq", parse_event_time("event_ts").alias("create_ts"),
    )


def order_states(events: DataFrame) -> DataFrame:
    """Mergeable state per order: ``latest`` change struct and ``first_create`` time."""
    return compact(events, ORDER_LOG, parse_event_time)


def resolved_status(*, trust_delete_status: bool = False) -> Column:
    """Status of the latest change: ``deleted`` on a delete, else the folded status.

    ``trust_delete_status`` reproduces the known bug of reading the stale status a
    delete row carries; it exists only for the comparison report.
    """
    folded = normalize_label(latest_col("order_status"))
    if trust_delete_status:
        return folded
    return F.when(latest_col("op") == "d", F.lit("deleted")).otherwise(folded)


def resolve_orders(states: DataFrame, *, trust_delete_status: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Project merged states to the current-orders columns, and those to ``keep``."""
    return states.select(
        "order_id",
        latest_col("store_id").alias("store_id"),
        latest_col("customer_id").alias("customer_id"),
        latest_col("event_seq").alias("latest_event_seq"),
        latest_col("op").alias("latest_op"),
        resolved_status(trust_delete_status=trust_delete_status).alias("current_status"),
        parse_event_time(latest_col("event_ts")).alias("latest_event_ts"),
        F.col("first_create").alias("create_ts"),
        month_of("first_create").alias("create_month"),
        *keep,
    )


def current_orders(events: DataFrame, *, trust_delete_status: bool = False) -> DataFrame:
    """One current-state row per order: one scan, one shuffle on ``order_id``."""
    return resolve_orders(order_states(events), trust_delete_status=trust_delete_status)


def latest_event_per_order(events: DataFrame) -> DataFrame:
    """Each order's latest raw change row, all eight columns as delivered."""
    return order_states(events).select(
        "order_id", *[latest_col(c).alias(c) for c in EVENT_COLUMNS[1:]],
    )


def deleted_orders(orders: DataFrame) -> DataFrame:
    """Soft-deleted orders: those whose latest change is a delete."""
    return orders.where(F.col("current_status") == "deleted")


# DuckDB statements that state the same results independently (window and join form),
# over views named after the feeds. Used by the test suite.
EVENT_TIME_SQL = """CASE
  WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
    THEN try_strptime(trim({c}, ' '), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}')
    THEN try_strptime(trim({c}, ' '), '%m/%d/%Y %H:%M')
END"""

LATEST_EVENT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_seq DESC, (op = 'd') DESC, ingest_ts DESC,
             order_status DESC NULLS LAST, event_ts DESC NULLS LAST,
             store_id DESC NULLS LAST, customer_id DESC NULLS LAST, op DESC) AS rn
  FROM order_events)
SELECT order_id, store_id, customer_id, event_seq, event_ts, op, order_status, ingest_ts
FROM ranked WHERE rn = 1
"""

CURRENT_ORDERS_SQL = f"""
WITH latest AS ({LATEST_EVENT_SQL}),
creates AS (
  SELECT order_id, min({EVENT_TIME_SQL.format(c='event_ts')}) AS create_ts
  FROM order_events WHERE op = 'c' GROUP BY order_id)
SELECT l.order_id, l.store_id, l.customer_id, l.event_seq AS latest_event_seq, l.op AS latest_op,
       CASE WHEN l.op = 'd' THEN 'deleted' ELSE trim(lower(l.order_status), ' ') END AS current_status,
       {EVENT_TIME_SQL.format(c='l.event_ts')} AS latest_event_ts,
       c.create_ts, CAST(date_trunc('month', c.create_ts) AS DATE) AS create_month
FROM latest l LEFT JOIN creates c USING (order_id)
"""

PARSED_EVENTS_SQL = f"""
SELECT order_id, store_id, customer_id, event_seq, op,
       trim(lower(order_status), ' ') AS status_norm,
       {EVENT_TIME_SQL.format(c='event_ts')} AS event_time, ingest_ts
FROM order_events
"""

CREATE_EVENTS_SQL = f"""
SELECT order_id, event_seq, {EVENT_TIME_SQL.format(c='event_ts')} AS create_ts
FROM order_events WHERE op = 'c'
"""

DELETED_ORDERS_SQL = f"SELECT * FROM ({CURRENT_ORDERS_SQL}) WHERE current_status = 'deleted'"
