"""What was known of a customer at a moment in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import SUM_TYPE, exact_sum
from orderlake.plans.items import CLEAN_ORDER_ITEMS_SQL
from orderlake.plans.reports import COMPLETED

REVERSED = ("refunded", "voided", "deleted")


def customer_record_at_order(history: DataFrame, clean: DataFrame) -> DataFrame:
    """Per order, its customer's earlier orders as they stood just before the order was first seen.

    ``history`` is a stored table of all states that orders have had, with ``valid_from`` and
    ``valid_to``. Each state adds to its customer's record when it begins and takes the same away
    when it ends. These changes are summed per customer and load and then run up in time, so even
    the busiest customer is at most one row for each load. Orders first seen without a customer
    have no row.
    """
    value = clean.groupBy("order_id").agg(exact_sum("net_revenue").alias("value"))
    states = history.select("order_id", "customer_id", "current_status", "valid_from", "valid_to").join(value, "order_id", "left")
    completed = F.coalesce(F.col("current_status") == COMPLETED, F.lit(False))
    reversed_ = F.coalesce(F.col("current_status").isin(*REVERSED), F.lit(False))
    turn = lambda at, sign: F.struct(F.col(at).alias("first_seen"), F.lit(sign).alias("sign"))
    changes = states.where("customer_id IS NOT NULL").select(
        "customer_id", completed.cast("int").alias("completed"), reversed_.cast("int").alias("reversed"),
        F.when(completed, F.col("value")).alias("value"),
        F.inline(F.array(turn("valid_from", 1), turn("valid_to", -1))),
    ).where("first_seen IS NOT NULL")
    per_load = changes.groupBy("customer_id", "first_seen").agg(
        F.sum("sign").alias("orders"),
        F.sum(F.col("sign") * F.col("completed")).alias("completed"),
        F.sum(F.col("sign") * F.col("reversed")).alias("reversed"),
        F.sum(F.when(F.col("sign") > 0, F.col("value")).otherwise(-F.col("value"))).cast(SUM_TYPE).alias("value"),
    )
    before = Window.partitionBy("customer_id").orderBy("first_seen").rowsBetween(Window.unboundedPreceding, -1)
    known = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    record = per_load.select(
        "customer_id", "first_seen",
        known("orders").alias("earlier_orders"),
        known("completed").alias("earlier_completed"),
        known("reversed").alias("earlier_reversed"),
        known("value").cast("double").alias("earlier_revenue"),
    )
    first = history.groupBy("order_id").agg(F.min(F.struct("valid_from", "customer_id")).alias("first"))
    seen = first.select("order_id", F.col("first.customer_id").alias("customer_id"), F.col("first.valid_from").alias("first_seen"))
    return seen.join(record, ["customer_id", "first_seen"]).select(
        "order_id", "customer_id", "first_seen", "earlier_orders", "earlier_completed", "earlier_reversed", "earlier_revenue")


# DuckDB statement for the test suite, over views named after the feeds. For every order it
# ranks the earlier rows of all orders that ever named its customer.
_NEWEST_FIRST = """{t}event_seq DESC, ({t}op = 'd') DESC, {t}ingest_ts DESC, {t}order_status DESC NULLS LAST,
  {t}event_ts DESC NULLS LAST, {t}store_id DESC NULLS LAST, {t}customer_id DESC NULLS LAST, {t}op DESC"""

CUSTOMER_RECORD_AT_ORDER_SQL = f"""
WITH seen AS (
  SELECT order_id, customer_id, ingest_ts AS first_seen
  FROM (SELECT *, min(ingest_ts) OVER (PARTITION BY order_id) AS first_ts FROM order_events) WHERE ingest_ts = first_ts
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_NEWEST_FIRST.format(t='')}) = 1),
named AS (SELECT DISTINCT customer_id, order_id FROM order_events WHERE customer_id IS NOT NULL),
past AS (
  SELECT s.order_id AS for_order, s.customer_id AS for_customer, e.*
  FROM seen s JOIN named n ON n.customer_id = s.customer_id
  JOIN order_events e ON e.order_id = n.order_id AND e.ingest_ts < s.first_seen
  QUALIFY row_number() OVER (PARTITION BY s.order_id, e.order_id ORDER BY {_NEWEST_FIRST.format(t='e.')}) = 1),
record AS (
  SELECT for_order, order_id, CASE WHEN op = 'd' THEN 'deleted' ELSE trim(lower(order_status), ' ') END AS status
  FROM past WHERE customer_id = for_customer),
v AS (SELECT order_id, sum(net_revenue) AS value FROM ({CLEAN_ORDER_ITEMS_SQL}) GROUP BY order_id)
SELECT s.order_id, s.customer_id, s.first_seen, count(r.order_id) AS earlier_orders,
       count(*) FILTER (WHERE r.status = 'completed') AS earlier_completed,
       count(*) FILTER (WHERE r.status IN ('refunded', 'voided', 'deleted')) AS earlier_reversed,
       coalesce(sum(v.value) FILTER (WHERE r.status = 'completed'), 0) AS earlier_revenue
FROM seen s LEFT JOIN record r ON r.for_order = s.order_id LEFT JOIN v ON v.order_id = r.order_id
WHERE s.customer_id IS NOT NULL GROUP BY s.order_id, s.customer_id, s.first_seen
"""
