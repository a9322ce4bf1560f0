"""How stores work: days on which they sent nothing, time to complete orders, value given away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum
from orderlake.functions.text import normalize_label
from orderlake.functions.time import epoch_micros_ntz, parse_event_time, utc_date
from orderlake.operators.cdc import event_states, merge_states
from orderlake.operators.relational import lookup_dimension
from orderlake.plans.items import CLEAN_ORDER_ITEMS_SQL
from orderlake.plans.orders import CURRENT_ORDERS_SQL, EVENT_TIME_SQL, ORDER_LOG, resolve_orders
from orderlake.plans.reports import COMPLETED, completed_lines


def silent_stores(events: DataFrame, least_expected: float = 10) -> DataFrame:
    """Unbroken runs of days on which a store sent nothing although rows were to be expected.

    Days are UTC dates of ingestion, from the store's first to the last of the whole log.
    ``expected_rows`` is what the store's average day gives for the silence; only silences with
    at least ``least_expected`` are returned. The log is first counted per store and day, so a
    store costs at most one row a day, however much it sends.
    """
    daily = events.groupBy("store_id", utc_date("ingest_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    last_day = events.agg(utc_date(F.max("ingest_ts"))).scalar()
    store = Window.partitionBy("store_id")
    following = F.lead("day").over(store.orderBy("day"))
    spans = daily.withColumn("last_day", last_day).select(
        "store_id",
        F.date_add("day", 1).alias("silent_from"),
        F.coalesce(F.date_sub(following, 1), "last_day").alias("silent_to"),
        F.sum("n").over(store).alias("store_rows"),
        (F.date_diff("last_day", F.min("day").over(store)) + 1).alias("store_days"),
    )
    days = (F.date_diff("silent_to", "silent_from") + 1).cast("long")
    silences = spans.withColumn("days", days).where("days > 0")
    expected = F.col("days") * F.col("store_rows") / F.col("store_days")
    return silences.select("store_id", "silent_from", "silent_to", "days", expected.alias("expected_rows")).where(
        F.col("expected_rows") >= least_expected)


def first_completions(events: DataFrame) -> DataFrame:
    """Current orders with ``completed_at``: sequence number and readable time of their first completion.

    Of several rows with one sequence number the one that decides the current state counts. Rows
    are merged per order and number first, which also spreads an order with very many changes.
    """
    steps = merge_states(event_states(events, ORDER_LOG, parse_event_time, {"_step": F.col("event_seq")}), ORDER_LOG, by=["_step"])
    done = ~F.col("latest._is_delete") & (normalize_label("latest.order_status") == COMPLETED)
    at = F.struct("_step", parse_event_time("latest.event_ts").alias("time"))
    merged = steps.groupBy("order_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_create").alias("first_create"),
        F.min(F.when(done, at)).alias("completed_at"),
    )
    return resolve_orders(merged, keep=["completed_at"])


def completion_times(events: DataFrame) -> DataFrame:
    """Minutes from create to first completion, per store and create month: median and 90th percentile.

    Orders refunded, voided or deleted later count. An order is not timed if its completion has no
    readable time or one before the create. Percentiles are actual values: the smallest that the
    given share of timed orders does not exceed. They are read from counts per distinct duration.
    """
    orders = first_completions(events).where("completed_at IS NOT NULL AND create_month IS NOT NULL")
    minutes = (epoch_micros_ntz("completed_at.time") - epoch_micros_ntz("create_ts")) / F.lit(60_000_000)
    timed = orders.select("store_id", "create_month", F.when(minutes >= 0, minutes).alias("minutes"))
    counts = timed.groupBy("store_id", "create_month", "minutes").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("store_id", "create_month")
    n = F.when(F.col("minutes").isNotNull(), F.col("n"))
    ranked = counts.withColumns({"timed": n, "all_timed": F.sum(n).over(month), "reached": F.sum(n).over(month.orderBy("minutes"))})

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("all_timed") * percent, F.col("minutes")))

    return ranked.groupBy("store_id", "create_month").agg(
        F.sum("n").alias("orders"),
        F.coalesce(F.sum("timed"), F.lit(0)).alias("timed_orders"),
        quantile(50).alias("median_minutes"),
        quantile(90).alias("slow_minutes"),
    )


def list_to_net_revenue(orders: DataFrame, clean: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue value of what each store sold in a month, and what lower prices and discounts left of it.

    Lines of unknown products have no catalogue price: their net revenue is given apart, as
    ``unlisted_revenue``. ``sold_value - discounts + unlisted_revenue`` is the store's net revenue.
    """
    lines = completed_lines(orders, clean).where("net_revenue IS NOT NULL")
    lines = lookup_dimension(lines, products.select("product_id", "base_price"), "product_id")

    def summed(value: Column | str, unlisted: bool = False) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        total = exact_sum(F.when(F.col("is_orphan_product") == unlisted, value))
        return F.coalesce(total.cast("double"), F.lit(0.0))

    quantity = F.col("quantity").cast("double")
    sums = lines.groupBy("store_id", "create_month").agg(
        summed(quantity * F.col("base_price").cast("double")).alias("list_value"),
        summed(quantity * F.col("unit_price")).alias("sold_value"),
        summed("discount_amount").alias("discounts"),
        summed("net_revenue", unlisted=True).alias("unlisted_revenue"),
    )
    kept = (F.col("sold_value") - F.col("discounts")) / F.nullif("list_value", F.lit(0.0))
    return sums.withColumn("realised", kept)


# DuckDB statements for the test suite, over views named after the feeds.
SILENT_STORES_SQL = """
WITH e AS (SELECT store_id, CAST(ingest_ts AS DATE) AS day FROM order_events),
s AS (SELECT store_id, min(day) AS first_day, (SELECT max(day) FROM e) AS last_day, count(*) AS n FROM e GROUP BY store_id),
calendar AS (SELECT store_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
quiet AS (SELECT store_id, day, row_number() OVER (PARTITION BY store_id ORDER BY day) AS k
          FROM calendar WHERE (store_id, day) NOT IN (SELECT (store_id, day) FROM e))
SELECT q.store_id, min(q.day) AS silent_from, max(q.day) AS silent_to, count(*) AS days,
       count(*) * any_value(s.n) / (any_value(s.last_day) - any_value(s.first_day) + 1) AS expected_rows
FROM quiet q JOIN s USING (store_id) GROUP BY q.store_id, q.day - CAST(q.k AS INTEGER) HAVING expected_rows >= 10
"""

COMPLETION_TIMES_SQL = f"""
WITH kept AS (
  SELECT * FROM order_events QUALIFY row_number() OVER (
    PARTITION BY order_id, event_seq
    ORDER BY (op = 'd') DESC, ingest_ts DESC, order_status DESC NULLS LAST, event_ts DESC NULLS LAST,
             store_id DESC NULLS LAST, customer_id DESC NULLS LAST, op DESC) = 1),
done AS (
  SELECT order_id, {EVENT_TIME_SQL.format(c='event_ts')} AS completed FROM kept
  WHERE op <> 'd' AND trim(lower(order_status), ' ') = 'completed'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_seq) = 1),
t AS (
  SELECT o.store_id, o.create_month,
         CASE WHEN d.completed >= o.create_ts THEN (epoch_us(d.completed) - epoch_us(o.create_ts)) / 60e6 END AS minutes
  FROM done d JOIN ({CURRENT_ORDERS_SQL}) o USING (order_id) WHERE o.create_month IS NOT NULL),
r AS (SELECT *, cume_dist() OVER (PARTITION BY store_id, create_month, minutes IS NULL ORDER BY minutes) AS share FROM t)
SELECT store_id, create_month, count(*) AS orders, count(minutes) AS timed_orders,
       min(minutes) FILTER (WHERE share >= 0.5) AS median_minutes, min(minutes) FILTER (WHERE share >= 0.9) AS slow_minutes
FROM r GROUP BY store_id, create_month
"""

LIST_TO_NET_REVENUE_SQL = f"""
WITH l AS (
  SELECT o.store_id, o.create_month, i.*, p.base_price, p.product_id IS NOT NULL AS listed
  FROM ({CLEAN_ORDER_ITEMS_SQL}) i JOIN ({CURRENT_ORDERS_SQL}) o USING (order_id) LEFT JOIN products p USING (product_id)
  WHERE o.current_status = 'completed' AND o.create_month IS NOT NULL AND i.net_revenue IS NOT NULL),
s AS (
  SELECT store_id, create_month,
         coalesce(sum(quantity * CAST(base_price AS DOUBLE)) FILTER (WHERE listed), 0) AS list_value,
         coalesce(sum(quantity * unit_price) FILTER (WHERE listed), 0) AS sold_value,
         coalesce(sum(discount_amount) FILTER (WHERE listed), 0) AS discounts,
         coalesce(sum(net_revenue) FILTER (WHERE NOT listed), 0) AS unlisted_revenue
  FROM l GROUP BY store_id, create_month)
SELECT *, (sold_value - discounts) / nullif(list_value, 0) AS realised FROM s
"""
