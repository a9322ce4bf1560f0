"""What became of lines, months and customers after the first report.

Three questions that a revenue report leaves open: where every delivered order line went,
how closed months changed through late events, and which customers came back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import SUM_TYPE, exact_sum, net_revenue
from orderlake.functions.time import epoch_micros_ntz, month_of, parse_event_time
from orderlake.operators.cdc import event_states, merge_states
from orderlake.plans.items import BUSINESS_KEY, CLEAN_ORDER_ITEMS_SQL, with_clean_values
from orderlake.plans.orders import CURRENT_ORDERS_SQL, ORDER_LOG, create_events, resolve_orders
from orderlake.plans.reports import COMPLETED


def account_for_every_line(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count delivered order lines, and their net revenue, by create month and outcome.

    Outcomes, the first that fits: ``repeated`` (all but one row of an order_item_id),
    ``duplicate`` (another line with the same business values is kept), ``no_order``,
    ``no_create_month``, ``not_completed``, ``reported``. Counts add up to all lines.
    """
    lines = with_clean_values(items).repartition("order_id")
    ids = lines.groupBy(*BUSINESS_KEY, "order_item_id").agg(F.count(F.lit(1)).alias("copies"))
    values = ids.groupBy(*BUSINESS_KEY).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("ids"))
    state = orders.select("order_id", "current_status", "create_month", F.lit(True).alias("_known"))
    kept = (
        F.when(F.col("_known").isNull(), "no_order")
        .when(F.col("create_month").isNull(), "no_create_month")
        .when(F.col("current_status").eqNullSafe(COMPLETED), "reported")
        .otherwise("not_completed")
    )
    part = lambda outcome, n: F.struct(outcome.alias("outcome"), n.cast("long").alias("n"))
    parts = F.array(
        part(F.lit("repeated"), F.col("rows") - F.col("ids")),
        part(F.lit("duplicate"), F.col("ids") - 1),
        part(kept, F.lit(1)),
    )
    revenue = net_revenue("quantity", "price", "discount")
    split = values.join(state, "order_id", "left").select("create_month", revenue.alias("revenue"), F.inline(parts))
    return split.where("n > 0").groupBy("create_month", "outcome").agg(
        F.sum("n").alias("item_rows"), exact_sum(F.col("revenue") * F.col("n")).cast("double").alias("net_revenue"),
    )


def orders_at_month_close(events: DataFrame) -> DataFrame:
    """Orders as they stood when their create month closed, at midnight UTC after its last day.

    An order's create time may itself be corrected late, so each month that any of its
    create rows names is looked at as of that month's own close.
    """
    months = create_events(events).select("order_id", month_of("create_ts").alias("_month")).where("_month IS NOT NULL").distinct()
    close = epoch_micros_ntz(F.add_months("_month", 1).cast("timestamp_ntz"))
    seen = events.join(months, "order_id").where(F.unix_micros("ingest_ts") <= close)
    states = merge_states(event_states(seen, ORDER_LOG, parse_event_time, {"_month": F.col("_month")}), ORDER_LOG, by=["_month"])
    return resolve_orders(states.where(month_of("first_create") == F.col("_month")))


def monthly_revenue_restatements(events: DataFrame, orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Per store and create month: revenue at the month's close, what was added and removed since, and now."""
    counting = lambda state, at_close: state.where((F.col("current_status") == COMPLETED) & F.col("create_month").isNotNull()).select(
        "order_id", "store_id", "create_month", F.lit(at_close).alias("then"), F.lit(not at_close).alias("now"))
    both = counting(orders_at_month_close(events), True).unionByName(counting(orders, False))
    both = both.groupBy("order_id", "store_id", "create_month").agg(F.max("then").alias("then"), F.max("now").alias("now"))
    value = clean.groupBy("order_id").agg(F.coalesce(exact_sum("net_revenue"), F.lit(0).cast(SUM_TYPE)).alias("value"))

    def summed(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("value"))), F.lit(0)).cast("double")

    return both.join(value, "order_id").groupBy("store_id", "create_month").agg(
        summed(F.col("then")).alias("revenue_at_close"),
        summed(F.col("now") & ~F.col("then")).alias("added"),
        summed(F.col("then") & ~F.col("now")).alias("removed"),
        summed(F.col("now")).alias("revenue_now"),
    )


def customer_retention(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers by month of their first completed order: how many order again, and for how much.

    Orders are first summed to one row per customer and month, so even a very busy
    customer is a handful of rows where cohorts are formed.
    """
    counted = orders.where((F.col("current_status") == COMPLETED) & F.col("customer_id").isNotNull() & F.col("create_month").isNotNull())
    value = clean.groupBy("order_id").agg(exact_sum("net_revenue").alias("value"))
    months = counted.select("order_id", "customer_id", "create_month").join(value, "order_id", "left").groupBy("customer_id", "create_month").agg(F.sum("value").alias("value"))
    spent = F.array_agg(F.struct("create_month", "value")).alias("months")  # at most one entry per calendar month
    people = months.groupBy("customer_id").agg(F.min("create_month").alias("cohort_month"), spent)
    active = people.select("cohort_month", F.inline("months"))
    later = F.months_between("create_month", "cohort_month").cast("long")
    cohorts = active.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("value").cast("double").alias("net_revenue"))
    sizes = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "net_revenue")


# DuckDB statements for the test suite, over views named after the feeds.
ACCOUNT_FOR_EVERY_LINE_SQL = f"""
WITH co AS ({CURRENT_ORDERS_SQL}), ci AS ({CLEAN_ORDER_ITEMS_SQL}),
v AS (SELECT *, row_number() OVER (PARTITION BY order_item_id) AS copy,
        quantity * CAST(replace(unit_price, '$', '') AS DOUBLE) - coalesce(CAST(discount_amount AS DOUBLE), 0) AS revenue
      FROM order_items)
SELECT co.create_month,
  CASE WHEN v.copy > 1 THEN 'repeated'
       WHEN v.order_item_id NOT IN (SELECT order_item_id FROM ci) THEN 'duplicate'
       WHEN co.order_id IS NULL THEN 'no_order'
       WHEN co.create_month IS NULL THEN 'no_create_month'
       WHEN co.current_status IS DISTINCT FROM 'completed' THEN 'not_completed'
       ELSE 'reported' END AS outcome,
  count(*) AS item_rows, sum(revenue) AS net_revenue
FROM v LEFT JOIN co ON co.order_id = v.order_id GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = f"""
WITH co AS ({CURRENT_ORDERS_SQL}), ci AS ({CLEAN_ORDER_ITEMS_SQL}),
o AS (SELECT *, min(create_month) OVER (PARTITION BY customer_id) AS cohort_month FROM co
      WHERE current_status = 'completed' AND customer_id IS NOT NULL AND create_month IS NOT NULL),
n AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM o GROUP BY cohort_month)
SELECT o.cohort_month, datediff('month', o.cohort_month, o.create_month) AS months_later, any_value(n.cohort_size),
       count(DISTINCT o.customer_id), count(DISTINCT o.customer_id) / any_value(n.cohort_size), sum(ci.net_revenue)
FROM o JOIN n USING (cohort_month) LEFT JOIN ci ON ci.order_id = o.order_id GROUP BY o.cohort_month, o.create_month
"""
