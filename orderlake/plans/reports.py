"""Monthly revenue reports.

Only orders whose current status is ``completed`` earn revenue, in the month of their
create. A later refund, void or delete removes the order whole; nothing negative is
booked. Lines of orders absent from the state count nowhere, and stores with no
in-scope line get no row.

Plan shape: the month's completed orders are a filtered projection of the state;
they join the clean lines on ``order_id`` (adaptive execution broadcasts the order
side when it is small at run time) and sums are partial on the map side before the
shuffle on the report keys. Winners are ranked on aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import cents, exact_sum, net_revenue
from orderlake.operators.relational import sum_by, top_per_group
from orderlake.plans.items import CLEAN_ORDER_ITEMS_SQL, deduplicated_lines
from orderlake.plans.orders import CURRENT_ORDERS_SQL, current_orders, resolve_orders, resolved_status

DEFAULT_MONTH = dt.date(2024, 5, 1)
COMPLETED = "completed"


def month_literal(month: dt.date | str) -> Column:
    """A report month as a date literal (first day of the month)."""
    if isinstance(month, str):
        month = dt.date.fromisoformat(month)
    return F.lit(month)


def orders_in_scope(orders: DataFrame, month: dt.date | str = DEFAULT_MONTH, status: str = COMPLETED) -> DataFrame:
    """Orders with the given current status created in the month."""
    return orders.where(
        (F.col("current_status") == status) & (F.col("create_month") == month_literal(month))
    ).select("order_id", "store_id", "create_ts")


def completed_lines_in_month(orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """The line set every monthly report sums: clean lines of the month's completed orders."""
    scope = orders_in_scope(orders, month).select("order_id", "store_id")
    return clean.join(scope, "order_id", "inner").select(
        "order_item_id", "order_id", "store_id", "category", "is_active", "net_revenue",
    )


def completed_lines(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean lines of completed orders in every create month at once."""
    scope = orders.where(
        (F.col("current_status") == COMPLETED) & F.col("create_month").isNotNull()
    ).select("order_id", "store_id", "create_month")
    return clean.join(scope, "order_id", "inner")


def revenue_per_store(orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """Net revenue per store of the month's completed orders."""
    return sum_by(completed_lines_in_month(orders, clean, month), ["store_id"], "net_revenue")


def store_category_revenue(orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """Net revenue and line count of every store and category pair in the month."""
    lines = completed_lines_in_month(orders, clean, month)
    return sum_by(lines, ["store_id", "category"], "net_revenue", alias="category_revenue", count_alias="lines")


def top_k_categories_per_store(
    orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH, k: int = 3
) -> DataFrame:
    """The k best categories of each store, ties kept (cent-rounded sums, NULL last)."""
    sums = store_category_revenue(orders, clean, month).drop("lines")
    return top_per_group(sums, ["store_id"], "category_revenue", k=k, rank_col="category_rank")


def top_category_per_store(orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """Each store's best category in the month, every tied winner kept."""
    return top_k_categories_per_store(orders, clean, month, k=1).drop("category_rank")


def revenue_total(orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """One row: in-scope line count and net revenue."""
    return completed_lines_in_month(orders, clean, month).agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("net_revenue").cast("double").alias("net_revenue"),
    )


def revenue_per_store_with_total(
    orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH
) -> DataFrame:
    """The per-store report plus one total row with a NULL ``store_id``, also for a month without lines."""
    lines = completed_lines_in_month(orders, clean, month)
    stores = lines.groupBy("store_id").agg(exact_sum("net_revenue").alias("net_revenue"))
    total = stores.agg(F.sum("net_revenue").alias("net_revenue")).select(F.lit(None).cast("string").alias("store_id"), "net_revenue")
    return stores.unionByName(total).withColumn("net_revenue", F.col("net_revenue").cast("double"))


def inactive_product_revenue(orders: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """One row: in-scope lines of inactive products (NULL is not inactive) and their revenue."""
    lines = completed_lines_in_month(orders, clean, month).where(F.col("is_active") == F.lit(False))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("net_revenue").cast("double").alias("net_revenue"),
    )


def monthly_revenue_per_store(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Net revenue and lines per store and create month, all months in one pass."""
    return sum_by(completed_lines(orders, clean), ["store_id", "create_month"], "net_revenue", count_alias="lines")


def monthly_top_category_per_store(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Each store's top category for every create month, ties kept."""
    sums = sum_by(completed_lines(orders, clean), ["store_id", "create_month", "category"], "net_revenue",
                  alias="category_revenue")
    return top_per_group(sums, ["store_id", "create_month"], "category_revenue")


def tenant_monthly_revenue(orders: DataFrame, clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Net revenue per retailer tenant and create month, with store and line counts.

    Lines are first summed per store and month (map-side partial sums), and only those
    few rows meet the store list, so the tenant lookup never touches line volume.
    """
    per_store = sum_by(completed_lines(orders, clean), ["store_id", "create_month"], "net_revenue",
                       alias="_rev", count_alias="_lines")
    tenants = stores.select("store_id", "tenant_id")
    joined = per_store.join(tenants, "store_id", "left")
    return joined.groupBy("tenant_id", "create_month").agg(
        F.count_distinct("store_id").alias("stores"),
        F.sum("_lines").alias("lines"),
        F.sum(F.col("_rev").cast("decimal(38,9)")).cast("double").alias("net_revenue"),
    )


def order_totals(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """Net revenue and line count of every current order with lines, any status or month."""
    per_order = sum_by(clean, ["order_id"], "net_revenue", count_alias="lines")
    return orders.select("order_id", "store_id", "current_status", "create_month").join(
        per_order, "order_id", "inner"
    )


def stores_without_revenue(report: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores of the store list with no row in a revenue report."""
    return stores.join(report.select("store_id"), "store_id", "left_anti").select(
        "store_id", "store_name", "tenant_id"
    )


def revenue_ignoring_deletes(events: DataFrame, items: DataFrame,
                             month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """The deliberately wrong report: status read from the stale delete row.

    Same latest-event, time and create rules as the current state, but the status is
    always the latest row's folded ``order_status``. Lines are the surviving
    de-duplicated lines with their net revenue; products are not read.
    """
    buggy_orders = current_orders(events, trust_delete_status=True)
    lines = deduplicated_lines(items).select(
        "order_id", net_revenue("quantity", "price", "discount").alias("net_revenue"))
    scope = orders_in_scope(buggy_orders, month).select("order_id", "store_id")
    return sum_by(lines.join(scope, "order_id", "inner"), ["store_id"], "net_revenue", alias="buggy_revenue")


def _lines_under_both(states: DataFrame, clean: DataFrame, month: dt.date | str) -> DataFrame:
    """Lines of orders that count in the month, by the fixed status or by the stale one of a delete row.

    ``fixed`` and ``stale`` tell which. ``states`` are merged order states, so one pass over
    the events and one over the lines serve both readings.
    """
    orders = resolve_orders(states, keep=[resolved_status(trust_delete_status=True).alias("stale_status")])
    counts = lambda status: F.coalesce(F.col(status) == COMPLETED, F.lit(False))
    orders = orders.where(F.col("create_month") == month_literal(month)).select(
        "order_id", "store_id", counts("current_status").alias("fixed"), counts("stale_status").alias("stale"))
    return clean.join(orders.where("fixed OR stale"), "order_id", "inner")


def compare_reports(states: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """Per store: fixed and deletes-ignoring revenue and their difference."""
    lines = _lines_under_both(states, clean, month)
    sums = lines.groupBy("store_id").agg(
        *(exact_sum(F.when(F.col(side), F.col("net_revenue"))).alias(side) for side in ("fixed", "stale")))
    delta = F.coalesce("stale", F.lit(0)) - F.coalesce("fixed", F.lit(0))
    return sums.select(
        "store_id", F.col("fixed").cast("double").alias("net_revenue"), F.col("stale").cast("double").alias("buggy_revenue"),
        delta.cast("double").alias("delta"))


def changed_top_categories(states: DataFrame, clean: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """Stores whose set of winning categories changes when the stale status of deletes is trusted."""
    lines = _lines_under_both(states, clean, month)
    sums = lines.groupBy("store_id", "category").agg(
        *(F.count_if(F.col(side)).alias(f"{side}_lines") for side in ("fixed", "stale")),
        *(exact_sum(F.when(F.col(side), F.col("net_revenue"))).alias(side) for side in ("fixed", "stale")))
    # categories without a line on a side come after those with one, also where revenue is NULL
    place = lambda side: F.rank().over(Window.partitionBy("store_id").orderBy(
        F.desc(F.col(f"{side}_lines") > 0), F.desc_nulls_last(cents(side))))
    ranked = sums.withColumns({"fixed_rank": place("fixed"), "stale_rank": place("stale")})
    winners = lambda side: F.array_sort(F.collect_set(
        F.when((F.col(f"{side}_rank") == 1) & (F.col(f"{side}_lines") > 0), F.col("category"))))
    both = ranked.groupBy("store_id").agg(winners("fixed").alias("top_fixed"), winners("stale").alias("top_ignoring"))
    return both.where("top_fixed != top_ignoring")


# DuckDB statements for the test suite, over views named after the feeds.
def _with_models(body: str) -> str:
    return f"WITH co AS ({CURRENT_ORDERS_SQL}), ci AS ({CLEAN_ORDER_ITEMS_SQL}) {body}"


_SCOPE = ("FROM ci JOIN co USING (order_id) "
          "WHERE co.current_status = 'completed' AND co.create_month = DATE '2024-05-01'")

REVENUE_PER_STORE_SQL = _with_models(
    f"SELECT co.store_id, sum(ci.net_revenue) AS net_revenue {_SCOPE} GROUP BY co.store_id"
)
STORE_CATEGORY_REVENUE_SQL = _with_models(
    f"SELECT co.store_id, ci.category, count(*) AS lines, sum(ci.net_revenue) AS category_revenue "
    f"{_SCOPE} GROUP BY co.store_id, ci.category"
)
TOP_CATEGORY_PER_STORE_SQL = _with_models(
    f"""SELECT store_id, category, category_revenue FROM (
      SELECT co.store_id, ci.category, sum(ci.net_revenue) AS category_revenue,
             rank() OVER (PARTITION BY co.store_id
                          ORDER BY round(sum(ci.net_revenue), 2) DESC NULLS LAST) AS rk
      {_SCOPE} GROUP BY co.store_id, ci.category) WHERE rk = 1"""
)
REVENUE_TOTAL_SQL = _with_models(f"SELECT count(*) AS lines, sum(ci.net_revenue) AS net_revenue {_SCOPE}")
INACTIVE_PRODUCT_REVENUE_SQL = _with_models(
    f"SELECT count(*) AS lines, sum(ci.net_revenue) AS net_revenue {_SCOPE} AND ci.is_active = false"
)
MONTHLY_REVENUE_PER_STORE_SQL = _with_models(
    "SELECT co.store_id, co.create_month, count(*) AS lines, sum(ci.net_revenue) AS net_revenue "
    "FROM ci JOIN co USING (order_id) WHERE co.current_status = 'completed' AND co.create_month IS NOT NULL "
    "GROUP BY co.store_id, co.create_month"
)
ORDER_TOTALS_SQL = _with_models(
    "SELECT co.order_id, co.store_id, co.current_status, co.create_month, count(*) AS lines, "
    "sum(ci.net_revenue) AS net_revenue FROM ci JOIN co USING (order_id) "
    "GROUP BY co.order_id, co.store_id, co.current_status, co.create_month"
)
