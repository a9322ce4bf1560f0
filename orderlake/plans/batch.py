"""The end-to-end batch run: feeds to stored models and reports, stage by stage.

Each stage reads the stored tables of the stage before it, so a fix lives in one
place and a stage can be re-run alone. Every built table is written with overwrite,
so running again on the same inputs leaves identical tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from orderlake.plans import items as items_plan
from orderlake.plans import orders as orders_plan
from orderlake.plans import reports
from orderlake.plans.audits import table_counts
from orderlake.plans.layers import FEED_NAMES
from orderlake.sources.feeds import Feeds
from orderlake.sources.tables import Workspace, materialize


def full_batch_run(feeds: Feeds, ws: Workspace, month: dt.date | str = reports.DEFAULT_MONTH) -> DataFrame:
    """Load, model and report; returns the stored per-store revenue report."""
    for name in FEED_NAMES:
        materialize(feeds.read(name), ws.path(f"raw/{name}.parquet"), mode="overwrite")
    raw = Feeds(feeds.spark, ws.path("raw"))
    materialize(table_counts(raw.order_events, raw.order_items, raw.products, raw.stores),
                ws.path("input_counts"), mode="overwrite")

    states = materialize(orders_plan.order_states(raw.order_events), ws.path("order_states"), mode="overwrite")
    orders = materialize(orders_plan.resolve_orders(states), ws.path("current_orders"), mode="overwrite")
    clean = materialize(items_plan.clean_order_items(raw.order_items, raw.products),
                        ws.path("clean_order_items"), mode="overwrite")

    revenue = materialize(reports.revenue_per_store(orders, clean, month), ws.path("revenue_per_store"),
                          mode="overwrite")
    materialize(reports.top_category_per_store(orders, clean, month), ws.path("top_category_per_store"),
                mode="overwrite")
    compared = materialize(reports.compare_reports(states, clean, month), ws.path("compare_reports"), mode="overwrite")
    materialize(compared.where("buggy_revenue IS NOT NULL").select("store_id", "buggy_revenue"),
                ws.path("revenue_ignoring_deletes"), mode="overwrite")
    return revenue
