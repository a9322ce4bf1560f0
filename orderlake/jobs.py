"""Runnable jobs: each takes a Spark session and the folder holding the four feeds.

A job reads the feeds whole with their declared schemas, runs one query of the
library with its default parameters and returns the result as a DataFrame. Jobs that
the data team runs as table builds also store their tables, in a fresh workspace
under the session's shared checkpoint folder, and return the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.relational import preview
from orderlake.plans import audits, baskets, batch, customers, followup, history, incremental, layers
from orderlake.plans import items as items_plan
from orderlake.plans import orders as orders_plan
from orderlake.plans import privacy, publish, refresh, reports, stores
from orderlake.sources.feeds import Feeds
from orderlake.sources.tables import Workspace, materialize

log = logging.getLogger(__name__)


def _models(spark: SparkSession, source_dir: str) -> tuple[Feeds, DataFrame, DataFrame]:
    feeds = Feeds(spark, source_dir)
    orders = orders_plan.current_orders(feeds.order_events)
    clean = items_plan.clean_order_items(feeds.order_items, feeds.products)
    return feeds, orders, clean


# Change log to current state -------------------------------------------------------

def parsed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plan.parsed_events(Feeds(spark, source_dir).order_events)


def create_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plan.create_events(Feeds(spark, source_dir).order_events)


def latest_event_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plan.latest_event_per_order(Feeds(spark, source_dir).order_events)


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the current_orders table."""
    orders = orders_plan.current_orders(Feeds(spark, source_dir).order_events)
    return materialize(orders, Workspace.fresh(spark, "current-orders").path("current_orders"))


def deleted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_plan.deleted_orders(orders_plan.current_orders(Feeds(spark, source_dir).order_events))


# Order lines -------------------------------------------------------------------------

def deduplicated_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_plan.deduplicated_order_items(Feeds(spark, source_dir).order_items)


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the clean_order_items table (fails on a non-numeric price)."""
    feeds = Feeds(spark, source_dir)
    clean = items_plan.clean_order_items(feeds.order_items, feeds.products)
    return materialize(clean, Workspace.fresh(spark, "clean-items").path("clean_order_items"))


def flagged_items(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return items_plan.flagged_items(items_plan.clean_order_items(feeds.order_items, feeds.products))


def item_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return items_plan.item_flag_counts(items_plan.clean_order_items(feeds.order_items, feeds.products, by_order=False))


# Reports -----------------------------------------------------------------------------

def orders_in_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_in_scope(orders_plan.current_orders(Feeds(spark, source_dir).order_events))


def completed_lines_in_month(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.completed_lines_in_month(orders, clean)


def store_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.store_category_revenue(orders, clean)


def revenue_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the per-store revenue report for May 2024."""
    _, orders, clean = _models(spark, source_dir)
    report = reports.revenue_per_store(orders, clean)
    return materialize(report, Workspace.fresh(spark, "revenue").path("revenue_per_store"))


def top_category_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the top-category report for May 2024."""
    _, orders, clean = _models(spark, source_dir)
    report = reports.top_category_per_store(orders, clean)
    return materialize(report, Workspace.fresh(spark, "top-category").path("top_category_per_store"))


def top_k_categories_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.top_k_categories_per_store(orders, clean)


def revenue_total(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.revenue_total(orders, clean)


def revenue_per_store_with_total(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.revenue_per_store_with_total(orders, clean)


def inactive_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.inactive_product_revenue(orders, clean)


def monthly_revenue_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.monthly_revenue_per_store(orders, clean)


def monthly_top_category_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.monthly_top_category_per_store(orders, clean)


def tenant_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds, orders, clean = _models(spark, source_dir)
    return reports.tenant_monthly_revenue(orders, clean, feeds.stores)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return reports.order_totals(orders, clean)


def stores_without_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds, orders, clean = _models(spark, source_dir)
    return reports.stores_without_revenue(reports.revenue_per_store(orders, clean), feeds.stores)


def revenue_ignoring_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return reports.revenue_ignoring_deletes(feeds.order_events, feeds.order_items)


def _states_and_lines(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    feeds = Feeds(spark, source_dir)
    return orders_plan.order_states(feeds.order_events), items_plan.clean_order_items(feeds.order_items, feeds.products)


def compare_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.compare_reports(*_states_and_lines(spark, source_dir))


def changed_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.changed_top_categories(*_states_and_lines(spark, source_dir))


def account_for_every_line(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return followup.account_for_every_line(orders_plan.current_orders(feeds.order_events), feeds.order_items)


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds, orders, clean = _models(spark, source_dir)
    return followup.monthly_revenue_restatements(feeds.order_events, orders, clean)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    _, orders, clean = _models(spark, source_dir)
    return followup.customer_retention(orders, clean)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    sold = baskets.baskets(orders_plan.current_orders(feeds.order_events), feeds.order_items)
    return baskets.products_bought_together(materialize(sold, Workspace.fresh(spark, "baskets").path("baskets")))


def preview_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(orders_plan.current_orders(Feeds(spark, source_dir).order_events), ["order_id"])


def preview_clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    clean = items_plan.clean_order_items(feeds.order_items, feeds.products)
    return preview(clean, ["order_id", "order_item_id"])


# Audits and checks -------------------------------------------------------------------

def status_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.status_spellings(Feeds(spark, source_dir).order_events)


def timestamp_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.timestamp_format_profile(Feeds(spark, source_dir).order_events)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audits.column_profile(feeds.order_events, feeds.order_items)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audits.table_counts(feeds.order_events, feeds.order_items, feeds.products, feeds.stores)


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audits.duplicate_dimension_keys(feeds.products, feeds.stores)


def unparseable_event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unparseable_event_times(Feeds(spark, source_dir).order_events)


def unparseable_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unparseable_prices(Feeds(spark, source_dir).order_items)


def create_sequence_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.create_sequence_violations(Feeds(spark, source_dir).order_events)


def conflicting_event_seq(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.conflicting_event_seq(Feeds(spark, source_dir).order_events)


def replayed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.replayed_events(Feeds(spark, source_dir).order_events)


def late_events_by_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_events_by_lag(Feeds(spark, source_dir).order_events)


def duplicate_item_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_item_groups(Feeds(spark, source_dir).order_items)


def repeated_order_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.repeated_order_product_pairs(Feeds(spark, source_dir).order_items)


def orphan_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audits.orphan_product_lines(feeds.order_items, feeds.products)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audits.orphan_order_lines(feeds.order_items, feeds.order_events)


def stale_delete_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.stale_delete_statuses(orders_plan.order_states(Feeds(spark, source_dir).order_events))


def revived_after_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.revived_after_delete(Feeds(spark, source_dir).order_events)


def orders_changing_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orders_changing_store(Feeds(spark, source_dir).order_events)


def orders_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orders_per_month(orders_plan.current_orders(Feeds(spark, source_dir).order_events))


def current_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.current_status_counts(orders_plan.current_orders(Feeds(spark, source_dir).order_events))


def null_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.null_customer_orders(orders_plan.current_orders(Feeds(spark, source_dir).order_events))


def orders_without_create_month(spark: SparkSession, source_dir: str) -> DataFrame:
    events = Feeds(spark, source_dir).order_events
    return audits.orders_without_create_month(orders_plan.current_orders(events), events)


def timestamp_order_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.timestamp_order_conflicts(Feeds(spark, source_dir).order_events)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.status_transitions(Feeds(spark, source_dir).order_events)


def check_one_create(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_one_create(Feeds(spark, source_dir).order_events)


def check_deleted_not_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_deleted_not_completed(orders_plan.order_states(Feeds(spark, source_dir).order_events))


def orders_per_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orders_per_store_month(orders_plan.current_orders(Feeds(spark, source_dir).order_events))


def refund_rate_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.refund_rate_per_store(orders_plan.current_orders(Feeds(spark, source_dir).order_events))


# Stores and customers ----------------------------------------------------------------

def silent_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.silent_stores(Feeds(spark, source_dir).order_events)


def completion_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.completion_times(Feeds(spark, source_dir).order_events)


def list_to_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds, orders, clean = _models(spark, source_dir)
    return stores.list_to_net_revenue(orders, clean, feeds.products)


def customer_record_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each order's customer when the order came in, from a stored order history."""
    feeds = Feeds(spark, source_dir)
    clean = items_plan.clean_order_items(feeds.order_items, feeds.products)
    return customers.customer_record_at_order(current_orders_history(spark, source_dir), clean)


# Layers ------------------------------------------------------------------------------

def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.load_raw_sources(Feeds(spark, source_dir), Workspace.fresh(spark, "raw"))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.load_bronze(Feeds(spark, source_dir), Workspace.fresh(spark, "bronze").path("bronze"))


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace.fresh(spark, "silver")
    layers.load_bronze(Feeds(spark, source_dir), ws.path("bronze")).collect()
    return layers.build_silver(spark, ws.path("bronze"), ws.path("silver"))


def _fact(feeds: Feeds, events: DataFrame | None = None) -> DataFrame:
    orders = orders_plan.current_orders(events if events is not None else feeds.order_events)
    lines = items_plan.clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True)
    return layers.fct_order_revenue(orders, lines, feeds.products, feeds.stores)


def _stored_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    path = Workspace.fresh(spark, "gold").path("fct_order_revenue")
    layers.write_fact(_fact(Feeds(spark, source_dir)), path)
    return layers.read_fact(spark, path)


def fct_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the gold fact, laid out by create month."""
    return _stored_fact(spark, source_dir)


def gold_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.gold_reports(_stored_fact(spark, source_dir))


def revenue_excluding(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.revenue_excluding(_stored_fact(spark, source_dir))


def check_null_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_null_discounts(_stored_fact(spark, source_dir))


def months_to_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.months_to_rebuild(Feeds(spark, source_dir).order_events)


def refresh_gold_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact built at the default mark, then refreshed in the months later rows change.

    Only the orders of these months are joined anew with the lines, which are cleaned once.
    """
    feeds, ws = Feeds(spark, source_dir), Workspace.fresh(spark, "gold")
    lines = layers.store_lines(feeds.order_items, ws.path("lines"))
    before = orders_plan.current_orders(incremental.events_until(feeds.order_events))
    layers.write_fact(layers.fact_by_month(before, lines, feeds.products, feeds.stores), ws.path("fct_order_revenue"), gathered=True)
    months = materialize(layers.months_to_rebuild(feeds.order_events), ws.path("months"))
    orders = layers.orders_of_months(orders_plan.current_orders(feeds.order_events), months)
    fact = layers.fact_by_month(orders, lines, feeds.products, feeds.stores)
    return layers.refresh_gold_months(spark, ws.path("fct_order_revenue"), fact, months, gathered=True)


def rebuild_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze load, a partial incremental commit, then a full rebuild from bronze."""
    ws = Workspace.fresh(spark, "rebuild")
    layers.load_bronze(Feeds(spark, source_dir), ws.path("bronze")).collect()
    store = incremental.OrderStateStore(spark, ws.path("state"))
    store.initialize(incremental.events_until(layers.read_bronze(spark, ws.path("bronze"), "order_events")))
    return layers.rebuild_from_bronze(spark, ws.path("bronze"), ws.path("silver"), ws.path("gold/fct_order_revenue"),
                                      store)


def forget_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and build all layers, then erase customers not heard of since the default cut-off from each."""
    ws = Workspace.fresh(spark, "privacy")
    tables = [ws.path("bronze"), ws.path("silver"), ws.path("gold/fct_order_revenue")]
    layers.load_bronze(Feeds(spark, source_dir), tables[0])
    layers.rebuild_tables(spark, *tables)
    return privacy.forget_inactive_customers(spark, *tables)


def publish_revenue_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store what changed in the revenue-earning lines since the default mark, then the next mark."""
    feeds = Feeds(spark, source_dir)
    lines = items_plan.clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True)
    return publish.publish_revenue_changes(
        feeds.order_events, lines, feeds.products, feeds.stores, Workspace.fresh(spark, "publish").root)


def full_batch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch.full_batch_run(Feeds(spark, source_dir), Workspace.fresh(spark, "batch"))


# Incremental -------------------------------------------------------------------------

def events_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rows of one pull and log the mark that the next pull starts from."""
    path = Workspace.fresh(spark, "pull").path("order_events")
    rows, mark, pulled = incremental.pull_events(Feeds(spark, source_dir).order_events, path)
    log.info("pulled %d change rows; next mark: %d microseconds since 1970", pulled, mark)
    return rows


def next_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.next_watermark(Feeds(spark, source_dir).order_events)


def current_orders_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.current_orders_as_of(Feeds(spark, source_dir).order_events)


def current_orders_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the table of all states that orders have had."""
    states = history.current_orders_history(Feeds(spark, source_dir).order_events)
    return materialize(states, Workspace.fresh(spark, "history").path("current_orders_history"))


def partition_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    path = Workspace.fresh(spark, "event-log").path("order_events")
    return incremental.partition_event_log(Feeds(spark, source_dir).order_events, path)


def upsert_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    store = incremental.OrderStateStore(spark, Workspace.fresh(spark, "state").path("current_orders"))
    return incremental.upsert_current_orders(store, Feeds(spark, source_dir).order_events)


def apply_late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    store = incremental.OrderStateStore(spark, Workspace.fresh(spark, "state").path("current_orders"))
    return incremental.apply_late_events(store, Feeds(spark, source_dir).order_events)


def replay_loads_incrementally(spark: SparkSession, source_dir: str) -> DataFrame:
    root = Workspace.fresh(spark, "replay").path("current_orders")
    return incremental.replay_loads_incrementally(spark, Feeds(spark, source_dir).order_events, root)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four runs from nothing: up to September, October and November 2024, then all; one row per run."""
    feeds, ws = Feeds(spark, source_dir), Workspace.fresh(spark, "incremental")
    incremental.partition_event_log(feeds.order_events, ws.path("events"))
    lines = layers.store_lines(feeds.order_items, ws.path("lines"))
    tables = refresh.Refresh(spark, ws.path("events"), incremental.OrderStateStore(spark, ws.path("state")), ws.path("fact"))
    ends = ["2024-09-01", "2024-10-01", "2024-11-01", None]
    return refresh.run_report(spark, [tables.run(lines, feeds.products, feeds.stores, end) for end in ends])
