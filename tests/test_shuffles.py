"""How often, how wide and to how many tasks order lines are shuffled."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from orderlake import jobs
from orderlake.operators import cdc, relational
from orderlake.plans import incremental, items, layers
from orderlake.plans.orders import current_orders
from orderlake.sources import Feeds
from tests import edge


def _plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_large_tables_are_dealt_to_more_tasks(spark, sf_small, monkeypatch):
    lines = Feeds(spark, sf_small).order_items
    usual = items.deduplicated_lines(lines)
    monkeypatch.setattr(relational, "ROWS_A_TASK", 100)
    tasks = -(-lines.count() // 100)
    many = items.deduplicated_lines(lines)
    assert re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", _plan(many)) == [str(tasks)]
    _same(many, usual)


def test_lines_are_shuffled_once_to_be_stored(spark, sf_small):
    lines = items.priced_lines(Feeds(spark, sf_small).order_items, tasks=64)
    assert len(re.findall(r"Arguments: hashpartitioning\(", _plan(lines.repartition(64, "order_id")))) == 1


def test_a_month_may_be_refreshed_from_its_own_rows(spark, sf_small, scratch):
    layers.write_fact(jobs.fct_order_revenue(spark, sf_small), f"{scratch}/fact")
    fact = layers.read_fact(spark, f"{scratch}/fact")
    months = fact.select("create_month").distinct().localCheckpoint()
    first = months.agg({"create_month": "min"}).first()[0]
    without = fact.where(f"create_month IS DISTINCT FROM DATE'{first}'")
    kept = without.localCheckpoint()
    _same(layers.refresh_gold_months(spark, f"{scratch}/fact", without, months, gathered=True), kept)


def test_product_and_store_texts_are_not_shuffled_by_month(spark, sf_small):
    feeds = Feeds(spark, sf_small)
    orders = current_orders(feeds.order_events)
    fact = layers.fact_by_month(orders, items.priced_lines(feeds.order_items), feeds.products, feeds.stores)
    gathered = [node for node in _plan(fact).split("\n\n") if "REBALANCE_PARTITIONS_BY_COL" in node and "Input" in node]
    assert len(gathered) == 1 and "product_name" not in gathered[0] and "store_name" not in gathered[0]
    clean = items.clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True)
    _same(fact, layers.fct_order_revenue(orders, clean, feeds.products, feeds.stores))


def test_a_rebuild_shuffles_stored_lines_no_more(spark, sf_small, scratch):
    layers.load_bronze(Feeds(spark, sf_small), f"{scratch}/bronze")
    orders, _, lines = layers.write_silver(spark, f"{scratch}/bronze", f"{scratch}/silver")
    plan = _plan(lines.join(orders.hint("merge"), "order_id"))
    assert len(re.findall(r"Arguments: hashpartitioning\(order_id", plan)) == 1  # of the orders alone


def test_a_month_refresh_cleans_lines_once(spark, sf_small, monkeypatch):
    calls, dedupe = [], items.dedupe_keep_first
    monkeypatch.setattr(items, "dedupe_keep_first", lambda *a: calls.append(a) or dedupe(*a))
    jobs.refresh_gold_months(spark, sf_small)
    assert len(calls) == 1


def test_lines_stay_in_place_for_a_catalogue_that_spark_would_not_broadcast(spark, monkeypatch):
    lines, products = items.priced_lines(edge.items(spark)), edge.products(spark)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        described = items.describe_lines(lines, products)
        assert "hashpartitioning(product_id" not in _plan(described)
        monkeypatch.setattr(relational, "BROADCAST_ROWS", 1)
        shuffled = items.describe_lines(lines, products)
        assert "hashpartitioning(product_id" in _plan(shuffled)
        _same(described, shuffled)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_a_rebuild_compacts_the_log_once(spark, scratch, monkeypatch):
    log, bronze = edge.events(spark), f"{scratch}/bronze"
    for name, rows in {"order_events": log, "order_items": edge.items(spark), "products": edge.products(spark), "stores": edge.stores(spark)}.items():
        layers.store_feed(rows, bronze, name, "one")
    layers.finish_load(spark, bronze, "one")
    store = incremental.OrderStateStore(spark, f"{scratch}/state")
    store.initialize(log.where("event_seq = 1"))
    with monkeypatch.context() as patched:
        logs, compacted = [], cdc.event_states
        for module in (cdc, incremental):
            patched.setattr(module, "event_states", lambda *a: logs.append(a) or compacted(*a))
        layers.rebuild_from_bronze(spark, bronze, f"{scratch}/silver", f"{scratch}/fact", store)
    assert len(logs) == 1
    _same(spark.read.parquet(f"{scratch}/silver/stg_current_orders"), current_orders(log))
    _same(store.current(), current_orders(log))
    assert store.mark_micros() == log.selectExpr("max(unix_micros(ingest_ts))").first()[0]
