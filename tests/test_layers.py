"""Bronze, silver and gold: exact round trips, re-runs and month refreshes."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from orderlake.plans import batch, incremental, items, layers, orders, reports
from orderlake import jobs, schemas
from orderlake.sources import Feeds, Workspace, read_csv


@pytest.fixture(scope="module")
def feeds(spark, sf_small):
    return Feeds(spark, sf_small)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _fact(feeds, events=None):
    state = orders.current_orders(events if events is not None else feeds.order_events)
    lines = items.clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True)
    return layers.fct_order_revenue(state, lines, feeds.products, feeds.stores)


def test_bronze_keeps_every_value_and_appends(spark, feeds, scratch):
    root = f"{scratch}/bronze"
    first = {r["table_name"]: r["rows_stored"] for r in layers.load_bronze(feeds, root, "load-1").collect()}
    assert first == {n: feeds.read(n).count() for n in layers.FEED_NAMES}
    for name in layers.FEED_NAMES:
        _same(layers.read_bronze(spark, root, name), feeds.read(name))
    raw = spark.read.parquet(f"{root}/order_events")
    assert all(t == "string" for c, t in raw.dtypes if c != "_loaded_at")
    layers.load_bronze(feeds, root, "load-2").collect()
    assert spark.read.parquet(f"{root}/stores").where(F.col("_load_id") == "load-1").count() == feeds.stores.count()
    assert spark.read.parquet(f"{root}/stores").count() == 2 * feeds.stores.count()


def test_silver_rerun_is_identical(spark, feeds, scratch):
    layers.load_bronze(feeds, f"{scratch}/bronze", "only").collect()
    first = layers.build_silver(spark, f"{scratch}/bronze", f"{scratch}/silver").collect()
    orders_1 = spark.read.parquet(f"{scratch}/silver/stg_current_orders").collect()
    second = layers.build_silver(spark, f"{scratch}/bronze", f"{scratch}/silver").collect()
    assert sorted(first) == sorted(second)
    assert sorted(orders_1) == sorted(spark.read.parquet(f"{scratch}/silver/stg_current_orders").collect())
    _same(spark.read.parquet(f"{scratch}/silver/stg_current_orders"), orders.current_orders(feeds.order_events))
    _same(spark.read.parquet(f"{scratch}/silver/stg_order_items"),
          items.clean_order_items(feeds.order_items, feeds.products))


def test_gold_reports_equal_the_direct_reports(spark, feeds, scratch):
    fact = layers.write_fact(_fact(feeds), f"{scratch}/fact")
    state = orders.current_orders(feeds.order_events)
    clean = items.clean_order_items(feeds.order_items, feeds.products)
    gold = layers.gold_reports(fact)
    _same(gold.where("report = 'store_revenue'").select("store_id", F.col("revenue").alias("net_revenue")),
          reports.revenue_per_store(state, clean))
    _same(gold.where("report = 'top_category'").select("store_id", "category",
                                                        F.col("revenue").alias("category_revenue")),
          reports.top_category_per_store(state, clean))
    _same(layers.revenue_excluding(fact), reports.revenue_per_store(state, clean))
    every = layers.revenue_excluding(fact, exclude=list(layers.EXCLUSIONS))
    assert {r[0] for r in every.collect()} <= {r[0] for r in layers.revenue_excluding(fact).collect()}


def test_refresh_rewrites_only_the_affected_months(spark, feeds, scratch):
    path = f"{scratch}/fact"
    layers.write_fact(_fact(feeds, incremental.events_until(feeds.order_events)), path)
    months = layers.months_to_rebuild(feeds.order_events)
    affected = {r[0] for r in months.collect()}
    untouched = sorted(d for d in os.listdir(path) if d.startswith("create_month=")
                       and d.split("=")[1] not in {m.isoformat() for m in affected if m} | {"__HIVE_DEFAULT_PARTITION__"})
    assert untouched, "the data should leave some months alone"
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in untouched}
    refreshed = layers.refresh_gold_months(spark, path, _fact(feeds), months)
    _same(refreshed, _fact(feeds))
    assert {d: sorted(os.listdir(f"{path}/{d}")) for d in untouched} == before


def test_full_batch_run_stores_every_stage(spark, feeds):
    ws = Workspace.fresh(spark, "test-batch")
    first = batch.full_batch_run(feeds, ws).collect()
    for table in ["current_orders", "clean_order_items", "revenue_per_store", "top_category_per_store",
                  "revenue_ignoring_deletes", "input_counts"]:
        assert spark.read.parquet(ws.path(table)).count() > 0
    again = batch.full_batch_run(feeds, ws).collect()
    assert sorted(first) == sorted(again)
    counts = spark.read.parquet(ws.path("input_counts")).first()
    assert counts["order_events_count"] == feeds.order_events.count()


def test_partitioned_log_pull_reads_only_recent_dates(spark, feeds, scratch):
    path = f"{scratch}/log"
    incremental.partition_event_log(feeds.order_events, path)
    pulled = incremental.read_events_since(spark, path)
    _same(pulled, incremental.events_since(feeds.order_events))
    out = io.StringIO()
    with redirect_stdout(out):
        pulled.explain("formatted")
    assert "PartitionFilters: [isnotnull(ingest_date" in out.getvalue()


def test_csv_feed_round_trip(spark, feeds, scratch):
    path = f"{scratch}/order_items.csv"
    feeds.order_items.write.option("header", True).csv(path)
    _same(read_csv(spark, path, schemas.ORDER_ITEMS), feeds.order_items)


def test_refreshed_months_equal_a_full_build(spark, odd_dir):
    refreshed, built = jobs.refresh_gold_months(spark, odd_dir), jobs.fct_order_revenue(spark, odd_dir)
    assert refreshed.exceptAll(built).isEmpty() and built.exceptAll(refreshed).isEmpty()
