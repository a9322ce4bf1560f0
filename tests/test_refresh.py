"""Stored order state, incremental runs and streamed revenue, also when a write breaks off.

The few change rows written out here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import incremental, layers, refresh
from orderlake.plans.items import clean_order_items
from orderlake.plans.orders import current_orders
from orderlake.sources import Feeds
from orderlake.sources.tables import materialize, store_by_key
from orderlake.streaming import MonthlyRevenue


def same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def event(order, seq, op, status, minute):
    return order, "S0001", "C1", seq, "2024-05-01 10:00:00", op, status, f"2024-05-01 10:{minute:02d}:00"


def events(spark, *rows):
    names = "order_id string, store_id string, customer_id string, event_seq long, event_ts string, op string, order_status string, ingest_ts string"
    return spark.createDataFrame(rows, names).withColumn("ingest_ts", F.to_timestamp("ingest_ts"))


def breaking(log):
    """The same rows, but reading one of them fails."""
    some = log.agg(F.max("order_id")).first()[0]
    failing = F.when(F.col("order_id") == some, F.raise_error(F.lit("broken off"))).otherwise(F.col("order_status"))
    return log.withColumn("order_status", failing)


def test_a_broken_write_loses_and_doubles_nothing(spark, sf_small, scratch):
    log = Feeds(spark, sf_small).order_events
    store = incremental.OrderStateStore(spark, f"{scratch}/state")
    store.initialize(incremental.events_until(log))
    before = store.mark_micros()
    with pytest.raises(Exception, match="broken off"):
        store.upsert(breaking(incremental.events_since(log)))
    assert store.mark_micros() == before
    same(store.current(), incremental.current_orders_as_of(log))
    store.upsert(incremental.events_since(log))
    same(store.current(), current_orders(log))
    same(incremental.OrderStateStore(spark, f"{scratch}/state").current(), current_orders(log))


def test_an_upsert_writes_only_touched_orders(spark, sf_small, scratch):
    log = Feeds(spark, sf_small).order_events
    store = incremental.OrderStateStore(spark, f"{scratch}/state")
    store.initialize(log)
    some = [r[0] for r in log.select("order_id").distinct().limit(3).collect()]
    store.upsert(log.where(F.col("order_id").isin(some)))
    assert store.rows().where("batch = 1").count() == 3
    same(store.current(), current_orders(log))


def test_a_pull_reports_its_mark(spark, sf_small, scratch):
    log = Feeds(spark, sf_small).order_events
    rows, mark, pulled = incremental.pull_events(log, f"{scratch}/pull")
    same(rows, incremental.events_since(log))
    assert (mark, pulled) == tuple(rows.select(F.unix_micros("ingest_ts").alias("t")).agg(F.max("t"), F.count("t")).first())
    assert incremental.pull_events(log, f"{scratch}/none", mark)[1:] == (mark, 0)


def test_runs_equal_a_full_build(spark, sf_small, scratch, monkeypatch):
    feeds = Feeds(spark, sf_small)
    incremental.partition_event_log(feeds.order_events, f"{scratch}/log")
    lines = clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True)
    stored = store_by_key(lines, "order_id", f"{scratch}/lines")
    store = incremental.OrderStateStore(spark, f"{scratch}/state")
    tables = refresh.Refresh(spark, f"{scratch}/log", store, f"{scratch}/fact")
    for end in ("2024-09-01", "2024-10-01", None):
        if end == "2024-10-01":  # the fact is written, the state is not
            with monkeypatch.context() as m, pytest.raises(RuntimeError):
                m.setattr(incremental.OrderStateStore, "next_batch", lambda self: (_ for _ in ()).throw(RuntimeError("broken off")))
                tables.run(stored, feeds.products, feeds.stores, end)
        tables.run(stored, feeds.products, feeds.stores, end)
        seen = feeds.order_events if end is None else incremental.events_until(feeds.order_events, end)
        same(store.current(), current_orders(seen))
        same(layers.read_fact(spark, f"{scratch}/fact"), layers.fct_order_revenue(current_orders(seen), lines, feeds.products, feeds.stores))
    assert tables.run(stored, feeds.products, feeds.stores)[1:4] == (0, 0, 0)


def test_stored_lines_are_joined_where_they_lie(spark, sf_small, scratch):
    feeds = Feeds(spark, sf_small)
    lines = store_by_key(clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True), "order_id", f"{scratch}/lines")
    orders = materialize(current_orders(feeds.order_events), f"{scratch}/orders")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        fact = layers.fct_order_revenue(orders, lines, feeds.products, feeds.stores)
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("Exchange hashpartitioning(order_id") == 1  # of the orders alone


def test_streamed_revenue_after_an_empty_report(spark, scratch):
    lines = spark.sql("SELECT id AS order_id, 1L AS lines, 1L AS valued, CAST(v AS decimal(38, 9)) AS revenue FROM VALUES ('A', 45.5), ('B', 43.5) AS t(id, v)")
    revenue = MonthlyRevenue(spark, scratch, lines)
    assert revenue.report().collect() == []
    batches = [event("A", 1, "c", "completed", 1), event("A", 2, "u", "refunded", 2), event("B", 1, "c", "completed", 3)]
    for k, (row, expected) in enumerate(zip(batches, [[45.5], [], [43.5]], strict=True)):
        with pytest.raises(Exception, match="broken off"):
            revenue.apply(breaking(events(spark, row)), k)
        revenue.apply(events(spark, row), k)
        revenue.apply(events(spark, row), k)
        assert [r.net_revenue for r in revenue.report().collect()] == expected


def test_store_months(spark, sf_small):
    per_status = jobs.orders_per_store_month(spark, sf_small)
    orders = current_orders(Feeds(spark, sf_small).order_events)
    assert per_status.agg(F.sum("orders")).first()[0] == orders.count()
    lost = per_status.where("create_month IS NOT NULL").groupBy("store_id", "create_month").agg(
        (F.sum(F.expr("IF(current_status IN ('refunded', 'voided', 'deleted'), orders, 0)")) / F.sum("orders")).alias("refund_rate"))
    same(jobs.refund_rate_per_store(spark, sf_small).select("store_id", "create_month", "refund_rate"), lost)
