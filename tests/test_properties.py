"""Laws the results must obey on the delivered data, and independence from batching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans import audits, incremental, items, orders, reports
from orderlake.sources import Feeds


@pytest.fixture(scope="module")
def feeds(spark, sf_mid):
    return Feeds(spark, sf_mid)


@pytest.fixture(scope="module")
def models(feeds):
    state = orders.current_orders(feeds.order_events).cache()
    clean = items.clean_order_items(feeds.order_items, feeds.products).cache()
    yield state, clean
    state.unpersist()
    clean.unpersist()


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_row_per_order_and_counts_add_up(feeds, models):
    state, _ = models
    orders_n = feeds.order_events.select("order_id").distinct().count()
    assert state.count() == orders_n == state.select("order_id").distinct().count()
    assert audits.orders_per_month(state).agg(F.sum("orders")).first()[0] == orders_n
    assert audits.current_status_counts(state).agg(F.sum("orders")).first()[0] == orders_n
    assert audits.status_spellings(feeds.order_events).agg(F.sum("rows")).first()[0] == feeds.order_events.count()
    stale = audits.stale_delete_statuses(orders.order_states(feeds.order_events)).agg(F.sum("orders")).first()[0]
    assert stale == orders.deleted_orders(state).count()


def test_duplicates_law(feeds, models):
    _, clean = models
    dropped = audits.duplicate_item_groups(feeds.order_items).agg(F.sum("dropped_rows")).first()[0]
    assert dropped == feeds.order_items.count() - clean.count()
    dedup = items.deduplicated_order_items(feeds.order_items)
    _same(dedup.select("order_item_id"), clean.select("order_item_id"))


def test_report_sums_agree(models):
    state, clean = models
    per_store = {r["store_id"]: r["net_revenue"] for r in reports.revenue_per_store(state, clean).collect()}
    cats = reports.store_category_revenue(state, clean).groupBy("store_id").agg(F.sum("category_revenue"))
    for store, total in cats.collect():
        assert abs(per_store[store] - total) < 1e-6
    total = reports.revenue_total(state, clean).first()["net_revenue"]
    assert abs(sum(per_store.values()) - total) < 1e-6
    with_total = reports.revenue_per_store_with_total(state, clean).where(F.col("store_id").isNull()).collect()
    assert len(with_total) == 1 and abs(with_total[0]["net_revenue"] - total) < 1e-9
    monthly = reports.monthly_revenue_per_store(state, clean).where(F.col("create_month") == reports.DEFAULT_MONTH)
    _same(monthly.select("store_id", "net_revenue"), reports.revenue_per_store(state, clean))
    top1 = reports.top_k_categories_per_store(state, clean, k=1).drop("category_rank")
    _same(top1, reports.top_category_per_store(state, clean))


def test_results_do_not_depend_on_partitioning(spark, feeds, models):
    state, clean = models
    base = reports.revenue_per_store(state, clean).collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = reports.revenue_per_store(
            orders.current_orders(feeds.order_events.repartition(5)),
            items.clean_order_items(feeds.order_items.repartition(7), feeds.products),
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(base) == sorted(shuffled)   # exact: money sums are decimal


@pytest.mark.parametrize("splits", [2, 5])
def test_any_split_and_order_of_batches_gives_the_full_state(spark, feeds, models, scratch, splits):
    state, _ = models
    store = incremental.OrderStateStore(spark, f"{scratch}/store")
    ev = feeds.order_events
    part = F.pmod(F.xxhash64("order_id", "event_seq", "ingest_ts", "op"), F.lit(splits))
    for i in reversed(range(splits)):
        store.upsert(ev.where(part == i))
    _same(store.current(), state)
    store.upsert(ev.where(part == 0))   # a replayed batch changes nothing
    _same(store.current(), state)


def test_as_of_mark_and_replay_history(spark, feeds, models, scratch):
    state, _ = models
    ev = feeds.order_events
    final = incremental.replay_loads_incrementally(spark, ev, f"{scratch}/replay")
    _same(final, state)
    history = spark.read.parquet(f"{scratch}/replay/state_history")
    for mark in ["2024-01-01T00:00:00Z", "2024-09-01T00:00:00Z"]:
        _same(incremental.state_after_load(history, incremental.mark_literal(mark)),
              incremental.current_orders_as_of(ev, mark))
    top = ev.agg(F.max("ingest_ts")).first()[0]
    _same(incremental.current_orders_as_of(ev, top), state)


def test_stepwise_replay_of_a_few_loads_matches_as_of(spark, feeds, scratch):
    ev = feeds.order_events
    loads = [r[0] for r in ev.select("ingest_ts").distinct().orderBy("ingest_ts").limit(4).collect()]
    store = incremental.OrderStateStore(spark, f"{scratch}/step")
    seen = []

    def check(load):
        _same(store.current(), incremental.current_orders_as_of(ev, load))
        seen.append(load)

    incremental.replay_loads(store, ev, loads, on_step=check)
    assert seen == loads and store.mark() == loads[-1]


def test_watermark_never_moves_back(feeds):
    ev = feeds.order_events
    row = incremental.next_watermark(ev).first()
    assert row["rows_pulled"] == incremental.events_since(ev).count()
    top = ev.agg(F.max("ingest_ts")).first()[0]
    empty = incremental.next_watermark(ev, top).first()
    assert empty["rows_pulled"] == 0 and empty["next_mark"] == top
