"""Expected rows of reports over the hand-written data set."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators.relational import preview
from orderlake.plans import audits, items, orders, reports
from orderlake.sources import Feeds
from tests import edge
from tests.oracle import rows_of

FEBRUARY = dt.date(2021, 2, 1)


@pytest.fixture(scope="module")
def state(spark):
    return orders.current_orders(edge.events(spark))


@pytest.fixture(scope="module")
def states(spark):
    return orders.order_states(edge.events(spark))


@pytest.fixture(scope="module")
def clean(spark):
    return items.clean_order_items(edge.items(spark), edge.products(spark))


def test_flag_counts(clean):
    counts = items.item_flag_counts(clean)
    assert counts.first().asDict() == {
        "lines": 15, "zero_qty": 1, "zero_price": 1, "negative_price": 1, "orphan": 1, "inactive": 3, "any_flag": 4,
    }


def test_fixed_report_against_the_one_that_ignores_deletes(spark, states, clean):
    found = reports.compare_reports(states, clean, edge.MONTH)
    assert sorted(rows_of(found)) == [("A", 89.0, 89.0, 0.0), ("B", 50.0, 140.0, 90.0)]
    buggy = reports.revenue_ignoring_deletes(edge.events(spark), edge.items(spark), edge.MONTH)
    assert sorted(rows_of(buggy)) == sorted(rows_of(found.select("store_id", "buggy_revenue")))


def test_winners_that_change_when_deletes_are_ignored(states, clean):
    assert rows_of(reports.changed_top_categories(states, clean, edge.MONTH)) == [("B", ("Coffee",), ("Tea",))]


def test_both_readings_read_events_and_lines_once(spark, sf_small):
    for job in (jobs.compare_reports, jobs.changed_top_categories):
        plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("order_status") and plan.count("Relation [order_id") == 1
        assert plan.count("Relation [order_item_id") == 1


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_changed_winners_equal_two_rankings(spark, request, which):
    feeds = Feeds(spark, request.getfixturevalue(which))
    lines = items.clean_order_items(feeds.order_items, feeds.products)
    month = dt.date(2024, 5, 1)
    winners = []
    for trust in (False, True):
        top = reports.top_category_per_store(orders.current_orders(feeds.order_events, trust_delete_status=trust), lines, month)
        own = {}
        for r in top.collect():
            own.setdefault(r["store_id"], set()).add(r["category"])
        winners.append(own)
    expected = {(s, *(tuple(sorted(w.get(s, ()))) for w in winners)) for s in winners[0] | winners[1] if winners[0].get(s) != winners[1].get(s)}
    found = reports.changed_top_categories(orders.order_states(feeds.order_events), lines, month)
    assert set(rows_of(found)) == expected


def test_conflicts_of_an_order_with_very_many_changes(spark):
    """Times that fall from change to change, so every pair conflicts."""
    many = spark.range(100_000).select(
        F.lit("A").alias("order_id"), F.col("id").alias("event_seq"),
        F.date_format(F.timestamp_seconds(1_700_000_000 - F.col("id")), "yyyy-MM-dd HH:mm:ss").alias("event_ts"))
    assert rows_of(audits.timestamp_order_conflicts(many)) == [("A", 100_000 * 99_999 // 2)]


def test_three_best_categories_keep_ties(state, clean):
    best = reports.top_k_categories_per_store(state, clean, edge.MONTH)
    assert sorted((r["store_id"], r["category_rank"], r["category"]) for r in best.collect()) == [
        ("A", 1, "Coffee"), ("A", 1, "Tea"), ("A", 3, "Uncategorized"),
        ("B", 1, "Coffee"), ("B", 2, "Tea"), ("B", 3, "Gear"),
    ]


def test_revenue_per_tenant_and_month(spark, state, clean):
    found = reports.tenant_monthly_revenue(state, clean, edge.stores(spark))
    assert sorted(rows_of(found)) == [("X", FEBRUARY, 1, 1, 20.0), ("X", edge.MONTH, 1, 5, 89.0), ("Y", edge.MONTH, 1, 4, 50.0)]


def test_winners_of_every_month(state, clean):
    found = reports.monthly_top_category_per_store(state, clean)
    assert sorted((r["create_month"], r["store_id"], r["category"]) for r in found.collect()) == [
        (FEBRUARY, "A", "Coffee"), (edge.MONTH, "A", "Coffee"), (edge.MONTH, "A", "Tea"), (edge.MONTH, "B", "Coffee"),
    ]


def test_stores_without_revenue(spark, state, clean):
    report = reports.revenue_per_store(state, clean, edge.MONTH)
    assert rows_of(reports.stores_without_revenue(report, edge.stores(spark))) == [("C", "Idle", "Y")]


def test_preview_takes_the_first_rows_in_order(clean):
    assert [r["order_item_id"] for r in preview(clean, ["order_id", "order_item_id"], 3).collect()] == ["L01", "L03", "L04"]
