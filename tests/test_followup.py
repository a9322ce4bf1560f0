"""Line accounting, restated months and returning customers. Hand-written rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from orderlake import jobs
from orderlake.plans import followup, items, orders, reports
from orderlake.sources import Feeds
from tests import edge
from tests.oracle import assert_same_rows, rows_of
from tests.test_plans import _plan

CASES = {
    "account_for_every_line": followup.ACCOUNT_FOR_EVERY_LINE_SQL,
    "customer_retention": followup.CUSTOMER_RETENTION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_query_matches_statement(spark, request, name, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, CASES[name])


def test_months_are_restated_by_what_lands_after_their_close(spark):
    at = lambda month, day, hour=0: dt.datetime(2021, month, day, hour, tzinfo=dt.timezone.utc)
    log = edge.events(spark, [
        ("late", "A", "U", 1, "2021-03-02 09:00:00", "c", "pending", at(3, 3)),
        ("late", "A", "U", 2, "2021-03-02 10:00:00", "u", "completed", at(4, 1, 1)),
        ("refund", "A", "U", 1, "2021-03-05 09:00:00", "c", "completed", at(4, 1)),
        ("refund", "A", "U", 2, "2021-04-05 09:00:00", "u", "refunded", at(4, 5)),
        ("moved", "A", "U", 1, "2021-03-06 09:00:00", "c", "completed", at(3, 7)),
        ("moved", "B", "U", 2, "2021-03-06 10:00:00", "u", "completed", at(4, 9)),
        ("same", "B", "U", 1, "2021-03-08 09:00:00", "c", "completed", at(3, 9)),
        ("empty", "C", "U", 1, "2021-03-08 09:00:00", "c", "completed", at(3, 9)),
    ])
    lines = [(f"L{k}", order, "K1", 1, price, None) for k, (order, price) in enumerate([("late", "1"), ("refund", "10"), ("moved", "100"), ("same", "1000")])]
    clean = items.clean_order_items(edge.items(spark, lines), edge.products(spark))
    found = followup.monthly_revenue_restatements(log, orders.current_orders(log), clean)
    assert sorted(rows_of(found)) == [
        ("A", edge.MONTH, 110.0, 1.0, 110.0, 1.0),
        ("B", edge.MONTH, 1000.0, 100.0, 0.0, 1100.0),
    ]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_restated_revenue_is_the_monthly_report(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    restated = {r[:2]: r for r in rows_of(jobs.monthly_revenue_restatements(spark, sf_dir))}
    report = {r[:2]: r[3] for r in rows_of(jobs.monthly_revenue_per_store(spark, sf_dir))}
    assert report.keys() <= restated.keys()
    for key, (_, _, closed, added, removed, now) in restated.items():
        assert now == pytest.approx(report.get(key) or 0, abs=1e-3)
        assert closed + added - removed == pytest.approx(now, abs=1e-3)


def test_order_lines_are_shuffled_once(spark, sf_mid):
    feeds = Feeds(spark, sf_mid)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60k")  # room for products, not for orders
    try:
        clean = items.clean_order_items(feeds.order_items, feeds.products)
        plan = _plan(reports.revenue_per_store(orders.current_orders(feeds.order_events), clean))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    by_order = re.findall(r"Arguments: hashpartitioning\(order_id#", plan)
    every = re.findall(r"Arguments: hashpartitioning\(", plan)
    assert "SortMergeJoin" in plan
    assert (len(by_order), len(every)) == (2, 3)  # lines, orders, and the sums per store
