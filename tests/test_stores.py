"""Silent stores, completion times, value given away and customers' records. Hand-written rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import customers, history, items, stores
from orderlake.plans.incremental import events_until
from orderlake.sources import Feeds
from tests import edge
from tests.oracle import assert_same_rows, rows_of

CASES = {
    "silent_stores": stores.SILENT_STORES_SQL,
    "completion_times": stores.COMPLETION_TIMES_SQL,
    "list_to_net_revenue": stores.LIST_TO_NET_REVENUE_SQL,
    "customer_record_at_order": customers.CUSTOMER_RECORD_AT_ORDER_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_query_matches_statement(spark, request, name, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, CASES[name])


def at(day, hour=0):
    return dt.datetime(2021, 3, day, hour, tzinfo=dt.timezone.utc)


def test_a_store_may_fall_silent_twice_and_at_the_end(spark):
    row = lambda store, day: ("O", store, None, 1, "2021-03-02 09:00:00", "c", "pending", at(day, 23))
    log = edge.events(spark, [row("A", 1)] * 7 + [row("A", 4), row("A", 5)] + [row("B", 4), row("B", 10)] + [row("C", 10)])
    found = sorted(rows_of(stores.silent_stores(log, least_expected=1)))
    day = lambda n: dt.date(2021, 3, n)
    assert found == [("A", day(2), day(3), 2, 1.8), ("A", day(6), day(10), 5, 4.5), ("B", day(5), day(9), 5, round(5 * 2 / 7, 4))]
    assert stores.silent_stores(log).isEmpty()


def test_the_first_completion_is_timed_even_if_reversed(spark):
    def order(name, *changes):
        return [(name, "A", None, seq, f"2021-03-02 {time}", op, status) for seq, time, op, status in changes]

    log = edge.events(spark, [
        *order("refunded", (1, "09:00:00", "c", "pending"), (3, "09:10:30", "u", "Completed "), (5, "10:00:00", "u", "completed"), (6, "11:00:00", "u", "refunded")),
        *order("at once", (1, "09:00:00", "c", "completed")),
        *order("clock fault", (1, "09:00:00", "c", "pending"), (2, "08:00:00", "u", "completed")),
        *order("unreadable", (1, "09:00:00", "c", "pending"), (2, "soon", "u", "completed")),
        *order("stale", (1, "09:00:00", "c", "pending"), (2, "09:30:00", "d", "completed")),
        *order("overruled", (1, "09:00:00", "c", "pending"), (2, "09:30:00", "u", "completed"), (2, "09:30:00", "d", "completed")),
    ])
    assert rows_of(stores.completion_times(log)) == [("A", edge.MONTH, 4, 2, 0.0, 10.5)]


def test_a_record_holds_only_what_was_known_before(spark):
    change = lambda order, customer, seq, status, day: (order, "A", customer, seq, "2021-03-02 09:00:00", "u" if seq > 1 else "c", status, at(day))
    log = edge.events(spark, [
        change("first", "U", 1, "completed", 1), change("same load", "U", 1, "completed", 1),
        change("second", "U", 1, "pending", 2), change("first", "U", 2, "refunded", 2),
        change("third", "U", 1, "pending", 3), change("same load", "V", 2, "completed", 3),
        change("fourth", "U", 1, "pending", 4), change("walk-in", None, 1, "pending", 4),
    ])
    lines = [("L1", "first", "K1", 1, "10", None), ("L2", "same load", "K1", 1, "5", None), ("L3", "same load", "K1", None, "5", None)]
    clean = items.clean_order_items(edge.items(spark, lines), edge.products(spark))
    found = customers.customer_record_at_order(history.current_orders_history(log), clean).drop("customer_id", "first_seen")
    assert sorted(rows_of(found)) == [
        ("first", 0, 0, 0, 0.0), ("fourth", 3, 0, 1, 0.0), ("same load", 0, 0, 0, 0.0),
        ("second", 2, 2, 0, 15.0), ("third", 3, 1, 1, 5.0),
    ]


def test_later_rows_do_not_change_a_record(spark, sf_small):
    feeds = Feeds(spark, sf_small)
    clean = items.clean_order_items(feeds.order_items, feeds.products)
    record = lambda log: customers.customer_record_at_order(history.current_orders_history(log), clean)
    moment = "2024-03-05T11:07:00Z"
    known, whole = record(events_until(feeds.order_events, moment)), record(feeds.order_events)
    assert sorted(rows_of(known)) == sorted(rows_of(whole.where(F.col("first_seen") <= F.lit(moment).cast("timestamp"))))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_list_value_leads_to_the_monthly_report(spark, request, which):
    sf_dir = request.getfixturevalue(which)
    report = {r[:2]: r[3] for r in rows_of(jobs.monthly_revenue_per_store(spark, sf_dir)) if r[3] is not None}
    found = {r[:2]: r[3] - r[4] + r[5] for r in rows_of(jobs.list_to_net_revenue(spark, sf_dir))}
    assert found == pytest.approx(report, abs=1e-3)
