"""Change sets for downstream copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans import layers, publish
from orderlake.plans.incremental import DEFAULT_MARK, events_until
from orderlake.plans.items import clean_order_items
from orderlake.plans.orders import current_orders
from orderlake.sources import Feeds
from tests import edge
from tests.oracle import rows_of


def earning(feeds, lines, log):
    fact = layers.fct_order_revenue(current_orders(log), lines, feeds.products, feeds.stores)
    return {r[0]: r for r in rows_of(fact.where("current_status = 'completed' AND create_month IS NOT NULL"))}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_changes_turn_the_old_copy_into_the_new(spark, request, scratch, which):
    feeds = Feeds(spark, request.getfixturevalue(which))
    log = feeds.order_events
    lines = clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True)
    old, new = earning(feeds, lines, events_until(log)), earning(feeds, lines, log)
    changes = publish.publish_revenue_changes(log, lines, feeds.products, feeds.stores, scratch)
    expected = {("add", *r) for k, r in new.items() if k not in old}
    expected |= {("remove", *r) for k, r in old.items() if k not in new}
    expected |= {("update", *r) for k, r in new.items() if k in old and old[k] != r}
    found = rows_of(changes)
    assert len(found) == len(expected) and set(found) == expected
    assert publish.publish_revenue_changes(log, lines, feeds.products, feeds.stores, scratch).isEmpty()


def test_each_sync_starts_where_the_last_one_ended(spark, sf_small, scratch):
    feeds = Feeds(spark, sf_small)
    log = feeds.order_events
    lines = clean_order_items(feeds.order_items, feeds.products, with_discount_flag=True)
    copy = earning(feeds, lines, events_until(log))
    for end in ["2024-10-01", "2024-11-01", "2026-01-01"]:
        seen = events_until(log, end)
        for change, *line in rows_of(publish.publish_revenue_changes(seen, lines, feeds.products, feeds.stores, scratch, DEFAULT_MARK)):
            assert (change == "add") == (line[0] not in copy)
            copy.pop(line[0], None)
            if change != "remove":
                copy[line[0]] = tuple(line)
        assert copy == earning(feeds, lines, seen)


def test_an_order_that_changes_back_is_not_published(spark):
    early, late = edge.LOAD, edge.LOAD.replace(day=3)
    row = lambda seq, status, load: ("E", "A", "U", seq, "2021-03-02 09:00:00", "c" if seq == 1 else "u", status, load)
    log = edge.events(spark, [row(1, "completed", early), row(2, "refunded", late), row(3, "completed", late)])
    assert publish.changed_orders(log, early).isEmpty()
    moved = log.withColumn("store_id", F.when(F.col("event_seq") == 3, "B").otherwise("A"))
    assert [tuple(r)[:3] for r in publish.changed_orders(moved, early).collect()] == [("E", "update", "B")]
