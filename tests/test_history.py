"""Past states of orders: both laws on delivered data, and states that come back on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans.history import current_orders_history, orders_at
from orderlake.plans.incremental import current_orders_as_of, mark_literal
from orderlake.plans.orders import current_orders
from orderlake.sources import Feeds, materialize
from tests.edge import events


def same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_any_past_moment_can_be_read_back(spark, request, scratch, folder):
    log = Feeds(spark, request.getfixturevalue(folder)).order_events
    history = materialize(current_orders_history(log), f"{scratch}/history")
    loads = log.select(F.unix_micros("ingest_ts").alias("load")).distinct().orderBy(F.xxhash64("load")).limit(2).collect()
    for moment in [0, "2024-03-05T11:07:00Z", loads[0]["load"], loads[1]["load"] - 1]:
        same(orders_at(history, mark_literal(moment)), current_orders_as_of(log, moment))
    same(history.where("valid_to IS NULL").drop("valid_from", "valid_to"), current_orders(log))
    assert history.groupBy("order_id", "valid_from").count().where("count > 1").isEmpty()


def test_a_state_that_comes_back_gets_a_new_row(spark):
    load = lambda hour: dt.datetime(2021, 4, 2, hour, tzinfo=dt.timezone.utc)
    change = lambda status, hour: ("A", "S", None, 2, "2021-03-02 09:00:00", "u", status, load(hour))
    rows = [change("completed", 1), change(" COMPLETED", 2), change("voided", 3), change("voided", 3), change("completed", 4), change("completed", 4)]
    hours = [((F.unix_seconds(c) / 3600) % 24).cast("int").alias(c) for c in ("valid_from", "valid_to")]
    found = current_orders_history(events(spark, rows)).select("current_status", *hours).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [("completed", 1, 3), ("voided", 3, 4), ("completed", 4, None)]
