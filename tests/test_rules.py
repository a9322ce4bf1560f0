"""The retail rules on hand-written rows, one or more assertions per rule."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.plans import audits, items, orders, reports
from tests import edge


def _by(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def state(spark):
    return orders.current_orders(edge.events(spark))


@pytest.fixture(scope="module")
def clean(spark):
    return items.clean_order_items(edge.items(spark), edge.products(spark))


def test_current_orders_rules(state):
    got = {k: (r["store_id"], r["current_status"], r["create_month"]) for k, r in _by(state, "order_id").items()}
    m, f = dt.date(2021, 3, 1), dt.date(2021, 2, 1)
    assert got == {
        "E1": ("A", "completed", m),       # status folded and trimmed
        "E2": ("A", "completed", m),       # second time format; completed in April, created in March
        "E3": ("A", "completed", f),       # created in February
        "E4": ("B", "refunded", m),        # sequence decides, not clock or row order
        "E5": ("B", "deleted", m),         # a delete is a status
        "E6": ("B", "completed", m),       # revived in another store
        "E7": ("B", "completed", None),    # no create
        "E8": ("B", "completed", None),    # unreadable create
    }
    e2 = _by(state, "order_id")["E2"]
    assert e2["customer_id"] is None
    assert e2["create_ts"] == dt.datetime(2021, 3, 31, 23, 30)


def test_clean_items_dedupe_flags_and_lookup(clean):
    rows = _by(clean, "order_item_id")
    assert len(rows) == 15 and "L02" not in rows and "L03" in rows
    assert rows["L04"]["category"] == "Uncategorized" and rows["L04"]["is_orphan_product"]
    assert rows["L04"]["is_active"] is None
    assert rows["L01"]["unit_price"] == 10.0 and rows["L01"]["discount_amount"] == 0.0
    assert rows["L11"]["net_revenue"] == -2.0 and rows["L11"]["has_zero_qty"]
    assert rows["L13"]["net_revenue"] == -8.0 and rows["L13"]["has_negative_price"]
    flagged = {r["order_item_id"] for r in items.flagged_items(clean).collect()}
    assert flagged == {"L04", "L11", "L12", "L13"}


def test_reports(state, clean):
    assert {k: r["net_revenue"] for k, r in _by(reports.revenue_per_store(state, clean, edge.MONTH), "store_id").items()} \
        == {"A": 89.0, "B": 50.0}
    top = {(r["store_id"], r["category"], r["category_revenue"])
           for r in reports.top_category_per_store(state, clean, edge.MONTH).collect()}
    assert top == {("A", "Coffee", 38.5), ("A", "Tea", 38.5), ("B", "Coffee", 60.0)}
    total = reports.revenue_total(state, clean, edge.MONTH).first()
    assert (total["lines"], total["net_revenue"]) == (9, 139.0)
    inactive = reports.inactive_product_revenue(state, clean, edge.MONTH).first()
    assert (inactive["lines"], inactive["net_revenue"]) == (3, -3.0)


def test_revenue_ignoring_deletes(spark):
    got = reports.revenue_ignoring_deletes(edge.events(spark), edge.items(spark), edge.MONTH)
    assert {r["store_id"]: r["buggy_revenue"] for r in got.collect()} == {"A": 89.0, "B": 140.0}


def test_orphans_and_checks(spark, state):
    ev, it, pr = edge.events(spark), edge.items(spark), edge.products(spark)
    assert {r["order_item_id"] for r in audits.orphan_product_lines(it, pr).collect()} == {"L04"}
    assert {r["order_item_id"] for r in audits.orphan_order_lines(it, ev).collect()} == {"L16"}
    assert [(r["order_id"], r["creates"]) for r in audits.check_one_create(ev).collect()] == [("E7", 0)]
    checked = audits.check_deleted_not_completed(orders.order_states(ev)).collect()
    assert {(r["variant"], r["order_id"], r["resolved_status"]) for r in checked} == {
        ("ignoring_deletes", "E5", "completed")}
    without = {r["order_id"]: r["has_create"] for r in audits.orders_without_create_month(state, ev).collect()}
    assert without == {"E7": False, "E8": True}
    assert {r["order_id"] for r in audits.revived_after_delete(ev).collect()} == {"E6"}
    assert {(r["order_id"], r["stores"], r["current_store"]) for r in audits.orders_changing_store(ev).collect()} \
        == {("E6", 2, "B")}
    assert {r["order_id"] for r in audits.timestamp_order_conflicts(ev).collect()} == {"E4"}


def test_non_numeric_price_fails_the_run(spark):
    bad = edge.ITEMS + [("L99", "E1", "K1", 1, "abc", None)]
    with pytest.raises(Exception, match="unit_price is not a number"):
        items.clean_order_items(edge.items(spark, bad), edge.products(spark)).collect()
    listed = audits.unparseable_prices(edge.items(spark, bad)).collect()
    assert [(r["order_item_id"], r["unit_price"]) for r in listed] == [("L99", "abc")]


def test_null_price_gives_null_revenue_that_sums_skip(spark, state):
    rows = edge.ITEMS + [("L98", "E1", "K2", 1, None, None)]
    clean = items.clean_order_items(edge.items(spark, rows), edge.products(spark))
    assert _by(clean, "order_item_id")["L98"]["net_revenue"] is None
    report = _by(reports.revenue_per_store(state, clean, edge.MONTH), "store_id")
    assert report["A"]["net_revenue"] == 89.0


def test_known_product_without_category_is_not_an_orphan(spark):
    prods = edge.PRODUCTS + [("K4", "Plain cup", None, None, None)]
    rows = edge.ITEMS + [("L97", "E1", "K4", 1, "3.00", None)]
    got = _by(items.clean_order_items(edge.items(spark, rows), edge.products(spark, prods)), "order_item_id")["L97"]
    assert got["category"] == "Uncategorized" and got["is_orphan_product"] is False


def test_repeated_product_key_is_refused(spark):
    prods = edge.PRODUCTS + [("K1", "Green tea again", "Tea", None, True)]
    with pytest.raises(ValueError, match="repeated key"):
        items.clean_order_items(edge.items(spark), edge.products(spark, prods))


def test_two_creates_keep_the_earliest_and_one_row(spark):
    rows = edge.EVENTS + [("E1", "A", "U1", 1, "2021-03-01 08:00:00", "c", "pending")]
    state = orders.current_orders(edge.events(spark, rows))
    e1 = [r for r in state.collect() if r["order_id"] == "E1"]
    assert len(e1) == 1 and e1[0]["create_ts"] == dt.datetime(2021, 3, 1, 8, 0)
    assert [r["order_id"] for r in audits.check_one_create(edge.events(spark, rows)).collect()] == ["E7"]


def test_shared_sequence_number_resolves_the_same_in_any_row_order(spark):
    late = dt.datetime(2021, 4, 3, tzinfo=dt.timezone.utc)
    extra = [("E1", "A", "U1", 2, "2021-03-02 12:00:00", "u", "voided", late),
             ("E1", "A", "U1", 2, "2021-03-02 12:00:00", "u", "completed", edge.LOAD)]
    rows = [(*r, edge.LOAD) for r in edge.EVENTS] + extra
    forward = orders.current_orders(edge.events(spark, rows)).where("order_id = 'E1'").first()
    backward = orders.current_orders(edge.events(spark, rows[::-1])).where("order_id = 'E1'").first()
    assert forward == backward and forward["current_status"] == "voided"   # later ingestion wins
    delete_tie = rows + [("E1", "A", "U1", 2, "2021-03-02 12:00:00", "d", "completed", edge.LOAD)]
    assert orders.current_orders(edge.events(spark, delete_tie)).where("order_id = 'E1'").first()[
        "current_status"] == "deleted"   # a delete wins a shared sequence number


def test_event_time_reading(spark):
    from pyspark.sql import functions as F

    from orderlake.functions import parse_event_time

    cases = {
        "2024-05-01 10:00:00": dt.datetime(2024, 5, 1, 10, 0), "2024-5-1 9:5:3": dt.datetime(2024, 5, 1, 9, 5, 3),
        " 2024-05-01 10:00:00  ": dt.datetime(2024, 5, 1, 10, 0), "7/8/2023 16:09": dt.datetime(2023, 7, 8, 16, 9),
        "2024-02-30 10:00:00": None, "2024-05-01T10:00:00": None, "07/22/23 19:00": None, "": None,
        "unknown": None, "25:61": None, "2024-05-01 24:00:00": None, "\t2024-05-01 10:00:00": None,
        "2024-05-01 10:00:00\n": None, "12024-05-01 10:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_event_time("t").alias("p"))
    assert {r["t"]: r["p"] for r in df.collect()} == cases
    assert df.schema["p"].dataType.typeName() == "timestamp_ntz"
    assert spark.range(1).select(parse_event_time(F.lit(None).cast("string"))).first()[0] is None
