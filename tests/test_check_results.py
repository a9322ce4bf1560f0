"""Expected rows of checks, profiles and the gold fact over the hand-written data set."""

from __future__ import annotations

import pytest

from orderlake.plans import audits, items, layers, orders
from orderlake.sources import Feeds, Workspace
from tests import edge
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def fact(spark):
    lines = items.clean_order_items(edge.items(spark), edge.products(spark), with_discount_flag=True)
    return layers.fct_order_revenue(orders.current_orders(edge.events(spark)), lines, edge.products(spark), edge.stores(spark))


def test_fact_names_store_and_product(fact):
    names = fact.select("order_item_id", "store_id", "store_name", "state", "tenant_id", "product_name", "category", "is_active")
    found = {r[0]: r[1:] for r in rows_of(names)}
    assert found["L01"] == ("A", "North", "WA", "X", "Green tea", "Tea", True)
    assert found["L04"] == ("A", "North", "WA", "X", None, "Uncategorized", None)
    assert found["L12"] == ("B", "South", "OR", "Y", "Old mug", "Gear", False)
    assert "L02" not in found and "L16" not in found and len(found) == 14


def test_lines_with_a_missing_discount(fact):
    found = {r[0]: (r[1], r[3]) for r in rows_of(audits.check_null_discounts(fact))}
    assert found == {
        "L01": ("A", 20.0), "L04": ("A", 7.0), "L06": ("A", 5.0), "L07": ("A", 20.0), "L10": ("B", 60.0),
        "L12": ("B", 0.0), "L13": ("B", -8.0), "L14": ("B", 10.0), "L15": ("B", 10.0),
    }


def test_orders_without_a_customer(spark):
    found = audits.null_customer_orders(orders.current_orders(edge.events(spark)))
    assert sorted(rows_of(found)) == [("A", 3, 1), ("B", 5, 0)]


def test_repeated_keys_of_dimensions(spark):
    products = edge.products(spark)
    found = audits.duplicate_dimension_keys(products.union(products.where("product_id = 'K2'")), edge.stores(spark))
    assert rows_of(found) == [("products", "K2", 2)]


def test_profile_of_missing_values_and_dollar_prices(spark):
    found = {r[:3]: r[3:] for r in rows_of(audits.column_profile(edge.events(spark), edge.items(spark)))}
    assert len(found) == 8 + 6 + 1
    assert found["order_events", "customer_id", "null"] == (2, 18, round(2 / 18, 4))
    assert found["order_items", "discount_amount", "null"] == (12, 16, 0.75)
    assert found["order_items", "unit_price", "dollar_prefix"] == (1, 16, 0.0625)
    assert {v[0] for k, v in found.items() if k[1] not in ("customer_id", "discount_amount") and k[2] == "null"} == {0}
    empty = rows_of(audits.column_profile(edge.events(spark, []), edge.items(spark, [])))
    assert {r[3:] for r in empty} == {(0, 0, None)}


def test_raw_tables_equal_the_feeds(spark, odd_dir):
    feeds, ws = Feeds(spark, odd_dir), Workspace.fresh(spark, "test-raw")
    assert {r[0]: r[1] for r in rows_of(layers.load_raw_sources(feeds, ws))} == {n: feeds.read(n).count() for n in layers.FEED_NAMES}
    for name in layers.FEED_NAMES:
        stored = spark.read.parquet(ws.path(f"raw/{name}"))
        assert stored.exceptAll(feeds.read(name)).isEmpty() and feeds.read(name).exceptAll(stored).isEmpty()


def test_a_load_that_breaks_off_is_never_read(spark, sf_small, scratch):
    feeds = Feeds(spark, sf_small)
    layers.load_bronze(feeds, scratch, "7")
    layers.store_feed(feeds.products.limit(3), scratch, "products", "8")
    assert layers.read_bronze(spark, scratch, "products").count() == feeds.products.count()
    assert layers.read_newest(spark, scratch, "products").count() == feeds.products.count()
