"""Each query against an independent DuckDB statement, on two data sizes and the odd set."""

from __future__ import annotations

import pytest

from orderlake import jobs
from orderlake.plans import items, orders, reports
from tests.oracle import assert_same_rows

CASES = {
    "current_orders": orders.CURRENT_ORDERS_SQL,
    "parsed_events": orders.PARSED_EVENTS_SQL,
    "create_events": orders.CREATE_EVENTS_SQL,
    "latest_event_per_order": orders.LATEST_EVENT_SQL,
    "deleted_orders": orders.DELETED_ORDERS_SQL,
    "deduplicated_order_items": items.DEDUPLICATED_ORDER_ITEMS_SQL,
    "clean_order_items": items.CLEAN_ORDER_ITEMS_SQL,
    "flagged_items": items.FLAGGED_ITEMS_SQL,
    "revenue_per_store": reports.REVENUE_PER_STORE_SQL,
    "store_category_revenue": reports.STORE_CATEGORY_REVENUE_SQL,
    "top_category_per_store": reports.TOP_CATEGORY_PER_STORE_SQL,
    "revenue_total": reports.REVENUE_TOTAL_SQL,
    "inactive_product_revenue": reports.INACTIVE_PRODUCT_REVENUE_SQL,
    "monthly_revenue_per_store": reports.MONTHLY_REVENUE_PER_STORE_SQL,
    "order_totals": reports.ORDER_TOTALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_query_matches_oracle(spark, request, name, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, CASES[name])
