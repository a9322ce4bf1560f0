"""Plan shapes: no Python evaluation, one shuffle for the state, pruned gold reads."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from orderlake import jobs
from orderlake.plans import layers, orders
from orderlake.sources import Feeds

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "current_orders", "clean_order_items", "revenue_per_store", "top_category_per_store",
    "monthly_top_category_per_store", "status_transitions", "late_events_by_lag", "column_profile",
])
def test_no_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_current_orders_is_one_scan_and_one_shuffle(spark, sf_small):
    plan = _plan(orders.current_orders(Feeds(spark, sf_small).order_events))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_gold_month_reads_prune_partitions(spark, sf_small):
    plan = _plan(layers.gold_reports(jobs.fct_order_revenue(spark, sf_small)))
    assert "PartitionFilters: [isnotnull(create_month" in plan and "= 2024-05-01" in plan
