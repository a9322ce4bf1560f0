"""Flag counts do not depend on how order lines are grouped."""

from __future__ import annotations

from orderlake import jobs
from orderlake.plans.items import clean_order_items, item_flag_counts
from tests import edge


def test_lines_are_grouped_once(spark, scratch):
    edge.items(spark).write.parquet(f"{scratch}/order_items.parquet")
    edge.products(spark).write.parquet(f"{scratch}/products.parquet")
    counts = jobs.item_flag_counts(spark, scratch)
    assert counts.collect() == item_flag_counts(clean_order_items(edge.items(spark), edge.products(spark))).collect()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" not in plan  # else every task groups its lines a second time
