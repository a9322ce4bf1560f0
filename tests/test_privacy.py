"""Erasing customers from all stored layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans import layers, privacy
from orderlake.sources import Feeds
from orderlake.sources.tables import Workspace


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_no_layer_names_an_inactive_customer(spark, request, which):
    feeds, ws = Feeds(spark, request.getfixturevalue(which)), Workspace.fresh(spark, "test-privacy")
    tables = [ws.path("bronze"), ws.path("silver"), ws.path("fact")]
    log = feeds.order_events
    layers.load_bronze(feeds, tables[0], "first")
    latest = log.groupBy("customer_id").agg(F.max("ingest_ts").alias("t"))
    gone = {r[0] for r in latest.where("customer_id IS NOT NULL AND t < TIMESTAMP '2024-01-01 00:00:00Z'").collect()}
    assert gone
    fact = privacy.forget_inactive_customers(spark, *tables)
    bronze = layers.read_bronze(spark, tables[0], "order_events")
    for table in [bronze, fact, spark.read.parquet(f"{tables[1]}/stg_current_orders")]:
        named = {r[0] for r in table.select("customer_id").distinct().collect()}
        assert named - {None} and not named & gone
    erased = log.withColumn("customer_id", F.when(~F.col("customer_id").isin(*gone), F.col("customer_id")))
    same(bronze, erased)
    kept = spark.createDataFrame(fact.collect(), fact.schema)
    same(privacy.forget_inactive_customers(spark, *tables), kept)


def test_rows_of_a_load_reach_several_tasks(spark, scratch):
    """A load as large as the log is not gathered into one task, whatever Spark expects of the list's size."""
    spark.range(400).select(F.col("id").cast("string").alias("order_id"), F.lit("first").alias("_load_id")).repartition(4).write.parquet(f"{scratch}/log")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = spark.read.parquet(f"{scratch}/log")
        rows = privacy.rows_of_loads(log, log.select("_load_id").distinct())
        assert rows.count() == 400
        assert rows.select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
