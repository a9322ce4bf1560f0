"""Erase customers who have not been heard of for long from every stored layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.incremental import mark_literal
from orderlake.plans.layers import LOAD_ID, bronze_text, rebuild_tables
from orderlake.sources.tables import Workspace, materialize, replace_partitions

DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def inactive_customers(log: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Customers whom no change row ingested at or after the cut-off names."""
    latest = log.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max(F.col("ingest_ts").cast("timestamp")).alias("latest"))
    return latest.where(F.col("latest") < mark_literal(cutoff)).select("customer_id")


def without_customers(log: DataFrame, customers: DataFrame) -> DataFrame:
    """The log with the ids of the given customers set to NULL; all else stays.

    Rows without a customer look for their order's id behind a NUL character, which no customer
    has: that spreads them over the tasks of the join.
    """
    key = F.coalesce("customer_id", F.concat(F.lit("\0"), "order_id"))
    gone = customers.select(F.col("customer_id").alias("_gone"))
    kept = F.when(F.col("_gone").isNull(), F.col("customer_id"))
    return log.join(gone, key == F.col("_gone"), "left").withColumn("customer_id", kept).select(*log.columns)


def rows_of_loads(log: DataFrame, loads: DataFrame) -> DataFrame:
    """The rows of the given loads.

    The list of loads is sent to every task: a shuffle by load would put all rows of a load into one.
    """
    return log.join(F.broadcast(loads), LOAD_ID, "left_semi")


def forget_inactive_customers(spark: SparkSession, bronze_root: str, silver_root: str, fact_path: str,
                              cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Erase inactive customers from the bronze log, then rebuild silver and gold; returns the fact.

    Bronze loads that name none of them keep their files. The erased loads are staged before they
    take the place of the old ones, and the staged copy is emptied at the end: it still names
    customers who may have to be forgotten later.
    """
    log = bronze_text(spark, bronze_root, "order_events")
    ws = Workspace.fresh(spark, "forget")
    gone = materialize(inactive_customers(log, cutoff), ws.path("customers"))
    loads = log.join(gone, "customer_id", "left_semi").select(LOAD_ID).distinct()
    staged = materialize(without_customers(rows_of_loads(log, loads), gone), ws.path("log"))
    replace_partitions(staged, f"{bronze_root}/order_events", [LOAD_ID])
    for name, table in {"customers": gone, "log": staged}.items():
        spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(ws.path(name))
    return rebuild_tables(spark, bronze_root, silver_root, fact_path)
