"""Every state an order has had, with the ingestion times between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.incremental import replay_history
from orderlake.plans.orders import CURRENT_ORDER_COLUMNS, resolve_orders


def current_orders_history(log: DataFrame) -> DataFrame:
    """One row per order and unbroken stretch of time in which its current-orders row stays the same.

    ``valid_from`` is the ingestion time that begins the stretch, ``valid_to`` the one that
    begins the next, NULL for the last. A state that comes back begins a new stretch. Changes
    are first merged per order and load, so an order costs at most one row for each load.
    """
    rows = resolve_orders(replay_history(log), keep=["applied_load"])
    in_time = Window.partitionBy("order_id").orderBy("applied_load")
    state = F.struct(*CURRENT_ORDER_COLUMNS[1:])
    changed = rows.withColumn("_same", F.lag(state).over(in_time).eqNullSafe(state)).where("NOT _same")
    return changed.select(
        *CURRENT_ORDER_COLUMNS,
        F.col("applied_load").alias("valid_from"),
        F.lead("applied_load").over(in_time).alias("valid_to"),
    )


def orders_at(history: DataFrame, moment) -> DataFrame:
    """The current-orders rows as they stood at an ingestion time (a timestamp column or literal)."""
    holds = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(holds).select(*CURRENT_ORDER_COLUMNS)
