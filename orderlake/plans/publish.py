"""Changes to the revenue-earning order lines since a downstream copy was last brought up to date.

A copy holds the gold fact's lines of completed orders with a create month. Lines are delivered
whole, so between two ingestion marks a line changes only with its order. Orders are therefore
compared first, and only the lines of those that changed are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.time import parse_event_time
from orderlake.operators.cdc import event_states
from orderlake.plans.incremental import DEFAULT_MARK, events_until, mark_literal, mark_micros
from orderlake.plans.layers import fct_order_revenue
from orderlake.plans.orders import ORDER_LOG, resolve_orders
from orderlake.plans.reports import COMPLETED
from orderlake.sources.tables import open_table, read_table, replace_partitions

SYNCS = "since long, until long"


def changed_orders(log: DataFrame, mark=DEFAULT_MARK) -> DataFrame:
    """Orders that earn revenue now or did at the mark, and differ, with ``change``: add, remove or update.

    The other columns are the order's of now, or for ``remove`` those at the mark. Both states come
    from one aggregate over one scan of the log.
    """
    states = event_states(log, ORDER_LOG, parse_event_time, {"_old": F.col("ingest_ts") <= mark_literal(mark)})
    at_mark = lambda name: F.when(F.col("_old"), F.col(name))
    merged = states.groupBy("order_id").agg(
        F.struct(F.lit(False).alias("now"), F.max(at_mark("latest")).alias("latest"), F.min(at_mark("first_create")).alias("first_create")).alias("then"),
        F.struct(F.lit(True).alias("now"), F.max("latest").alias("latest"), F.min("first_create").alias("first_create")).alias("now"),
        F.bool_and("_old").alias("untouched"),
    ).where("NOT untouched")
    sides = resolve_orders(merged.select("order_id", F.inline(F.array("then", "now"))), keep=["now"])
    earning = sides.where((F.col("current_status") == COMPLETED) & F.col("create_month").isNotNull())
    seen = F.struct("store_id", "customer_id", "current_status", "create_month")
    pairs = earning.groupBy("order_id").agg(F.max(F.when(~F.col("now"), seen)).alias("old"), F.max(F.when(F.col("now"), seen)).alias("new"))
    change = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").otherwise("update")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_id", change.alias("change"), F.coalesce("new", "old").alias("order")).select("order_id", "change", "order.*")


def revenue_changes(log: DataFrame, lines: DataFrame, products: DataFrame, stores: DataFrame, mark=DEFAULT_MARK) -> DataFrame:
    """One row per line to add, update or remove, with the gold fact's columns."""
    return fct_order_revenue(changed_orders(log, mark), lines, products, stores, keep=["change"])


def publish_revenue_changes(log: DataFrame, lines: DataFrame, products: DataFrame, stores: DataFrame, root: str,
                            first_mark=DEFAULT_MARK) -> DataFrame:
    """Store the changes since the last sync under ``root``, then the mark that the next one starts from.

    The first sync starts from ``first_mark``. ``{root}/syncs`` lists the finished ones; a change set
    that is not listed there comes from a run that broke off and counts for nothing. Returns the changes.
    """
    spark = log.sparkSession
    last = open_table(spark, f"{root}/syncs", SYNCS).agg(F.max("until")).first()[0]
    since = mark_micros(first_mark) if last is None else last
    newest = log.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    until = max(since, newest or since)
    sync = {"since": F.lit(since).cast("long"), "until": F.lit(until).cast("long")}
    changes = revenue_changes(events_until(log, until), lines, products, stores, since).withColumns(sync)
    open_table(spark, f"{root}/changes", changes.schema, list(sync))
    replace_partitions(changes, f"{root}/changes", list(sync))
    spark.range(1).select(*[value.alias(name) for name, value in sync.items()]).write.mode("append").parquet(f"{root}/syncs")
    stored = read_table(spark, f"{root}/changes", changes.schema)
    return stored.where((F.col("since") == since) & (F.col("until") == until)).drop(*sync)
