"""One incremental run: pull new change rows, correct the gold months they change, move the mark.

Only the orders that the new rows touch are looked up, merged and joined with their lines. Fact
rows of other orders in the same months are taken over as they are. The states, and with them
the mark, are written last: a run that breaks off before that is repeated from the old mark and
writes the same months again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.money import exact_sum
from orderlake.operators.cdc import merge_states
from orderlake.plans import layers
from orderlake.plans.incremental import OrderStateStore, batch_states, events_until, read_events_since
from orderlake.plans.orders import ORDER_LOG, resolve_orders
from orderlake.sources.tables import Workspace, materialize, open_table

RUNS = "run long, mark_micros long, rows_pulled long, orders_touched long, months_rebuilt long, net_revenue double"


@dataclass(frozen=True)
class Refresh:
    """Stored tables that runs keep current: the dated event log they read, the order state and the gold fact."""

    spark: SparkSession
    log_path: str
    store: OrderStateStore
    fact_path: str

    def new_events(self, until=None) -> DataFrame:
        """Rows after the stored mark (and up to ``until``)."""
        mark = self.store.mark_micros()
        if mark is None:
            events = self.spark.read.parquet(self.log_path).drop("ingest_date")
        else:
            events = read_events_since(self.spark, self.log_path, mark)
        return events if until is None else events_until(events, until)

    def changed_fact(self, touched: DataFrame, after: DataFrame, months: list, lines: DataFrame, products: DataFrame,
                     stores: DataFrame) -> DataFrame:
        """What the given create months of the fact now hold. Rows taken over are not gathered again: they lie by month."""
        rows = layers.fact_by_month(resolve_orders(after), lines, products, stores)
        month = F.col("create_month")
        listed = month.isin([m for m in months if m is not None]) | (month.isNull() if None in months else F.lit(False))
        old = open_table(self.spark, self.fact_path, schemas.FACT_ORDER_REVENUE, ["create_month"]).where(listed)
        return old.select(*layers.FACT_COLUMNS).join(touched.select("order_id"), "order_id", "left_anti").select(*layers.FACT_COLUMNS).unionByName(rows)

    def run(self, lines: DataFrame, products: DataFrame, stores: DataFrame, until=None) -> tuple:
        """Apply the new rows.

        ``lines`` are priced order lines, best stored by order. Returns the new mark in microseconds, rows pulled, orders touched,
        create months rebuilt and the net revenue of completed orders.
        """
        ws = Workspace.fresh(self.spark, "refresh")
        events = self.new_events(until)
        pulled = events.count()
        incoming = materialize(batch_states(events), ws.path("incoming"))
        before = materialize(self.store.states_of(incoming), ws.path("before"))
        after = materialize(merge_states(before.unionByName(incoming.drop("seen")), ORDER_LOG), ws.path("after"))
        months = resolve_orders(before).select("create_month").unionByName(resolve_orders(after).select("create_month"))
        months = materialize(months.distinct(), ws.path("months"))
        listed = [r["create_month"] for r in months.collect()]  # one row per month
        changed = self.changed_fact(incoming, after, listed, lines, products, stores)
        fact = layers.refresh_gold_months(self.spark, self.fact_path, changed, months, gathered=True)
        if pulled:
            self.store.write(incoming, self.store.next_batch())

        counted = fact.where("current_status = 'completed' AND create_month IS NOT NULL")
        revenue = counted.agg(exact_sum("net_revenue").cast("double").alias("r")).first()["r"]
        return self.store.mark_micros(), pulled, incoming.count(), len(listed), revenue


def run_report(spark: SparkSession, runs: list[tuple]) -> DataFrame:
    """What successive runs did, one row each, numbered from 1."""
    rows = spark.createDataFrame([(k, *r) for k, r in enumerate(runs, 1)], RUNS)
    return rows.select("run", F.timestamp_micros("mark_micros").alias("mark"), *rows.columns[2:])
