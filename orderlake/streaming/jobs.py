"""Streaming bronze log, current-order state and monthly revenue.

The log arrives as Parquet files in a landing folder and is read with the file
source, whose checkpoint records which files were processed: a stopped query resumes
where it left off, without loss or duplicates.

No event-time watermark is used anywhere. A watermark would let Spark discard rows
whose event time is too old, but a late refund for an order of any age must still land.

* The bronze log is a file sink (exactly-once through its commit log).
* The current-order state is a streaming aggregation. Spark keeps it in its state store and
  hands on the orders that a micro-batch changed, which become a partition of the stored
  table. The state store holds every order, so large logs want Spark's RocksDB provider
  (``spark.sql.streaming.stateStore.providerClass``).
* Monthly revenue is kept as changes: each micro-batch adds a partition with what its orders
  now give to each store and month, less what they gave before. The report adds them up.

A repeated micro-batch replaces its own partitions by the same rows, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.functions.money import SUM_TYPE
from orderlake.operators.cdc import merge_states
from orderlake.plans.incremental import OrderStateStore, batch_states
from orderlake.plans.orders import EVENT_COLUMNS, ORDER_LOG, resolve_orders
from orderlake.sources.tables import Workspace, materialize, open_table, replace_partitions

REVENUE_CHANGES = f"store_id string, create_month date, lines long, valued long, revenue {SUM_TYPE}, batch long"


def events_stream(spark: SparkSession, landing_dir: str, *, files_per_trigger: int = 1000) -> DataFrame:
    """The change log as a stream of the Parquet files landing in a folder (glob allowed)."""
    return (spark.readStream.schema(schemas.ORDER_EVENTS)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))


def _bronze_text(events: DataFrame) -> DataFrame:
    return events.select(*[
        F.col(c) if c == "ingest_ts" else F.col(c).cast("string").alias(c) for c in EVENT_COLUMNS
    ])


def stream_bronze_events(events: DataFrame, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Append arriving change rows to the bronze log as text; runs until caught up."""
    return (_bronze_text(events).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(bronze_path))


def stream_current_orders(events: DataFrame, store: OrderStateStore, checkpoint: str) -> StreamingQuery:
    """Keep the stored state of every order current; runs until caught up."""
    return (batch_states(events).writeStream.outputMode("update").foreachBatch(store.write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


class MonthlyRevenue:
    """Monthly revenue per store, kept current from order-state changes.

    ``order_lines`` holds per-order line counts and exact revenue, from
    :func:`order_line_totals`. States and revenue changes are stored below ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, order_lines: DataFrame):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/revenue_changes"
        self.store = OrderStateStore(spark, f"{root.rstrip('/')}/order_states")
        self.order_lines = order_lines

    def _given(self, states: DataFrame, sign: int) -> DataFrame:
        """What completed orders give to the report, or with sign -1 take back."""
        orders = resolve_orders(states).where("current_status = 'completed' AND create_month IS NOT NULL")
        rows = orders.select("order_id", "store_id", "create_month").join(self.order_lines, "order_id")
        return rows.select("store_id", "create_month", *((F.col(c) * sign).alias(c) for c in ("lines", "valued", "revenue")))

    def apply(self, events: DataFrame, batch: int) -> None:
        """Merge one micro-batch of change rows."""
        incoming = materialize(batch_states(events), Workspace.fresh(self.spark, "revenue").path("incoming"))
        before = self.store.states_of(incoming, before=batch)
        after = merge_states(before.unionByName(incoming.drop("seen")), ORDER_LOG)
        changes = _summed(self._given(before, -1).unionByName(self._given(after, 1)))
        replace_partitions(changes.withColumn("batch", F.lit(batch).cast("long")), self.path, ["batch"])
        self.store.write(incoming, batch)

    def report(self) -> DataFrame:
        """(store_id, create_month, lines, net_revenue) after all batches so far."""
        rows = _summed(open_table(self.spark, self.path, REVENUE_CHANGES, ["batch"])).where("lines != 0")
        return rows.select(
            "store_id", "create_month", "lines",
            F.when(F.col("valued") > 0, F.col("revenue")).cast("double").alias("net_revenue"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_id", "create_month").agg(
        F.sum("lines").alias("lines"), F.sum("valued").alias("valued"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_TYPE).alias("revenue"))


def order_line_totals(clean: DataFrame) -> DataFrame:
    """Per order: clean lines, lines with a revenue, and exact net revenue (0 when none)."""
    return clean.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("net_revenue").alias("valued"),
        F.coalesce(F.sum(F.col("net_revenue").cast(SUM_TYPE)), F.lit(0)).cast(SUM_TYPE).alias("revenue"))


def stream_monthly_revenue(events: DataFrame, revenue: MonthlyRevenue, checkpoint: str) -> StreamingQuery:
    """Keep monthly revenue per store current as the log streams in; runs until caught up."""
    return (events.writeStream.foreachBatch(revenue.apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
