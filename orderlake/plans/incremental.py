"""Incremental refresh of the current-order state from a growing change log.

The log is pulled by ingestion time: a run takes the rows whose ``ingest_ts`` is after
the stored mark and never looks at event time, so a late change for an old order is
never dropped. Because order states merge with max/min (see
:mod:`orderlake.operators.cdc`), merging a batch into the stored state gives the
same answer as recomputing from the whole log, in any batch split or order, and a
batch applied twice changes nothing.

The stored state is a plain Parquet table with one partition for each batch, holding the
states of the orders that the batch touched. Readers merge the partitions of an order with a
group-by. A batch is one dynamic partition overwrite, so a run that breaks off leaves nothing,
and a repeated one replaces what it wrote. The mark is the latest ingestion time in the table
itself and moves with the states.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.time import parse_event_time, utc_date
from orderlake.operators.cdc import event_states, merge_states
from orderlake.operators.relational import latest_per_key
from orderlake.plans.orders import ORDER_LOG, order_states, resolve_orders
from orderlake.sources.tables import COMPRESSION, materialize, open_table, replace_partitions

DEFAULT_MARK = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def mark_micros(mark: dt.datetime | str | int) -> int:
    """An ingestion mark in microseconds since 1970; naive datetimes are taken as UTC."""
    if isinstance(mark, int):
        return mark
    if isinstance(mark, str):
        mark = dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
    if mark.tzinfo is None:
        mark = mark.replace(tzinfo=dt.timezone.utc)
    return (mark - EPOCH) // dt.timedelta(microseconds=1)


def mark_literal(mark: dt.datetime | str | int) -> F.Column:
    """An ingestion mark as a timestamp literal."""
    return F.timestamp_micros(F.lit(mark_micros(mark)))


def events_since(log: DataFrame, mark: dt.datetime | str | int = DEFAULT_MARK) -> DataFrame:
    """Rows ingested strictly after the mark, repeats kept."""
    return log.where(F.col("ingest_ts") > mark_literal(mark))


def events_until(log: DataFrame, mark: dt.datetime | str | int = DEFAULT_MARK) -> DataFrame:
    """Rows ingested at or before the mark."""
    return log.where(F.col("ingest_ts") <= mark_literal(mark))


def next_watermark(log: DataFrame, mark: dt.datetime | str | int = DEFAULT_MARK) -> DataFrame:
    """One row: the mark the next run starts from, and the rows this run pulls."""
    pulled = events_since(log, mark)
    return pulled.agg(
        F.coalesce(F.max("ingest_ts"), mark_literal(mark)).alias("next_mark"),
        F.count(F.lit(1)).alias("rows_pulled"),
    )


def current_orders_as_of(log: DataFrame, mark: dt.datetime | str | int = DEFAULT_MARK) -> DataFrame:
    """The current-state table as it stood at an ingestion mark."""
    return resolve_orders(order_states(events_until(log, mark)))


def with_ingest_date(log: DataFrame) -> DataFrame:
    """The log plus ``ingest_date``, the UTC calendar date of ``ingest_ts``."""
    return log.withColumn("ingest_date", utc_date("ingest_ts"))


def partition_event_log(log: DataFrame, path: str, *, mode: str = "errorifexists") -> DataFrame:
    """Store the log split by ``ingest_date`` and return the stored log."""
    return materialize(with_ingest_date(log), path, mode=mode, partition_by=["ingest_date"])


def read_events_since(spark: SparkSession, path: str, mark: dt.datetime | str | int = DEFAULT_MARK) -> DataFrame:
    """Pull from a log stored by :func:`partition_event_log`, reading only dates from the mark's."""
    m = mark_literal(mark)
    log = spark.read.parquet(path)
    return log.where((F.col("ingest_date") >= utc_date(m)) & (F.col("ingest_ts") > m)).drop("ingest_date")


def pull_events(log: DataFrame, path: str, mark: dt.datetime | str | int = DEFAULT_MARK) -> tuple[DataFrame, int, int]:
    """Store the rows ingested after the mark; return them, the next mark in microseconds and their number.

    Mark and number are observed while the rows are written, so the log is read once.
    """
    pull = Observation("pull")
    rows = events_since(log, mark).observe(
        pull, F.max(F.unix_micros("ingest_ts")).alias("mark"), F.count(F.lit(1)).alias("rows"))
    stored = materialize(rows, path)
    seen = pull.get
    return stored, mark_micros(mark) if seen["mark"] is None else seen["mark"], seen["rows"]


def batch_states(events: DataFrame) -> DataFrame:
    """:func:`order_states` with ``seen``, the latest ingestion time of the order's rows. Also for streams."""
    return merge_states(event_states(events, ORDER_LOG, parse_event_time, {"seen": F.col("ingest_ts")}), ORDER_LOG, extra_max=["seen"])


class OrderStateStore:
    """The stored state of every order: a Parquet table partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = batch_states(spark.createDataFrame([], schemas.ORDER_EVENTS)).withColumn("batch", F.lit(0).cast("long")).schema

    def rows(self, before: int | None = None) -> DataFrame:
        """States as the batches wrote them, of all batches or of those with a smaller number."""
        rows = open_table(self.spark, self.path, self.schema, ["batch"])
        return rows if before is None else rows.where(F.col("batch") < before)

    def states(self) -> DataFrame:
        """The mergeable state of every order; empty before the first write."""
        return merge_states(self.rows(), ORDER_LOG)

    def states_of(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Stored states of the given orders; others are left out before the merge."""
        wanted = keys.select(F.col("order_id").alias("_wanted"))
        rows = self.rows(before)
        return merge_states(rows.join(wanted, rows["order_id"].eqNullSafe(F.col("_wanted")), "left_semi"), ORDER_LOG)

    def current(self) -> DataFrame:
        """The stored state as current-orders rows."""
        return resolve_orders(self.states())

    def mark_micros(self) -> int | None:
        """The latest ingestion time merged so far, in microseconds (None before any run)."""
        return self.rows().agg(F.max(F.unix_micros("seen"))).first()[0]

    def mark(self) -> dt.datetime | None:
        """The mark as a naive UTC datetime."""
        mark = self.mark_micros()
        return None if mark is None else (EPOCH + dt.timedelta(microseconds=mark)).replace(tzinfo=None)

    def next_batch(self) -> int:
        return self.rows().agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]

    def write(self, states: DataFrame, batch: int) -> None:
        """Store the states of one batch, in place of any it stored before."""
        replace_partitions(states.withColumn("batch", F.lit(batch).cast("long")), self.path, ["batch"])

    def upsert(self, events: DataFrame) -> None:
        """Merge a batch of change rows; only the orders it touches are written."""
        self.write(batch_states(events), self.next_batch())

    def initialize(self, events: DataFrame) -> None:
        """Replace the whole table by the states of ``events``, as one batch."""
        self.replace(batch_states(events))

    def replace(self, states: DataFrame) -> None:
        """Replace the whole table by the given :func:`batch_states`, as one batch."""
        states = states.withColumn("batch", F.lit(0).cast("long"))
        states.write.mode("overwrite").option("compression", COMPRESSION).partitionBy("batch").parquet(self.path)


def upsert_current_orders(store: OrderStateStore, log: DataFrame,
                          mark: dt.datetime | str | int = DEFAULT_MARK) -> DataFrame:
    """Build the stored state up to the mark, merge everything after it, return the state."""
    store.initialize(events_until(log, mark))
    store.upsert(events_since(log, mark))
    return store.current()


def apply_late_events(store: OrderStateStore, log: DataFrame, mark: dt.datetime | str | int = DEFAULT_MARK,
                      batches: int = 3) -> DataFrame:
    """Apply the rows after the mark in several batches that ignore time order.

    Rows are split by a hash of their whole content, not by time, and the batches are
    applied last first, so creates often arrive after their updates and old orders
    change after new ones. No row is dropped for being late.
    """
    store.initialize(events_until(log, mark))
    later = events_since(log, mark)
    part = F.pmod(F.xxhash64(*[F.col(c) for c in later.columns]), F.lit(batches))
    for i in reversed(range(batches)):
        store.upsert(later.where(part == i))
    return store.current()


def replay_history(log: DataFrame) -> DataFrame:
    """State of every order after every load that touched it, in one distributed pass.

    A load is the set of rows sharing one ``ingest_ts``. The state after load L is the
    state before it merged with L's rows; since the merge is max/min, that is a running
    max/min over the order's loads in ingestion order. One row per (order, load).
    """
    staged = event_states(log, ORDER_LOG, parse_event_time, {"applied_load": F.col("ingest_ts")})
    per_load = merge_states(staged, ORDER_LOG, by=["applied_load"])
    w = Window.partitionBy("order_id").orderBy("applied_load").rowsBetween(Window.unboundedPreceding, 0)
    return per_load.select(
        "order_id", "applied_load",
        F.max("latest").over(w).alias("latest"),
        F.min("first_create").over(w).alias("first_create"),
    )


def state_after_load(history: DataFrame, load) -> DataFrame:
    """Current-orders rows as they stood after a given load, from a replay history."""
    upto = history.where(F.col("applied_load") <= F.lit(load).cast("timestamp"))
    return resolve_orders(latest_per_key(upto, ["order_id"], ["applied_load"]))


def replay_loads_incrementally(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Replay the whole log load by load; store the state history and a record of every load applied.

    The history table holds the state of each order after each load that touched it,
    so the state after any load L is the newest history row per order at or before L.
    The returned final state equals the current orders of the whole log.
    """
    history = materialize(replay_history(log), f"{root}/state_history", mode="overwrite")
    loads = history.groupBy("applied_load").agg(F.count(F.lit(1)).alias("orders_touched"))
    materialize(loads, f"{root}/applied_loads", mode="overwrite")
    return resolve_orders(latest_per_key(history, ["order_id"], ["applied_load"]))


def replay_loads(store: OrderStateStore, log: DataFrame, loads: list, on_step=None) -> None:
    """Apply the given loads one at a time through :meth:`OrderStateStore.upsert`.

    ``on_step(load)`` runs after each load has been applied and its mark recorded.
    A load is a collected timestamp, or microseconds, which no clock change makes ambiguous.
    Meant for a bounded list of loads (a backfill of a few days); the whole log at
    once goes through :func:`replay_loads_incrementally`.
    """
    for load in loads:
        instant = mark_literal(load) if isinstance(load, int) else F.lit(load).cast("timestamp")
        store.upsert(log.where(F.col("ingest_ts") == instant))
        if on_step is not None:
            on_step(load)
