"""Bronze, silver and gold tables.

* Bronze: an honest, append-only copy of each feed; every value kept as text and
  every row stamped with its load. Loads are partitions, so a later load adds a folder
  and never rewrites an earlier one. A load counts once it is recorded in the ``loads``
  table, which happens after its last row; what a broken load left behind is never read.
* Silver: ``stg_current_orders`` and ``stg_order_items``, rebuilt from bronze with
  overwrite, so each fix lives in one place and a re-run changes nothing.
* Gold: ``fct_order_revenue``, one row per clean line with its order, product and
  store, laid out by ``create_month``. All statuses stay in the fact and reports
  filter on read, so a late refund or delete only rewrites its create month.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.relational import lookup_dimension, row_count, sum_by, tasks_for, top_per_group
from orderlake.plans import incremental
from orderlake.plans.items import CLEAN_COLUMNS, PRICED_COLUMNS, describe_lines, priced_lines
from orderlake.plans.orders import current_orders, resolve_orders
from orderlake.plans.reports import COMPLETED, DEFAULT_MONTH, month_literal
from orderlake.sources.feeds import Feeds
from orderlake.sources.tables import COMPRESSION, Workspace, empty_partitions, materialize, open_table, read_table, store_by_key

FEED_NAMES = ("order_events", "order_items", "products", "stores")
LOAD_ID, LOADED_AT = "_load_id", "_loaded_at"
# Instants keep their offset in text, so the copy reads back exactly in any session zone.
INSTANT_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FACT_COLUMNS = [f.name for f in schemas.FACT_ORDER_REVENUE.fields]


# Raw and bronze ------------------------------------------------------------------------

def load_raw_sources(feeds: Feeds, ws: Workspace, *, mode: str = "errorifexists") -> DataFrame:
    """Store each feed untouched with its declared schema; rows loaded per table."""
    counts = None
    for name in FEED_NAMES:
        stored = materialize(feeds.read(name), ws.path(f"raw/{name}"), mode=mode)
        one = row_count(stored, "rows_loaded").select(F.lit(name).alias("table_name"), "rows_loaded")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.dataType == schemas.TS:
            cols.append(F.date_format(F.col(f.name), INSTANT_TEXT).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def store_feed(df: DataFrame, bronze_root: str, name: str, load_id: str) -> None:
    """Append one feed's rows to its bronze copy as text. They count once the load is finished."""
    stamped = _as_text(df).withColumns({LOADED_AT: F.current_timestamp(), LOAD_ID: F.lit(load_id)})
    stamped.write.mode("append").option("compression", COMPRESSION).partitionBy(LOAD_ID).parquet(f"{bronze_root}/{name}")


def finish_load(spark: SparkSession, bronze_root: str, load_id: str) -> None:
    """Record that all feeds of a load are stored."""
    done = spark.range(1).select(F.lit(load_id).alias(LOAD_ID), F.current_timestamp().alias("finished_at"))
    done.write.mode("append").parquet(f"{bronze_root}/loads")


def finished_loads(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Loads that are complete: ``_load_id`` and ``finished_at``."""
    return open_table(spark, f"{bronze_root}/loads", f"{LOAD_ID} string, finished_at timestamp")


def load_bronze(feeds: Feeds, bronze_root: str, load_id: str | None = None) -> DataFrame:
    """Append every feed to its bronze copy as text, stamped with this load, and record the load.

    Returns one row per feed with the rows its copy gained in this load.
    """
    load_id = load_id or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    for name in FEED_NAMES:
        store_feed(feeds.read(name), bronze_root, name, load_id)
    finish_load(feeds.spark, bronze_root, load_id)
    counts = None
    for name in FEED_NAMES:
        rows = read_bronze(feeds.spark, bronze_root, name, load_id)
        one = row_count(rows, "rows_stored").select(F.lit(name).alias("table_name"), "rows_stored")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def bronze_text(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """A bronze copy as it is stored, rows of broken loads included."""
    schema = schemas.as_text(schemas.FEEDS[name]).add(LOADED_AT, "timestamp").add(LOAD_ID, "string")
    return spark.read.schema(schema).parquet(f"{bronze_root}/{name}")


def read_bronze(spark: SparkSession, bronze_root: str, name: str, load_id: str | None = None) -> DataFrame:
    """A bronze copy, of all complete loads or one of them, typed back to the feed's declared schema."""
    raw = bronze_text(spark, bronze_root, name)
    if load_id is not None:
        raw = raw.where(F.col(LOAD_ID) == load_id)
    raw = raw.join(finished_loads(spark, bronze_root), LOAD_ID, "left_semi")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEEDS[name].fields]
    return raw.select(*cols)


def read_newest(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """A reference table as the newest complete load delivered it."""
    newest = finished_loads(spark, bronze_root).agg(F.max_by(LOAD_ID, "finished_at")).first()[0]
    return read_bronze(spark, bronze_root, name, newest)


# Silver --------------------------------------------------------------------------------

def store_lines(items: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Store priced lines by order, in one shuffle, for joins with orders. Large tables get more buckets."""
    buckets = tasks_for(items, buckets)
    return store_by_key(priced_lines(items, tasks=buckets), "order_id", path, buckets)


def write_silver(spark: SparkSession, bronze_root: str, silver_root: str,
                 states: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild the silver tables from bronze (overwrite); current orders, clean lines, and these as :func:`store_lines` has them.

    ``states``: the order states of the whole bronze log, where they are at hand.
    """
    current = current_orders(read_bronze(spark, bronze_root, "order_events")) if states is None else resolve_orders(states)
    orders = materialize(current, f"{silver_root}/stg_current_orders", mode="overwrite")
    lines = store_lines(read_bronze(spark, bronze_root, "order_items"), Workspace.fresh(spark, "silver-lines").path("lines"))
    clean = describe_lines(lines, read_newest(spark, bronze_root, "products")).select(*CLEAN_COLUMNS)
    return orders, materialize(clean, f"{silver_root}/stg_order_items", mode="overwrite"), lines


def build_silver(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """Rebuild the silver tables from bronze (overwrite); rows written per table."""
    orders, clean, _ = write_silver(spark, bronze_root, silver_root)
    counted = lambda df, name: row_count(df, "row_count").select(F.lit(name).alias("table_name"), "row_count")
    return counted(orders, "stg_current_orders").unionByName(counted(clean, "stg_order_items"))


# Gold ----------------------------------------------------------------------------------

def fct_order_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame, stores: DataFrame,
                      keep: Sequence[str] = ()) -> DataFrame:
    """One row per clean line whose order is in the state, with order, product and store.

    ``lines`` are clean order lines carrying ``discount_was_null`` (and ``product_name``,
    else it is looked up in ``products``). The order side is as large as the log, so it
    joins by a shuffle on ``order_id``; stores are looked up behind a size check. ``keep``
    names further columns of ``orders`` to carry along.
    """
    order_cols = orders.select("order_id", "store_id", "customer_id", "current_status", "create_month", *keep)
    joined = lines.join(order_cols, "order_id", "inner")
    if "product_name" not in lines.columns:
        joined = lookup_dimension(joined, products.select("product_id", "product_name"), "product_id")
    joined = lookup_dimension(joined, stores.select("store_id", "store_name", "state", "tenant_id"), "store_id")
    return joined.select(*keep, *FACT_COLUMNS)


def fact_by_month(orders: DataFrame, lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """:func:`fct_order_revenue` of priced lines, with the rows of a create month gathered for :func:`write_fact`.

    Products and stores are looked up after that shuffle, so their texts are not part of it.
    """
    order_cols = orders.select("order_id", "store_id", "customer_id", "current_status", "create_month")
    joined = lines.select(*PRICED_COLUMNS).join(order_cols, "order_id").hint("rebalance", "create_month")
    described = describe_lines(joined, products)
    return lookup_dimension(described, stores.select("store_id", "store_name", "state", "tenant_id"), "store_id").select(*FACT_COLUMNS)


def write_fact(fact: DataFrame, path: str, *, mode: str = "overwrite", gathered: bool = False) -> DataFrame:
    """Store the fact laid out by ``create_month``; ``gathered`` as for :func:`materialize`."""
    return materialize(fact, path, mode=mode, partition_by=["create_month"], gathered=gathered)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema=schemas.FACT_ORDER_REVENUE).select(*FACT_COLUMNS)


def _fact_scope(fact: DataFrame, month) -> DataFrame:
    # create_month is the layout column, so this filter prunes to one folder.
    return fact.where((F.col("create_month") == month_literal(month)) & (F.col("current_status") == COMPLETED))


def gold_reports(fact: DataFrame, month: dt.date | str = DEFAULT_MONTH) -> DataFrame:
    """Revenue per store and top category per store from the fact alone."""
    scope = _fact_scope(fact, month)
    per_store = sum_by(scope, ["store_id"], "net_revenue", alias="revenue").select(
        F.lit("store_revenue").alias("report"), "store_id", F.lit(None).cast("string").alias("category"), "revenue")
    sums = sum_by(scope, ["store_id", "category"], "net_revenue", alias="revenue")
    top = top_per_group(sums, ["store_id"], "revenue").select(
        F.lit("top_category").alias("report"), "store_id", "category", "revenue")
    return per_store.unionByName(top)


# Kinds of line a consumer may leave out, and the fact column that marks each.
EXCLUSIONS = {
    "inactive": "is_inactive",
    "orphan": "is_orphan_product",
    "zero_qty": "has_zero_qty",
    "zero_price": "has_zero_price",
    "negative_price": "has_negative_price",
}


def _exclusion(name: str) -> F.Column:
    if EXCLUSIONS[name] == "is_inactive":
        return F.col("is_active") == F.lit(False)
    return F.col(EXCLUSIONS[name])


def revenue_excluding(fact: DataFrame, month: dt.date | str = DEFAULT_MONTH,
                      exclude: Iterable[str] = ()) -> DataFrame:
    """Revenue per store leaving out the chosen kinds of line; a NULL flag never excludes."""
    scope = _fact_scope(fact, month)
    for name in exclude:
        scope = scope.where(~F.coalesce(_exclusion(name), F.lit(False)))
    return sum_by(scope, ["store_id"], "net_revenue")


# Refreshing past months ----------------------------------------------------------------

def months_to_rebuild(log: DataFrame, mark=incremental.DEFAULT_MARK) -> DataFrame:
    """Create months of the fact that the rows ingested after the mark change.

    For every touched order, both its month before the batch and its month after it
    (NULL being one value). Only touched orders are compacted, twice.
    """
    touched = incremental.events_since(log, mark).select("order_id").distinct()
    their_rows = log.join(touched, "order_id", "left_semi")
    before = incremental.current_orders_as_of(their_rows, mark).select("create_month")
    after = current_orders(their_rows).select("create_month")
    return before.unionByName(after).distinct()


def orders_of_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Orders, or fact rows, of the listed create months, of which there is one row each; NULL is a month."""
    return rows.join(F.broadcast(months), rows["create_month"].eqNullSafe(months["create_month"]), "left_semi")


def refresh_gold_months(spark: SparkSession, fact_path: str, new_fact: DataFrame, months: DataFrame, *,
                        gathered: bool = False) -> DataFrame:
    """Rewrite only the listed create months of a stored fact from ``new_fact``.

    Months with rows are replaced with dynamic partition overwrite, which puts the new files in
    place once all are written: ``new_fact`` may read the stored fact. A listed month that ends
    up with no rows is overwritten with an empty part, so stale rows cannot stay. Every other
    month keeps its files. ``gathered``: as for :func:`write_fact`.
    """
    listed = [r["create_month"] for r in months.collect()]  # one row per month: small
    if listed:
        scope, found = orders_of_months(new_fact, months), Observation("months")
        has_rows = [F.max(F.col("create_month").eqNullSafe(F.lit(m).cast("date"))).alias(f"m{k}") for k, m in enumerate(listed)]
        materialize(scope.observe(found, *has_rows), fact_path, mode="overwrite", partition_by=["create_month"], dynamic=True, gathered=gathered)
        seen = found.get
        empty_partitions(scope, fact_path, "create_month", [m for k, m in enumerate(listed) if not seen[f"m{k}"]])
    return read_fact(spark, fact_path)


def rebuild_tables(spark: SparkSession, bronze_root: str, silver_root: str, fact_path: str,
                   states: DataFrame | None = None) -> DataFrame:
    """Rewrite silver and the gold fact from the complete loads in bronze; returns the fact.

    Events and lines come from all loads, as deliveries add up; products and stores only from
    the newest, so what it no longer lists is unknown. Running it twice leaves the same tables.
    ``states``: as for :func:`write_silver`.
    """
    orders, _, lines = write_silver(spark, bronze_root, silver_root, states)
    products = read_newest(spark, bronze_root, "products")
    stores = read_newest(spark, bronze_root, "stores")
    write_fact(fact_by_month(orders, lines, products, stores), fact_path, gathered=True)
    return read_fact(spark, fact_path)


def rebuild_from_bronze(spark: SparkSession, bronze_root: str, silver_root: str, fact_path: str,
                        store: incremental.OrderStateStore) -> DataFrame:
    """Recover from a failed or partial incremental commit using bronze alone.

    Besides :func:`rebuild_tables`, the incremental state is rebuilt from the whole bronze log,
    which sets its mark to the largest ingested time. The log is compacted once for both; the
    state is replaced last, so the mark does not move before the fact is right.
    """
    log = read_bronze(spark, bronze_root, "order_events")
    states = materialize(incremental.batch_states(log), Workspace.fresh(spark, "order-states").path("states"))
    fact = rebuild_tables(spark, bronze_root, silver_root, fact_path, states)
    store.replace(states)
    return fact
