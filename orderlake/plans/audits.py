"""Data-quality audits and automated checks of the feeds and the built tables.

Every audit is an aggregate or an anti-join over whole tables; none brings data rows
to the driver. Checks return the offending rows, so an empty result means "passed".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlake.functions.money import is_plain_decimal, strip_symbol
from orderlake.functions.text import normalize_label
from orderlake.functions.time import epoch_micros_ntz, event_time_format, parse_event_time
from orderlake.operators.cdc import event_states, latest_col, merge_states
from orderlake.operators.relational import row_count
from orderlake.plans.items import with_clean_values
from orderlake.plans.orders import EVENT_TIME_SQL, LATEST_EVENT_SQL, ORDER_LOG, resolve_orders

EVENT_CONTENT = ["store_id", "customer_id", "event_ts", "op", "order_status"]


# Feeds ---------------------------------------------------------------------------------

def status_spellings(events: DataFrame) -> DataFrame:
    """Raw status spellings, what each folds to, and how many rows carry it."""
    return events.groupBy(F.col("order_status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_status", normalize_label("raw_status").alias("status_norm"), "rows",
    )


def timestamp_format_profile(events: DataFrame) -> DataFrame:
    """Rows per event-time format: what a single-format reader would lose."""
    return events.groupBy(event_time_format("event_ts").alias("ts_format")).agg(F.count(F.lit(1)).alias("rows"))


def _null_profile(df: DataFrame, table: str, extra: dict[tuple[str, str], Column] | None = None) -> DataFrame:
    rules = {(c, "null"): F.col(c).isNull() for c in df.columns}
    rules.update(extra or {})
    counted = df.agg(
        F.count(F.lit(1)).alias("rows_total"),
        *[F.count_if(rule).alias(f"m{i}") for i, rule in enumerate(rules.values())],
    )
    stack = ", ".join(
        f"'{col}', '{rule}', m{i}" for i, (col, rule) in enumerate(rules)
    )
    return counted.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) AS (column_name, rule, rows_matching)"),
        "rows_total",
    )


def column_profile(events: DataFrame, items: DataFrame) -> DataFrame:
    """Missing values per column of the log and the lines, and ``$`` prices; one pass per table."""
    dollar = {("unit_price", "dollar_prefix"): F.col("unit_price").contains("$")}
    both = _null_profile(events, "order_events").unionByName(_null_profile(items, "order_items", dollar))
    return both.select(
        "table_name", "column_name", "rule",
        F.col("rows_matching").cast("bigint").alias("rows_matching"),
        F.col("rows_total").cast("bigint").alias("rows_total"),
        F.try_divide(F.col("rows_matching").cast("double"), F.col("rows_total")).alias("rate"),
    )


def table_counts(events: DataFrame, items: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row with the row count of each feed (a union of counts, pivoted)."""
    named = {"order_events": events, "order_items": items, "products": products, "stores": stores}
    counts = None
    for name, df in named.items():
        one = row_count(df, "n").select(F.lit(name).alias("t"), "n")
        counts = one if counts is None else counts.unionByName(one)
    return counts.agg(*[
        F.coalesce(F.max(F.when(F.col("t") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{name}_count")
        for name in named
    ])


def duplicate_dimension_keys(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Dimension keys that appear on more than one row."""
    def dups(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1).select(F.lit(table).alias("table_name"), "key_value", "rows"))

    return dups(products, "products", "product_id").unionByName(dups(stores, "stores", "store_id"))


def unparseable_event_times(events: DataFrame) -> DataFrame:
    """Raw event-time values that read as no time, with row and order counts."""
    bad = events.where(parse_event_time("event_ts").isNull())
    return bad.groupBy("event_ts").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
    )


def unparseable_prices(items: DataFrame) -> DataFrame:
    """Lines whose price text is not a plain number; empty exactly when cleaning can run."""
    bad = items.where(F.col("unit_price").isNotNull() & ~is_plain_decimal(strip_symbol("unit_price")))
    return bad.groupBy("order_item_id").agg(F.min("unit_price").alias("unit_price"))


def create_sequence_violations(events: DataFrame) -> DataFrame:
    """Rows where being a create and carrying sequence number 1 disagree."""
    is_create = F.coalesce(F.col("op") == "c", F.lit(False))
    is_first = F.coalesce(F.col("event_seq") == 1, F.lit(False))
    return events.where(is_create != is_first).select("order_id", "event_seq", "op").distinct()


def conflicting_event_seq(events: DataFrame) -> DataFrame:
    """(order, sequence number) pairs carried by rows of different content."""
    versions = events.select("order_id", "event_seq", *EVENT_CONTENT).distinct()
    return (versions.groupBy("order_id", "event_seq").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def replayed_events(events: DataFrame) -> DataFrame:
    """Change rows delivered more than once, with first and last landing."""
    return (events.groupBy("order_id", "store_id", "customer_id", "event_seq", "event_ts", "op", "order_status")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("ingest_ts").alias("first_ingest"), F.max("ingest_ts").alias("last_ingest"))
            .where(F.col("deliveries") > 1))


LAG_BANDS = [  # (name, lower bound in hours, inclusive)
    ("under_1h", 0), ("1h_to_1d", 1), ("1d_to_7d", 24), ("7d_to_30d", 24 * 7), ("over_30d", 24 * 30),
]


def late_events_by_lag(events: DataFrame) -> DataFrame:
    """Rows per band of delay between event time (read as UTC) and ingestion."""
    t = parse_event_time("event_ts")
    lag = F.unix_micros("ingest_ts") - epoch_micros_ntz(t)
    hour = 3_600_000_000
    band = F.when(t.isNull(), F.lit("unreadable")).when(lag < 0, F.lit("negative"))
    for (name, lo), nxt in zip(LAG_BANDS, LAG_BANDS[1:] + [(None, None)]):
        band = band.when(lag < nxt[1] * hour, F.lit(name)) if nxt[0] else band.otherwise(F.lit(name))
    return events.groupBy(band.alias("lag_band")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_item_groups(items: DataFrame) -> DataFrame:
    """Groups of lines equal on cleaned business values, the survivor and rows dropped."""
    v = with_clean_values(items)
    groups = v.groupBy("order_id", "product_id", "quantity", "price", "discount").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_item_id").alias("distinct_ids"),
        F.min("order_item_id").alias("kept_item_id"),
    )
    return groups.where(F.col("rows") > 1).select(
        "order_id", "product_id", "quantity",
        F.col("price").alias("unit_price"), F.col("discount").alias("discount_amount"),
        "rows", "distinct_ids", "kept_item_id", (F.col("rows") - 1).alias("dropped_rows"),
    )


def repeated_order_product_pairs(items: DataFrame) -> DataFrame:
    """Order and product pairs repeating with different values: genuine separate lines."""
    v = with_clean_values(items)
    per_value = v.groupBy("order_id", "product_id", "quantity", "price", "discount").agg(
        F.count_distinct("order_item_id").alias("ids")
    )
    pairs = per_value.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("ids").alias("lines"),
    )
    return pairs.where(F.col("variants") >= 2)


def orphan_product_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is missing from the catalogue (before de-duplication)."""
    known = products.select("product_id").distinct()
    return items.join(known, "product_id", "left_anti").select("order_item_id", "product_id").distinct()


def orphan_order_lines(items: DataFrame, events: DataFrame) -> DataFrame:
    """Lines whose order never appears in the change log."""
    known = events.select("order_id").distinct()
    return items.join(known, "order_id", "left_anti").select("order_item_id", "order_id").distinct()


# Order state ---------------------------------------------------------------------------

def order_states_with(events: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Merged order states plus ``max`` of extra per-row expressions, in one shuffle."""
    staged = event_states(events, ORDER_LOG, parse_event_time, extra)
    return merge_states(staged, ORDER_LOG, extra_max=list(extra))


def stale_delete_statuses(states: DataFrame) -> DataFrame:
    """Folded statuses that deleted orders still carry on their delete row."""
    deleted = states.where(latest_col("op") == "d")
    return deleted.groupBy(normalize_label(latest_col("order_status")).alias("stale_status")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def revived_after_delete(events: DataFrame) -> DataFrame:
    """Orders deleted and then changed again, which the state treats as live."""
    states = order_states_with(events, {"last_delete_seq": F.when(F.col("op") == "d", F.col("event_seq"))})
    revived = states.where(F.col("last_delete_seq").isNotNull() & (latest_col("op") != "d"))
    resolved = resolve_orders(revived).select("order_id", "latest_event_seq", "current_status")
    return revived.select("order_id", "last_delete_seq").join(resolved, "order_id")


def orders_changing_store(events: DataFrame) -> DataFrame:
    """Orders whose rows name more than one store; the latest event decides the store.

    States merge first per (order, store) and then per order: the store count and the
    latest change come out of the same two aggregates.
    """
    staged = event_states(events, ORDER_LOG, parse_event_time, {"_store": F.col("store_id")})
    per_store = merge_states(staged, ORDER_LOG, by=["_store"])
    per_order = per_store.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("stores"), F.max("latest").alias("latest"),
    )
    return per_order.where(F.col("stores") > 1).select(
        "order_id", "stores", latest_col("store_id").alias("current_store"),
    )


def orders_per_store_month(orders: DataFrame) -> DataFrame:
    """Current orders per store, create month and status; NULL is a value of its own in each."""
    return orders.groupBy("store_id", "create_month", "current_status").agg(F.count(F.lit(1)).alias("orders"))


def refund_rate_per_store(orders: DataFrame) -> DataFrame:
    """Share of a store's orders created in a month that are refunded, voided or deleted now."""
    lost = ["refunded", "voided", "deleted"]
    counts = orders.where(F.col("create_month").isNotNull()).groupBy("store_id", "create_month").agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col("current_status") == s).alias(s) for s in lost])
    return counts.withColumn("refund_rate", (F.col("refunded") + F.col("voided") + F.col("deleted")) / F.col("orders"))


def orders_per_month(orders: DataFrame) -> DataFrame:
    """Current orders per create month, any status; NULL is one month."""
    return orders.groupBy("create_month").agg(F.count(F.lit(1)).alias("orders"))


def current_status_counts(orders: DataFrame) -> DataFrame:
    """Current orders per resolved status."""
    return orders.groupBy("current_status").agg(F.count(F.lit(1)).alias("orders"))


def null_customer_orders(orders: DataFrame) -> DataFrame:
    """Per store: current orders and those without a customer."""
    return orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("customer_id").isNull()).alias("without_customer"),
    )


def orders_without_create_month(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders in state that reach no monthly report; ``has_create`` tells missing from unreadable."""
    missing = orders.where(F.col("create_month").isNull()).select("order_id", "current_status")
    creators = events.where(F.col("op") == "c").select("order_id").distinct().withColumn("_c", F.lit(True))
    return missing.join(creators, "order_id", "left").select(
        "order_id", "current_status", F.coalesce("_c", F.lit(False)).alias("has_create"),
    )


def timestamp_order_conflicts(events: DataFrame) -> DataFrame:
    """Orders whose event times run against their sequence numbers, with the number of conflicting pairs.

    Rows are first reduced to one per (order, sequence number) with the earliest and latest
    readable time, so redeliveries add nothing. A pair (a, b) with a before b conflicts when
    a's latest time is after b's earliest. Orders without a conflict leave by a running
    maximum; for the others pairs are counted without making them, see :func:`later_before`.
    """
    t = parse_event_time("event_ts")
    per_seq = (events.where(t.isNotNull()).groupBy("order_id", "event_seq")
               .agg(F.min(t).alias("t_min"), F.max(t).alias("t_max")))
    before = Window.partitionBy("order_id").orderBy("event_seq").rowsBetween(Window.unboundedPreceding, -1)
    against = F.coalesce(F.max("t_max").over(before) > F.col("t_min"), F.lit(False))
    marked = per_seq.withColumn("_against", against)
    marked = marked.withColumn("_any", F.max("_against").over(Window.partitionBy("order_id"))).where("_any")
    both = F.explode(F.array(
        F.struct(F.lit(0).alias("is_latest"), F.col("t_min").alias("t")),
        F.struct(F.lit(1).alias("is_latest"), F.col("t_max").alias("t"))))
    return later_before(marked.select("order_id", "event_seq", both.alias("_e")).select("order_id", "event_seq", "_e.*"))


def later_before(times: DataFrame) -> DataFrame:
    """Per order, the pairs of a latest time and an earliest time behind it that is smaller.

    Times are replaced by their rank. Of two different ranks the larger has a 1 and the smaller
    a 0 in the first bit that differs, so for each bit, and among ranks alike in the bits above
    it, running counts of ones give the pairs: n log n rows instead of n squared.
    """
    order = Window.partitionBy("order_id")
    ranked = times.withColumn("rank", F.dense_rank().over(order.orderBy("t")))
    bits = F.sequence(F.lit(0), F.floor(F.log2(F.max("rank").over(order))).cast("int"))
    split = ranked.withColumn("bits", bits).withColumn("bit", F.explode("bits"))
    one = F.expr("shiftright(rank, bit) % 2 = 1")
    alike = Window.partitionBy("order_id", "bit", F.expr("shiftright(rank, bit + 1)")).orderBy("event_seq", "is_latest")
    seen = F.count_if(one & (F.col("is_latest") == 1)).over(alike.rowsBetween(Window.unboundedPreceding, -1))
    counted = split.select("order_id", F.when(~one & (F.col("is_latest") == 0), seen).alias("pairs"))
    return counted.groupBy("order_id").agg(F.sum("pairs").alias("conflicts"))


def status_transitions(events: DataFrame) -> DataFrame:
    """How orders move between statuses from one kept change to the next."""
    tie = [F.coalesce(F.col("op") == "d", F.lit(False)).alias("_is_delete"), F.col("ingest_ts"),
           *[F.col(c) for c in ("order_status", "event_ts", "store_id", "customer_id", "op")]]
    kept = events.groupBy("order_id", "event_seq").agg(F.max(F.struct(*tie)).alias("k"))
    state = F.when(F.col("k.op") == "d", F.lit("deleted")).otherwise(normalize_label(F.col("k.order_status")))
    w = Window.partitionBy("order_id").orderBy("event_seq")
    steps = kept.select("order_id", "event_seq", state.alias("to_status"), F.lit(1).alias("_one"))
    steps = steps.withColumn("from_status", F.lag("to_status").over(w)).withColumn("_n", F.row_number().over(w))
    return (steps.where(F.col("_n") > 1).groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions")))


# Automated checks ----------------------------------------------------------------------

def check_one_create(events: DataFrame) -> DataFrame:
    """Orders without exactly one create (distinct create sequence numbers)."""
    per_order = events.groupBy("order_id").agg(
        F.count_distinct(F.when(F.col("op") == "c", F.col("event_seq"))).alias("creates")
    )
    return per_order.where(F.col("creates") != 1).select("order_id", F.col("creates").cast("bigint"))


def check_deleted_not_completed(states: DataFrame) -> DataFrame:
    """Orders whose latest change is a delete but whose status is not ``deleted``.

    Shown for the fixed state (must be empty) and for the deletes-ignoring state.
    """
    def offending(variant: str, trust: bool) -> DataFrame:
        resolved = resolve_orders(states.where(latest_col("op") == "d"), trust_delete_status=trust)
        return resolved.where(~F.col("current_status").eqNullSafe("deleted")).select(
            F.lit(variant).alias("variant"), "order_id", F.col("current_status").alias("resolved_status"),
        )

    return offending("fixed", False).unionByName(offending("ignoring_deletes", True))


def check_null_discounts(fact: DataFrame) -> DataFrame:
    """Completed-order fact lines whose discount was missing in the feed."""
    return fact.where((F.col("current_status") == "completed") & F.col("discount_was_null")).select(
        "order_item_id", "store_id", "create_month", "net_revenue",
    )


# DuckDB statements for the test suite, over views named after the feeds.
_T = EVENT_TIME_SQL.format(c="event_ts")
_CLEAN = ("SELECT *, CAST(replace(unit_price, '$', '') AS DOUBLE) AS price, "
          "coalesce(CAST(discount_amount AS DOUBLE), 0) AS discount FROM order_items")

STATUS_SPELLINGS_SQL = """
SELECT order_status AS raw_status, trim(lower(order_status), ' ') AS status_norm, count(*) AS rows
FROM order_events GROUP BY order_status
"""
TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT CASE
  WHEN regexp_full_match(trim(event_ts, ' '), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
       AND try_strptime(trim(event_ts, ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'ymd_hms'
  WHEN {_T} IS NOT NULL THEN 'mdy_hm' ELSE 'unparsed' END AS ts_format, count(*) AS rows
FROM order_events GROUP BY 1
"""
UNPARSEABLE_EVENT_TIMES_SQL = f"""
SELECT event_ts, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM order_events WHERE {_T} IS NULL GROUP BY event_ts
"""
CREATE_SEQUENCE_VIOLATIONS_SQL = """
SELECT DISTINCT order_id, event_seq, op FROM order_events
WHERE coalesce(op = 'c', false) <> coalesce(event_seq = 1, false)
"""
CONFLICTING_EVENT_SEQ_SQL = """
SELECT order_id, event_seq, count(*) AS versions FROM (
  SELECT DISTINCT order_id, event_seq, store_id, customer_id, event_ts, op, order_status FROM order_events)
GROUP BY order_id, event_seq HAVING count(*) >= 2
"""
REPLAYED_EVENTS_SQL = """
SELECT order_id, store_id, customer_id, event_seq, event_ts, op, order_status,
       count(*) AS deliveries, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM order_events GROUP BY ALL HAVING count(*) > 1
"""
DUPLICATE_ITEM_GROUPS_SQL = f"""
SELECT order_id, product_id, quantity, price AS unit_price, discount AS discount_amount,
       count(*) AS rows, count(DISTINCT order_item_id) AS distinct_ids, min(order_item_id) AS kept_item_id,
       count(*) - 1 AS dropped_rows
FROM ({_CLEAN}) GROUP BY order_id, product_id, quantity, price, discount HAVING count(*) > 1
"""
REPEATED_ORDER_PRODUCT_PAIRS_SQL = f"""
SELECT order_id, product_id, count(DISTINCT (quantity, price, discount)) AS variants,
       count(DISTINCT order_item_id) AS lines
FROM ({_CLEAN}) GROUP BY order_id, product_id HAVING count(DISTINCT (quantity, price, discount)) >= 2
"""
ORPHAN_PRODUCT_LINES_SQL = """
SELECT DISTINCT order_item_id, product_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""
ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT order_item_id, order_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_events e WHERE e.order_id = i.order_id)
"""
CHECK_ONE_CREATE_SQL = """
SELECT order_id, count(DISTINCT CASE WHEN op = 'c' THEN event_seq END) AS creates
FROM order_events GROUP BY order_id
HAVING count(DISTINCT CASE WHEN op = 'c' THEN event_seq END) <> 1
"""
STALE_DELETE_STATUSES_SQL = f"""
SELECT trim(lower(order_status), ' ') AS stale_status, count(*) AS orders
FROM ({LATEST_EVENT_SQL}) WHERE op = 'd' GROUP BY 1
"""
ORDERS_CHANGING_STORE_SQL = f"""
WITH latest AS ({LATEST_EVENT_SQL})
SELECT e.order_id, count(DISTINCT e.store_id) AS stores, any_value(l.store_id) AS current_store
FROM order_events e JOIN latest l USING (order_id)
GROUP BY e.order_id HAVING count(DISTINCT e.store_id) > 1
"""
REVIVED_AFTER_DELETE_SQL = f"""
WITH latest AS ({LATEST_EVENT_SQL})
SELECT e.order_id, max(e.event_seq) AS last_delete_seq, any_value(l.event_seq) AS latest_event_seq,
       any_value(trim(lower(l.order_status), ' ')) AS current_status
FROM order_events e JOIN latest l USING (order_id)
WHERE e.op = 'd' AND l.op <> 'd' GROUP BY e.order_id
"""
TIMESTAMP_ORDER_CONFLICTS_SQL = f"""
WITH t AS (SELECT order_id, event_seq, {_T} AS ts FROM order_events),
p AS (SELECT DISTINCT a.order_id, a.event_seq AS s1, b.event_seq AS s2
      FROM t a JOIN t b ON a.order_id = b.order_id AND a.event_seq < b.event_seq AND b.ts < a.ts)
SELECT order_id, count(*) AS conflicts FROM p GROUP BY order_id
"""
LATE_EVENTS_BY_LAG_SQL = f"""
WITH t AS (SELECT {_T} AS ts,
                  epoch_us(ingest_ts) - epoch_us({_T}) AS lag FROM order_events)
SELECT CASE WHEN ts IS NULL THEN 'unreadable' WHEN lag < 0 THEN 'negative'
            WHEN lag < 3600000000 THEN 'under_1h' WHEN lag < 86400000000 THEN '1h_to_1d'
            WHEN lag < 604800000000 THEN '1d_to_7d' WHEN lag < 2592000000000 THEN '7d_to_30d'
            ELSE 'over_30d' END AS lag_band, count(*) AS rows
FROM t GROUP BY 1
"""
STATUS_TRANSITIONS_SQL = """
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_seq
      ORDER BY (op = 'd') DESC, ingest_ts DESC, order_status DESC NULLS LAST, event_ts DESC NULLS LAST,
               store_id DESC NULLS LAST, customer_id DESC NULLS LAST, op DESC) AS rn
  FROM order_events),
s AS (SELECT order_id, event_seq,
             CASE WHEN op = 'd' THEN 'deleted' ELSE trim(lower(order_status), ' ') END AS st
      FROM k WHERE rn = 1),
p AS (SELECT lag(st) OVER (PARTITION BY order_id ORDER BY event_seq) AS from_status, st AS to_status,
             row_number() OVER (PARTITION BY order_id ORDER BY event_seq) AS n FROM s)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE n > 1 GROUP BY ALL
"""
