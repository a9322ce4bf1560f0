"""Keyed picks, lookups, flags and grouped sums.

Every "keep one row per key" operator here is an aggregate of a struct rather than a
window: ``max``/``min`` over a struct is associative, so Spark combines rows on the
map side before the shuffle and a key holding a third of all rows costs one row per
map task in the exchange, never one giant sorted partition.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import cents, exact_sum


#: Rows that one task sorts at a time, about: the memory of a task then does not grow with the table.
ROWS_A_TASK = 500_000

#: Dimensions of up to so many rows are sent to every executor: about 300 MB there with a few short columns.
#: Larger ones are left to Spark, which then shuffles the facts by the dimension's key.
BROADCAST_ROWS = 2_000_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order_by`` (then by the payload).

    ``order_by`` is compared left to right with NULL lowest. The remaining columns
    break any tie, so the pick is deterministic whatever the row order.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    order = _cols(order_by)
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in payload]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in payload])


def tasks_for(rows: DataFrame, at_least: int) -> int:
    """How many tasks to deal a table to, so that none gets more than about :data:`ROWS_A_TASK` rows."""
    return max(at_least, -(-rows.count() // ROWS_A_TASK))


def gather_by_key(rows: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Shuffle rows by a key, to the given number of tasks or to as many as the table needs."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = tasks or tasks_for(rows, usual)
    return rows.repartition(key) if tasks == usual else rows.repartition(tasks, key)


def dedupe_keep_first(
    df: DataFrame,
    keys: Sequence[Column | str],
    id_col: str,
) -> DataFrame:
    """One row per business key: the row with the smallest ``id_col``.

    Keys may be expressions (cleaned values); NULL equals NULL, as in grouping. The
    surviving row keeps every column as delivered. Key columns named as strings are the
    grouping columns themselves, so Spark knows how the result is partitioned.
    """
    names = [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    rest = [c for c in df.columns if c != id_col and c not in names]
    keyed = df.select(*[k.alias(n) for k, n in zip(_cols(keys), names)], F.struct(id_col, *rest).alias("_row"))
    kept = keyed.groupBy(*names).agg(F.min("_row").alias("_row"))
    return kept.select(*[F.col(c) if c in names else F.col("_row")[c].alias(c) for c in df.columns])


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    *,
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows ranked within ``k`` per group by ``measure`` descending, ties kept.

    Measures are compared after rounding to cents and a NULL measure ranks last.
    Run this on aggregated rows: the window shuffles on the group keys.
    """
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(cents(measure)))
    ranked = df.withColumn("_rank", F.rank().over(w))
    out = ranked.where(F.col("_rank") <= k)
    if rank_col:
        return out.withColumnRenamed("_rank", rank_col)
    return out.drop("_rank")


def dimension_profile(dim: DataFrame, key: str) -> tuple[int, int, object]:
    """(rows, largest number of rows sharing one key, such a key) in one small job."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("widest"),
        F.max_by(F.col(key), F.col("_n")).alias("example"),
    ).first()
    return int(row["rows"]), int(row["widest"]), row["example"]


def require_unique_key(dim: DataFrame, key: str, name: str = "dimension") -> int:
    """Fail when a dimension key repeats (a lookup would multiply fact rows); return its rows."""
    rows, widest, example = dimension_profile(dim, key)
    if widest > 1:
        raise ValueError(f"{name} has a repeated key {key}={example!r} on {widest} rows")
    return rows


def lookup_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    found_col: str | None = None,
) -> DataFrame:
    """Left lookup of a dimension by exact key, every fact row kept once.

    ``found_col`` names a boolean that is true when the key matched. One small job
    profiles the dimension: a repeated key fails the lookup, and up to
    :data:`BROADCAST_ROWS` rows are broadcast, so that the facts stay where they are.
    """
    rows = require_unique_key(dim, key)
    side = dim.withColumn("_found", F.lit(True)) if found_col else dim
    joined = fact.join(F.broadcast(side) if rows <= BROADCAST_ROWS else side, key, "left")
    if found_col:
        joined = joined.withColumn(found_col, F.col("_found").isNotNull()).drop("_found")
    return joined


def flag_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per rule; no row is dropped."""
    return df.withColumns(dict(rules))


def any_flag(flags: Sequence[Column | str]) -> Column:
    """True when any flag is true; a NULL flag counts as not true."""
    return functools.reduce(operator.or_, [F.coalesce(c, F.lit(False)) for c in _cols(flags)])


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    *,
    alias: str | None = None,
    count_alias: str | None = None,
) -> DataFrame:
    """Grouped exact money sum (partial sums on the map side, then one shuffle)."""
    aggs = [exact_sum(measure).cast("double").alias(alias or measure)]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One-row DataFrame with the row count."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort, NULLs last, for presentation only."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order_by``; Spark plans this as a top-k, not a full sort."""
    return sort_rows(df, order_by).limit(n)
