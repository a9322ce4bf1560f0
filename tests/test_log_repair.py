"""Finding and repairing loads of the stored event log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans.incremental import partition_event_log
from orderlake.plans.repair import load_faults, repair_log
from orderlake.sources import Feeds
from tests import edge
from tests.oracle import rows_of


def damaged(log):
    """Some loads lost, some stored twice, of some only a part, and rows that never were delivered."""
    part = F.pmod(F.xxhash64("ingest_ts"), F.lit(50))
    kept = log.where((part != 0) & ((part != 1) | (F.col("op") == "c")))
    foreign = log.where(part == 3).withColumn("ingest_ts", F.lit("2030-01-01T00:00:00Z").cast("timestamp"))
    return kept.unionByName(log.where(part == 2)).unionByName(foreign)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_a_repaired_log_equals_the_source(spark, request, scratch, which):
    log = Feeds(spark, request.getfixturevalue(which)).order_events
    path = f"{scratch}/log"
    partition_event_log(damaged(log), path)
    assert repair_log(log, path).count() > 0
    stored = spark.read.parquet(path).select(log.columns)
    assert stored.exceptAll(log).isEmpty() and log.exceptAll(stored).isEmpty()
    assert repair_log(log, path).isEmpty()


def test_rows_are_counted_whole(spark):
    load = lambda day: edge.LOAD.replace(day=day)
    row = lambda order, day, customer=None: (order, "A", customer, 1, None, "c", "pending", load(day))
    source = edge.events(spark, [row("a", 2), row("a", 2), row("b", 3), row("c", 4), row("d", 5, "U")])
    stored = edge.events(spark, [row("a", 2), row("b", 3), row("c", 4), row("c", 4), row("c", 4), row("d", 5)])
    faults = load_faults(source, stored).select(F.dayofmonth("ingest_ts"), "rows_delivered", "rows_missing", "rows_surplus")
    assert sorted(rows_of(faults)) == [(2, 2, 1, 0), (4, 1, 0, 2), (5, 1, 1, 1)]


def test_dates_without_fault_keep_their_files(spark, scratch):
    row = lambda order, day: (order, "A", None, 1, None, "c", "pending", edge.LOAD.replace(day=day))
    source, path = edge.events(spark, [row("a", 2), row("b", 3)]), f"{scratch}/log"
    partition_event_log(source.where("order_id = 'a'"), path)
    files = lambda: set(spark.read.parquet(path).inputFiles())
    before = files()
    repair_log(source, path)
    assert before < files()
