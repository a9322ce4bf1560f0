"""Streams from the command line: stopped half way, resumed, equal to the batch results."""

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.__main__ import STREAMS, run_stream
from orderlake.plans.incremental import events_since, events_until
from orderlake.sources import Feeds


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_catches_up_twice(spark, sf_small, scratch, name):
    log = Feeds(spark, sf_small).order_events
    expected = {
        "bronze_events": lambda: log.select(*(F.col(c) if c == "ingest_ts" else F.col(c).cast("string").alias(c) for c in log.columns)),
        "current_orders": lambda: jobs.current_orders(spark, sf_small),
        "monthly_revenue": lambda: jobs.monthly_revenue_per_store(spark, sf_small),
    }[name]()
    for part in (events_until(log), events_since(log)):
        part.write.mode("append").parquet(f"{scratch}/landing")
        found = run_stream(spark, name, f"{scratch}/landing", f"{scratch}/target", sf_small)
    found = found.select(*expected.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
