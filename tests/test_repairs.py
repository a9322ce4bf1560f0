"""Hand-written cases: column order in CSV files, empty months, repeated loads, marks and clock changes."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.time import epoch_micros_ntz
from orderlake.plans import incremental, layers, reports
from orderlake.sources import Feeds
from orderlake.sources.feeds import read_csv


def test_csv_columns_are_found_by_name(spark, scratch):
    spark.createDataFrame([("Corner", "S0001", "T001", "CA")], "store_name string, store_id string, tenant_id string, state string").write.option("header", True).csv(f"{scratch}/s")
    row = read_csv(spark, f"{scratch}/s", schemas.FEEDS["stores"]).first()
    assert (row.store_id, row.store_name, row.state, row.tenant_id) == ("S0001", "Corner", "CA", "T001")


def test_a_month_without_lines_has_a_total(spark, sf_small):
    from orderlake.plans.items import clean_order_items
    from orderlake.plans.orders import current_orders

    feeds = Feeds(spark, sf_small)
    orders, clean = current_orders(feeds.order_events), clean_order_items(feeds.order_items, feeds.products)
    rows = reports.revenue_per_store_with_total(orders, clean, "1999-01-01").collect()
    assert [r.store_id for r in rows] == [None]
    rows = reports.revenue_per_store_with_total(orders, clean).collect()
    total = [r.net_revenue for r in rows if r.store_id is None]
    assert len(total) == 1 and abs(total[0] - sum(r.net_revenue for r in rows if r.store_id)) < 0.01


def test_silver_after_two_loads_uses_the_newest_catalogue(spark, sf_small, scratch):
    class Changed(Feeds):
        def read(self, name):
            df = super().read(name)
            return df.withColumn("category", F.lit("Changed")) if name == "products" else df

    layers.load_bronze(Feeds(spark, sf_small), f"{scratch}/b", "one")
    layers.load_bronze(Changed(spark, sf_small), f"{scratch}/b", "two")
    layers.build_silver(spark, f"{scratch}/b", f"{scratch}/s").collect()
    lines = spark.read.parquet(f"{scratch}/s/stg_order_items")
    assert {r[0] for r in lines.select("category").distinct().collect()} == {"Changed", "Uncategorized"}


def test_a_rebuild_sets_the_mark_back(spark, sf_small, scratch):
    store = incremental.OrderStateStore(spark, f"{scratch}/state")
    log = Feeds(spark, sf_small).order_events
    events = incremental.events_until(log, "2024-03-01")
    store.initialize(log)
    store.initialize(events)
    assert store.mark() == events.agg(F.max("ingest_ts")).first()[0]


def test_times_in_a_skipped_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:15.25' AS t")
        expected = dt.datetime(2024, 3, 10, 2, 30, 15, 250_000, dt.timezone.utc).timestamp() * 1e6
        assert df.select(epoch_micros_ntz("t")).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
