"""Find loads that the stored event log lost or doubled, and put them right from the source.

A load is all change rows with one ``ingest_ts``. The log is stored by ingestion date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.time import utc_date
from orderlake.plans.incremental import with_ingest_date
from orderlake.plans.orders import EVENT_COLUMNS
from orderlake.sources.tables import Workspace, materialize, replace_listed


def load_faults(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Loads that are not stored exactly as delivered, with the rows missing and the rows beyond them.

    Rows are compared whole and counted, so a row delivered twice must be stored twice. Equal rows
    are counted before they are shuffled, on both sides alike.
    """
    sides = source.select(*EVENT_COLUMNS, F.lit(1).alias("delivered"), F.lit(0).alias("held")).unionByName(
        stored.select(*EVENT_COLUMNS, F.lit(0).alias("delivered"), F.lit(1).alias("held")))
    rows = sides.groupBy(*EVENT_COLUMNS).agg(F.sum("delivered").alias("delivered"), F.sum("held").alias("held"))
    lacking = F.col("delivered") - F.col("held")
    return rows.groupBy("ingest_ts").agg(
        F.sum("delivered").alias("rows_delivered"),
        F.sum(F.greatest(lacking, F.lit(0))).alias("rows_missing"),
        F.sum(F.greatest(-lacking, F.lit(0))).alias("rows_surplus"),
    ).where("rows_missing > 0 OR rows_surplus > 0")


def repair_log(source: DataFrame, log_path: str) -> DataFrame:
    """Take the faulty loads of a stored log from the source anew; returns what was wrong.

    Only dates with a faulty load are written, and there the other loads keep their stored rows.
    """
    spark = source.sparkSession
    ws = Workspace.fresh(spark, "log-repair")
    stored = spark.read.parquet(log_path)
    faults = materialize(load_faults(source, stored), ws.path("faults"))
    loads = faults.select("ingest_ts")
    dates = loads.select(utc_date("ingest_ts").alias("ingest_date")).distinct()
    right = stored.join(dates, "ingest_date", "left_semi").join(loads, "ingest_ts", "left_anti")
    anew = with_ingest_date(source.join(loads, "ingest_ts", "left_semi"))
    staged = materialize(right.select(anew.columns).unionByName(anew), ws.path("dates"), partition_by=["ingest_date"])
    replace_listed(staged, log_path, "ingest_date", [r[0] for r in dates.collect()])  # one row per date
    return faults
