"""Run one job, or keep one table current from a stream, from the command line.

    python -m orderlake list
    python -m orderlake run revenue_per_store --source /data/retail --output /data/out/revenue
    python -m orderlake run status_spellings --source /data/retail --show 20

    python -m orderlake stream current_orders --landing /data/landing --target /data/state
    python -m orderlake stream monthly_revenue --landing /data/landing --target /data/revenue --source /data/retail

The job reads the four feeds from ``--source``. With ``--output`` its result is stored
as Parquet (the run fails if the folder exists); with ``--show`` the first rows are
printed.

A stream applies the change-log files that have arrived in ``--landing`` since it last ran and
then ends; run it again for those that come later. Its progress is kept below ``--target``.
Monthly revenue also needs the order lines and products in ``--source``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from orderlake import jobs, streaming
from orderlake.plans.incremental import OrderStateStore
from orderlake.plans.items import clean_order_items
from orderlake.sources import Feeds, Workspace, materialize


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


STREAMS = ("bronze_events", "current_orders", "monthly_revenue")


def run_stream(spark: SparkSession, name: str, landing: str, target: str, source: str | None = None) -> DataFrame:
    """Catch up with the landing folder and return the table that is kept."""
    events, table, checkpoint = streaming.events_stream(spark, landing), f"{target}/table", f"{target}/checkpoint"
    if name == "bronze_events":
        streaming.stream_bronze_events(events, table, checkpoint).awaitTermination()
        return spark.read.parquet(table)
    if name == "current_orders":
        store = OrderStateStore(spark, table)
        streaming.stream_current_orders(events, store, checkpoint).awaitTermination()
        return store.current()
    if source is None:
        raise ValueError("monthly revenue needs the folder with order lines and products")
    feeds = Feeds(spark, source)
    totals = streaming.order_line_totals(clean_order_items(feeds.order_items, feeds.products))
    revenue = streaming.MonthlyRevenue(spark, table, materialize(totals, Workspace.fresh(spark, "lines").path("totals")))
    streaming.stream_monthly_revenue(events, revenue, checkpoint).awaitTermination()
    return revenue.report()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--source", required=True, help="folder holding the four feeds")
    run.add_argument("--output", help="store the result here as Parquet")
    stream = sub.add_parser("stream", help="keep a table current from arriving change-log files")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True, help="folder where the files arrive")
    stream.add_argument("--target", required=True, help="folder for the table and the stream's progress")
    stream.add_argument("--source", help="folder holding order_items and products, for monthly revenue")
    for command in (run, stream):
        command.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    if args.command == "stream":
        result = run_stream(spark, args.job, args.landing, args.target, args.source)
        if args.show:
            result.show(args.show, truncate=False)
        return 0
    result = getattr(jobs, args.job)(spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
