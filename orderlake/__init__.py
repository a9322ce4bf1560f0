"""orderlake: trustworthy revenue tables from a point-of-sale change log, on Spark.

The library turns a raw order change log (one full row image per change) and a feed
of order lines into current-state orders, clean lines, revenue reports, data-quality
audits and layered bronze/silver/gold tables, refreshed in batch, incrementally or
with Structured Streaming. Every operator takes and returns DataFrames, so Catalyst
plans and distributes the work.
"""

__version__ = "0.1.0"
