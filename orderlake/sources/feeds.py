"""The four raw feeds, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas


def read_feed(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``{source_dir}/{name}.{fmt}`` with the feed's declared schema."""
    schema = schemas.FEEDS[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header; an empty field is NULL. Without a schema, types are inferred.

    With a schema, columns are found by their name in the header, whatever their order.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    named = reader.csv(path)
    return named.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields))


@dataclass
class Feeds:
    """The four feeds of one delivery folder, read lazily."""

    spark: SparkSession
    source_dir: str
    fmt: str = "parquet"

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name, self.fmt)

    @property
    def order_events(self) -> DataFrame:
        return self.read("order_events")

    @property
    def order_items(self) -> DataFrame:
        return self.read("order_items")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def stores(self) -> DataFrame:
        return self.read("stores")
