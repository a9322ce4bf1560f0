"""CSV deliveries whose columns move, appear or go missing, and whose lines may be broken.

A delivery is a folder of CSV files with header lines. Values are found by the name of their
column. Deliveries with the same header are read together, so the plan grows with the number of
layouts. As values may hold line breaks, a file is read by one task: deliver many files, not one
huge one.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROKEN = "_broken"
READ = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False, "columnNameOfCorruptRecord": BROKEN}


class Loaded(NamedTuple):
    """A loaded feed."""

    rows: DataFrame
    #: ``delivery`` and ``line`` of every line that is no row.
    broken: DataFrame
    #: ``delivery`` with its ``new_columns`` and ``missing_columns``, where there are any.
    changed_columns: DataFrame


def _folder(path) -> F.Column:
    return F.element_at(F.split(path, "/"), -2)


def delivery_names(spark: SparkSession, root: str) -> list[str]:
    """The folders under ``root`` that hold files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return sorted(r[0] for r in files.select(_folder("path")).distinct().collect())  # one row per delivery


def read_layout(spark: SparkSession, paths: list[str], header: list[str], schema: T.StructType) -> DataFrame:
    """Lines of deliveries that share a header: the columns of ``schema``, ``delivery`` and ``line``.

    ``line`` is NULL for a good line. A line is broken if it has too few or too many fields, or a
    value that its column's type cannot hold. Empty fields are NULL.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*header, BROKEN]])
    lines = spark.read.options(**READ).schema(text).csv(paths)
    field = lambda name: F.nullif(F.col(f"`{name}`"), F.lit("")) if name in header else F.lit(None).cast("string")
    typed = {f.name: field(f.name).try_cast(f.dataType) for f in schema.fields}
    unreadable = F.lit(False)
    for name, value in typed.items():
        unreadable = unreadable | (field(name).isNotNull() & value.isNull())
    whole = F.to_json(F.struct(*[F.col(f"`{name}`") for name in header]))
    line = F.coalesce(BROKEN, F.when(unreadable, whole))
    return lines.select(*[v.alias(n) for n, v in typed.items()], _folder("_metadata.file_path").alias("delivery"), line.alias("line"))


def load_deliveries(spark: SparkSession, root: str, schema: T.StructType, target: str) -> Loaded:
    """Load all deliveries under ``root`` into a table at ``target``, with broken lines set aside.

    The deliveries are parsed once. Good lines are stored in one partition, broken ones in another.
    """
    layouts = defaultdict(list)
    for name in delivery_names(spark, root):
        layouts[tuple(spark.read.options(**READ).csv(f"{root}/{name}").columns)].append(name)
    lines = None
    for header, names in layouts.items():
        part = read_layout(spark, [f"{root}/{name}" for name in names], list(header), schema)
        lines = part if lines is None else lines.unionByName(part)
    lines = lines.withColumn("is_broken", F.col("line").isNotNull())
    lines.write.partitionBy("is_broken").parquet(target)
    stored = spark.read.schema(lines.schema).parquet(target)
    wanted = schema.fieldNames()
    changes = [
        (name, [c for c in header if c not in wanted], [c for c in wanted if c not in header])
        for header, names in layouts.items() for name in names if set(header) != set(wanted)
    ]
    return Loaded(
        stored.where("NOT is_broken").select(*wanted),
        stored.where("is_broken").select("delivery", "line"),
        spark.createDataFrame(changes, "delivery string, new_columns array<string>, missing_columns array<string>"),
    )
