"""Stored tables: where they live, how they are written and read back.

Tables live under a workspace root. By default the root is a fresh folder inside the
session's ``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data, so a lost executor never takes a stored table with it. Reading a
written table back also cuts the lineage: later stages recompute from the files, not
from the raw feeds.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local master with no folder configured, a private one is created and set
    on the session; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    local = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


#: Ids and repeated texts take about two thirds of the space that Spark's default leaves them.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Workspace:
    """A folder holding named tables."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Workspace:
        """A new, empty workspace under the shared folder, unique to this run."""
        return cls(f"{shared_dir(spark)}/orderlake/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def materialize(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    dynamic: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Store a DataFrame as Parquet and return the stored table.

    ``mode`` defaults to failing when the table exists. ``dynamic`` overwrites only
    the partitions the DataFrame has rows for. Rows of a ``partition_by`` value are gathered
    before the write, and split again where they are many, so files have a sensible size;
    ``gathered`` says that they are already.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by and not gathered else df).write.mode(mode)
    writer = writer.option("compression", COMPRESSION)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, schema=df.schema)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; with a schema, columns come back in that order and type."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def open_table(spark: SparkSession, path: str, schema, by: Sequence[str] = ()) -> DataFrame:
    """A stored table, created without rows where there is none yet."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*by).parquet(path)
    return read_table(spark, path, schema)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write the partitions that the DataFrame has rows for, in place of what they held."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
    writer.partitionBy(*by).parquet(path)


def empty_partitions(rows: DataFrame, path: str, by: str, values: Sequence[object]) -> None:
    """Leave no rows in the given partitions of a table that has the columns of ``rows``."""
    none = rows.sparkSession.createDataFrame([], rows.drop(by).schema)
    for value in values:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        none.write.mode("overwrite").parquet(f"{path}/{by}={folder}")


def replace_listed(staged: DataFrame, path: str, by: str, listed: Sequence[object]) -> None:
    """Make the listed partitions hold what ``staged``, a stored table, has for them.

    A listed partition without rows is emptied. Every other partition keeps its files.
    """
    present = {r[0] for r in staged.select(by).distinct().collect()}
    replace_partitions(staged, path, [by])
    empty_partitions(staged, path, by, [value for value in listed if value not in present])


def store_by_key(df: DataFrame, key: str, path: str, buckets: int = 64) -> DataFrame:
    """Store a table in buckets of a key, so that joins on the key need not shuffle it again.

    That holds for joins with stored tables. Spark may prefer the partitions of a side that was
    just shuffled for another reason, if it has more of them than there are buckets. Rows that
    are dealt to as many tasks by the key already are not shuffled again.
    """
    name = f"orderlake_{uuid.uuid4().hex[:12]}"
    writer = df.repartition(buckets, key).write.option("compression", COMPRESSION).option("path", path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)
