"""Intermediate results kept in the cluster's shared folder, which survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sources.tables import Workspace, materialize


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows once and return them as a table; what follows no longer recomputes them."""
    return materialize(df, Workspace.fresh(df.sparkSession, label).path(label))
