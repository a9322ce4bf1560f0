"""Generic DataFrame operators; column names are parameters, not retail knowledge."""

from orderlake.operators.relational import (
    any_flag,
    dedupe_keep_first,
    flag_rows,
    latest_per_key,
    lookup_dimension,
    preview,
    row_count,
    sort_rows,
    sum_by,
    top_per_group,
)

__all__ = [
    "any_flag",
    "dedupe_keep_first",
    "flag_rows",
    "latest_per_key",
    "lookup_dimension",
    "preview",
    "row_count",
    "sort_rows",
    "sum_by",
    "top_per_group",
]
