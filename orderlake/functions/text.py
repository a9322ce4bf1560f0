"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(col: Column | str) -> Column:
    """Lower-case a label, then strip leading and trailing U+0020 spaces only.

    Tabs and non-breaking spaces are kept on purpose: they mark a value that a
    till typed differently, and audits must be able to see it. NULL stays NULL.
    """
    return F.btrim(F.lower(F.col(col) if isinstance(col, str) else col), F.lit(" "))
