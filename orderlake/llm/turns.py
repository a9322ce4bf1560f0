"""Conversations stored as one row per turn, read in order.

Turns are ordered by their number, null first, then by role and text. A null role or text is
empty. All turns of a conversation reach one task, which reads them one after the other, so a
long conversation needs time but no memory for its texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("conv_id", "turn", "role", "text")


def filled(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, the last two without nulls."""
    return turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
    )


def in_order(turns: DataFrame, *order: str) -> DataFrame:
    """Conversation by conversation, each one's rows in order.

    Rows are dealt by a hash of their conversation. Dealt by conv_id itself, Spark leaves this
    shuffle out where an earlier join or window has grouped the rows, and may then still split
    the conversations of that join over several tasks.
    """
    return turns.repartition(F.xxhash64("conv_id")).sortWithinPartitions(*(order or ORDER))


def turn_digest() -> Column:
    """128 bits that tell turns with different roles or texts apart."""
    return F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
