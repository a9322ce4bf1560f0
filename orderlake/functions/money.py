"""Money parsing and arithmetic.

Line values are doubles, as the reports publish them. Sums go through
``decimal(38, 9)`` so that a total never depends on how rows fall into partitions:
decimal addition is exact and order-free, which keeps reruns identical and rank
ties stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus, digits, optionally a point and digits, nothing else.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
SUM_TYPE = "decimal(38,9)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_symbol(col: Column | str, symbol: str = "$") -> Column:
    """Remove every occurrence of a currency symbol (literal, not a pattern)."""
    return F.replace(_c(col), F.lit(symbol), F.lit(""))


def is_plain_decimal(col: Column | str) -> Column:
    """True when text is a plain decimal; NULL for NULL."""
    return _c(col).rlike(PLAIN_DECIMAL)


def parse_price(col: Column | str, symbol: str = "$") -> Column:
    """Price text to double; a non-NULL value that is not a plain number fails the job.

    The check runs inside the executors (``raise_error``), so validating a whole
    table costs no extra pass and no data reaches the driver.
    """
    text = strip_symbol(col, symbol)
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(is_plain_decimal(text), text.cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit("unit_price is not a number: "), _c(col)))
        )
        .cast("double")
    )


def fill_default(col: Column | str, value) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(_c(col), F.lit(value))


def net_revenue(quantity: Column | str, price: Column | str, discount: Column | str) -> Column:
    """quantity × price − discount, unclipped; NULL when quantity or price is NULL."""
    return _c(quantity).cast("double") * _c(price).cast("double") - _c(discount).cast("double")


def exact_sum(col: Column | str) -> Column:
    """Exact, order-independent sum of a money column as ``decimal(38, 9)``.

    NULLs are skipped; the sum of no values is NULL.
    """
    return F.sum(_c(col).cast(SUM_TYPE))


def money_sum(col: Column | str) -> Column:
    """:func:`exact_sum` returned as double."""
    return exact_sum(col).cast("double")


def cents(col: Column | str) -> Column:
    """A money value rounded to cents, for comparisons and ties."""
    return F.round(_c(col).cast(SUM_TYPE), 2)
