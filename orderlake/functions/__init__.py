"""Column expressions: label folding, event-time reading and money arithmetic."""

from orderlake.functions.money import (
    PLAIN_DECIMAL,
    cents,
    exact_sum,
    fill_default,
    is_plain_decimal,
    money_sum,
    net_revenue,
    parse_price,
    strip_symbol,
)
from orderlake.functions.text import normalize_label
from orderlake.functions.time import (
    epoch_micros_ntz,
    event_time_format,
    month_of,
    parse_event_time,
    utc_date,
)

__all__ = [
    "PLAIN_DECIMAL",
    "cents",
    "epoch_micros_ntz",
    "exact_sum",
    "event_time_format",
    "fill_default",
    "is_plain_decimal",
    "money_sum",
    "month_of",
    "net_revenue",
    "normalize_label",
    "parse_event_time",
    "parse_price",
    "strip_symbol",
    "utc_date",
]
