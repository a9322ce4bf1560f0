"""Structured Streaming jobs over a change log that never ends."""

from orderlake.streaming.jobs import (
    MonthlyRevenue,
    events_stream,
    order_line_totals,
    stream_bronze_events,
    stream_current_orders,
    stream_monthly_revenue,
)

__all__ = [
    "MonthlyRevenue",
    "events_stream",
    "order_line_totals",
    "stream_bronze_events",
    "stream_current_orders",
    "stream_monthly_revenue",
]
