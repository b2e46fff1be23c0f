"""Structured Streaming running totals with exactly-once batch output."""

from ledgerlake.streaming.running_totals import (
    comment_counts_per_movie,
    customer_spend_totals,
    daily_online_counts,
    order_spend_totals,
    read_result,
    run_updates,
    stream_comment_counts,
    stream_customer_spend,
    stream_daily_online_orders,
    table_stream,
    write_result,
)

__all__ = [
    "comment_counts_per_movie",
    "customer_spend_totals",
    "daily_online_counts",
    "order_spend_totals",
    "read_result",
    "run_updates",
    "stream_comment_counts",
    "stream_customer_spend",
    "stream_daily_online_orders",
    "table_stream",
    "write_result",
]
