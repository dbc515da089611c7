"""Reusable column expressions."""

from bazaar.functions.expressions import (
    ORDER_TIMESTAMPS,
    count_where,
    decimal_percent,
    deliver_days,
    etl_stamp,
    exact_mean,
    installment_flag,
    integer_mean,
    item_amount,
    late_flag,
    month_label,
    nonnull_count,
    now_stamp,
    percent,
    rounded_quotient,
    seconds_between,
    wall_clock,
    wall_seconds,
)

__all__ = [
    "ORDER_TIMESTAMPS",
    "count_where",
    "decimal_percent",
    "deliver_days",
    "etl_stamp",
    "exact_mean",
    "installment_flag",
    "integer_mean",
    "item_amount",
    "late_flag",
    "month_label",
    "nonnull_count",
    "now_stamp",
    "percent",
    "rounded_quotient",
    "seconds_between",
    "wall_clock",
    "wall_seconds",
]
