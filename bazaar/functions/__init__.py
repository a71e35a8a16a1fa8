"""Reusable column expressions."""

from bazaar.functions.columns import (
    CUSTOMER_SEGMENTS,
    DEAD_STATUSES,
    EARTH_RADIUS_KM,
    MONEY,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    days_between,
    elapsed_days,
    exact_mean,
    haversine_km,
    is_completed,
    is_delivered,
    is_live,
    lower_trim,
    mean,
    money,
    money_sum,
    month_start,
    share_true,
    trimmed,
    ts,
    upper_trim,
    zip5,
)

__all__ = [
    "CUSTOMER_SEGMENTS", "DEAD_STATUSES", "EARTH_RADIUS_KM", "MONEY", "ORDER_STATUSES",
    "PAYMENT_TYPES", "days_between", "elapsed_days", "exact_mean", "haversine_km", "is_completed",
    "is_delivered", "is_live", "lower_trim", "mean", "money", "money_sum", "month_start",
    "share_true", "trimmed", "ts", "upper_trim", "zip5",
]
