"""Column expressions shared by every layer."""

from ridestack.functions.columns import (
    avg_round2,
    blank_to_null,
    exact_decimal,
    has_text,
    is_missing,
    lookup,
    micros_between,
    minutes_from_micros,
    nan_to_null,
    ratio_round2,
    round2,
    shift_hours,
    strip_whitespace,
    sum_round2,
    utc_text_to_timestamp,
)

__all__ = [
    "avg_round2",
    "blank_to_null",
    "exact_decimal",
    "has_text",
    "is_missing",
    "lookup",
    "micros_between",
    "minutes_from_micros",
    "nan_to_null",
    "ratio_round2",
    "round2",
    "shift_hours",
    "strip_whitespace",
    "sum_round2",
    "utc_text_to_timestamp",
]
