"""Column expressions shared by the operators."""

from subscope.functions.columns import (
    MONEY, date_lit, day_sequence, keyed_int, money, money0, month_sequence, month_start,
    month_start_ts, norm_or_unknown, norm_text, ratio, round_ratio,
    to_double, unit_hash,
)

__all__ = [
    "MONEY", "date_lit", "day_sequence", "keyed_int", "money", "money0", "month_sequence", "month_start",
    "month_start_ts", "norm_or_unknown", "norm_text", "ratio",
    "round_ratio", "to_double", "unit_hash",
]
