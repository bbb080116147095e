"""Column expressions shared by the operators."""

from attendance.functions.buckets import age_band, edge_bucket, mart_lead_bucket, recode
from attendance.functions.numeric import (any_changed, clip, count_if, is_fractional,
                                          pct, pct_rounded, pearson, round_half_away,
                                          round_half_even, share, strip_decimal_point)
from attendance.functions.time import (calendar_columns, day_of, days_between, is_midnight,
                                       iso_week_start, lead_days, lead_days_round_away,
                                       lead_days_round_even, lead_hours, lead_micros,
                                       lead_seconds)

__all__ = [
    "age_band", "any_changed", "calendar_columns", "clip", "count_if", "day_of", "days_between",
    "edge_bucket", "is_fractional", "is_midnight", "iso_week_start",
    "lead_days", "lead_days_round_away", "lead_days_round_even", "lead_hours", "lead_micros", "lead_seconds",
    "mart_lead_bucket", "pct", "pct_rounded", "pearson", "recode", "round_half_away",
    "round_half_even", "share", "strip_decimal_point",
]
