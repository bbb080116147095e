"""Right-closed bucket schemes used by the analyses.

Each scheme is a list of (upper edge, label) checked in order; a value above
every edge gets the scheme's tail label, or NULL when the scheme has none.
Labels use an en dash (U+2013).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lead-time buckets of the flagship analysis, on rounded days (walk-ins removed).
MART_LEAD_BUCKETS = ["1. Same day", "2. 1–7 days", "3. 8–30 days", "4. 31–60 days", "5. 60+ days"]

# Profiling buckets: edges and labels, right-closed, on rounded days.
PROFILE_EDGES = [-0.001, 0, 7, 14, 30, 60, 90, 180, 9999]
PROFILE_LABELS = ["Same-day", "1–7d", "8–14d", "15–30d", "31–60d", "61–90d", "91–180d", "180d+"]

# Reminder-study buckets: edges and labels on unrounded days, last edge open.
REMINDER_EDGES = [1, 3, 7, 14, 30, 60, 90, float("inf")]
REMINDER_LABELS = ["1–3d", "3–7d", "7–14d", "14–30d", "30–60d", "60–90d", "90d+"]

# Visit-gap edges in whole days; the largest gap + 1 is appended per use.
GAP_EDGES = [30, 60, 90, 120, 180, 365]

# Age bands for the confounder study.
AGE_BANDS = [(17, "0-17"), (39, "18-39"), (64, "40-64")]
AGE_BAND_TAIL = "65+"


def mart_lead_bucket(lead_days: Column) -> Column:
    """Flagship buckets: = 0, ≤ 7, ≤ 30, ≤ 60, else 60+."""
    return (F.when(lead_days == 0, MART_LEAD_BUCKETS[0])
            .when(lead_days <= 7, MART_LEAD_BUCKETS[1])
            .when(lead_days <= 30, MART_LEAD_BUCKETS[2])
            .when(lead_days <= 60, MART_LEAD_BUCKETS[3])
            .when(lead_days.isNotNull(), MART_LEAD_BUCKETS[4]))


def edge_bucket(x: Column, edges: list[float], labels: list[str]) -> Column:
    """Right-closed buckets (edges[i], edges[i+1]] -> labels[i]; outside -> NULL."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = x > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (x <= F.lit(hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def age_band(age: Column) -> Column:
    """Age bands 0-17, 18-39, 40-64, 65+ (negative ages get none)."""
    expr = F.when(age < 0, F.lit(None).cast("string"))
    for hi, label in AGE_BANDS:
        expr = expr.when(age <= hi, label)
    return expr.when(age.isNotNull(), AGE_BAND_TAIL)


def recode(x: Column, mapping: dict) -> Column:
    """Replace codes with display labels; unmapped values become NULL."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(x == F.lit(code), label) if expr is None else expr.when(x == F.lit(code), label)
    return expr
