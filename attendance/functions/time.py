"""Instant and calendar expressions. All instants are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attendance.functions.numeric import round_half_away, round_half_even

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def lead_micros(scheduled: Column, appointment: Column) -> Column:
    """Signed micro-seconds from booking to appointment (exact)."""
    return F.unix_micros(appointment) - F.unix_micros(scheduled)


def lead_seconds(scheduled: Column, appointment: Column) -> Column:
    """Signed elapsed seconds from booking to appointment, as a double."""
    return lead_micros(scheduled, appointment) / F.lit(1_000_000.0)


def lead_days(scheduled: Column, appointment: Column) -> Column:
    """Unrounded lead time in days."""
    return lead_seconds(scheduled, appointment) / F.lit(86_400.0)


def lead_hours(scheduled: Column, appointment: Column) -> Column:
    """Unrounded lead time in hours."""
    return lead_seconds(scheduled, appointment) / F.lit(3_600.0)


def lead_days_round_away(scheduled: Column, appointment: Column, places: int = 2) -> Column:
    """Lead days rounded to ``places``, halves away from zero (the SQL models)."""
    return round_half_away(lead_days(scheduled, appointment), places)


def lead_days_round_even(scheduled: Column, appointment: Column, places: int = 2) -> Column:
    """Lead days rounded to ``places``, halves to even (the profiling script)."""
    return round_half_even(lead_days(scheduled, appointment), places)


def day_of(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(ts)


def is_midnight(ts: Column) -> Column:
    """True when the instant is exactly 00:00:00.000000 UTC."""
    return F.unix_micros(ts) % F.lit(MICROS_PER_DAY) == 0


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days between the UTC dates of two instants."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date: ISO week and ISO weekday (Monday = 1)."""
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week_of_year": F.weekofyear(d),
        "day_of_week": F.weekday(d) + F.lit(1),
        "day_name": F.date_format(d, "EEEE"),
    }


def iso_week_start(d: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(d, F.weekday(d))
