"""Rounding, rates and small numeric helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero (SQL ``ROUND``).

    The tie test is on the double itself: 79.335, stored just below the tie,
    rounds to 79.33, as the SQL engines do. Negative zero becomes zero.
    """
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x * F.lit(scale)) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even (as NumPy's ``rint`` does)."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def pct_rounded(part: Column, whole: Column, places: int = 1) -> Column:
    """100 × part ÷ whole rounded halves away from zero; NULL when whole is 0."""
    return round_half_away(pct(part, whole), places)


def share(part: Column, whole: Column) -> Column:
    """part ÷ whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def clip(x: Column, lo, hi) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def is_fractional(x: Column) -> Column:
    """True when a double is not a whole number."""
    return (x % F.lit(1.0)) != F.lit(0.0)


def strip_decimal_point(x: Column) -> Column:
    """The digits of a number's shortest decimal form, point removed, as a long.

    93779.52927 becomes 9377952927. Going through a decimal avoids the
    exponent form a double prints in above 10^7.
    """
    text = x.cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    return F.regexp_replace(trimmed, r"\.", "").cast("long")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL when either is constant."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(denom > 0, F.try_divide(F.covar_samp(xs, ys), denom))


def any_changed(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any pair differs; two NULLs count as equal."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~a.eqNullSafe(b)
    return out
