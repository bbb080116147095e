"""Column expressions on hand-picked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attendance.functions import (age_band, any_changed, calendar_columns, clip, edge_bucket, is_midnight,
                                  iso_week_start, lead_days_round_away, lead_days_round_even, mart_lead_bucket,
                                  pct_rounded, pearson, round_half_away, round_half_even, strip_decimal_point)
from attendance.functions.buckets import PROFILE_EDGES, PROFILE_LABELS


def _one(spark, col, value=None, ddl="x double"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("y")).first().y


@pytest.mark.parametrize("x,away,even", [
    (0.125, 0.13, 0.12), (-0.125, -0.13, -0.12), (2.5, 2.5, 2.5), (1.005, 1.0, 1.0), (-0.001, 0.0, 0.0),
])
def test_rounding(spark, x, away, even):
    assert _one(spark, round_half_away(F.col("x"), 2), x) == away
    assert _one(spark, round_half_even(F.col("x"), 2), x) == even


def test_rounded_zero_is_not_negative(spark):
    y = _one(spark, round_half_away(F.col("x"), 2), -0.001)
    assert str(y) == "0.0"


def test_lead_time_rounding(spark):
    rows = [(dt.datetime(2016, 5, 1, 21, 0), dt.datetime(2016, 5, 9))]
    df = spark.createDataFrame(rows, "s timestamp, a timestamp")
    r = df.select(lead_days_round_away(F.col("s"), F.col("a")).alias("away"),
                  lead_days_round_even(F.col("s"), F.col("a")).alias("even")).first()
    assert (r.away, r.even) == (7.13, 7.12)


@pytest.mark.parametrize("value,repaired", [
    (93779.52927, 9377952927), (54321.12345, 5432112345), (12345678.5, 123456785),
    (150001543.29, 15000154329), (0.5, 5),
])
def test_strip_decimal_point(spark, value, repaired):
    assert _one(spark, strip_decimal_point(F.col("x")), value) == repaired


def test_rate_rounding_and_empty_groups(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 0)], "n long, t long")
    got = [r.y for r in df.select(pct_rounded(F.col("n"), F.col("t")).alias("y")).collect()]
    assert got == [12.5, 66.7, None]


def test_buckets(spark):
    vals = [0.0, 0.01, 7.0, 7.01, 30.0, 60.0, 60.5, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.b for r in df.select(mart_lead_bucket(F.col("x")).alias("b")).collect()]
    assert got == ["1. Same day", "2. 1–7 days", "2. 1–7 days", "3. 8–30 days", "3. 8–30 days",
                   "4. 31–60 days", "5. 60+ days", None]
    prof = [r.b for r in df.select(edge_bucket(F.col("x"), PROFILE_EDGES, PROFILE_LABELS).alias("b")).collect()]
    assert prof[:3] == ["Same-day", "1–7d", "1–7d"]
    ages = spark.createDataFrame([(a,) for a in [-1, 0, 17, 18, 64, 65, None]], "a int")
    assert [r.b for r in ages.select(age_band(F.col("a")).alias("b")).collect()] == [
        None, "0-17", "0-17", "18-39", "40-64", "65+", None]


def test_calendar_names_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),)], "d date")
    cal = calendar_columns(F.col("d"))
    r = df.select(*[v.alias(k) for k, v in cal.items()], iso_week_start(F.col("d")).alias("w")).first()
    assert (r.year, r.quarter, r.month, r.month_name, r.week_of_year, r.day_of_week, r.day_name) == (
        2016, 1, 1, "January", 53, 7, "Sunday")
    assert r.w == dt.date(2015, 12, 28)


def test_midnight_clip_and_changes(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 5, 2), dt.datetime(2016, 5, 2, 0, 0, 1), 130, None, None)],
                               "a timestamp, b timestamp, age int, p int, q int")
    r = df.select(is_midnight(F.col("a")).alias("m1"), is_midnight(F.col("b")).alias("m2"),
                  clip(F.col("age"), -5, 120).alias("c"), clip(F.col("p"), -5, 120).alias("cn"),
                  any_changed([(F.col("p"), F.col("q"))]).alias("ch")).first()
    assert (r.m1, r.m2, r.c, r.cn, r.ch) == (True, False, 120, None, False)


def test_pearson_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "x int, y int")
    r = df.agg(pearson(F.col("x"), F.col("y")).alias("r"), pearson(F.col("x"), F.col("x")).alias("s")).first()
    assert r.r is None and abs(r.s - 1.0) < 1e-12
