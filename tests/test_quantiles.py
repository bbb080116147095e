"""Distributed exact quantiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from attendance.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("values", [
    [1.0, None, 3.0, 3.0, 10.0],
    [5.0],
    [float(v % 17) for v in range(1000)],
    [float(v) * 0.37 - 40 for v in range(2003)],
])
def test_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = list(exact_quantiles(df, "x", PROBS, ranges=7).first())
    want = np.quantile([v for v in values if v is not None], PROBS)
    assert np.allclose(got, want, rtol=1e-12, atol=1e-9)


def test_empty_gives_null(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_quantiles(df, "x", [0.5]).first()[0] is None


def test_number_rows_is_a_dense_global_order(spark):
    from pyspark.sql import functions as F

    from attendance.operators.ranking import number_rows
    df = spark.range(0, 300_000).select(
        F.when(F.col("id") % 11 > 0, F.col("id") % 11).alias("day"), ((F.col("id") * 7919) % 300_000).alias("k"),
        F.lit("kept").alias("other"))
    rows = number_rows(df, "day", [F.col("k").asc()]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 300_001))
    order = [(r.day is None, r.day or 0, r.k) for r in rows]
    assert order == sorted(order) and {r.other for r in rows} == {"kept"}


def test_quantiles_hold_without_exchange_reuse(spark):
    df = spark.range(0, 20_000).selectExpr("cast((id * 7919) % 20000 as double) AS x")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert list(exact_quantiles(df, "x", [0.25, 0.5, 0.75]).first()) == [4999.75, 9999.5, 14999.25]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_describe_numeric_paths_agree(spark, sf_small):
    from attendance.operators.profile import describe_numeric
    from attendance.sources.tables import read_extract
    raw = read_extract(spark, sf_small)
    a = {r.column_name: r for r in describe_numeric(raw).collect()}
    b = {r.column_name: r for r in describe_numeric(raw, distributed=("Age", "Disability")).collect()}
    c = {r.column_name: r for r in describe_numeric(raw, distributed=()).collect()}
    for name in ("Age", "Disability", "lead_days"):
        for field in ("q25", "q50", "q75"):
            assert abs(a[name][field] - b[name][field]) < 1e-9 and abs(a[name][field] - c[name][field]) < 1e-9
