"""Approximate measures stay within their error bounds; layer counts reconcile."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from attendance.plans import analysis, common, models, profiling
from attendance.sources.tables import read_extract


def test_approx_distinct_patients_within_bounds(spark, sf_mid):
    got = {(r.clinic_name, r.year, r.month): r for r in analysis.approx_clinic_patient_counts(spark, sf_mid).collect()}
    exact = common.mart(spark, sf_mid).groupBy("clinic_name", "year", "month").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients")).collect()
    assert len(got) == len(exact)
    for e in exact:
        g = got[(e.clinic_name, e.year, e.month)]
        assert g.visits == e.visits
        if e.patients < 40:
            assert abs(g.approx_patients - e.patients) <= 2
        else:
            assert abs(g.approx_patients - e.patients) <= 0.05 * e.patients


def test_approx_quartiles_within_one_percent_of_rank(spark, sf_mid):
    got = {r.clinic_name: r for r in analysis.approx_lead_time_quantiles(spark, sf_mid).collect()}
    rows = common.mart(spark, sf_mid).where(~F.col("same_day_appointment")).select(
        "clinic_name", "lead_time_days").collect()
    by_clinic: dict[str, list[float]] = {}
    for r in rows:
        by_clinic.setdefault(r.clinic_name, []).append(r.lead_time_days)
    assert set(got) == set(by_clinic)
    for clinic, values in by_clinic.items():
        values.sort()
        n = len(values)
        assert got[clinic].rows == n
        for q, v in ((0.25, got[clinic].p25), (0.5, got[clinic].p50), (0.75, got[clinic].p75)):
            target = max(math.ceil(q * n), 1)
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_full_build_counts_reconcile(spark, odd_dir):
    counts = {r.model: r.row_count for r in models.full_refresh_build(spark, odd_dir).collect()}
    raw = read_extract(spark, odd_dir).count()
    assert counts["stage_appointments"] == counts["flagged_appointments"] == raw
    reasons = {r.reason: r.rows for r in profiling.reconcile_layer_counts(spark, odd_dir).collect()}
    assert sum(reasons.values()) == raw
    assert reasons["kept"] == counts["appointments_mart"]
    assert counts["date_spine"] == 5480
    summary = models.clinic_summary(spark, odd_dir).agg(F.sum("total_appointments")).first()[0]
    assert summary == counts["appointments_mart"]
    tests = models.model_data_tests(spark, odd_dir).collect()
    assert len(tests) == 20


def test_rerunning_the_build_gives_the_same_tables(spark, sf_small):
    first = sorted(tuple(r) for r in models.full_refresh_build(spark, sf_small).collect())
    mart_a = sorted(tuple(r) for r in models.patient_summary(spark, sf_small).collect())
    second = sorted(tuple(r) for r in models.full_refresh_build(spark, sf_small).collect())
    mart_b = sorted(tuple(r) for r in models.patient_summary(spark, sf_small).collect())
    assert first == second and mart_a == mart_b


def test_build_stops_before_downstream_models_when_staging_fails(spark, sf_small):
    import os
    import tempfile

    from attendance.sources.storage import path_exists, table_path
    folder = tempfile.mkdtemp(prefix="attendance-badinput-")
    raw = read_extract(spark, sf_small)
    # One outcome value that cannot be cast, made up for this test.
    bad = raw.withColumn("NoShow", F.when(F.col("AppointmentID") == raw.agg(F.min("AppointmentID")).first()[0],
                                          F.lit("Maybe")).otherwise(F.col("NoShow")))
    bad.write.parquet(os.path.join(folder, "appointment_extract.parquet"))
    try:
        models.full_refresh_build(spark, folder)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert not path_exists(spark, table_path(spark, folder, "appointments_mart"))
