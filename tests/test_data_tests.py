"""The declared data tests pass on clean layers and catch planted faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from attendance.operators import checks, marts
from attendance.operators.cleanse import flagged_appointments, stage
from tests.edge_rows import EDGE_ROWS, edge_frame


def _layers(spark, rows):
    stg = stage(edge_frame(spark, rows))
    flg = flagged_appointments(stg)
    mart = marts.appointments(flg, marts.date_spine(spark), marts.calendar_days())
    return {"stage_appointments": stg, "flagged_appointments": flg, "appointments_mart": mart,
            "clinic_summary": marts.clinic_summary(mart), "patient_summary": marts.patient_summary(mart),
            "date_spine": marts.date_spine(spark)}


def test_twenty_tests_pass_on_clean_rows(spark):
    out = checks.data_tests(_layers(spark, EDGE_ROWS)).collect()
    assert len(out) == 20
    assert all(r.status == "pass" for r in out)


def test_planted_duplicate_and_null_fail(spark):
    dup = EDGE_ROWS[1]
    no_clinic = (11, 1007.0, None) + EDGE_ROWS[2][3:]
    out = {(r.relation, r.column_name, r.test): r for r in
           checks.data_tests(_layers(spark, EDGE_ROWS + [dup, no_clinic])).collect()}
    assert out[("stage_appointments", "appointment_id", "unique")].failures == 1
    assert out[("stage_appointments", "appointment_id", "unique")].status == "fail"
    assert out[("flagged_appointments", "clinic_name", "not_null")].failures == 1
    assert out[("appointments_mart", "appointment_id", "unique")].status == "fail"
    assert out[("clinic_summary", "clinic_name", "not_null")].failures == 1
    assert out[("date_spine", "full_date", "unique")].status == "pass"


def test_check_unique_counts_values_not_rows(spark):
    df = spark.range(10).select((F.col("id") % 3).alias("k"))
    assert checks.check_unique(df, "k").first().failures == 3
