"""The models on ten hand-worked appointments."""

from __future__ import annotations

import datetime as dt

import pytest

from attendance.operators import checks, marts
from attendance.operators.cleanse import SourceSchemaError, flagged_appointments, stage
from tests.edge_rows import EDGE_ROWS, edge_frame


@pytest.fixture(scope="module")
def layers(spark):
    flg = flagged_appointments(stage(edge_frame(spark)))
    mart = marts.appointments(flg, marts.date_spine(spark), marts.calendar_days())
    return flg, mart


def test_flagged_keeps_every_row_and_repairs_ids(layers):
    flg, _ = layers
    rows = {r.appointment_id: r for r in flg.collect()}
    assert len(rows) == 10
    assert rows[4].patient_id == 5432112345
    assert rows[5].patient_id == 123456785
    assert rows[1].lead_time_days == -0.38
    assert rows[4].lead_time_days == 7.13
    assert rows[5].lead_time_days == 0.0
    assert rows[6].lead_time_genuinely_negative is True
    assert rows[1].same_day_appointment is True
    assert rows[10].age_invalid is None


def test_mart_rows_and_calendar(layers):
    _, mart = layers
    rows = {r.appointment_id: r for r in mart.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 8]
    r8 = rows[8]
    assert (r8.year, r8.week_of_year, r8.day_of_week, r8.day_name, r8.month_name) == (2016, 53, 7, "Sunday", "January")
    assert rows[2].is_utilized is False


def test_clinic_summary(layers):
    _, mart = layers
    got = {tuple(r) for r in marts.clinic_summary(mart).collect()}
    assert got == {("North", 3, 2, 2, 66.7, 33.3, 50.3), ("South", 3, 3, 0, 0.0, 100.0, 4.7)}


def test_patient_summary(layers):
    _, mart = layers
    rows = {r.patient_id: r for r in marts.patient_summary(mart).collect()}
    assert len(rows) == 4
    p = rows[1001]
    assert (p.age, p.total_appointments, p.no_show_count, p.no_show_rate_pct, p.sms_count, p.clinics_visited) == (
        31, 3, 1, 33.3, 1, 2)
    assert (p.first_appointment_at, p.last_appointment_at) == (dt.date(2016, 5, 2), dt.date(2016, 5, 9))


def test_flagship(layers):
    _, mart = layers
    got = [tuple(r) for r in marts.no_show_by_lead_time(mart).collect()]
    assert got == [
        ("1. Same day", False, 1, 0, 0.0, 0.0),
        ("2. 1–7 days", False, 1, 0, 0.0, 7.0),
        ("2. 1–7 days", True, 1, 1, 100.0, 6.5),
        ("3. 8–30 days", True, 1, 0, 0.0, 7.1),
        ("5. 60+ days", True, 1, 1, 100.0, 94.0),
    ]


def test_reconcile_gives_each_dropped_row_one_reason(layers):
    flg, _ = layers
    got = {r.reason: r.rows for r in checks.reconcile_layer_counts(flg).collect()}
    assert got == {"kept": 6, "backdated": 1, "invalid_age": 1, "outside_calendar": 1, "null_age": 1}
    assert sum(got.values()) == len(EDGE_ROWS)


def test_clinic_with_only_walk_ins_has_no_mean_lead(spark):
    rows = [r for r in EDGE_ROWS if r[0] == 1]
    mart = marts.appointments(flagged_appointments(stage(edge_frame(spark, rows))), marts.date_spine(spark),
                              marts.calendar_days())
    (r,) = marts.clinic_summary(mart).collect()
    assert r.avg_scheduled_lead_time_days is None


def test_staging_stops_on_a_renamed_column(spark):
    raw = edge_frame(spark).withColumnRenamed("SMSReminder", "SMS_received")
    with pytest.raises(SourceSchemaError):
        stage(raw)


def test_staging_fails_on_an_uncastable_outcome(spark):
    rows = [EDGE_ROWS[0][:13] + ("Maybe",)]
    with pytest.raises(Exception):
        stage(edge_frame(spark, rows)).collect()


def test_empty_input_gives_empty_marts(spark):
    mart = marts.appointments(flagged_appointments(stage(edge_frame(spark, []))), marts.date_spine(spark),
                              marts.calendar_days())
    assert marts.clinic_summary(mart).count() == 0
    assert marts.patient_summary(mart).count() == 0


def test_calendar_has_every_day(spark):
    spine = marts.date_spine(spark)
    assert spine.count() == 5480
    assert spine.select("full_date").distinct().count() == 5480
