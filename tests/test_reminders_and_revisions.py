"""Adjusted reminder effect, returning patients and figure revisions against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from attendance.functions import age_band
from attendance.operators import changes as ch
from attendance.operators.reminders import adjusted_reminder_effect
from attendance.operators.returning import daily_patients, returning_patients
from attendance.plans import common
from attendance.plans.changes import clinic_figure_revisions
from attendance.plans.incremental import mart_from_state
from attendance.sources.tables import read_changes, read_extract


def test_adjusted_reminder_effect(spark, sf_small):
    appts = common.mart(spark, sf_small)
    groups, reminded = defaultdict(lambda: ([], [])), ([], [])
    for r in appts.where("NOT same_day_appointment").withColumn("band", age_band(F.col("age"))).collect():
        y = 100.0 * r.no_show
        ahead = (r.appointment_at.date() - r.scheduled_at.date()).days
        groups[ahead, r.band, r.low_income, r.hypertension][r.sms_sent].append((r.patient_id, y))
        reminded[r.sms_sent].append(y)
    compared = [g for g in groups.values() if g[0] and g[1]]
    total = sum(len(g[1]) for g in compared)
    means = [(np.mean([y for _, y in g[0]]), np.mean([y for _, y in g[1]])) for g in compared]
    t = Counter()
    for g, m in zip(compared, means):
        for sms in (0, 1):
            for patient, y in g[sms]:
                t[patient] += (1 if sms else -1) * len(g[1]) / total * (y - m[sms]) / len(g[sms])
    got = adjusted_reminder_effect(appts).collect()
    assert [tuple(r) for r in got] == [(
        len(reminded[1]), total, pytest.approx(np.mean(reminded[1]) - np.mean(reminded[0])),
        pytest.approx(sum(len(g[1]) / total * (m[1] - m[0]) for g, m in zip(compared, means))),
        pytest.approx(np.sqrt(sum(x * x for x in t.values()))))]


def test_effect_without_anything_to_compare_is_missing(spark, sf_small):
    only = adjusted_reminder_effect(common.mart(spark, sf_small).where("sms_sent")).first()
    assert only.reminded_visits > 0 and tuple(only)[1:] == (0, None, None, None)
    assert tuple(adjusted_reminder_effect(common.mart(spark, sf_small).where("false")).first()) == (0, 0, None, None, None)


@pytest.mark.parametrize("days", [56, 21])
def test_returning_patients_for_any_period(spark, sf_small, days):
    appts = common.mart(spark, sf_small)
    visits = defaultdict(list)
    for r in appts.select("clinic_name", F.to_date("appointment_at").alias("day"), "patient_id").collect():
        visits[r.clinic_name].append((r.day, r.patient_id))
    want = {}
    for clinic, own in visits.items():
        monday = dt.date(2015, 1, 5)
        while len(own) >= 50 and monday <= max(own)[0] + dt.timedelta(days):
            edges = [monday - dt.timedelta(days * n) for n in (2, 1, 0)]
            earlier, recent = ([p for d, p in own if a <= d < b] for a, b in zip(edges, edges[1:]))
            if recent:
                want[clinic, monday] = len(recent), len(set(recent)), len(set(earlier)), len(set(recent) & set(earlier))
            monday += dt.timedelta(7)
    # Sketches of so few patients are exact.
    assert {(r[0], r[1]): tuple(r)[2:] for r in returning_patients(daily_patients(appts), days).collect()} == want


def test_large_sketches_stay_within_their_error(spark):
    visits = spark.range(600_000).selectExpr(
        "'North' AS clinic_name", "timestamp'2016-01-04' + make_interval(0, 0, 0, int(id DIV 300000) * 56) AS appointment_at",
        "IF(id < 300000, id, id - 150000) AS patient_id")
    row = returning_patients(daily_patients(visits)).where("earlier_patients > 0 AND visits > 0").first()
    assert row.recent_patients == pytest.approx(300_000, rel=0.02)
    assert row.returning_patients == pytest.approx(150_000, abs=0.01 * 450_000)


def test_figure_revisions_follow_full_rebuilds(spark, sf_small):
    extract, changes = read_extract(spark, sf_small), read_changes(spark, sf_small)
    got = defaultdict(list)
    for r in clinic_figure_revisions(spark, sf_small).orderBy("load_date").collect():
        got[r.clinic_name, r.year, r.quarter].append(r)

    def figures(until):
        state = ch.rebuild_state(extract, changes.where(F.col("load_date") <= F.lit(until)))
        rows = mart_from_state(state).groupBy("clinic_name", "year", "quarter").agg(
            F.count(F.lit(1)), F.count_if("no_show")).collect()
        return {tuple(r)[:3]: tuple(r)[3:] for r in rows}

    first = figures(dt.date(2000, 1, 1))
    for rows in got.values():
        for a, b in zip(rows, rows[1:]):
            assert (a.visits, a.no_shows) == (b.visits_before, b.no_shows_before)
        assert all((r.visits, r.no_shows) != (r.visits_before, r.no_shows_before) for r in rows)
    for until in (dt.date(2016, 6, 20), dt.date(2016, 7, 31), dt.date(2016, 12, 31)):
        built = figures(until)
        for group in set(built) | set(got) | set(first):
            past = [r for r in got.get(group, []) if r.load_date <= until]
            assert built.get(group, (0, 0)) == ((past[-1].visits, past[-1].no_shows) if past else first.get(group, (0, 0)))
            if got.get(group):
                assert (got[group][0].visits_before, got[group][0].no_shows_before) == first.get(group, (0, 0))
