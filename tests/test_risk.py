"""Risk scores: accuracy, independence of later outcomes; expected no-shows per clinic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from attendance.functions import mart_lead_bucket
from attendance.operators.dashboard import clinic_expected_no_shows
from attendance.operators.risk import no_show_risk
from attendance.plans import common

SINCE = "2016-05-01"


def _scores(appts):
    return {r.appointment_id: r.risk for r in no_show_risk(appts, SINCE).collect()}


def test_scores_rank_and_are_calibrated(spark, sf_mid):
    appts = common.mart(spark, sf_mid)
    rows = appts.select("appointment_id", "no_show", (F.to_date("appointment_at") >= SINCE).alias("later")).collect()
    risk = _scores(appts)
    later = [r for r in rows if r.later]
    assert set(risk) == {r.appointment_id for r in later} and len(risk) > 1000
    score = np.array([risk[r.appointment_id] for r in later])
    missed = np.array([r.no_show for r in later], float)
    share = np.mean([r.no_show for r in rows if not r.later])
    pairs = score[missed == 1][:, None] - score[missed == 0][None, :]
    assert np.mean((pairs > 0) + 0.5 * (pairs == 0)) >= 0.65
    assert np.mean((score - missed) ** 2) <= 0.96 * np.mean((share - missed) ** 2)
    assert abs(score.mean() - missed.mean()) <= 0.03


def test_later_outcomes_change_no_score(spark, sf_small):
    appts = common.mart(spark, sf_small)
    turned = appts.withColumn("no_show", F.when(F.to_date("appointment_at") >= SINCE, ~F.col("no_show")).otherwise(
        F.col("no_show")))
    assert _scores(turned) == pytest.approx(_scores(appts), abs=1e-9)


def test_missing_attributes_and_new_clinics_get_a_score(spark, sf_small):
    appts = common.mart(spark, sf_small)
    later = F.to_date("appointment_at") >= SINCE
    bare = appts.select(*[F.when(~later, F.col(c)).cast(t).alias(c) if c in (
        "age", "gender", "low_income", "hypertension", "diabetes", "substance_use_disorder", "disability", "clinic_name")
        else F.col(c) for c, t in appts.dtypes])
    assert all(0 <= r <= 1 for r in _scores(bare).values())
    assert set(_scores(appts.where(later)).values()) == {0.5}


def test_expected_no_shows_equal_plain_python(spark, sf_small):
    appts = common.mart(spark, sf_small)
    rows = appts.select("clinic_name", "no_show", F.when(F.col("same_day_appointment"), "w").otherwise(
        mart_lead_bucket(F.col("lead_time_days"))).alias("g")).collect()
    rate = {g: np.mean([r.no_show for r in rows if r.g == g]) for g in {r.g for r in rows}}
    overall = np.mean([r.no_show for r in rows])
    got = clinic_expected_no_shows(appts, min_visits=1).collect()
    assert sum(r.expected_no_shows for r in got) == pytest.approx(sum(r.no_show for r in rows))
    for r in got:
        own = [x for x in rows if x.clinic_name == r.clinic_name]
        expected = sum(rate[x.g] for x in own)
        assert (r.visits, r.no_shows) == (len(own), sum(x.no_show for x in own))
        assert r.expected_no_shows == pytest.approx(expected)
        assert r.no_show_ratio == pytest.approx(r.no_shows / expected)
        assert r.adjusted_rate_pct == pytest.approx(100 * overall * r.no_shows / expected)
    assert {r.visits >= 50 for r in clinic_expected_no_shows(appts).collect()} <= {True}
