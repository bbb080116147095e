"""Owners of repaired patient IDs: accuracy on claims whose truth is known, and rows without a patient."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from attendance.operators.linkage import next_patient, repaired_id_owners
from attendance.plans.common import read_extract


def test_own_claims_score_above_false_ones(spark, sf_mid):
    raw = read_extract(spark, sf_mid)
    got = repaired_id_owners(raw).join(raw.select(F.col("AppointmentID").alias("appointment_id"), "PatientId"),
                                       "appointment_id").collect()
    assert len({r.appointment_id for r in got}) == len(got)
    assert all(0 <= r.match_probability <= 1 for r in got) and {r.kind for r in got} == {"trial", "repaired"}
    trial = [r for r in got if r.kind == "trial"]
    own = np.array([r.patient_id == r.PatientId for r in trial])
    assert len(trial) > 1000 and all(own == [r.appointment_id % 2 == 1 for r in trial])
    score = np.array([r.match_probability for r in trial])
    pairs = score[own][:, None] - score[~own][None, :]
    assert np.mean((pairs > 0) + 0.5 * (pairs == 0)) >= 0.99
    assert np.mean((score - own) ** 2) <= 0.02


def test_next_patient_goes_round(spark):
    ids = [3, 10, 11, 500, 10**14]
    got = next_patient(spark.createDataFrame([(i,) for i in ids], "patient_id long")).collect()
    assert {r.patient_id: r.next_id for r in got} == dict(zip(ids, ids[1:] + ids[:1]))


def test_odd_and_no_rows(spark, odd_dir):
    raw = read_extract(spark, odd_dir)
    got = repaired_id_owners(raw).collect()
    assert all(r.match_probability is not None for r in got) and len({r.appointment_id for r in got}) == len(got)
    assert repaired_id_owners(raw.limit(0)).collect() == []
