"""Appointment histories and snapshot comparisons against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from attendance.operators import changes as ch
from attendance.operators.marts import patient_summary
from attendance.plans.changes import appointment_history, patient_mart_drift
from attendance.plans.incremental import mart_from_state
from attendance.schemas import PATIENT_ATTRIBUTES, SOURCE_COLUMNS
from attendance.sources.tables import read_changes, read_extract


def _plain_history(extract, changes):
    versions = defaultdict(dict)
    for r in extract:
        versions[r["AppointmentID"]][None] = (r, None, None, False)
    for r in changes:
        versions[r["AppointmentID"]][r["event_id"]] = (r, r["updated_at"], r["event_id"], r["is_deleted"])
    out = {}
    for appointment, own in versions.items():
        ordered = sorted(own.values(), key=lambda v: (v[1] or dt.datetime.min, v[2] if v[2] is not None else -1))
        for n, (row, since, event, deleted) in enumerate(ordered):
            before = ordered[n - 1][0] if n else row
            changed = sorted(c for c in SOURCE_COLUMNS if row[c] != before[c])
            until = ordered[n + 1][1] if n + 1 < len(ordered) else None
            out[appointment, n + 1] = (event, since, until, deleted, changed, [row[c] for c in SOURCE_COLUMNS])
    return out


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_history_equals_plain_python(spark, folder, request):
    data = request.getfixturevalue(folder)
    want = _plain_history(read_extract(spark, data).collect(), read_changes(spark, data).collect())
    got = {(r["AppointmentID"], r["version_no"]): (
        r["event_id"], r["valid_from"], r["valid_to"], r["is_deleted"], r["changed_columns"], [r[c] for c in SOURCE_COLUMNS])
        for r in appointment_history(spark, data).collect()}
    assert got == want


def test_newest_live_versions_are_the_merged_state(spark, sf_small):
    newest = appointment_history(spark, sf_small).groupBy("AppointmentID").agg(
        F.max_by(F.struct("is_deleted", "valid_from", "NoShow"), "version_no").alias("v")).where("NOT v.is_deleted")
    state = ch.current_appointments(ch.rebuild_state(read_extract(spark, sf_small), read_changes(spark, sf_small)))
    assert {(r[0], r[1].valid_from, r[1].NoShow) for r in newest.collect()} == {
        tuple(r) for r in state.select("AppointmentID", "updated_at", "NoShow").collect()}


def test_drift_equals_two_full_builds(spark, sf_small):
    extract, changes = read_extract(spark, sf_small), read_changes(spark, sf_small)

    def built(rows):
        mart = patient_summary(mart_from_state(ch.rebuild_state(extract, rows)))
        return {r["patient_id"]: r for r in mart.collect()}

    earlier, later = built(changes.where("load_date <= '2016-07-31'")), built(changes)
    want = {(p, a, None if old[a] is None else str(old[a]), None if later[p][a] is None else str(later[p][a]))
            for p, old in earlier.items() if p in later for a in PATIENT_ATTRIBUTES if old[a] != later[p][a]}
    assert want and {tuple(r) for r in patient_mart_drift(spark, sf_small).collect()} == want
    # The pinned snapshot outlives the clean-up, so a second comparison gives the same.
    assert {tuple(r) for r in patient_mart_drift(spark, sf_small).collect()} == want


def test_drift_treats_missing_values_as_values(spark):
    schema = "patient_id long, gender string, age int"
    old = spark.createDataFrame([(1, "f", None), (2, None, 4), (3, "M", 5)], schema)
    new = spark.createDataFrame([(1, "F", None), (2, None, None), (4, "M", 5)], schema)
    both = {tuple(r) for r in ch.attribute_drift(old, new, "patient_id", ["gender", "age"]).collect()}
    assert both == {(1, "gender", "f", "F"), (2, "age", "4", None)}
    swapped = {tuple(r) for r in ch.attribute_drift(new, old, "patient_id", ["gender", "age"]).collect()}
    assert swapped == {(p, a, n, o) for p, a, o, n in both}
    assert ch.attribute_drift(old, old, "patient_id", ["gender", "age"]).isEmpty()
