"""Incremental merge, replays, restarts and late events."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from attendance.operators import changes as ch
from attendance.operators.touched import all_distinct, split_by_keys, with_keys
from attendance.plans.incremental import IncrementalAppointments, RawZone
from attendance.schemas import CHANGE_SCHEMA
from attendance.sources.snapshots import lies_by_part
from attendance.sources.tables import read_changes, read_extract


def _rows(df, key="AppointmentID"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def _zone(spark, root, changes):
    zone = RawZone(spark, os.path.join(root, "zone"))
    zone.land(changes)
    return zone


def test_batch_by_batch_equals_all_at_once(spark, sf_small):
    extract, changes = read_extract(spark, sf_small), read_changes(spark, sf_small)
    root = tempfile.mkdtemp(prefix="attendance-merge-")
    zone = _zone(spark, root, changes)
    target = IncrementalAppointments(spark, os.path.join(root, "state"), ids_per_range=700)
    got = ch.current_appointments(target.run(extract, zone, dates_per_batch=9))
    want = ch.current_appointments(ch.rebuild_state(extract, changes))
    assert _rows(got) == _rows(want)
    # A second run finds nothing pending and leaves the table as it was.
    versions = target.table.versions()
    assert _rows(ch.current_appointments(target.run(extract, zone, dates_per_batch=9))) == _rows(want)
    assert target.table.versions() == versions


def test_replayed_batch_changes_nothing(spark, sf_small):
    extract, changes = read_extract(spark, sf_small), read_changes(spark, sf_small)
    root = tempfile.mkdtemp(prefix="attendance-replay-")
    target = IncrementalAppointments(spark, os.path.join(root, "state"))
    target.run(extract, _zone(spark, root, changes))
    before = _rows(ch.current_appointments(target.state()))
    first_day = changes.agg(F.min("load_date")).first()[0]
    batch = changes.where(F.col("load_date") == first_day)
    target.apply(batch, {"replay-under-a-new-name": ""})
    assert _rows(ch.current_appointments(target.state())) == before


def test_stopped_run_resumes(spark, sf_small):
    extract, changes = read_extract(spark, sf_small), read_changes(spark, sf_small)
    root = tempfile.mkdtemp(prefix="attendance-resume-")
    target = IncrementalAppointments(spark, os.path.join(root, "state"))
    target.load(extract)
    # A run that wrote a snapshot but stopped before publishing it.
    leftover = target.table.stage(target.state().limit(3))
    got = ch.current_appointments(target.run(extract, _zone(spark, root, changes), dates_per_batch=20))
    assert leftover not in target.table.versions()
    assert _rows(got) == _rows(ch.current_appointments(ch.rebuild_state(extract, changes)))


def _event(event_id, appt, updated, deleted=False, no_show="No", etype="update"):
    """A change event made up for the test."""
    t = dt.datetime.fromisoformat(updated)
    return (event_id, etype, appt, 1001.0, "North", "F", 30, 0, 0, 0, 0, 0, 1,
            dt.datetime(2016, 5, 1), dt.datetime(2016, 6, 1), no_show,
            dt.datetime(2016, 5, 1), t, deleted, t.date(), "feed-000-000")


def test_late_older_event_never_overrides_and_cancel_sticks(spark):
    events = [
        _event(1, 7, "2016-06-03 10:00", no_show="Yes"),
        _event(2, 7, "2016-06-02 10:00", no_show="No"),          # late, older: ignored
        _event(3, 8, "2016-06-05 10:00", deleted=True, etype="cancel"),
        _event(4, 8, "2016-06-04 10:00"),                         # late, older than the cancel
        _event(5, 9, "2016-06-05 10:00", deleted=True, etype="cancel"),
        _event(6, 9, "2016-06-06 10:00"),                         # updated again after the cancel
        _event(6, 9, "2016-06-06 10:00"),                         # replay of the same event
    ]
    changes = spark.createDataFrame(events, CHANGE_SCHEMA)
    state = ch.rebuild_state(spark.createDataFrame([], CHANGE_SCHEMA).select(*ch.SOURCE_COLUMNS), changes)
    cur = {r.AppointmentID: r for r in ch.current_appointments(state).collect()}
    assert sorted(cur) == [7, 9]
    assert cur[7].NoShow == "Yes"
    deletes = [tuple(r)[:2] for r in ch.apply_soft_deletes(changes).collect()]
    assert deletes == [(8, 3)]


def test_landing_a_load_date_again_leaves_the_zone_unchanged(spark, sf_small):
    changes = read_changes(spark, sf_small)
    zone = _zone(spark, tempfile.mkdtemp(prefix="attendance-zone-"), changes)
    first, versions = _rows(zone.read(), "event_id"), zone.table.versions()
    day = changes.agg(F.max("load_date")).first()[0]
    actions = zone.land(changes.where(F.col("load_date") == day).repartition(3))
    assert _rows(zone.read(), "event_id") == first and zone.table.versions() == versions
    assert {d for d, action in actions.items() if action == "repeated"} == {str(day)}
    assert set(actions.values()) == {"kept", "repeated"}
    assert zone.read().count() == changes.count()


def test_a_later_delivery_merges_only_its_new_load_date(spark, sf_small):
    extract, changes = read_extract(spark, sf_small), read_changes(spark, sf_small)
    last = changes.agg(F.max("load_date")).first()[0]
    root = tempfile.mkdtemp(prefix="attendance-deliveries-")
    zone = _zone(spark, root, changes.where(F.col("load_date") < last))
    target = IncrementalAppointments(spark, os.path.join(root, "state"))
    target.run(extract, zone)
    # The next delivery holds nothing but the new day.
    assert zone.land(changes.where(F.col("load_date") == last))[str(last)] == "added"
    merged = []
    apply = target.apply
    target.apply = lambda batch, tags, *rest: (merged.append(list(tags)), apply(batch, tags, *rest))[1]
    got = target.run(extract, zone)
    assert merged == [[str(last)]]
    assert _rows(zone.read(), "event_id") == _rows(changes, "event_id")
    assert _rows(ch.current_appointments(got)) == _rows(ch.current_appointments(ch.rebuild_state(extract, changes)))


def test_a_corrected_load_date_takes_back_what_it_gave(spark):
    extract = spark.createDataFrame([_event(0, 7, "2016-01-01 00:00")], CHANGE_SCHEMA).select(*ch.SOURCE_COLUMNS)
    wrong = [
        _event(1, 7, "2016-06-02 10:00", deleted=True),    # cancelled by mistake: the extract row must return
        _event(2, 8, "2016-06-02 11:00"),                  # never happened: appointment 8 must vanish
        _event(3, 9, "2016-06-02 12:00", no_show="Yes"),   # replaced by an older version of the day before
        _event(4, 9, "2016-06-01 12:00"),
    ]
    right = [_event(5, 10, "2016-06-02 13:00")]
    root = tempfile.mkdtemp(prefix="attendance-corrected-")
    zone = _zone(spark, root, spark.createDataFrame(wrong, CHANGE_SCHEMA))
    target = IncrementalAppointments(spark, os.path.join(root, "state"), ids_per_range=2)
    assert {r.AppointmentID for r in ch.current_appointments(target.run(extract, zone)).collect()} == {8, 9}
    actions = zone.land(spark.createDataFrame(right, CHANGE_SCHEMA))
    assert actions == {"2016-06-01": "kept", "2016-06-02": "corrected"}
    current = {r.AppointmentID: r for r in ch.current_appointments(target.run(extract, zone)).collect()}
    assert sorted(current) == [7, 9, 10]
    assert current[7].updated_at is None and current[9].NoShow == "No"


def test_a_merge_writes_only_the_ranges_it_touches(spark):
    extract = spark.createDataFrame([_event(0, n, "2016-01-01 00:00") for n in range(40)], CHANGE_SCHEMA).select(
        *ch.SOURCE_COLUMNS)
    root = tempfile.mkdtemp(prefix="attendance-ranges-")
    target = IncrementalAppointments(spark, os.path.join(root, "state"), ids_per_range=10)
    target.load(extract)
    target.apply(spark.createDataFrame([_event(1, 25, "2016-06-02 10:00", no_show="Yes")], CHANGE_SCHEMA), {"day": "x"})
    parts = target.table.record()["parts"]
    assert parts == {"0": 1, "1": 1, "2": 2, "3": 1}
    target.table.drop_superseded()
    assert target.state().count() == 40


def test_only_rows_that_keys_may_touch_are_told_apart(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 5) AS k", "id AS v")
    keys = spark.createDataFrame([(n * 40,) for n in range(500)] + [(None,), (-7,)], "k long")
    unsure, rest = split_by_keys(rows, "k", keys)
    wanted = {n * 40 for n in range(500)}
    found = {r.v for r in unsure.collect()}
    assert found >= wanted | {5} and len(found) < 4000
    assert {r.v for r in rest.collect()} == set(range(20_000)) - found
    assert {r.v for r in with_keys(rows, "k", keys).collect()} == wanted
    assert split_by_keys(rows, "k", keys.limit(0))[1].count() == 20_000


def test_a_merge_shuffles_no_untouched_appointment(spark, monkeypatch):
    extract = spark.createDataFrame([_event(0, n, "2016-01-01 00:00") for n in range(400)], CHANGE_SCHEMA).select(
        *ch.SOURCE_COLUMNS)
    target = IncrementalAppointments(spark, tempfile.mkdtemp(prefix="attendance-touched-"))
    target.load(extract)
    merge, merged = ch.merge_versions, []
    monkeypatch.setattr(ch, "merge_versions", lambda state, batch: (merged.append(state.count()), merge(state, batch))[1])
    target.apply(spark.createDataFrame([_event(1, 25, "2016-06-02 10:00", no_show="Yes")], CHANGE_SCHEMA), {"day": "x"})
    assert merged[0] < 100
    state = {r.AppointmentID: r.NoShow for r in target.state().collect()}
    assert len(state) == 400 and [n for n, missed in state.items() if missed == "Yes"] == [25]


def test_a_first_load_shuffles_no_untouched_appointment(spark, monkeypatch):
    rows = spark.createDataFrame([_event(0, n, "2016-01-01 00:00") for n in range(400)], CHANGE_SCHEMA).select(
        *ch.SOURCE_COLUMNS)
    batch = spark.createDataFrame([_event(n, n * 50, "2016-06-02 10:00", no_show="Yes") for n in range(1, 4)], CHANGE_SCHEMA)
    merged, rebuild = [], ch.rebuild_in_order
    monkeypatch.setattr(ch, "rebuild_in_order", lambda e, b: merged.append(e.count()) or rebuild(e, b))
    # An ID that comes twice still gives one row, so then all rows are merged.
    for extract in (rows, rows.unionByName(rows.where("AppointmentID = 7"))):
        root = tempfile.mkdtemp(prefix="attendance-first-")
        state = IncrementalAppointments(spark, root, ids_per_range=100).load(extract, batch, {"day": "x"})
        assert _rows(state) == _rows(ch.rebuild_state(extract, batch))
    assert merged[0] < 150 and merged[1] == 401


def test_order_and_repeats_are_told(spark):
    ids = spark.range(0, 3000, 1, 6).selectExpr("id - 100 AS k")
    assert lies_by_part(ids, F.floor(F.col("k") / 100))
    assert not lies_by_part(ids, F.col("k") % 100)
    assert all_distinct(ids, "k") and all_distinct(ids.limit(0), "k")
    assert not all_distinct(ids.unionByName(ids.where("k = -37")), "k")
    assert not all_distinct(ids.selectExpr("nullif(k, 5) AS k"), "k")
