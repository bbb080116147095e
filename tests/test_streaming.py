"""Streaming jobs equal their batch definitions and survive a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from attendance.operators import changes as ch
from attendance.plans.incremental import mart_from_state
from attendance.sources.tables import read_changes, read_extract
from attendance.streaming import changes as streams


def _sorted(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_ingest_is_exactly_once_across_restarts(spark, sf_small):
    changes = read_changes(spark, sf_small)
    root = tempfile.mkdtemp(prefix="attendance-stream-")
    inbox = streams.deliver(changes, os.path.join(root, "inbox"))
    out = streams.ingest(streams.change_stream(spark, inbox, files_per_trigger=15), os.path.join(root, "ingest"))
    want = _sorted(ch.collapse_replays(changes), "event_id")
    assert _sorted(out, "event_id") == want
    # Restart on the same checkpoint: nothing new arrives, nothing is repeated.
    again = streams.ingest(streams.change_stream(spark, inbox, files_per_trigger=15), os.path.join(root, "ingest"))
    assert _sorted(again, "event_id") == want
    assert streams.read_archive(spark, os.path.join(root, "ingest")).count() == changes.count()


def test_window_counts_count_distinct_events(spark, sf_small):
    changes = read_changes(spark, sf_small)
    root = tempfile.mkdtemp(prefix="attendance-windows-")
    inbox = streams.deliver(changes, os.path.join(root, "inbox"))
    got = streams.window_counts(streams.change_stream(spark, inbox, files_per_trigger=25), os.path.join(root, "w"))
    want = (ch.collapse_replays(changes).groupBy(F.window("updated_at", "15 minutes").alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events"))
    assert _sorted(got, "window_start") == _sorted(want, "window_start")


def test_refreshed_mart_equals_full_rebuild(spark, sf_small):
    extract, changes = read_extract(spark, sf_small), read_changes(spark, sf_small)
    root = tempfile.mkdtemp(prefix="attendance-refresh-")
    inbox = streams.deliver(changes, os.path.join(root, "inbox"))
    got = streams.refresh_marts(extract, streams.change_stream(spark, inbox, files_per_trigger=30),
                                os.path.join(root, "marts"))
    want = mart_from_state(ch.rebuild_state(extract, changes))
    assert _sorted(got, "appointment_id") == _sorted(want, "appointment_id")


def test_a_later_delivery_streams_only_new_load_dates(spark, sf_small):
    changes = read_changes(spark, sf_small)
    middle = changes.agg(F.expr("percentile_approx(load_date, 0.5)")).first()[0]
    root = tempfile.mkdtemp(prefix="attendance-later-")
    inbox = streams.deliver(changes.where(F.col("load_date") <= middle), os.path.join(root, "inbox"))
    streams.ingest(streams.change_stream(spark, inbox), os.path.join(root, "ingest"))
    streams.deliver(changes, inbox)
    out = streams.ingest(streams.change_stream(spark, inbox), os.path.join(root, "ingest"))
    assert _sorted(out, "event_id") == _sorted(ch.collapse_replays(changes), "event_id")
    assert streams.read_archive(spark, os.path.join(root, "ingest")).count() == changes.count()
