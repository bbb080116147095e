"""Streaming jobs over one data folder's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendance.plans.changes import landed_changes, lasting_path
from attendance.sources.tables import read_extract
from attendance.streaming import changes as streams


def _stream_root(spark: SparkSession, data_dir: str) -> str:
    """Where the streaming tables live; the inbox beside them holds every load date of the raw zone.

    New load dates go on into the same tables. Events already streamed can't be
    taken back, so a corrected load date starts the tables anew.
    """
    zone = landed_changes(spark, data_dir)
    root = lasting_path(spark, data_dir, f"stream-{zone.corrections()}")
    streams.deliver(zone.read(), f"{root}/inbox")
    return root


def stream_ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an archive and a table with one row per event_id."""
    root = _stream_root(spark, data_dir)
    return streams.ingest(streams.change_stream(spark, f"{root}/inbox"), f"{root}/ingest")


STREAM_INGEST_CHANGES_SQL = "SELECT DISTINCT ON (event_id) * FROM appointment_changes"


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per 15-minute window of updated_at and event type."""
    root = _stream_root(spark, data_dir)
    return streams.window_counts(streams.change_stream(spark, f"{root}/inbox"), f"{root}/windows")


STREAM_WINDOW_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM appointment_changes)
SELECT time_bucket(INTERVAL 15 MINUTE, updated_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, updated_at) + INTERVAL 15 MINUTE AS window_end, event_type, count(*) AS events
FROM ev GROUP BY ALL"""


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appointment mart kept current by micro-batches of the change stream."""
    root = _stream_root(spark, data_dir)
    return streams.refresh_marts(read_extract(spark, data_dir), streams.change_stream(spark, f"{root}/inbox"),
                                 f"{root}/marts")
