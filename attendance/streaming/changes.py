"""Streaming the change feed: ingest, windowed counts and micro-batch mart refresh.

The feed is delivered as Parquet files, one folder per load date, and read
with a file stream source. Every query keeps a checkpoint, so a restart
resumes where it stopped. Sinks write each micro-batch to a folder named by
its batch ID and overwrite it on a replay, which makes them exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from attendance.plans.incremental import (ClinicSummaryRefresher, IncrementalAppointments,
                                          MartRefresher, PatientSummaryRefresher)
from attendance.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA
from attendance.sources.storage import list_dirs, path_exists, write_at_once

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deliver(changes: DataFrame, inbox: str) -> str:
    """Deliver the load dates that the inbox lacks as files, one folder per load date.

    Each call adds one folder, which appears when complete, so a stream on the
    inbox sees every load date once and a stopped delivery is simply repeated.
    """
    spark = changes.sparkSession
    earlier = list_dirs(spark, inbox)
    dates = {d.removeprefix("load_date=") for e in earlier for d in list_dirs(spark, f"{inbox}/{e}")}
    fresh = changes.select(*CHANGE_COLUMNS).where(~F.col("load_date").cast("string").isin(sorted(dates)))
    if not earlier or not fresh.isEmpty():
        write_at_once(fresh, f"{inbox}/delivery={len(earlier) + 1}", "load_date")
    return inbox


def change_stream(spark: SparkSession, inbox: str, files_per_trigger: int = 60) -> DataFrame:
    """The delivered feed as a stream of micro-batches."""
    return (spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("basePath", inbox).parquet(f"{inbox}/delivery=*").select(*CHANGE_COLUMNS))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


STORED_SCHEMA = StructType([*CHANGE_SCHEMA.fields, StructField("batch", LongType()), StructField("event_day", DateType())])


def _stored_events(spark: SparkSession, root: str) -> DataFrame:
    """The events kept so far; the declared schema also serves a folder without data files yet."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{root}/events")


def ingest(stream: DataFrame, root: str) -> DataFrame:
    """Archive every delivered event and keep a table with one row per event_id.

    Per micro-batch: all rows go to ``archive/batch=<id>``; one row for each
    event_id that no earlier batch holds goes to ``events/batch=<id>``. Late
    events are always kept. Replays are identical, so they fall on the same day
    of ``updated_at``; only the stored events of the batch's days are read.
    """
    spark = stream.sparkSession

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/archive/batch={batch_id}")
        fresh = df.dropDuplicates(["event_id"]).withColumn("event_day", F.to_date("updated_at"))
        if path_exists(spark, f"{root}/events"):
            days = [r[0] for r in fresh.select("event_day").distinct().collect()]
            seen = _stored_events(spark, root).where(F.col("event_day").isin(days) & (F.col("batch") != batch_id))
            fresh = fresh.join(seen.select("event_id"), "event_id", "left_anti")
        # Gathered by day, so a micro-batch writes few files whatever the number of its tasks.
        fresh.select(*CHANGE_COLUMNS, "event_day").hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(
            f"{root}/events/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    return _stored_events(spark, root).select(*CHANGE_COLUMNS)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered event, replays included, as archived by ``ingest``."""
    return spark.read.parquet(f"{root}/archive").select(*CHANGE_COLUMNS)


def window_counts(stream: DataFrame, root: str, size: str = "15 minutes") -> DataFrame:
    """Distinct events per tumbling window of updated_at and event type, late ones included.

    Replays are dropped by event_id in streaming state (RocksDB, on disk); no
    watermark is set, so no late event is discarded. The complete result is
    rewritten after each micro-batch.
    """
    spark = stream.sparkSession
    counts = (stream.dropDuplicates(["event_id"])
              .groupBy(F.window("updated_at", size).alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "event_type", "events"))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/counts")

    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB)
    try:
        _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), f"{root}/_checkpoint")
    finally:
        # The query records its provider in the checkpoint; the caller's session gets its own back.
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    return spark.read.parquet(f"{root}/counts")


def refresh_marts(extract: DataFrame, stream: DataFrame, root: str) -> DataFrame:
    """Keep the appointment, patient and clinic marts current from the change stream.

    Each micro-batch is merged into the appointment state; the marts are
    refreshed for the keys it touched before the state is published, so a
    replayed micro-batch is recognised by its batch ID and changes nothing.
    """
    spark = extract.sparkSession
    target = IncrementalAppointments(spark, f"{root}/appointments_state")
    state = target.load(extract)
    mart = MartRefresher(spark, f"{root}/appointments_mart", target.table.record()["width"])
    patients = PatientSummaryRefresher(spark, f"{root}/patient_summary")
    clinics = ClinicSummaryRefresher(spark, f"{root}/clinic_summary")
    built = mart.build(state)
    patients.build(state, built)
    clinics.build(state, built)

    def refresh(old: DataFrame, new: DataFrame, state: DataFrame) -> None:
        fresh = mart.refresh(old, new, state)
        patients.refresh(old, new, state, fresh)
        clinics.refresh(old, new, fresh)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            target.apply(df, {f"stream-{batch_id}": ""}, on_merged=refresh)
        finally:
            df.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    for table in (target.table, mart.table, patients.table, clinics.table):
        table.drop_superseded()
    return mart.table.read()
