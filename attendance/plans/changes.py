"""Change-feed jobs: landing, incremental merge, refresh, replay and feed monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.operators import changes as ch
from attendance.operators import marts
from attendance.operators.cleanse import flagged_appointments, stage
from attendance.plans.incremental import IncrementalAppointments, PatientSummaryRefresher, RawZone
from attendance.schemas import PATIENT_ATTRIBUTES, SOURCE_COLUMNS
from attendance.session import files_tag, lasting_dir, warehouse_root
from attendance.sources.snapshots import SnapshotTable
from attendance.sources.storage import read_text, table_path, write_table, write_text
from attendance.sources.tables import read_changes, read_extract, read_load_log

# The incremental target in the examples holds events landed up to this day.
TARGET_UNTIL = "2016-07-31"
# Freshness is judged at this instant in the examples.
FRESHNESS_NOW = "2016-09-01T12:00:00Z"
# Load dates merged per batch by the incremental jobs.
DATES_PER_BATCH = 35


def lasting_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The place of a table that takes in one delivery to ``data_dir`` after the other.

    Only another extract starts such tables anew. Its digest is remembered for
    its files, so it is read once and not by every job.
    """
    remembered = f"{warehouse_root(spark)}/extract_digests/{files_tag(spark, f'{data_dir}/appointment_extract.parquet')}"
    digest = read_text(spark, remembered)
    if digest is None:
        rows = ch.content_digest(read_extract(spark, data_dir), SOURCE_COLUMNS, []).first()
        digest = f"{rows['rows']}/{rows['digest']}"
        write_text(spark, remembered, digest)
    return f"{lasting_dir(spark, data_dir, digest)}/{name}"


def landed_changes(spark: SparkSession, data_dir: str) -> RawZone:
    """The raw zone, with the change feed's newest delivery landed in it."""
    zone = RawZone(spark, lasting_path(spark, data_dir, "raw_zone"))
    zone.land(read_changes(spark, data_dir))
    return zone


def land_raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the change feed in the raw zone and return the zone's rows."""
    return landed_changes(spark, data_dir).read()


LAND_RAW_CHANGES_SQL = "SELECT * FROM appointment_changes"


def changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events newer than the high-water mark of a target holding events up to 2016-07-31."""
    return ch.changes_since(read_changes(spark, data_dir), TARGET_UNTIL)


EVENTS_CTE = "ev AS (SELECT DISTINCT ON (event_id) * FROM appointment_changes)"

CHANGES_SINCE_SQL = f"""WITH {EVENTS_CTE}
SELECT * FROM ev WHERE load_date > DATE '{TARGET_UNTIL}'
  AND updated_at > (SELECT max(updated_at) FROM ev WHERE load_date <= DATE '{TARGET_UNTIL}')"""


def apply_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments whose newest version in the feed is a cancellation."""
    return ch.apply_soft_deletes(read_changes(spark, data_dir))


APPLY_SOFT_DELETES_SQL = f"""WITH {EVENTS_CTE}
SELECT AppointmentID, event_id, updated_at FROM ev
QUALIFY row_number() OVER (PARTITION BY AppointmentID ORDER BY updated_at DESC, event_id DESC) = 1 AND is_deleted"""


def incremental_appointments_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current appointments after merging every new or corrected load date into the extract."""
    target = IncrementalAppointments(spark, lasting_path(spark, data_dir, "appointments_state"))
    return ch.current_appointments(
        target.run(read_extract(spark, data_dir), landed_changes(spark, data_dir), DATES_PER_BATCH))


CURRENT_STATE_CTE = f"""{EVENTS_CTE},
v AS (SELECT AppointmentID, PatientId, Clinic, Gender, Age, LowIncome, Hypertension, Diabetes, SubstanceUseDisorder,
             Disability, SMSReminder, ScheduledDay, AppointmentDay, NoShow, created_at, updated_at, event_id, is_deleted
      FROM ev
      UNION ALL
      SELECT *, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::BIGINT, FALSE FROM appointment_extract),
cur AS (SELECT * EXCLUDE (event_id, is_deleted) FROM v
        QUALIFY row_number() OVER (PARTITION BY AppointmentID
                                   ORDER BY updated_at DESC NULLS LAST, event_id DESC NULLS LAST) = 1
            AND NOT is_deleted)"""

INCREMENTAL_APPOINTMENTS_MERGE_SQL = f"WITH {CURRENT_STATE_CTE} SELECT * FROM cur"


def rebuild_from_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole raw zone over the extract and replace the current state table whole."""
    zone = landed_changes(spark, data_dir)
    current = ch.current_appointments(ch.rebuild_state(read_extract(spark, data_dir), zone.read()))
    return write_table(current, table_path(spark, data_dir, "current_appointments"))


REBUILD_FROM_RAW_ZONE_SQL = INCREMENTAL_APPOINTMENTS_MERGE_SQL


def refresh_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient mart kept current by recomputing only the patients each change batch touches."""
    root = lasting_path(spark, data_dir, "patient_refresh")
    target = IncrementalAppointments(spark, f"{root}/appointments_state")
    summary = PatientSummaryRefresher(spark, f"{root}/patient_summary")
    target.run(read_extract(spark, data_dir), landed_changes(spark, data_dir), DATES_PER_BATCH,
               on_loaded=summary.build, on_merged=summary.refresh)
    summary.table.drop_superseded()
    return summary.table.read()


def change_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: new appointments, changes and cancellations."""
    return ch.change_mix(read_changes(spark, data_dir))


CHANGE_MIX_SQL = f"""WITH {EVENTS_CTE}
SELECT load_date, coalesce(count_if(created_at = updated_at), 0) AS new_rows, coalesce(count_if(created_at != updated_at), 0) AS changed_rows,
       coalesce(count_if(is_deleted), 0) AS deleted_rows, count(*) AS total_rows FROM ev GROUP BY load_date ORDER BY load_date"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest updated_at at 2016-09-01 12:00 UTC, against 12 and 25 hours."""
    return ch.source_freshness(read_changes(spark, data_dir), FRESHNESS_NOW)


SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(updated_at) AS max_updated_at FROM appointment_changes)
SELECT max_updated_at, (epoch_us(TIMESTAMPTZ '2016-09-01 12:00:00+00') - epoch_us(max_updated_at)) / 3600e6 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2016-09-01 12:00:00+00') - epoch_us(max_updated_at)) / 3600e6 > 25 THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2016-09-01 12:00:00+00') - epoch_us(max_updated_at)) / 3600e6 > 12 THEN 'warn'
            ELSE 'pass' END AS status FROM m"""


def load_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads per feed far below their trailing seven-day mean."""
    return ch.load_volume_anomaly(read_changes(spark, data_dir))


LOAD_VOLUME_ANOMALY_SQL = f"""WITH {EVENTS_CTE},
d AS (SELECT source_feed, load_date, count(*) AS rows FROM ev GROUP BY ALL),
s AS (SELECT source_feed, min(load_date) AS lo, max(load_date) AS hi FROM d GROUP BY ALL),
g AS (SELECT source_feed, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS load_date FROM s),
x AS (SELECT g.source_feed, g.load_date, coalesce(d.rows, 0) AS rows FROM g LEFT JOIN d USING (source_feed, load_date)),
y AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(rows) OVER w END AS trailing_mean FROM x
      WINDOW w AS (PARTITION BY source_feed ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(rows < 0.5 * trailing_mean, FALSE) AS is_anomaly FROM y ORDER BY source_feed, load_date"""


def failed_or_missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-days whose extractor run never succeeded."""
    return ch.failed_or_missing_loads(read_load_log(spark, data_dir))


FAILED_OR_MISSING_LOADS_SQL = """
WITH f AS (SELECT DISTINCT source_feed FROM load_log),
g AS (SELECT f.source_feed, CAST(unnest(generate_series((SELECT min(load_date) FROM load_log),
                                                        (SELECT max(load_date) FROM load_log), INTERVAL 1 DAY)) AS DATE) AS load_date FROM f),
r AS (SELECT source_feed, load_date, count(*) AS runs, bool_or(status = 'succeeded') AS ok, bool_or(status = 'partial') AS partial
      FROM load_log GROUP BY ALL)
SELECT g.source_feed, g.load_date,
       CASE WHEN r.runs IS NULL THEN 'missing' WHEN r.partial THEN 'partial' ELSE 'failed' END AS outcome,
       coalesce(r.runs, 0) AS runs
FROM g LEFT JOIN r USING (source_feed, load_date) WHERE NOT coalesce(r.ok, FALSE) ORDER BY 1, 2"""


def appointment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each appointment with its period of validity and changed columns."""
    return ch.appointment_history(read_extract(spark, data_dir), read_changes(spark, data_dir))


def clinic_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load date after which a clinic's quarterly visits or no-shows moved, with both figures before and after."""
    def model(raw: DataFrame) -> DataFrame:
        return marts.appointments(flagged_appointments(stage(raw)), marts.date_spine(spark), marts.calendar_days())

    return ch.figure_revisions(read_extract(spark, data_dir), read_changes(spark, data_dir), model)


def patient_mart_drift(spark: SparkSession, data_dir: str, until: str = TARGET_UNTIL) -> DataFrame:
    """Patients whose latest attributes differ between the patient mart of load date ``until`` and today's.

    The earlier snapshot is pinned once the load dates up to ``until`` are
    merged, so later batches and their clean-up leave it as it was.
    """
    root = table_path(spark, data_dir, f"patient_drift/{until}")
    extract, changes = read_extract(spark, data_dir), read_changes(spark, data_dir)
    zone, target = RawZone(spark, f"{root}/raw_zone"), IncrementalAppointments(spark, f"{root}/appointments_state")
    summary = PatientSummaryRefresher(spark, f"{root}/patient_summary")
    if summary.table.pinned(until) is None:
        zone.land(changes.where(F.col("load_date") <= F.lit(until).cast("date")))
        target.run(extract, zone, on_loaded=summary.build, on_merged=summary.refresh)
        summary.table.pin(until)
    zone.land(changes)
    target.run(extract, zone, on_loaded=summary.build, on_merged=summary.refresh)
    summary.table.drop_superseded()
    return ch.attribute_drift(summary.table.read(summary.table.pinned(until)), summary.table.read(), "patient_id",
                              PATIENT_ATTRIBUTES)


DELIVERY_SCHEMA = "load_date date, action string, held_rows long, current_appointments long"


def deliver(extract: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Take a delivery of the change feed into the lasting tables under ``root`` and report on every load date held.

    A delivered load date replaces the rows held for it; one that comes again
    unchanged is skipped, and those not delivered stay. The tables are the raw
    zone, the merged state and ``current_appointments``. ``action`` is 'added',
    'corrected', 'repeated' or 'kept'; ``current_appointments`` counts the live
    appointments whose newest version came with that load date.
    """
    spark = extract.sparkSession
    zone, target = RawZone(spark, f"{root}/raw_zone"), IncrementalAppointments(spark, f"{root}/appointments_state")
    before = target.applied()
    zone.land(changes)
    sent = {str(r[0]) for r in changes.select("load_date").distinct().collect()}
    state = target.run(extract, zone)
    current = SnapshotTable(spark, f"{root}/current_appointments")
    current.commit(ch.current_appointments(state), {})
    # One row per load date reaches the driver.
    live = {str(r["load_date"]): r["count"] for r in
            state.where("NOT is_deleted AND load_date IS NOT NULL").groupBy("load_date").count().collect()}

    def action(date: str, digest: str) -> str:
        # Judged by what was merged before, so a delivery resumed after a stop is reported as the first try would have.
        if date not in sent:
            return "kept"
        return "added" if date not in before else "repeated" if before[date] == digest else "corrected"

    return spark.createDataFrame([(dt.date.fromisoformat(date), action(date, digest), rows, live.get(date, 0))
                                  for date, (rows, digest) in sorted(zone.held().items())], DELIVERY_SCHEMA)
