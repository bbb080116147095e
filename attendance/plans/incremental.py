"""Incremental maintenance of the appointment state and the marts built on it.

A ``RawZone`` holds what each load date delivered. ``IncrementalAppointments``
merges load dates that are new or were sent again with other rows into a state
kept in ranges of AppointmentID. Each merge writes the ranges it touches as a
new snapshot and records the load dates it holds, so:

* an empty target means a full load from the extract;
* a stopped run resumes from the last commit without loss or double apply;
* a load date that comes again unchanged is skipped; one with corrections
  replaces what the state took from it before.

``MartRefresher``, ``PatientSummaryRefresher`` and ``ClinicSummaryRefresher``
keep the appointment, patient and clinic marts current by recomputing only
the appointments, patients and clinics a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.operators import changes as ch
from attendance.operators import marts
from attendance.operators.cleanse import flagged_appointments, repair_patient_id, stage
from attendance.operators.touched import all_distinct, split_by_keys, with_keys
from attendance.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA
from attendance.sources.snapshots import PartedTable, SnapshotTable, lies_by_part

IDS_PER_RANGE = 10_000_000   # appointment IDs rise with booking time, so a day's changes touch few ranges
MOST_RANGES = 50_000         # of the first load; wider ranges are used for IDs that lie far apart


def mart_from_state(state: DataFrame) -> DataFrame:
    """The appointment mart of a state, staged, flagged and filtered as a full build does."""
    raw = ch.current_appointments(state).select(*ch.SOURCE_COLUMNS)
    return marts.appointments(flagged_appointments(stage(raw)), marts.date_spine(state.sparkSession),
                              marts.calendar_days())


class RawZone:
    """Every delivered change event by load date, under ``root``, with a lasting record of each load date.

    Landing replaces the load dates it brings and touches no other. A load
    date that holds the same rows already, in any order, isn't written again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartedTable(spark, root)

    def held(self) -> dict[str, list]:
        """Row count and digest of every load date held."""
        return self.table.record().get("loads", {})

    def land(self, changes: DataFrame) -> dict[str, str]:
        """Land a delivery and tell what it did to each load date now held.

        'added', 'corrected' (sent again with other rows), 'repeated' (with
        the same rows) or 'kept' (not sent).
        """
        # One row per load date reaches the driver.
        sent = {str(r["load_date"]): [r["rows"], r["digest"]] for r in
                ch.content_digest(changes, CHANGE_COLUMNS, ["load_date"]).collect()}
        held = self.held()
        actions = {d: "kept" for d in held} | {
            d: "added" if d not in held else "repeated" if held[d] == load else "corrected" for d, load in sent.items()}
        fresh = [d for d, action in actions.items() if action in ("added", "corrected")]
        if fresh or not self.table.record():
            rows = load_dates(changes.select(*CHANGE_COLUMNS), fresh)
            # A feed written day by day lies by load date already.
            settled = lies_by_part(rows, F.col("load_date"))
            self.table.publish(self.table.stage(None if settled else rows, F.col("load_date"), fresh,
                                                rows if settled else None), {
                "loads": held | sent, "corrections": self.corrections() + ("corrected" in actions.values())})
        return actions

    def corrections(self) -> int:
        """How many deliveries so far replaced rows that were held."""
        return self.table.record().get("corrections", 0)

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """The events held, or those of some load dates, as delivered."""
        if not self.table.record():
            return self.table.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.table.read(parts=dates)


class IncrementalAppointments:
    """The merged appointment state under ``root``."""

    def __init__(self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark = spark
        self.table = PartedTable(spark, root)
        self.ids_per_range = ids_per_range

    def state(self) -> DataFrame:
        return self.table.read()

    def applied(self) -> dict[str, str]:
        """What has been merged: load dates, each with the digest of its rows, or stream batches."""
        return self.table.record().get("applied", {})

    def _range(self, width: int) -> F.Column:
        return F.floor(F.col("AppointmentID") / F.lit(width))

    def load(self, extract: DataFrame, batch: DataFrame | None = None, applied: dict[str, str] | None = None
             ) -> DataFrame:
        """Full load of an empty target from the extract, folding in a first batch if given."""
        if self.table.latest() is not None:
            return self.state()
        low, high = extract.agg(F.min("AppointmentID"), F.max("AppointmentID")).first()
        width = max(self.ids_per_range, ((high or 0) - (low or 0)) // MOST_RANGES)
        if batch is None:
            version = self.table.stage(ch.extract_versions(extract), self._range(width))
        else:
            merged, others = extract, None
            if lies_by_part(extract, self._range(width)) and all_distinct(extract, "AppointmentID"):
                # Only appointments that the batch may touch are shuffled; the others are copied as they lie.
                merged, others = split_by_keys(extract, "AppointmentID", batch.select("AppointmentID"))
            state = ch.rebuild_in_order(merged, batch)
            version = self.table.stage(None, self._range(width), settled=state if others is None else
                                       ch.extract_versions(others).unionByName(state))
        return self.table.publish(version, {"applied": applied or {}, "width": width})

    def apply(self, batch: DataFrame, tags: dict[str, str], on_merged=None, taken_back: list[str] | None = None,
              others: DataFrame | None = None) -> DataFrame:
        """Merge one batch of change events recorded under ``tags``; returns the state.

        A batch whose tags were all applied already is skipped. What the state
        took from the load dates in ``taken_back`` is dropped first: those
        appointments get the newest of the versions in ``others`` and the batch.

        ``on_merged(old, new, state)`` gets the rows of the touched
        appointments before and after, and the whole new state. It runs after
        that is written but before it is published, so marts refreshed there
        are never behind a published state; a stop in between replays the batch.
        """
        record = self.table.record()
        done = record["applied"]
        if all(done.get(t) == digest for t, digest in tags.items()):
            return self.state()
        versions = ch.change_versions(batch)
        keys = versions.select("AppointmentID")
        stale = F.lit(False)
        if taken_back:
            stale = F.coalesce(F.col("load_date").isin(_dates(taken_back)), F.lit(False))
            lost = self.state().where(stale).select("AppointmentID")
            versions = versions.unionByName(others.join(lost, "AppointmentID", "left_semi"))
            keys = keys.unionByName(lost)
        # The keys are read several times below; keep them while this merge runs.
        keys = keys.distinct().persist()
        try:
            place = self._range(record["width"])
            ranges = [str(r[0]) for r in keys.select(place).distinct().collect()]
            before = self.table.read(parts=ranges)
            # Only appointments that the batch may touch are shuffled; the others are copied as they lie.
            touched, others_held = split_by_keys(before, "AppointmentID", keys)
            version = self.table.stage(ch.merge_versions(touched.where(~stale), versions), place, ranges, others_held)
            if on_merged is not None:
                on_merged(touched.join(keys, "AppointmentID", "left_semi"),
                          with_keys(self.table.read_staged(version, ranges), "AppointmentID", keys),
                          self.table.read_staged(version))
            return self.table.publish(version, {"applied": done | tags, "width": record["width"]})
        finally:
            keys.unpersist()

    def run(self, extract: DataFrame, zone: RawZone, dates_per_batch: int | None = None, on_loaded=None, on_merged=None
            ) -> DataFrame:
        """Full load when empty, then every load date of the zone that is new or corrected; returns the state.

        The full load of an empty target takes in the first batch of load
        dates. ``on_loaded(state)`` runs before any further batch.
        """
        held = {d: digest for d, (_, digest) in zone.held().items()}
        applied = self.applied()
        pending = batches_of(sorted(d for d in held if applied.get(d) != held[d]), dates_per_batch)
        if self.table.latest() is None:
            first = pending.pop(0) if pending else []
            self.load(extract, zone.read(first) if first else None, {d: held[d] for d in first})
        if on_loaded is not None:
            on_loaded(self.state())
        for group in pending:
            corrected = [d for d in group if d in applied]
            others = None
            if corrected:
                others = ch.extract_versions(extract).unionByName(
                    ch.change_versions(zone.read([d for d in held if d not in group])))
            self.apply(zone.read(group), {d: held[d] for d in group}, on_merged, corrected, others)
        self.table.drop_superseded()
        return self.state()


def batches_of(dates: list[str], size: int | None) -> list[list[str]]:
    """Consecutive groups of at most ``size`` load dates (all in one group when None)."""
    step = size or max(len(dates), 1)
    return [dates[i:i + step] for i in range(0, len(dates), step)]


def _dates(dates: list[str]) -> list[F.Column]:
    return [F.lit(d).cast("date") for d in dates]


def load_dates(changes: DataFrame, dates: list[str]) -> DataFrame:
    """The events landed on the given load dates."""
    return changes.where(F.col("load_date").isin(_dates(dates)))


class PatientSummaryRefresher:
    """The patient mart under ``root``, refreshed for the patients each batch touches.

    One row per patient is short beside their visits, and a day's changes
    fall on patients of every age, so each refresh writes a whole snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, root)

    def build(self, state: DataFrame, mart: DataFrame | None = None) -> DataFrame:
        if self.table.latest() is not None:
            return self.table.read()
        source = mart if mart is not None else mart_from_state(state)
        return self.table.commit(marts.patient_summary(source), {})

    def refresh(self, old: DataFrame, new: DataFrame, state: DataFrame, mart: DataFrame | None = None) -> DataFrame:
        """Replace the rows of touched patients with ones recomputed from the new state.

        Those are the patients of the touched appointments, before and after.
        ``mart`` is the already refreshed appointment mart, when there is one;
        otherwise only the touched patients' visits are re-modelled.
        """
        current = self.table.read()
        repaired = repair_patient_id(F.col("PatientId")).alias("patient_id")
        touched = old.select(repaired).unionByName(new.select(repaired)).distinct().persist()
        try:
            if mart is None:
                # Every visit of a touched patient is needed, not only the touched visits.
                named = state.withColumn("patient_id", repair_patient_id(F.col("PatientId")))
                mart = mart_from_state(split_by_keys(named, "patient_id", touched)[0].drop("patient_id"))
                visits = mart.join(touched, "patient_id", "left_semi")
            else:
                visits = with_keys(mart, "patient_id", touched)
            unsure, kept = split_by_keys(current, "patient_id", touched)
            return self.table.commit(kept.unionByName(unsure.join(touched, "patient_id", "left_anti")).unionByName(
                marts.patient_summary(visits)), {})
        finally:
            touched.unpersist()


class MartRefresher:
    """The appointment mart under ``root``, refreshed for the appointments each batch touches.

    It is kept in the same ranges of appointment IDs as the state, and only touched ranges are written.
    """

    def __init__(self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.table = PartedTable(spark, root)
        self.range = F.floor(F.col("appointment_id") / F.lit(ids_per_range))

    def build(self, state: DataFrame) -> DataFrame:
        if self.table.latest() is not None:
            return self.table.read()
        # The state lies in the same ranges.
        return self.table.publish(self.table.stage(None, self.range, settled=mart_from_state(state)), {})

    def refresh(self, old: DataFrame, new: DataFrame, state: DataFrame) -> DataFrame:
        """Replace the rows of touched appointments; those cancelled or turned invalid drop out."""
        keys = old.select("AppointmentID").unionByName(new.select("AppointmentID")).distinct().withColumnRenamed(
            "AppointmentID", "appointment_id").persist()
        try:
            ranges = [str(r[0]) for r in keys.select(self.range).distinct().collect()]
            unsure, kept = split_by_keys(self.table.read(parts=ranges), "appointment_id", keys)
            fresh = unsure.join(keys, "appointment_id", "left_anti").unionByName(mart_from_state(new))
            return self.table.publish(self.table.stage(fresh, self.range, ranges, kept), {})
        finally:
            keys.unpersist()


class ClinicSummaryRefresher:
    """The clinic mart under ``root``, refreshed for the clinics each batch touches."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, root)

    def build(self, state: DataFrame, mart: DataFrame | None = None) -> DataFrame:
        if self.table.latest() is not None:
            return self.table.read()
        source = mart if mart is not None else mart_from_state(state)
        return self.table.commit(marts.clinic_summary(source), {})

    def refresh(self, old: DataFrame, new: DataFrame, mart: DataFrame) -> DataFrame:
        """Replace the rows of touched clinics with ones recomputed from the refreshed appointment mart."""
        current = self.table.read()
        clinics = old.select("Clinic").unionByName(new.select("Clinic")).distinct().withColumnRenamed(
            "Clinic", "clinic_name")
        fresh = marts.clinic_summary(mart.join(clinics, "clinic_name", "left_semi"))
        kept = current.join(clinics, "clinic_name", "left_anti")
        return self.table.commit(kept.unionByName(fresh), {})
