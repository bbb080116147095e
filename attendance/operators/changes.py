"""Change-feed operators: replays, newest versions, merges and feed monitoring.

A version of an appointment is ordered by ``updated_at`` then ``event_id``;
rows of the initial extract carry neither and so are older than every
change. "Newest wins" is a maximum, so merging batches in any grouping or
order, or merging a batch twice, gives the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions import count_if
from attendance.operators.touched import split_by_keys
from attendance.schemas import CHANGE_COLUMNS, SOURCE_COLUMNS

# Columns of the merged appointment state: the source columns, the version
# order and the soft-delete flag (kept as a tombstone so a late, older event
# can never bring a cancelled appointment back).
# The load date tells which versions a corrected delivery takes back.
STATE_COLUMNS = [*SOURCE_COLUMNS, "created_at", "updated_at", "event_id", "is_deleted", "load_date"]
CURRENT_COLUMNS = [*SOURCE_COLUMNS, "created_at", "updated_at"]


def collapse_replays(changes: DataFrame) -> DataFrame:
    """One row per event_id; replays are identical, so any copy will do.

    The aggregation combines map-side, so an event delivered very many times
    never gathers in one task.
    """
    return changes.dropDuplicates(["event_id"])


def version_order() -> F.Column:
    return F.struct(F.col("updated_at"), F.col("event_id"))


def newest_versions(versions: DataFrame, cols: list[str]) -> DataFrame:
    """The newest version per AppointmentID (greatest updated_at, then event_id)."""
    newest = F.max_by(F.struct(*[c for c in cols if c != "AppointmentID"]), version_order())
    return versions.groupBy("AppointmentID").agg(newest.alias("_v")).select(
        "AppointmentID", *[F.col(f"_v.{c}").alias(c) for c in cols if c != "AppointmentID"])


def apply_soft_deletes(changes: DataFrame) -> DataFrame:
    """Appointments whose newest version is a cancellation, with that version's event and time."""
    newest = newest_versions(changes, ["AppointmentID", "event_id", "updated_at", "is_deleted"])
    return newest.where(F.col("is_deleted")).select("AppointmentID", "event_id", "updated_at")


def changes_since(changes: DataFrame, target_until: str) -> DataFrame:
    """Events newer than the target's high-water mark.

    The target holds the events landed up to ``target_until``; its mark is
    their greatest updated_at, found by a scalar subquery.
    """
    mark = changes.where(F.col("load_date") <= F.lit(target_until).cast("date")).agg(
        F.max("updated_at")).scalar()
    fresh = (F.col("load_date") > F.lit(target_until).cast("date")) & (
        mark.isNull() | (F.col("updated_at") > mark))
    return collapse_replays(changes.where(fresh)).select(*CHANGE_COLUMNS)


def extract_versions(extract: DataFrame) -> DataFrame:
    """Rows of the initial extract as state versions older than every change."""
    return extract.select(*SOURCE_COLUMNS, F.lit(None).cast("timestamp").alias("created_at"),
                          F.lit(None).cast("timestamp").alias("updated_at"),
                          F.lit(None).cast("long").alias("event_id"), F.lit(False).alias("is_deleted"),
                          F.lit(None).cast("date").alias("load_date"))


def change_versions(changes: DataFrame) -> DataFrame:
    """Change events as state versions; replays stay, since the newest version is the same with them."""
    return changes.select(*STATE_COLUMNS)


def merge_versions(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of versions into state rows; per appointment the newest version wins.

    One aggregation, so one shuffle; the caller passes only the part of the
    state that the batch may touch.
    """
    return newest_versions(state.unionByName(batch.select(*STATE_COLUMNS)), STATE_COLUMNS).select(*STATE_COLUMNS)


def content_digest(rows: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """Row count and digest of the rows of each group, whatever their order; copies count.

    Two 64-bit hashes of every row are summed. A missing value is hashed as
    such, so it differs from a shifted neighbour.
    """
    values = [F.col(c) for c in columns]
    values += [c.isNull() for c in values]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                 F.coalesce(F.concat_ws("/", *sums), F.lit("")).alias("digest"))


def current_appointments(state: DataFrame) -> DataFrame:
    """The live appointments of a state: tombstones removed, bookkeeping columns dropped."""
    return state.where(~F.col("is_deleted")).select(*CURRENT_COLUMNS)


def rebuild_state(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """The state built from all inputs at once: newest version per appointment."""
    versions = extract_versions(extract).unionByName(change_versions(changes))
    return newest_versions(versions, STATE_COLUMNS).select(*STATE_COLUMNS)


def rebuild_in_order(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """The same state as ``rebuild_state``, lying in ranges of AppointmentID; all rows are shuffled once.

    Changes are combined first, so an event delivered very many times never gathers in one task.
    """
    newest = newest_versions(change_versions(changes), STATE_COLUMNS).select(*STATE_COLUMNS)
    versions = extract_versions(extract).unionByName(newest).repartitionByRange("AppointmentID")
    return newest_versions(versions, STATE_COLUMNS).select(*STATE_COLUMNS)


def appointment_history(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each appointment with its period of validity and the source columns it changed.

    The extract row comes first, then the change events by updated_at and
    event_id, replays once. ``valid_to`` is the next version's start, NULL for
    the newest. A version's neighbours are found by a window over one
    appointment, whose versions are few beside the table.
    """
    versions = extract_versions(extract).unionByName(change_versions(collapse_replays(changes)))
    order = Window.partitionBy("AppointmentID").orderBy(F.col("updated_at").asc_nulls_first(), F.col("event_id").asc_nulls_first())
    before = F.lag(F.struct(*SOURCE_COLUMNS)).over(order)
    placed = versions.select("*", F.row_number().over(order).alias("version_no"), before.alias("_before"),
                             F.lead("updated_at").over(order).alias("valid_to"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(SOURCE_COLUMNS)]))
    return placed.select(
        "AppointmentID", "version_no", "event_id", F.col("updated_at").alias("valid_from"), "valid_to", "is_deleted",
        F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
        *[c for c in SOURCE_COLUMNS if c != "AppointmentID"])


def figure_revisions(extract: DataFrame, changes: DataFrame, model: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each load date after which a clinic's quarterly visits or no-shows moved, with the figures before and after.

    ``model`` makes mart rows of raw rows, one by one. An appointment counts
    in the figures as its newest version landed so far; only load dates that
    change this version add to the figures of the old and the new group.
    """
    figures = F.struct("clinic_name", "year", "quarter", F.col("no_show").cast("long").alias("missed"))
    start = model(extract).select("appointment_id", figures.alias("figure"))
    events = collapse_replays(changes)
    # Modelled under its event_id, each version finds its own mart row again.
    modelled = model(events.withColumn("AppointmentID", F.col("event_id"))).select(
        F.col("appointment_id").alias("event_id"), figures.alias("figure"))
    rank = F.struct("updated_at", "event_id").alias("rank")
    landed = events.select("event_id", F.col("AppointmentID").alias("appointment_id"), "load_date", "is_deleted", rank).join(
        modelled, "event_id", "left").withColumn("figure", F.when(~F.col("is_deleted"), F.col("figure")))
    daily = landed.groupBy("appointment_id", "load_date").agg(F.max_by(F.struct("rank", "figure"), "rank").alias("v"))
    own = Window.partitionBy("appointment_id").orderBy("load_date")
    newest = daily.select("appointment_id", "load_date", F.max_by("v", "v.rank").over(
        own.rowsBetween(Window.unboundedPreceding, 0)).alias("v"))
    moved = newest.join(start.withColumnRenamed("figure", "first"), "appointment_id", "left").select(
        "load_date", F.col("v.figure").alias("new"), F.when(F.row_number().over(own) == 1, F.col("first")).otherwise(
            F.lag("v.figure").over(own)).alias("old")).where(~F.col("new").eqNullSafe(F.col("old")))
    steps = start.select(F.lit(None).cast("date").alias("load_date"), F.lit(1).alias("sign"), "figure").unionByName(
        moved.select("load_date", F.lit(1).alias("sign"), F.col("new").alias("figure"))).unionByName(
        moved.select("load_date", F.lit(-1).alias("sign"), F.col("old").alias("figure"))).where("figure IS NOT NULL")
    group = ["clinic_name", "year", "quarter"]
    sums = steps.groupBy(*[F.col(f"figure.{c}").alias(c) for c in group], "load_date").agg(
        F.sum("sign").alias("d_visits"), F.sum(F.col("sign") * F.col("figure.missed")).alias("d_no_shows"))
    # One row per group and load date reaches this window.
    upto = Window.partitionBy(*group).orderBy(F.col("load_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = sums.select("*", F.sum("d_visits").over(upto).alias("visits"), F.sum("d_no_shows").over(upto).alias("no_shows"))
    return totals.where("load_date IS NOT NULL AND (d_visits <> 0 OR d_no_shows <> 0)").select(
        *group, "load_date", (F.col("visits") - F.col("d_visits")).alias("visits_before"), "visits",
        (F.col("no_shows") - F.col("d_no_shows")).alias("no_shows_before"), "no_shows")


def merged_raw(state: DataFrame, file_rows: DataFrame) -> DataFrame:
    """One raw row per appointment from the merged state and the rows of delivered extract files.

    The newest change event decides, and a cancelled appointment has no row.
    Without one the last file row does (greatest file name, then line), then
    the extract row. File rows that lack an AppointmentID all stay. ``state``
    has one row per appointment; those that no file names are passed on as they lie.
    """
    nothing = F.lit(None)
    filed_ids = file_rows.where("AppointmentID IS NOT NULL").select("AppointmentID").distinct()
    named, others = split_by_keys(state, "AppointmentID", filed_ids)
    known = named.select(
        "AppointmentID", F.struct(*SOURCE_COLUMNS, "is_deleted").alias("row"),
        F.struct(F.col("event_id").isNotNull().alias("changed"), F.lit(False).alias("filed"),
                 nothing.cast("string").alias("file_name"), nothing.cast("long").alias("line_no")).alias("rank"))
    filed = file_rows.select(
        "AppointmentID", F.struct(*SOURCE_COLUMNS, F.lit(False).alias("is_deleted")).alias("row"),
        F.struct(F.lit(False).alias("changed"), F.lit(True).alias("filed"), "file_name", "line_no").alias("rank"))
    last = known.unionByName(filed.where("AppointmentID IS NOT NULL")).groupBy("AppointmentID").agg(
        F.max_by("row", "rank").alias("row"))
    unnamed = filed.where("AppointmentID IS NULL").select("AppointmentID", "row")
    merged = last.unionByName(unnamed).where("NOT row.is_deleted").select("row.*").drop("is_deleted")
    return others.where("NOT is_deleted").select(*merged.columns).unionByName(merged)


def attribute_drift(earlier: DataFrame, later: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per key found in both tables and attribute that differs, with both values as text.

    A missing value differs from any other, and two missing ones are equal.
    """
    both = earlier.select(key, F.struct(*attributes).alias("old")).join(
        later.select(key, F.struct(*attributes).alias("new")), key)
    pairs = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(key, F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"old.{a}").cast("string").alias("old_value"),
                 F.col(f"new.{a}").cast("string").alias("new_value")) for a in attributes])))
    return pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def change_mix(changes: DataFrame) -> DataFrame:
    """Per load date: new appointments, changes to existing ones, and cancellations."""
    events = collapse_replays(changes)
    new = F.col("created_at") == F.col("updated_at")
    agg = events.groupBy("load_date").agg(count_if(new).alias("new_rows"), count_if(~new).alias("changed_rows"),
                                          count_if(F.col("is_deleted")).alias("deleted_rows"))
    return agg.withColumn("total_rows", F.col("new_rows") + F.col("changed_rows")).orderBy("load_date")


def source_freshness(changes: DataFrame, now: str, warn_hours: float = 12, error_hours: float = 25) -> DataFrame:
    """Age of the newest updated_at against warn and error limits."""
    newest = changes.agg(F.max("updated_at").alias("max_updated_at"))
    now_us = F.unix_micros(F.to_timestamp(F.lit(now)))
    age = (now_us - F.unix_micros(F.col("max_updated_at"))) / F.lit(3_600_000_000.0)
    status = F.when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass")
    return newest.select("max_updated_at", age.alias("age_hours"), status.alias("status"))


def load_volume_anomaly(changes: DataFrame, window: int = 7, ratio: float = 0.5) -> DataFrame:
    """Daily events per feed against the mean of the ``window`` preceding days.

    Every day from a feed's first to last load date appears (0 when nothing
    landed); the trailing mean needs ``window`` full preceding days.
    """
    events = collapse_replays(changes)
    daily = events.groupBy("source_feed", "load_date").agg(F.count(F.lit(1)).alias("rows"))
    span = daily.groupBy("source_feed").agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi"))
    days = span.select("source_feed", F.explode(F.sequence("lo", "hi")).alias("load_date"))
    grid = days.join(daily, ["source_feed", "load_date"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    # Rows per feed are its days, so this window stays small.
    w = Window.partitionBy("source_feed").orderBy("load_date").rowsBetween(-window, -1)
    mean = F.when(F.count(F.lit(1)).over(w) == window, F.avg("rows").over(w))
    out = grid.withColumn("trailing_mean", mean)
    return out.withColumn("is_anomaly", F.coalesce(F.col("rows") < F.lit(ratio) * F.col("trailing_mean"),
                                                   F.lit(False))).orderBy("source_feed", "load_date")


def failed_or_missing_loads(load_log: DataFrame) -> DataFrame:
    """Feed-days without a succeeded run: 'missing' (no run), 'partial' or 'failed'."""
    lo = load_log.agg(F.min("load_date")).scalar()
    hi = load_log.agg(F.max("load_date")).scalar()
    feeds = load_log.select("source_feed").distinct()
    days = feeds.select("source_feed", F.explode(F.sequence(lo, hi)).alias("load_date"))
    runs = load_log.groupBy("source_feed", "load_date").agg(
        F.count(F.lit(1)).alias("runs"), F.max(F.col("status") == "succeeded").alias("ok"),
        F.max(F.col("status") == "partial").alias("partial"))
    grid = days.join(runs, ["source_feed", "load_date"], "left")
    outcome = (F.when(F.col("runs").isNull(), "missing").when(F.col("partial"), "partial").otherwise("failed"))
    return grid.where(~F.coalesce(F.col("ok"), F.lit(False))).select(
        "source_feed", "load_date", outcome.alias("outcome"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs")).orderBy("source_feed", "load_date")
