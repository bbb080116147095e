"""Visit sequences: gaps between visits, attribute drift and outcome transitions.

A patient's visits are ordered by appointment day, then appointment ID, with
missing days last. Instead of a window over every visit of a patient (one
task per patient, however many visits it holds), visits are first reduced to
one row per patient and day, keeping the day's first and last visit; the
``lag`` windows then run over days, whose number per patient is bounded by
the calendar rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions import any_changed, count_if, pct
from attendance.functions.buckets import GAP_EDGES
from attendance.operators.profile import histogram
from attendance.operators.ranking import number_rows

DRIFT_ATTRIBUTES = ["Age", "LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder", "Disability"]
TRANSITION_ATTRIBUTES = ["LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder", "Disability",
                         "Gender"]


def visit_order() -> F.Column:
    """Sort key of a visit within a patient: day (missing last), then appointment ID."""
    return F.struct(F.col("AppointmentDay").isNull(), F.col("AppointmentDay"), F.col("AppointmentID"))


def patient_days(raw: DataFrame, cols: list[str]) -> DataFrame:
    """One row per patient and appointment day: visits that day, and its first and last visit."""
    keep = ["AppointmentID", "NoShow", *cols]
    return raw.groupBy("PatientId", F.to_date("AppointmentDay").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min_by(F.struct(*keep), F.col("AppointmentID")).alias("first"),
        F.max_by(F.struct(*keep), F.col("AppointmentID")).alias("last"))


def visit_interval_by_frequency(raw: DataFrame) -> DataFrame:
    """Mean days between consecutive visits per patient, summarised by visit count.

    Consecutive gaps sum to last − first, so the mean gap is (last − first) ÷ (n − 1).
    """
    dated = raw.where(F.col("AppointmentDay").isNotNull())
    pts = dated.groupBy("PatientId").agg(F.count(F.lit(1)).alias("visits"),
                                         F.min("AppointmentDay").alias("_f"),
                                         F.max("AppointmentDay").alias("_l"))
    pts = pts.where(F.col("visits") >= 2).withColumn(
        "mean_gap", F.datediff(F.to_date("_l"), F.to_date("_f")) / (F.col("visits") - 1))
    return pts.groupBy("visits").agg(F.count(F.lit(1)).alias("patients"),
                                     F.avg("mean_gap").alias("mean_of_mean_gaps")).orderBy("visits")


def visit_gaps(raw: DataFrame) -> DataFrame:
    """Whole-day gaps from each visit to the one before it, as (gap, times) rows.

    Extra visits on a day are gaps of 0; the first visit of a day follows the
    previous visit day.
    """
    days = raw.where(F.col("AppointmentDay").isNotNull()).groupBy(
        "PatientId", F.to_date("AppointmentDay").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("PatientId").orderBy("day")
    days = days.withColumn("prev_day", F.lag("day").over(w))
    return days.select(F.inline(F.array(
        F.struct(F.datediff("day", "prev_day").alias("gap"),
                 F.when(F.col("prev_day").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("times")),
        F.struct(F.lit(0).alias("gap"), (F.col("visits") - 1).cast("int").alias("times")))))


def visit_gap_histogram(raw: DataFrame, bins: int = 40) -> DataFrame:
    """Histogram of whole-day gaps between consecutive visits in equal bins."""
    return histogram(visit_gaps(raw), "gap", bins, count_name="gaps", weight="times")


def two_visit_drift(raw: DataFrame) -> DataFrame:
    """For patients with exactly two visits, how often and which attributes differ.

    Exactly-two-visit patients are found and paired in one aggregation, so no
    window or join is needed.
    """
    keep = ["NoShow", *DRIFT_ATTRIBUTES]
    pts = raw.groupBy("PatientId").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct(*keep), visit_order()).alias("a"),
        F.max_by(F.struct(*keep), visit_order()).alias("b")).where(F.col("n") == 2)
    pattern = (F.when((F.col("a.NoShow") == "No") & (F.col("b.NoShow") == "Yes"), "show_then_no_show")
               .when((F.col("a.NoShow") == "No") & (F.col("b.NoShow") == "No"), "show_then_show"))
    diffs = {c: ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in DRIFT_ATTRIBUTES}
    anyc = any_changed([(F.col(f"a.{c}"), F.col(f"b.{c}")) for c in DRIFT_ATTRIBUTES])
    agg = pts.where(pattern.isNotNull()).groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("patients"), count_if(anyc).alias("any_changed"),
        *[count_if(d).alias(f"c_{c}") for c, d in diffs.items()])
    return agg.select("pattern", F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col("patients").alias("patients"),
                 F.col(f"c_{c}").alias("changed"), F.col("any_changed").alias("any_changed"))
        for c in DRIFT_ATTRIBUTES])))


def visit_transitions(raw: DataFrame, min_visits: int = 3, min_gap: int = 20) -> DataFrame:
    """Adjacent visit pairs (no-show→show, show→show) more than ``min_gap`` days apart.

    A pair more than a day apart always joins the last visit of one day to the
    first visit of the next visit day, so pairs come from a ``lag`` over days.
    """
    days = patient_days(raw, TRANSITION_ATTRIBUTES)
    w_day = Window.partitionBy("PatientId").orderBy(F.asc_nulls_last("day"))
    w_pt = Window.partitionBy("PatientId")
    seq = days.select("PatientId", "day", "first",
                      F.lag("last").over(w_day).alias("prev"),
                      F.lag("day").over(w_day).alias("prev_day"),
                      F.sum("visits").over(w_pt).alias("n"))
    gap = F.datediff("day", "prev_day")
    pattern = (F.when((F.col("prev.NoShow") == "Yes") & (F.col("first.NoShow") == "No"), "no_show_then_show")
               .when((F.col("prev.NoShow") == "No") & (F.col("first.NoShow") == "No"), "show_then_show"))
    pairs = seq.where((F.col("n") >= min_visits) & (gap > min_gap) & pattern.isNotNull())
    change = any_changed([(F.col(f"prev.{c}"), F.col(f"first.{c}")) for c in TRANSITION_ATTRIBUTES])
    return pairs.select(
        "PatientId", F.col("prev.AppointmentID").alias("prev_appointment_id"),
        F.col("first.AppointmentID").alias("appointment_id"), pattern.alias("pattern"),
        F.col("prev_day").alias("prev_date"), F.col("day").alias("date"),
        gap.cast("int").alias("gap_days"), change.alias("any_change"))


def _gap_bucket(gap: F.Column, top: F.Column) -> F.Column:
    """Right-closed bucket on the fixed gap edges plus ``top``; NULL at or below the first edge."""
    edges = [F.lit(e) for e in GAP_EDGES] + [top]
    hi = F.least(*[F.when(e >= gap, e) for e in edges])
    lo = F.greatest(*[F.when(e < gap, e) for e in edges])
    return F.when(lo.isNotNull() & hi.isNotNull(),
                  F.concat((lo + 1).cast("string"), F.lit("–"), hi.cast("string"), F.lit("d")))


def transition_gap_summary(pairs: DataFrame) -> DataFrame:
    """Share of pairs with any attribute change, per pattern overall and per gap bucket."""
    # One row per pattern: a bounded broadcast.
    maxes = pairs.groupBy("pattern").agg(F.max("gap_days").alias("max_gap"))
    rows = pairs.join(F.broadcast(maxes), "pattern").withColumn(
        "bucket", _gap_bucket(F.col("gap_days"), F.col("max_gap") + 1))
    measures = [F.count(F.lit(1)).alias("pairs"), count_if(F.col("any_change")).alias("changed_pairs")]
    by_bucket = rows.groupBy("pattern", "bucket", "max_gap").agg(*measures)
    overall = rows.groupBy("pattern", "max_gap").agg(*measures).withColumn("bucket", F.lit("all"))
    out = by_bucket.unionByName(overall)
    return out.select("pattern", "bucket", "pairs", "changed_pairs",
                      pct(F.col("changed_pairs"), F.col("pairs")).alias("pct_changed"),
                      F.col("max_gap").cast("int").alias("max_gap"))


def busiest_patient_history(raw: DataFrame) -> DataFrame:
    """Every visit of the patient with the most visits (ties: smallest ID), in date order.

    Visits are numbered within their day and shifted by the earlier days'
    counts, so no single window has to hold all of the patient's visits.
    """
    counts = raw.groupBy("PatientId").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("PatientId")).limit(1).select("PatientId")
    # A one-row broadcast.
    rows = raw.join(F.broadcast(top), "PatientId", "left_semi").select(
        "PatientId", "AppointmentID", "AppointmentDay", "Clinic", "NoShow")
    numbered = number_rows(rows, "AppointmentDay", [F.col("AppointmentID").asc()])
    return numbered.select("position", "PatientId", "AppointmentID", "AppointmentDay", "Clinic",
                           "NoShow").orderBy("position")
