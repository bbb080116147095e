"""Patients who come back, answered for any periods from small daily summaries.

A summary holds a clinic's visits of one day and a theta sketch of its
patients. Sketches of several days can be united and intersected, so no visit
is read again. Up to 2^LG_ENTRIES patients a sketch is exact; beyond that its
size stays the same and its counts have a relative error of about 0.3 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_ENTRIES = 17


def daily_patients(appts: DataFrame) -> DataFrame:
    """(clinic_name, day, visits, patients): one summary of limited size per clinic and day."""
    return appts.groupBy("clinic_name", F.to_date("appointment_at").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.theta_sketch_agg("patient_id", F.lit(LG_ENTRIES)).alias("patients"))


def returning_patients(summaries: DataFrame, days: int = 56, min_visits: int = 50) -> DataFrame:
    """Per clinic and Monday: patients of the ``days`` before it, of the ``days`` before those, and of both.

    Clinics with fewer than ``min_visits`` visits in all are left out, and so
    are Mondays without a visit in the recent period.
    """
    clinics = summaries.groupBy("clinic_name").agg(F.sum("visits").alias("all")).where(F.col("all") >= min_visits)
    mondays = F.sequence(F.next_day("day", "Mon"), F.date_add("day", 2 * days), F.expr("INTERVAL 7 DAYS"))
    placed = summaries.join(clinics, "clinic_name", "left_semi").select("*", F.explode(mondays).alias("week_start"))
    recent = F.col("week_start") <= F.date_add("day", days)
    periods = placed.groupBy("clinic_name", "week_start").agg(
        F.sum(F.when(recent, F.col("visits"))).alias("visits"),
        F.theta_union_agg(F.when(recent, F.col("patients")), F.lit(LG_ENTRIES)).alias("recent"),
        F.theta_union_agg(F.when(~recent, F.col("patients")), F.lit(LG_ENTRIES)).alias("earlier"))
    return periods.where("visits IS NOT NULL").select(
        "clinic_name", "week_start", "visits", F.theta_sketch_estimate("recent").alias("recent_patients"),
        F.theta_sketch_estimate("earlier").alias("earlier_patients"),
        F.theta_sketch_estimate(F.theta_intersection("recent", "earlier")).alias("returning_patients"))
