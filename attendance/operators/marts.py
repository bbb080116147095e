"""Calendar, the wide appointment mart and its patient, clinic and lead-time marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.functions import (calendar_columns, count_if, mart_lead_bucket, pct_rounded,
                                  round_half_away)
from attendance.schemas import CALENDAR_COLUMNS, MART_COLUMNS, PATIENT_ATTRIBUTES

CALENDAR_START = "2015-01-01"
CALENDAR_END = "2030-01-01"
# A calendar up to this many days is broadcast to the mart join; larger ones shuffle.
CALENDAR_BROADCAST_DAYS = 200_000


def calendar_days(start: str = CALENDAR_START, end: str = CALENDAR_END) -> int:
    """Rows of the calendar between two ISO dates, both included."""
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    days = calendar_days(start, end)
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    spine = spark.range(0, days, 1, numPartitions=1).select(d.alias("full_date"))
    cal = calendar_columns(F.col("full_date"))
    return spine.select("full_date", *[cal[c].alias(c) for c in CALENDAR_COLUMNS])


def clean_rows(flagged: DataFrame) -> DataFrame:
    """Rows where neither error flag is set; a NULL flag also drops the row."""
    return flagged.where(~F.col("lead_time_genuinely_negative") & ~F.col("age_invalid"))


def appointments(flagged: DataFrame, spine: DataFrame, spine_days: int) -> DataFrame:
    """The wide mart: clean rows joined to the calendar on the UTC appointment date.

    The calendar's size is known from its bounds, so it is broadcast only when
    it is small enough; appointments outside it drop out, as an inner join does.
    """
    cal = F.broadcast(spine) if spine_days <= CALENDAR_BROADCAST_DAYS else spine
    rows = clean_rows(flagged).withColumn("_appt_date", F.to_date("appointment_at"))
    joined = rows.join(cal, rows["_appt_date"] == cal["full_date"], "inner")
    return joined.select(
        "appointment_id", "no_show", (~F.col("no_show")).alias("is_utilized"),
        *[c for c in MART_COLUMNS if c not in ("appointment_id", "no_show", "is_utilized")],
    )


def latest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as one aggregation (no window).

    ``max_by`` combines map-side, so a key holding a large share of the rows
    never has to sit in one task.
    """
    latest = F.max_by(F.struct(*cols), F.struct(*order)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def latest_patient_attributes(appts: DataFrame) -> DataFrame:
    """The most recent mart row of each patient (ties: greatest appointment ID)."""
    cols = ["appointment_id", "appointment_at", "clinic_name", *PATIENT_ATTRIBUTES]
    return latest_per_key(appts, "patient_id", ["appointment_at", "appointment_id"], cols)


def patient_summary(appts: DataFrame) -> DataFrame:
    """Per patient: latest attributes and lifetime visit statistics, in one aggregation."""
    # The order comes first in one struct with the attributes, which shuffles less than both apart.
    latest = F.max(F.struct("appointment_at", "appointment_id", *PATIENT_ATTRIBUTES))
    stats = appts.groupBy("patient_id").agg(
        latest.alias("_l"),
        F.count(F.lit(1)).alias("total_appointments"),
        count_if(F.col("no_show")).alias("no_show_count"),
        count_if(F.col("sms_sent")).alias("sms_count"),
        # A set per patient, as long as the list of clinics at most, spares a shuffle by patient and clinic.
        F.size(F.collect_set("clinic_name")).cast("long").alias("clinics_visited"),
        F.min("appointment_at").alias("_first"),
    )
    return stats.select(
        "patient_id",
        *[F.col(f"_l.{c}").alias(c) for c in PATIENT_ATTRIBUTES],
        "total_appointments", "no_show_count",
        pct_rounded(F.col("no_show_count"), F.col("total_appointments"), 1).alias("no_show_rate_pct"),
        "sms_count", "clinics_visited",
        F.to_date("_first").alias("first_appointment_at"),
        F.to_date("_l.appointment_at").alias("last_appointment_at"),
    )


def _hundredths(x) -> F.Column:
    """A two-place value as an exact whole number of hundredths."""
    return F.round(x * F.lit(100.0)).cast("long")


def clinic_summary(appts: DataFrame) -> DataFrame:
    """Per clinic: volume, patients, no-show and utilisation rates, mean scheduled lead."""
    scheduled = ~F.col("same_day_appointment")
    agg = appts.groupBy("clinic_name").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_distinct("patient_id").alias("total_patients"),
        count_if(F.col("no_show")).alias("no_show_count"),
        count_if(F.col("is_utilized")).alias("_utilized"),
        F.sum(F.when(scheduled, _hundredths(F.col("lead_time_days")))).alias("_lead_h"),
        F.count(F.when(scheduled, F.col("lead_time_days"))).alias("_lead_n"),
    )
    return agg.select(
        "clinic_name", "total_appointments", "total_patients", "no_show_count",
        pct_rounded(F.col("no_show_count"), F.col("total_appointments")).alias("no_show_rate_pct"),
        pct_rounded(F.col("_utilized"), F.col("total_appointments")).alias("utilization_rate_pct"),
        _mean_rounded(F.col("_lead_h"), F.col("_lead_n")).alias("avg_scheduled_lead_time_days"),
    ).orderBy(F.desc("total_appointments"), F.asc("clinic_name"))


def _mean_rounded(hundredths: F.Column, n: F.Column) -> F.Column:
    """Mean of two-place values from their exact sum of hundredths, rounded to 1 place.

    Summing whole hundredths makes the mean independent of summation order,
    so the rounded value does not depend on how rows were partitioned.
    """
    mean = F.try_divide(hundredths.cast("double"), n.cast("double") * F.lit(100.0))
    return round_half_away(mean, 1)


def no_show_by_lead_time(appts: DataFrame) -> DataFrame:
    """Flagship: no-show rate by lead-time bucket and reminder, walk-ins excluded.

    Holding lead time fixed separates the reminder effect from the fact that
    reminders go to appointments booked further ahead.
    """
    rows = appts.where(~F.col("same_day_appointment"))
    rows = rows.withColumn("lead_time_bucket", mart_lead_bucket(F.col("lead_time_days")))
    agg = rows.groupBy("lead_time_bucket", "sms_sent").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        count_if(F.col("no_show")).alias("no_show_count"),
        F.sum(_hundredths(F.col("lead_time_days"))).alias("_lead_h"),
        F.count("lead_time_days").alias("_lead_n"),
    )
    return agg.select(
        "lead_time_bucket", "sms_sent", "total_appointments", "no_show_count",
        pct_rounded(F.col("no_show_count"), F.col("total_appointments")).alias("no_show_rate_pct"),
        _mean_rounded(F.col("_lead_h"), F.col("_lead_n")).alias("avg_lead_time_days"),
    ).orderBy(F.asc_nulls_last("lead_time_bucket"), F.asc_nulls_last("sms_sent"))


def lead_time_effect(appts: DataFrame) -> DataFrame:
    """No-show rate per flagship bucket, walk-ins excluded, without the reminder split."""
    rows = appts.where(~F.col("same_day_appointment"))
    rows = rows.withColumn("lead_time_bucket", mart_lead_bucket(F.col("lead_time_days")))
    agg = rows.groupBy("lead_time_bucket").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        count_if(F.col("no_show")).alias("no_show_count"),
    )
    return agg.select(
        "lead_time_bucket", "total_appointments", "no_show_count",
        pct_rounded(F.col("no_show_count"), F.col("total_appointments")).alias("no_show_rate_pct"),
    ).orderBy("lead_time_bucket")


def no_show_by_weekday(appts: DataFrame) -> DataFrame:
    """No-show rate per ISO weekday and reminder status, walk-ins excluded."""
    rows = appts.where(~F.col("same_day_appointment"))
    agg = rows.groupBy("day_of_week", "day_name", "sms_sent").agg(
        F.count(F.lit(1)).alias("visits"), count_if(F.col("no_show")).alias("no_shows"))
    return agg.withColumn("no_show_rate_pct", pct_rounded(F.col("no_shows"), F.col("visits"))).orderBy(
        "day_of_week", "sms_sent")


def reminder_effect_by_lead_time(appts: DataFrame) -> DataFrame:
    """Per flagship bucket: no-show rate with and without a reminder and the difference in points.

    This is the flagship's question in one row per bucket: a negative
    difference means reminded appointments were missed less often.
    """
    rows = appts.where(~F.col("same_day_appointment")).withColumn(
        "lead_time_bucket", mart_lead_bucket(F.col("lead_time_days")))
    sms, no_sms = F.col("sms_sent"), ~F.col("sms_sent")
    agg = rows.groupBy("lead_time_bucket").agg(
        count_if(sms).alias("sms_visits"), count_if(sms & F.col("no_show")).alias("_sms_ns"),
        count_if(no_sms).alias("no_sms_visits"), count_if(no_sms & F.col("no_show")).alias("_no_sms_ns"))
    with_rate = F.try_divide(F.lit(100.0) * F.col("_sms_ns"), F.col("sms_visits").cast("double"))
    without_rate = F.try_divide(F.lit(100.0) * F.col("_no_sms_ns"), F.col("no_sms_visits").cast("double"))
    return agg.select("lead_time_bucket", "sms_visits", with_rate.alias("sms_rate_pct"), "no_sms_visits",
                      without_rate.alias("no_sms_rate_pct"),
                      (with_rate - without_rate).alias("difference_pp")).orderBy("lead_time_bucket")


def repeat_no_show_patients(appts: DataFrame, min_no_shows: int = 2) -> DataFrame:
    """Patients with at least ``min_no_shows`` missed visits, for reminder outreach.

    Per patient: visits, no-shows, rate, whether the latest visit (latest
    appointment, then greatest ID) was missed, and its date; one aggregation.
    """
    latest = F.max_by(F.struct("no_show", "appointment_at"), F.struct("appointment_at", "appointment_id"))
    agg = appts.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"), count_if(F.col("no_show")).alias("no_shows"), latest.alias("_l"))
    return agg.where(F.col("no_shows") >= min_no_shows).select(
        "patient_id", "visits", "no_shows", pct_rounded(F.col("no_shows"), F.col("visits")).alias("no_show_rate_pct"),
        F.col("_l.no_show").alias("last_visit_missed"), F.to_date("_l.appointment_at").alias("last_visit_date"))
