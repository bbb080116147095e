"""Dashboard measures over the appointment mart.

Aggregates are taken first; ranks and week-over-week comparisons then run
over the aggregated rows (one per clinic or week), never over visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions import age_band, count_if, iso_week_start, mart_lead_bucket, pct
from attendance.schemas import RISK_FLAGS


def _rate_aggs() -> list[F.Column]:
    return [F.count(F.lit(1)).alias("visits"), count_if(F.col("no_show")).alias("no_shows")]


def clinic_ranking(appts: DataFrame, min_visits: int = 50) -> DataFrame:
    """Clinics with at least ``min_visits`` visits ranked by no-show rate (ties share a rank)."""
    agg = appts.groupBy("clinic_name").agg(*_rate_aggs()).where(F.col("visits") >= min_visits)
    agg = agg.withColumn("no_show_rate_pct", pct(F.col("no_shows"), F.col("visits")))
    # One row per qualifying clinic reaches this window.
    w = Window.orderBy(F.desc("no_show_rate_pct"))
    return agg.withColumn("rank", F.rank().over(w).cast("int")).orderBy("rank", "clinic_name")


def clinic_quarterly_trend(appts: DataFrame, min_visits: int = 50) -> DataFrame:
    """Rate by clinic, year and quarter for clinics with at least ``min_visits`` visits in total."""
    agg = appts.groupBy("clinic_name", "year", "quarter").agg(*_rate_aggs())
    # Rows per clinic here are its quarters, so this window stays small.
    total = F.sum("visits").over(Window.partitionBy("clinic_name"))
    return agg.withColumn("_total", total).where(F.col("_total") >= min_visits).select(
        "clinic_name", "year", "quarter", "visits", "no_shows",
        pct(F.col("no_shows"), F.col("visits")).alias("no_show_rate_pct"))


def sms_effect_by_segment(appts: DataFrame) -> DataFrame:
    """SMS against no-SMS rates within levels of low income, age band and lead bucket.

    Each visit is stacked once per segment, so all three comparisons come
    from one aggregation.
    """
    rows = appts.where(~F.col("same_day_appointment"))
    stacked = rows.select("sms_sent", "no_show", F.inline(F.array(
        F.struct(F.lit("low_income").alias("segment"), F.col("low_income").cast("string").alias("level")),
        F.struct(F.lit("age_band").alias("segment"), age_band(F.col("age")).alias("level")),
        F.struct(F.lit("lead_time_bucket").alias("segment"),
                 mart_lead_bucket(F.col("lead_time_days")).alias("level")))))
    agg = stacked.groupBy("segment", "level", "sms_sent").agg(*_rate_aggs())
    return agg.withColumn("no_show_rate_pct", pct(F.col("no_shows"), F.col("visits")))


def clinic_risk_profile(appts: DataFrame) -> DataFrame:
    """Share of each clinic's patients with each flag, and clinics ranked by mean burden.

    Visits are first reduced to one row per clinic and patient (their latest
    visit there), so a frequent visitor counts once per clinic.
    """
    latest = appts.groupBy("clinic_name", "patient_id").agg(
        F.max_by(F.struct(*RISK_FLAGS), F.struct("appointment_at", "appointment_id")).alias("l"))
    burden = sum((F.coalesce(F.col(f"l.{c}"), F.lit(0)) for c in RISK_FLAGS), F.lit(0))
    agg = latest.groupBy("clinic_name").agg(
        F.count(F.lit(1)).alias("patients"),
        *[count_if(F.col(f"l.{c}") == 1).alias(f"n_{c}") for c in RISK_FLAGS],
        F.avg(burden).alias("mean_burden"))
    names = {"low_income": "pct_low_income", "hypertension": "pct_hypertension",
             "diabetes": "pct_diabetes", "substance_use_disorder": "pct_substance_use"}
    # One row per clinic reaches this window.
    w = Window.orderBy(F.desc("mean_burden"))
    return agg.select("clinic_name", "patients",
                      *[pct(F.col(f"n_{c}"), F.col("patients")).alias(names[c]) for c in RISK_FLAGS],
                      "mean_burden", F.rank().over(w).cast("int").alias("burden_rank"))


def named_measures(appts: DataFrame, dims=("clinic_name", "year", "month")) -> DataFrame:
    """Centrally defined no-show measures, each with its own filter, per dimension values."""
    scheduled = ~F.col("same_day_appointment")
    measures = {
        "visits": F.count(F.lit(1)),
        "_ns": count_if(F.col("no_show")),
        "scheduled_visits": count_if(scheduled),
        "_ns_sched": count_if(scheduled & F.col("no_show")),
        "_util": count_if(F.col("is_utilized")),
    }
    agg = appts.groupBy(*dims).agg(*[v.alias(k) for k, v in measures.items()])
    return agg.select(*dims, "visits", pct(F.col("_ns"), F.col("visits")).alias("no_show_rate_all_pct"),
                      "scheduled_visits",
                      pct(F.col("_ns_sched"), F.col("scheduled_visits")).alias("no_show_rate_scheduled_pct"),
                      pct(F.col("_util"), F.col("visits")).alias("utilization_pct"))


def weekly_rate_drift(appts: DataFrame, max_pp: float = 3.0) -> DataFrame:
    """Week-over-week change of the overall rate; drift when it moves more than ``max_pp``."""
    weekly = appts.groupBy(iso_week_start(F.to_date("appointment_at")).alias("week_start")).agg(*_rate_aggs())
    weekly = weekly.withColumn("rate_pct", pct(F.col("no_shows"), F.col("visits")))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), F.col("rate_pct").alias("prev_rate_pct"))
    out = weekly.join(prev, "week_start", "left")
    change = F.col("rate_pct") - F.col("prev_rate_pct")
    return out.select("week_start", "visits", "no_shows", "rate_pct", "prev_rate_pct", change.alias("change_pp"),
                      F.coalesce(F.abs(change) > max_pp, F.lit(False)).alias("drift")).orderBy("week_start")


def approx_lead_time_quantiles(appts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lead-time quartiles per clinic (walk-ins excluded), with exact row counts.

    ``percentile_approx`` keeps a bounded sketch per clinic, so memory does not
    grow with the clinic's rows; the rank error is at most 1/accuracy of them.
    """
    rows = appts.where(~F.col("same_day_appointment"))
    agg = rows.groupBy("clinic_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lead_time_days", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select("clinic_name", "rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def approx_clinic_patient_counts(appts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per clinic and month (HyperLogLog++), exact visits."""
    return appts.groupBy("clinic_name", "year", "month").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"))


def clinic_expected_no_shows(appts: DataFrame, min_visits: int = 50) -> DataFrame:
    """Each clinic's no-shows beside the number that its mix of walk-ins and lead times lets one expect.

    The rate of a group (walk-ins, or one lead-time bucket) is taken over all
    clinics and applied to each clinic's rows, so a clinic isn't blamed for
    booking further ahead than others. Everything after the first aggregation
    works on a few rows per clinic.
    """
    group = F.when(F.col("same_day_appointment"), "walk-in").otherwise(mart_lead_bucket(F.col("lead_time_days")))
    counts = appts.groupBy("clinic_name", F.coalesce(group, F.lit("unknown")).alias("group")).agg(
        F.count(F.lit(1)).alias("visits"), count_if(F.col("no_show")).alias("no_shows"))
    rates = counts.groupBy("group").agg((F.sum("no_shows") / F.sum("visits")).alias("rate"))
    overall = counts.agg(F.lit(100.0) * F.sum("no_shows") / F.sum("visits")).scalar()
    clinics = counts.join(F.broadcast(rates), "group").groupBy("clinic_name").agg(
        F.sum("visits").alias("visits"), F.sum("no_shows").alias("no_shows"),
        F.sum(F.col("visits") * F.col("rate")).alias("expected_no_shows"))
    ratio = F.try_divide(F.col("no_shows").cast("double"), F.col("expected_no_shows"))
    return clinics.where(F.col("visits") >= min_visits).withColumn("no_show_ratio", ratio).withColumn(
        "adjusted_rate_pct", F.col("no_show_ratio") * overall)
