"""Attendance and cohort analyses on the raw extract.

These read raw rows (patient = raw ``PatientId``), as an exploratory study of
the extract does. Patient-level questions first reduce visits to one row per
patient in a single aggregation; visit-level rates per patient class are then
sums of per-patient counts, so no visit is ever joined back to its patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions import (count_if, edge_bucket, lead_days, lead_days_round_even,
                                  lead_hours, pct, pearson, recode, round_half_even)
from attendance.functions.buckets import (PROFILE_EDGES, PROFILE_LABELS, REMINDER_EDGES,
                                          REMINDER_LABELS)


def no_show() -> F.Column:
    """The raw outcome as a boolean: 'Yes' means the appointment was missed."""
    return F.col("NoShow") == "Yes"

ATTRIBUTE_COLUMNS = ["Clinic", "Gender", "Age", "LowIncome", "Hypertension", "Diabetes",
                     "SubstanceUseDisorder", "Disability"]
RAW_FLAGS = ["LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder"]


def _rate_row(visits: F.Column, no_shows: F.Column, total: F.Column | None = None) -> list[F.Column]:
    cols = [visits.alias("visits"), no_shows.alias("no_shows"), pct(no_shows, visits).alias("rate_pct")]
    if total is not None:
        cols.append(pct(visits, total).alias("volume_pct"))
    return cols


def no_show_rate_by_clinic(raw: DataFrame) -> DataFrame:
    """Visits, no-shows, rate and share of all rows per clinic (exact text)."""
    agg = raw.groupBy(F.col("Clinic").alias("clinic_name")).agg(
        F.count(F.lit(1)).alias("v"), count_if(no_show()).alias("ns"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    return agg.select("clinic_name", *_rate_row(F.col("v"), F.col("ns"), total))


def no_show_rate_by_sms(raw: DataFrame) -> DataFrame:
    """No-show rate with and without a reminder, and overall, in one pass."""
    sms, no_sms = F.col("SMSReminder") == 1, F.col("SMSReminder") == 0
    agg = raw.agg(count_if(sms).alias("v_sms"), count_if(sms & no_show()).alias("n_sms"),
                  count_if(no_sms).alias("v_no_sms"), count_if(no_sms & no_show()).alias("n_no_sms"),
                  F.count(F.lit(1)).alias("v_all"), count_if(no_show()).alias("n_all"))
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("group_name"),
                 *_rate_row(F.col(f"v_{g}"), F.col(f"n_{g}"), F.col("v_all")))
        for g in ("sms", "no_sms", "all")])))


def effect_flags() -> dict[str, F.Column]:
    """Flags whose effect on the no-show rate is compared: name -> "with" condition."""
    return {
        "LowIncome": F.col("LowIncome") == 1,
        "Hypertension": F.col("Hypertension") == 1,
        "Diabetes": F.col("Diabetes") == 1,
        "SubstanceUseDisorder": F.col("SubstanceUseDisorder") == 1,
        "SMSReminder": F.col("SMSReminder") == 1,
        "disability_any": F.col("Disability") > 0,
    }


def flag_effect(raw: DataFrame, flags: dict | None = None) -> DataFrame:
    """Rate with and without each flag and the gap in points, largest gap first."""
    flags = flags or effect_flags()
    exprs = []
    for i, (name, cond) in enumerate(flags.items()):
        without = cond.isNotNull() & ~cond
        exprs += [count_if(cond).alias(f"w{i}"), count_if(cond & no_show()).alias(f"wn{i}"),
                  count_if(without).alias(f"o{i}"), count_if(without & no_show()).alias(f"on{i}")]
    agg = raw.agg(*exprs)
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("flag"), F.col(f"w{i}").alias("flagged_rows"),
                 pct(F.col(f"wn{i}"), F.col(f"w{i}")).alias("rate_with_pct"),
                 pct(F.col(f"on{i}"), F.col(f"o{i}")).alias("rate_without_pct"))
        for i, name in enumerate(flags)])))
    return rows.withColumn("gap_pp", F.col("rate_with_pct") - F.col("rate_without_pct")).orderBy(
        F.desc_nulls_last("gap_pp"), "flag")


def segment_vs_overall(raw: DataFrame) -> DataFrame:
    """Outcome counts of segments beside the overall rate, in one pass."""
    segments = {
        "negative_lead": F.col("AppointmentDay") < F.col("ScheduledDay"),
        "age0_low_income": (F.col("Age") == 0) & (F.col("LowIncome") == 1),
    }
    exprs = [F.count(F.lit(1)).alias("all"), count_if(no_show()).alias("all_ns")]
    for i, cond in enumerate(segments.values()):
        exprs += [count_if(cond).alias(f"r{i}"), count_if(cond & no_show()).alias(f"n{i}"),
                  count_if(cond & (F.col("NoShow") == "No")).alias(f"s{i}")]
    agg = raw.agg(*exprs)
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("segment"), F.col(f"r{i}").alias("rows"),
                 F.col(f"n{i}").alias("no_shows"), F.col(f"s{i}").alias("shows"),
                 pct(F.col(f"n{i}"), F.col(f"r{i}")).alias("rate_pct"),
                 pct(F.col("all_ns"), F.col("all")).alias("overall_rate_pct"))
        for i, name in enumerate(segments)])))


def no_show_by_profile_bucket(raw: DataFrame) -> DataFrame:
    """Rate per profiling lead bucket; negative and missing leads are counted and left out."""
    lead = lead_days_round_even(F.col("ScheduledDay"), F.col("AppointmentDay"), 2)
    rows = raw.select(lead.alias("lead"), no_show().alias("ns"))
    excluded = rows.agg(count_if(F.col("lead").isNull() | (F.col("lead") < 0))).scalar()
    kept = rows.where(F.col("lead") >= 0).withColumn(
        "bucket", edge_bucket(F.col("lead"), PROFILE_EDGES, PROFILE_LABELS)).where(
        F.col("bucket").isNotNull())
    agg = kept.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), count_if(F.col("ns")).alias("_ns"))
    return agg.select("bucket", "rows", pct(F.col("_ns"), F.col("rows")).alias("rate_pct"),
                      excluded.cast("long").alias("excluded_negative"))


def sms_effect_by_lead_bucket(raw: DataFrame) -> DataFrame:
    """Rate per reminder lead bucket and SMS status, with the pooled rate of the bucket."""
    h = lead_hours(F.col("ScheduledDay"), F.col("AppointmentDay"))
    rows = raw.where(h > 24).select(
        edge_bucket(lead_days(F.col("ScheduledDay"), F.col("AppointmentDay")),
                    REMINDER_EDGES, REMINDER_LABELS).alias("bucket"),
        (F.col("SMSReminder") == 1).alias("sms_sent"), no_show().alias("ns"))
    agg = rows.groupBy("bucket", "sms_sent").agg(F.count(F.lit(1)).alias("visits"),
                                                 count_if(F.col("ns")).alias("no_shows"))
    # At most (buckets × 2) rows reach this window.
    w = Window.partitionBy("bucket")
    return agg.select("bucket", "sms_sent", "visits", "no_shows",
                      pct(F.col("no_shows"), F.col("visits")).alias("rate_pct"),
                      pct(F.sum("no_shows").over(w), F.sum("visits").over(w)).alias("pooled_rate_pct"))


# Display labels of the reminder code.
SMS_LABELS = {0: "No SMS", 1: "SMS"}


def sms_by_outcome_crosstab(raw: DataFrame) -> DataFrame:
    """Among negative-lead rows: outcome percentages per SMS status, plus a total row."""
    neg = raw.where(F.col("AppointmentDay") < F.col("ScheduledDay"))
    agg = neg.rollup("SMSReminder").agg(
        F.count(F.lit(1)).alias("rows"), count_if(F.col("NoShow") == "No").alias("_show"),
        count_if(no_show()).alias("_ns"), F.grouping("SMSReminder").alias("_total"))
    label = F.when(F.col("_total") == 1, "Total").otherwise(recode(F.col("SMSReminder"), SMS_LABELS))
    return agg.select(label.alias("sms_label"), "rows",
                      pct(F.col("_show"), F.col("rows")).alias("pct_show"),
                      pct(F.col("_ns"), F.col("rows")).alias("pct_no_show"))


def negative_lead_by_clinic(raw: DataFrame) -> DataFrame:
    """Negative leads per clinic and the unweighted mean of the clinic percentages."""
    agg = raw.groupBy(F.col("Clinic").alias("clinic_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("AppointmentDay") < F.col("ScheduledDay")).alias("negative_rows"))
    agg = agg.withColumn("negative_pct", pct(F.col("negative_rows"), F.col("rows")))
    mean = agg.agg(F.avg("negative_pct")).scalar()
    return agg.withColumn("mean_clinic_pct", mean)


def first_attribute(column: str, order: str = "AppointmentID") -> F.Column:
    """The value on the row with the smallest ``order`` among rows where it is present."""
    c = F.col(column)
    return F.min_by(c, F.when(c.isNotNull(), F.col(order)))


def first_patient_attributes(raw: DataFrame, extra: list[F.Column] | None = None) -> DataFrame:
    """Each patient's first recorded value of each attribute, by appointment ID."""
    return raw.groupBy("PatientId").agg(
        *[first_attribute(c).alias(c) for c in ATTRIBUTE_COLUMNS], *(extra or []))


def burden(cols=RAW_FLAGS) -> F.Column:
    """Number of risk flags set (NULL counts as 0)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total.cast("int")


def flag_prevalence(patients: DataFrame) -> DataFrame:
    """Patients with each risk flag and their percentage, most common first."""
    agg = patients.agg(F.count(F.lit(1)).alias("_all"),
                       *[count_if(F.col(c) == 1).alias(c) for c in RAW_FLAGS])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(c).alias("patients"),
                 pct(F.col(c), F.col("_all")).alias("pct")) for c in RAW_FLAGS])))
    return rows.orderBy(F.desc("patients"), "flag")


def flag_prevalence_by_clinic(patients: DataFrame) -> DataFrame:
    """Percentage of patients with each flag, by the patient's first clinic."""
    agg = patients.groupBy(F.col("Clinic").alias("clinic_name")).agg(
        F.count(F.lit(1)).alias("patients"), *[count_if(F.col(c) == 1).alias(c) for c in RAW_FLAGS])
    return agg.select("clinic_name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col("patients").alias("patients"),
                 pct(F.col(c), F.col("patients")).alias("pct")) for c in RAW_FLAGS])))


def flag_correlation(patients: DataFrame,
                     cols=("LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder",
                           "Disability")) -> DataFrame:
    """Pearson correlation of every ordered pair of flags, in one aggregation.

    The correlation is symmetric, so each unordered pair is computed once and
    reported in both orders.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    agg = patients.agg(*[pearson(F.col(a), F.col(b)).alias(f"{a}__{b}") for a, b in pairs])
    ordered = [(a, b, f"{a}__{b}" if cols.index(a) <= cols.index(b) else f"{b}__{a}")
               for a in cols for b in cols]
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(name).alias("r"))
        for a, b, name in ordered])))


def burden_distribution(patients: DataFrame) -> DataFrame:
    """Patients and percentage per burden score."""
    total = patients.agg(F.count(F.lit(1))).scalar()
    agg = patients.groupBy(burden().alias("burden")).agg(F.count(F.lit(1)).alias("patients"))
    return agg.withColumn("pct", pct(F.col("patients"), total)).orderBy("burden")


def no_show_by_burden(raw: DataFrame) -> DataFrame:
    """Visit-level no-show rate per patient burden, beside the overall rate.

    Visits and no-shows are counted per patient in the same aggregation that
    finds the first attributes, so no visit is joined back to its patient.
    """
    pts = first_patient_attributes(raw, [F.count(F.lit(1)).alias("_v"), count_if(no_show()).alias("_ns")])
    agg = pts.groupBy(burden().alias("burden")).agg(F.sum("_v").cast("long").alias("visits"),
                                                    F.sum("_ns").cast("long").alias("no_shows"))
    overall = raw.agg(pct(count_if(no_show()), F.count(F.lit(1)))).scalar()
    return agg.select("burden", "visits", "no_shows", pct(F.col("no_shows"), F.col("visits")).alias("rate_pct"),
                      overall.alias("overall_rate_pct")).orderBy("burden")


def disability_distribution(patients: DataFrame) -> DataFrame:
    """Patients and percentage per first-recorded disability level (NULL its own row)."""
    total = patients.agg(F.count(F.lit(1))).scalar()
    agg = patients.groupBy(F.col("Disability").alias("disability")).agg(F.count(F.lit(1)).alias("patients"))
    return agg.withColumn("pct", pct(F.col("patients"), total)).orderBy(F.asc_nulls_last("disability"))


def comorbidity_by_disability(patients: DataFrame) -> DataFrame:
    """Hypertension and diabetes percentages per disability level, at patient level."""
    agg = patients.where(F.col("Disability").isNotNull()).groupBy(
        F.col("Disability").alias("disability")).agg(
        F.count(F.lit(1)).alias("patients"), count_if(F.col("Hypertension") == 1).alias("_h"),
        count_if(F.col("Diabetes") == 1).alias("_d"))
    return agg.select("disability", "patients", pct(F.col("_h"), F.col("patients")).alias("pct_hypertension"),
                      pct(F.col("_d"), F.col("patients")).alias("pct_diabetes")).orderBy("disability")


COHORT_MEASURES = ["LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder", "Disability"]


def age_zero_cohort_comparison(raw: DataFrame) -> DataFrame:
    """Visit-level means × 100 of patients ever recorded at age 0 against all others.

    Each patient is reduced to sums and counts of every measure plus whether
    any of their rows has age 0; the two sides are then sums over patients.
    """
    per_pt = raw.groupBy("PatientId").agg(
        F.max(F.coalesce(F.col("Age") == 0, F.lit(False))).alias("cohort"),
        *[F.sum(F.col(m)).alias(f"s_{m}") for m in COHORT_MEASURES],
        *[F.count(F.col(m)).alias(f"c_{m}") for m in COHORT_MEASURES])
    sides = per_pt.agg(*[F.sum(F.when(F.col("cohort") == side, F.col(f"{k}_{m}"))).alias(f"{k}_{m}_{side}")
                         for m in COHORT_MEASURES for k in ("s", "c") for side in (True, False)])

    def value(m: str, side: bool) -> F.Column:
        mean = F.try_divide(F.col(f"s_{m}_{side}").cast("double"), F.col(f"c_{m}_{side}").cast("double"))
        return round_half_even(mean * F.lit(100.0), 2)

    rows = sides.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), value(m, True).alias("cohort_value"),
                 value(m, False).alias("rest_value")) for m in COHORT_MEASURES])))
    return rows.withColumn("gap", F.col("cohort_value") - F.col("rest_value"))


