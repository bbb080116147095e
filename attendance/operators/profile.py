"""Profiling of the raw extract: descriptive statistics, frequencies, histograms.

Everything here reads raw rows (unrepaired IDs, invalid rows included), as a
profiling pass should. Scalar results are computed in one aggregation and
turned into rows with ``inline``; grand totals come from scalar subqueries,
never from a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions import (clip, count_if, is_fractional, is_midnight, lead_days,
                                  lead_days_round_even, lead_hours, lead_micros, pct, share,
                                  strip_decimal_point)
from attendance.operators.quantiles import exact_quantiles


def _lead_days() -> F.Column:
    return lead_days(F.col("ScheduledDay"), F.col("AppointmentDay"))


def describe_numeric(raw: DataFrame, distributed: tuple[str, ...] = ("lead_days",)) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of Age, Disability and lead days.

    Quartiles interpolate between order statistics. Columns with small
    domains use Spark's ``percentile``; those named in ``distributed`` (lead
    time, whose distinct values grow with the data) use ``exact_quantiles``,
    which never gathers a column in one task.
    """
    cols = {"Age": F.col("Age").cast("double"), "Disability": F.col("Disability").cast("double"),
            "lead_days": _lead_days()}
    parts = []
    quartiles = {}
    for name, c in cols.items():
        if name in distributed:
            q = exact_quantiles(raw.select(c.alias("x")), "x", [0.25, 0.5, 0.75])
            quartiles[name] = q.select(F.array("q0", "q1", "q2")).scalar()
        else:
            parts.append(F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{name}_q"))
        parts += [F.count(c).alias(f"{name}_count"), F.avg(c).alias(f"{name}_mean"),
                  F.stddev_samp(c).alias(f"{name}_stddev"), F.min(c).alias(f"{name}_min"),
                  F.max(c).alias(f"{name}_max")]
    stats = raw.agg(*parts)

    def q(name: str, i: int) -> F.Column:
        arr = quartiles[name] if name in quartiles else F.col(f"{name}_q")
        return arr[i].cast("double")

    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}_count").alias("count"),
                 F.col(f"{n}_mean").alias("mean"), F.col(f"{n}_stddev").alias("stddev"),
                 F.col(f"{n}_min").alias("min"), q(n, 0).alias("q25"), q(n, 1).alias("q50"),
                 q(n, 2).alias("q75"), F.col(f"{n}_max").alias("max")) for n in cols])))


def _stack(raw: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value as text) per row and column, NULL values kept."""
    return raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])))


def describe_categorical(raw: DataFrame, columns=("Clinic", "Gender", "NoShow")) -> DataFrame:
    """Count, distinct count and most common value (ties: smallest value) per text column."""
    freq = _stack(raw, list(columns)).where(F.col("value").isNotNull()).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value")))
    return freq.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("distinct"),
        top.alias("_top")).select("column_name", "count", "distinct",
                                  F.col("_top.value").alias("top"), F.col("_top.n").alias("freq"))


def value_counts(raw: DataFrame, columns=("Gender", "Clinic", "Disability", "NoShow")) -> DataFrame:
    """Frequency and percentage of every value, NULL included, per column."""
    total = raw.agg(F.count(F.lit(1))).scalar()
    freq = _stack(raw, list(columns)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    return freq.withColumn("pct", pct(F.col("rows"), total))


def lead_time_quality(raw: DataFrame) -> DataFrame:
    """Rounded (halves to even) lead days below zero, within the first day, beyond 180."""
    lead = lead_days_round_even(F.col("ScheduledDay"), F.col("AppointmentDay"), 2)
    return raw.agg(count_if(lead < 0).alias("negative"),
                   count_if((lead >= 0) & (lead < 1)).alias("within_first_day"),
                   count_if(lead > 180).alias("over_180"))


def lead_time_signs(raw: DataFrame) -> DataFrame:
    """Count and share of negative, zero and positive exact lead times."""
    m = lead_micros(F.col("ScheduledDay"), F.col("AppointmentDay"))
    counts = raw.where(m.isNotNull()).agg(
        count_if(m < 0).alias("negative"), count_if(m == 0).alias("zero"),
        count_if(m > 0).alias("positive"), F.count(F.lit(1)).alias("_n"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("sign"), F.col(s).alias("rows"),
                 share(F.col(s), F.col("_n")).alias("share"))
        for s in ("negative", "zero", "positive")])))


def negative_lead_breakdown(raw: DataFrame) -> DataFrame:
    """Negative leads split into same-date walk-ins and backdated bookings."""
    s, a = F.col("ScheduledDay"), F.col("AppointmentDay")
    neg = raw.where(s.isNotNull() & a.isNotNull() & (a < s))
    same = F.to_date(a) == F.to_date(s)
    return neg.agg(
        F.count(F.lit(1)).alias("negative_rows"),
        count_if(same).alias("same_date"),
        count_if(F.to_date(a) < F.to_date(s)).alias("backdated"),
        count_if(same & is_midnight(s)).alias("same_date_at_midnight"),
        count_if(same & ~is_midnight(s)).alias("same_date_off_midnight"))


def age_quality(raw: DataFrame) -> DataFrame:
    """Rows with negative, zero, over-110 and missing ages."""
    age = F.col("Age")
    return raw.agg(count_if(age < 0).alias("age_negative"), count_if(age == 0).alias("age_zero"),
                   count_if(age > 110).alias("age_over_110"), count_if(age.isNull()).alias("age_null"))


def per_patient(raw: DataFrame, *aggs: F.Column) -> DataFrame:
    """Visits per raw patient ID plus any extra per-patient aggregates."""
    return raw.groupBy("PatientId").agg(F.count(F.lit(1)).alias("n"), *aggs)


def age_zero_patient_share(raw: DataFrame) -> DataFrame:
    """Distinct patients ever recorded at age 0 and their share of all patients."""
    pts = per_patient(raw, F.max(F.coalesce(F.col("Age") == 0, F.lit(False))).alias("age0"))
    return pts.agg(F.count(F.lit(1)).alias("patients"),
                   count_if(F.col("age0")).alias("matching_patients")).select(
        "patients", "matching_patients",
        share(F.col("matching_patients"), F.col("patients")).alias("share"))


def age_zero_patients(raw: DataFrame) -> DataFrame:
    """Distinct raw patient IDs ever recorded at age 0."""
    return raw.where(F.col("Age") == 0).select("PatientId").distinct()


def grain_check(raw: DataFrame) -> DataFrame:
    """Rows, distinct appointment IDs, duplicates, distinct patients, repeat-patient share."""
    pts = per_patient(raw).agg(F.count(F.lit(1)).alias("p"), count_if(F.col("n") > 1).alias("r"))
    totals = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_distinct("AppointmentID").alias("distinct_appointments"))
    return totals.select(
        "total_rows", "distinct_appointments",
        (F.col("total_rows") - F.col("distinct_appointments")).alias("duplicate_rows"),
        pts.select("p").scalar().alias("distinct_patients"),
        share(pts.select("r").scalar(), pts.select("p").scalar()).alias("repeat_patient_share"))


def clinic_volume_skew(raw: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Number of clinics and the coefficient of variation of their volumes."""
    vol = raw.groupBy("Clinic").agg(F.count(F.lit(1)).alias("v"))
    out = vol.agg(F.count(F.lit(1)).alias("clinics"), F.avg("v").alias("mean_volume"),
                  F.stddev_samp("v").alias("_sd"), F.max("v").alias("max_volume"),
                  F.min("v").alias("min_volume"))
    cv = F.try_divide(F.col("_sd"), F.col("mean_volume"))
    return out.select("clinics", "mean_volume", cv.alias("cv"), "max_volume", "min_volume",
                      F.coalesce(cv > threshold, F.lit(False)).alias("warn"))


def repeat_visit_stats(raw: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Distribution of visits per patient and whether the repeat share exceeds the threshold."""
    n = F.col("n")
    out = per_patient(raw).agg(
        F.count(F.lit(1)).alias("patients"), F.avg(n).alias("mean_visits"),
        F.stddev_samp(n).alias("stddev_visits"), F.min(n).alias("min_visits"),
        F.median(n).cast("double").alias("median_visits"), F.max(n).alias("max_visits"),
        count_if(n > 1).alias("repeat_patients"))
    rs = share(F.col("repeat_patients"), F.col("patients"))
    return out.select("*", rs.alias("repeat_share"), F.coalesce(rs > threshold, F.lit(False)).alias("warn"))


def fractional_id_audit(raw: DataFrame) -> DataFrame:
    """Fractional patient IDs: rows, share, whether an integer cast is safe, distinct IDs."""
    pts = per_patient(raw).withColumn("frac", F.coalesce(is_fractional(F.col("PatientId")), F.lit(False)))
    out = pts.agg(F.sum("n").alias("_rows"), F.sum(F.when(F.col("frac"), F.col("n"))).alias("_fr"),
                  F.count("PatientId").alias("distinct_ids"),
                  count_if(F.col("frac")).alias("distinct_fractional_ids"))
    fr = F.coalesce(F.col("_fr"), F.lit(0)).cast("long")
    return out.select(fr.alias("fractional_rows"), share(fr, F.col("_rows")).alias("fractional_share"),
                      (fr == 0).alias("integer_cast_safe"), "distinct_ids", "distinct_fractional_ids")


def repaired_id_matches(raw: DataFrame) -> DataFrame:
    """Each fractional ID's repaired value and how many whole-ID rows already carry it."""
    pid = F.col("PatientId")
    frac = raw.where(is_fractional(pid)).select(
        F.col("AppointmentID").alias("appointment_id"), pid.alias("raw_patient_id"),
        strip_decimal_point(pid).alias("repaired_patient_id"))
    whole = raw.where(~is_fractional(pid)).groupBy("PatientId").agg(
        F.count(F.lit(1)).alias("matching_rows"))
    joined = frac.join(whole, frac["repaired_patient_id"].cast("double") == whole["PatientId"], "left")
    return joined.select("appointment_id", "raw_patient_id", "repaired_patient_id",
                         F.coalesce(F.col("matching_rows"), F.lit(0)).cast("long").alias("matching_rows"))


def anomaly_rows(raw: DataFrame) -> DataFrame:
    """Raw rows breaking each data rule, one row per rule and match, in a single scan."""
    s, a = F.col("ScheduledDay"), F.col("AppointmentDay")
    m = lead_micros(s, a)
    rules = [
        ("fractional_id", is_fractional(F.col("PatientId"))),
        ("age_negative", F.col("Age") < 0),
        ("age_over_100", F.col("Age") > 100),
        ("backdated", m < F.lit(-86_400_000_000)),
        ("same_day_negative_off_midnight", (F.to_date(a) == F.to_date(s)) & (m < 0) & ~is_midnight(s)),
        ("disability_2", F.col("Disability") == 2),
    ]
    hits = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())
    return raw.select(F.explode(hits).alias("rule"), "AppointmentID", "PatientId", "Age",
                      "ScheduledDay", "AppointmentDay")


def histogram(values: DataFrame, column: str, bins: int, count_name: str = "rows",
              weight: str | None = None) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, the maximum in the last bin.

    Empty bins are kept (0). When all values are equal, everything is in bin 1.
    ``weight`` names a column counting how many times each value occurs.
    Bounds come from a scalar subquery, so nothing is joined to every row.
    """
    spark = values.sparkSession
    x = F.col(column).cast("double")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    vals = values.select(x.alias("x"), w.alias("w")).where(F.col("x").isNotNull() & (F.col("w") > 0))
    # One scalar subquery returns both bounds, so the values are scanned once for them.
    bounds = vals.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = hi - lo
    raw_bin = F.floor(F.try_divide(F.col("x") - lo, width) * F.lit(float(bins))) + F.lit(1)
    b = F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.sum("w").alias(count_name))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    step = width / F.lit(float(bins))
    # At most ``bins`` rows of counts: a bounded broadcast.
    out = grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * step).alias("bin_start"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * step).alias("bin_end"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))
    return out.orderBy("bin")


def lead_time_histogram(raw: DataFrame, lo: float = -5, hi: float = 180, bins: int = 90) -> DataFrame:
    """Unrounded lead days within [lo, hi] in equal bins."""
    d = _lead_days()
    return histogram(raw.select(d.alias("lead_days")).where(F.col("lead_days").between(lo, hi)),
                     "lead_days", bins)


def age_histogram(raw: DataFrame, lo: int = -5, hi: int = 120, bins: int = 61) -> DataFrame:
    """Ages clipped to [lo, hi] in equal bins, with the median clipped age on every row."""
    ages = raw.where(F.col("Age").isNotNull()).select(clip(F.col("Age"), lo, hi).alias("age"))
    median = ages.agg(F.median("age").cast("double")).scalar()
    return histogram(ages, "age", bins).withColumn("median_age", median)


def visits_per_patient_histogram(raw: DataFrame, cap: int = 20) -> DataFrame:
    """Patients per visit count 1…cap, larger counts folded into cap."""
    spark = raw.sparkSession
    counts = per_patient(raw).groupBy(F.least(F.col("n"), F.lit(cap)).cast("int").alias("visits")).agg(
        F.count(F.lit(1)).alias("patients"))
    grid = spark.range(1, cap + 1).select(F.col("id").cast("int").alias("visits"))
    return grid.join(F.broadcast(counts), "visits", "left").select(
        "visits", F.coalesce(F.col("patients"), F.lit(0)).cast("long").alias("patients")).orderBy("visits")


def lead_time_tail(raw: DataFrame, days: int = 90) -> DataFrame:
    """Among bookings more than 24 hours ahead: rows beyond ``days``, their share, the longest."""
    h = lead_hours(F.col("ScheduledDay"), F.col("AppointmentDay"))
    rows = raw.select(h.alias("h")).where(F.col("h") > 24)
    out = rows.agg(F.count(F.lit(1)).alias("rows"),
                   count_if(F.col("h") / 24 > days).alias("beyond_90_days"),
                   F.max(F.col("h") / 24).alias("max_lead_days"))
    return out.select("rows", "beyond_90_days", share(F.col("beyond_90_days"), F.col("rows")).alias("share"),
                      "max_lead_days")


def clinic_rates(raw: DataFrame) -> DataFrame:
    """Visits, no-shows and rate per clinic (exact text)."""
    return raw.groupBy(F.col("Clinic").alias("clinic_name")).agg(
        F.count(F.lit(1)).alias("visits"), count_if(F.col("NoShow") == "Yes").alias("no_shows")
    ).withColumn("rate_pct", pct(F.col("no_shows"), F.col("visits")))


def top_bottom_clinics(raw: DataFrame, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` clinics by volume and by no-show rate (ties: clinic name)."""
    rates = clinic_rates(raw)
    lists = [("top_volume", F.desc("visits")), ("bottom_volume", F.asc("visits")),
             ("top_rate", F.desc("rate_pct")), ("bottom_rate", F.asc("rate_pct"))]
    out = None
    for name, order in lists:
        top = rates.orderBy(order, F.asc("clinic_name")).limit(n).withColumn("list", F.lit(name))
        out = top if out is None else out.unionByName(top)
    # The lists hold at most 4 × n rows, so numbering them in one partition is cheap.
    sort_key = F.when(F.col("list").startswith("top"), -1).otherwise(1)
    metric = F.when(F.col("list").endswith("volume"), F.col("visits").cast("double")).otherwise(F.col("rate_pct"))
    w = Window.partitionBy("list").orderBy(sort_key * metric, F.col("clinic_name"))
    return out.select("list", F.row_number().over(w).cast("int").alias("position"), "clinic_name",
                      "visits", "rate_pct")
