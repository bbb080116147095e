"""The effect of reminders between appointments that are otherwise alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.functions import age_band, count_if

ALIKE = ["days_ahead", "age_band", "low_income", "hypertension"]


def adjusted_reminder_effect(appts: DataFrame) -> DataFrame:
    """One row: how far reminders lower no-shows once lead time, age and conditions are held equal.

    Walk-ins are left out. Reminded and unreminded rows are compared within
    groups that agree in whole days ahead, age band, low income and
    hypertension, a missing value being one of its own; groups weigh as much
    as they hold reminded rows. The standard error adds up each patient's
    deviations before squaring, as visits of one patient aren't independent.
    The number of groups depends on the calendar and not on the visits.
    """
    rows = appts.where("NOT same_day_appointment").select(
        "patient_id", F.col("sms_sent").alias("sms"), F.when(F.col("no_show"), 100.0).otherwise(0.0).alias("missed"),
        F.datediff(F.to_date("appointment_at"), F.to_date("scheduled_at")).alias("days_ahead"),
        age_band(F.col("age")).alias("age_band"), "low_income", "hypertension")
    sms = F.col("sms")
    groups = rows.groupBy(*ALIKE).agg(
        count_if(sms).alias("n_1"), count_if(~sms).alias("n_0"),
        F.coalesce(F.sum(F.when(sms, F.col("missed"))), F.lit(0.0)).alias("sum_1"),
        F.coalesce(F.sum(F.when(~sms, F.col("missed"))), F.lit(0.0)).alias("sum_0"))
    both = (F.col("n_1") > 0) & (F.col("n_0") > 0)
    total = groups.agg(
        F.coalesce(F.sum("n_1"), F.lit(0)).alias("reminded_visits"),
        F.coalesce(F.sum(F.when(both, F.col("n_1"))), F.lit(0)).alias("compared_visits"),
        (F.try_divide(F.sum("sum_1"), F.sum("n_1")) - F.try_divide(F.sum("sum_0"), F.sum("n_0"))).alias("crude_effect_pp"),
        F.try_divide(F.sum(F.when(both, F.col("sum_1") - F.col("n_1") * F.try_divide("sum_0", "n_0"))),
                     F.sum(F.when(both, F.col("n_1")))).alias("adjusted_effect_pp"))
    compared = groups.where(both).select(
        *[F.col(c).alias(f"_{c}") for c in ALIKE], "n_1", "n_0", (F.col("sum_1") / F.col("n_1")).alias("mean_1"),
        (F.col("sum_0") / F.col("n_0")).alias("mean_0"))
    same = F.lit(True)
    for c in ALIKE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    # A reminded row weighs 1 / all compared rows; an unreminded one as much as the reminded rows it stands for.
    off = F.when(sms, F.col("missed") - F.col("mean_1")).otherwise(
        (F.col("mean_0") - F.col("missed")) * F.col("n_1") / F.col("n_0"))
    patients = rows.join(compared, same).groupBy("patient_id").agg(F.sum(off).alias("t"))
    error = patients.agg(F.sqrt(F.sum(F.col("t") * F.col("t")))).scalar()
    return total.withColumn("standard_error_pp", F.try_divide(error, F.col("compared_visits").cast("double")))
