"""No-show risk of later appointments, learnt from earlier ones by logistic regression.

Everything the model sees is known before the visit. Its inputs take few
distinct values, so the learning rows are first counted by them: the table is
read once, and the fit repeats its passes over the counts only.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.functions import count_if

LEAD_EDGES = [1, 3, 7, 14, 30, 60]        # days; each interval has its own effect, with and without a reminder
AGE_EDGES = [10, 20, 30, 40, 50, 60, 70]  # years; the effect bends at these ages
CLINIC_WEIGHT = 200                       # average visits a clinic's own rate is blended with
RATE_STEP = 0.02                          # clinic rates are rounded to this


def clinic_rates(learning: DataFrame) -> DataFrame:
    """(clinic_name, clinic_rate): no-show rate in the learning rows, drawn to the overall rate where visits are few."""
    counts = learning.groupBy("clinic_name").agg(F.count(F.lit(1)).alias("n"), count_if(F.col("no_show")).alias("missed"))
    overall = counts.agg(F.sum("missed") / F.sum("n")).scalar()
    rate = (F.col("missed") + F.lit(CLINIC_WEIGHT) * overall) / (F.col("n") + F.lit(CLINIC_WEIGHT))
    return counts.select("clinic_name", (F.round((rate - overall) / RATE_STEP) * RATE_STEP).alias("clinic_rate"))


def risk_inputs() -> dict[str, F.Column]:
    """The model's inputs, none of them NULL: a missing attribute or unknown clinic counts as having no effect."""
    walk_in = F.coalesce(F.col("same_day_appointment"), F.lit(False))
    lead, sms = F.coalesce(F.col("lead_time_days"), F.lit(0.0)), F.coalesce(F.col("sms_sent"), F.lit(False))
    age = F.coalesce(F.col("age"), F.lit(35))
    inputs = {"walk_in": walk_in}
    for low, high in zip([float("-inf"), *LEAD_EDGES], [*LEAD_EDGES, float("inf")]):
        inside = ~walk_in & (lead > low) & (lead <= high)
        inputs |= {f"lead_{high}": inside, f"reminded_lead_{high}": inside & sms}
    inputs |= {f"age_{edge}": age >= edge for edge in AGE_EDGES}
    inputs |= {c: F.coalesce(F.col(c), F.lit(0)) > 0 for c in (
        "low_income", "hypertension", "diabetes", "substance_use_disorder", "disability")}
    inputs |= {"male": F.coalesce(F.upper("gender") == "M", F.lit(False)),
               "clinic_rate": F.coalesce(F.col("clinic_rate"), F.lit(0.0))}
    return {name.replace(".", "_"): column.cast("double") for name, column in inputs.items()}


def no_show_risk(appts: DataFrame, since: str) -> DataFrame:
    """(appointment_id, risk) of every mart row dated ``since`` or later, learnt from all earlier rows.

    Without earlier rows nothing is known and every risk is 0.5.
    """
    day = F.to_date("appointment_at")
    later, learning = appts.where(day >= F.lit(since).cast("date")), appts.where(day < F.lit(since).cast("date"))
    rates = clinic_rates(learning)
    inputs = risk_inputs()

    def described(rows: DataFrame, *extra: str) -> DataFrame:
        return rows.join(rates, "clinic_name", "left").select(*extra, *[c.alias(name) for name, c in inputs.items()])

    counts = described(learning, "no_show").groupBy("no_show", *inputs).agg(
        F.count(F.lit(1)).cast("double").alias("rows")).withColumn("missed", F.col("no_show").cast("double"))
    rows = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(counts).select(
        "inputs", "missed", "rows").persist()
    try:
        if rows.isEmpty():
            return later.select("appointment_id", F.lit(0.5).alias("risk"))
        model = LogisticRegression(featuresCol="inputs", labelCol="missed", weightCol="rows", regParam=1e-5,
                                   maxIter=100).fit(rows)
    finally:
        rows.unpersist()
    score = F.lit(float(model.intercept))
    for name, weight in zip(inputs, model.coefficients.toArray()):
        score = score + F.lit(float(weight)) * F.col(name)
    return described(later, "appointment_id").select("appointment_id", (1 / (1 + F.exp(-score))).alias("risk"))
