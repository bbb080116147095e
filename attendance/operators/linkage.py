"""Whose is a disputed appointment? Record linkage between a row and the patient it claims.

A repaired patient ID may collide with the ID of somebody else. The row is
compared with the claimed patient's other appointments: clinics, with rare ones
weighing more, gender, time of birth and conditions. What each agreement is worth is
learnt from undisputed appointments, held against their own and another patient.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.functions import is_fractional, strip_decimal_point
from attendance.sources.storage import write_working

CONDITIONS = ["LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder", "Disability"]
BIRTH_GAPS = [1.05, 2.05, 5.0]    # years between two estimates of a birth; ages are whole years, so one year is no contradiction
RANGES = 1000                     # ranges of IDs in which the next patient is looked up


def described(raw: DataFrame) -> DataFrame:
    """The attributes that are compared, beside AppointmentID and PatientId; unusable values become NULL."""
    day = F.unix_date(F.to_date(F.coalesce("AppointmentDay", "ScheduledDay")))
    gender = F.upper(F.trim("Gender"))
    return raw.select(
        "AppointmentID", "PatientId", F.lower(F.trim("Clinic")).alias("clinic"),
        F.when(gender.isin("F", "M"), (gender == "M").cast("double")).alias("male"),
        F.when(F.col("Age").between(0, 120), day / F.lit(365.25) - F.col("Age")).alias("born"),
        *[(F.col(c) > 0).cast("double").alias(c) for c in CONDITIONS])


def next_patient(patients: DataFrame) -> DataFrame:
    """(patient_id, next_id): the next greater ID, and after the greatest the least; IDs are ordered range by range."""
    low, high = patients.agg(F.min("patient_id"), F.max("patient_id")).first()
    low, width = F.lit(low or 0), F.lit(float((high or 0) - (low or 0) + 1))
    part = F.floor((F.col("patient_id") - low) / width * RANGES)
    ranged = patients.select("patient_id", part.alias("part"))
    heads = ranged.groupBy("part").agg(F.min("patient_id").alias("head"))
    following = heads.select("part", F.lead("head").over(Window.orderBy("part")).alias("next_head"))
    inside = F.lead("patient_id").over(Window.partitionBy("part").orderBy("patient_id"))
    return ranged.withColumn("inside", inside).join(F.broadcast(following), "part").select(
        "patient_id", F.coalesce("inside", "next_head", low).alias("next_id"))


def latest_apart(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the latest appointment of each patient with two or more rows, all other rows); repeats of a row go with it.

    The marked rows are stored, since every later step reads them.
    """
    latest = rows.groupBy("PatientId").agg(F.max("AppointmentID").alias("latest"), F.count(F.lit(1)).alias("n"))
    marked = rows.join(latest, "PatientId").withColumn(
        "apart", F.coalesce((F.col("n") > 1) & (F.col("AppointmentID") == F.col("latest")), F.lit(False)))
    marked = write_working(marked.drop("latest", "n"), "latest_apart")
    return marked.where("apart").drop("apart").dropDuplicates(["AppointmentID"]), marked.where("not apart").drop("apart")


def evidence(claims: DataFrame, known: DataFrame) -> DataFrame:
    """``claims`` (with ``patient_id``) whose patient has ``known`` rows, with the inputs of the model, never NULL."""
    patients = known.groupBy(F.col("PatientId").cast("long").alias("patient_id")).agg(
        F.percentile_approx("born", 0.5).alias("p_born"),
        *[F.avg(c).alias(f"p_{c}") for c in ["male", *CONDITIONS]])
    visits = known.groupBy(F.col("PatientId").cast("long").alias("patient_id"), "clinic").agg(F.count(F.lit(1)).alias("visits"))
    visits = write_working(visits, "clinic_visits")
    clinics = visits.groupBy("clinic").agg(F.sum("visits").alias("of_clinic"))
    every = clinics.agg(F.sum("of_clinic")).first()[0] or 0
    rarity = F.round(F.ln(F.lit(float(every)) / F.col("of_clinic")))
    found = claims.join(patients, "patient_id").join(visits.join(clinics, "clinic"), ["patient_id", "clinic"], "left")
    gap = F.abs(F.col("born") - F.col("p_born"))
    inputs = {"visited": F.col("visits").isNotNull(), "rarity": rarity, "other_gender": F.abs(F.col("male") - F.col("p_male")) > 0.5,
              "birth_unknown": gap.isNull()}
    inputs |= {f"birth_{n}": gap > edge for n, edge in enumerate(BIRTH_GAPS)}
    for c in CONDITIONS:
        has, had = F.col(c) > 0.5, F.col(f"p_{c}") > 0.5
        inputs |= {f"both_{c}": has & had, f"one_{c}": has != had}
    return found.select(*claims.columns, *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"i_{k}") for k, v in inputs.items()])


def own_and_next(rows: DataFrame) -> DataFrame:
    """``rows`` with their own ``patient_id`` and with the ``next_id`` among their patients."""
    named = rows.withColumn("patient_id", F.col("PatientId").cast("long"))
    return named.join(next_patient(named.select("patient_id")), "patient_id")


def repaired_id_owners(raw: DataFrame) -> DataFrame:
    """How likely each disputed appointment is the claimed patient's: appointment_id, kind, patient_id, match_probability.

    ``repaired`` rows claim the patient that their repaired ID names. ``trial``
    rows show how far to trust the figure: the latest appointment of each
    patient claims its own patient if its number is odd, else the next one. Rows
    whose claimed patient has no undisputed appointment are left out. Without
    anything to learn from every probability is 0.5.
    """
    rows = described(raw.where("PatientId is not null"))
    trial, known = latest_apart(rows.where(~is_fractional(F.col("PatientId"))))
    claim = F.when(F.col("AppointmentID") % 2 != 0, F.col("patient_id")).otherwise(F.col("next_id"))
    trial = own_and_next(trial).withColumn("patient_id", claim).drop("next_id").withColumn("kind", F.lit("trial"))
    repaired = rows.where(is_fractional(F.col("PatientId"))).dropDuplicates(["AppointmentID"]).withColumn(
        "patient_id", strip_decimal_point(F.col("PatientId"))).withColumn("kind", F.lit("repaired"))
    disputed = evidence(trial.unionByName(repaired), known)
    score = _learnt(known, [c for c in disputed.columns if c.startswith("i_")])
    return disputed.select(F.col("AppointmentID").alias("appointment_id"), "kind", "patient_id",
                           (1 / (1 + F.exp(-score))).alias("match_probability"))


def _learnt(known: DataFrame, inputs: list[str]) -> F.Column:
    """Log-odds that a claim is true, fitted to the counts of each combination of inputs among undisputed rows."""
    practice, others = latest_apart(known)
    both = own_and_next(practice)
    claims = both.drop("next_id").withColumn("own", F.lit(1.0)).unionByName(
        both.drop("patient_id").withColumnRenamed("next_id", "patient_id").withColumn("own", F.lit(0.0)))
    counts = evidence(claims, others).groupBy("own", *inputs).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    rows = VectorAssembler(inputCols=inputs, outputCol="inputs").transform(counts).select("inputs", "own", "rows").persist()
    try:
        if rows.isEmpty():
            return F.lit(0.0)
        model = LogisticRegression(featuresCol="inputs", labelCol="own", weightCol="rows", regParam=1e-4).fit(rows)
    finally:
        rows.unpersist()
    score = F.lit(float(model.intercept))
    for name, weight in zip(inputs, model.coefficients.toArray(), strict=True):
        score = score + F.lit(float(weight)) * F.col(name)
    return score
