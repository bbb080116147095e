"""Data assertions and quality checks over the raw extract and the built layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendance.functions import count_if, lead_days_round_even
from attendance.operators.marts import CALENDAR_END, CALENDAR_START

# The declared tests: relation -> (unique key, not-null columns).
DECLARED_TESTS = {
    "stage_appointments": ("appointment_id",
                           ["appointment_id", "patient_id", "clinic_name", "sms_sent", "no_show"]),
    "flagged_appointments": ("appointment_id",
                             ["appointment_id", "patient_id", "clinic_name", "sms_sent", "no_show"]),
    "appointments_mart": ("appointment_id", ["appointment_id"]),
    "clinic_summary": ("clinic_name", ["clinic_name"]),
    "patient_summary": ("patient_id", ["patient_id"]),
    "date_spine": ("full_date", ["full_date"]),
}


def _status(failures: F.Column, bad: str = "fail", good: str = "pass") -> F.Column:
    return F.when(failures > 0, bad).otherwise(good)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row: distinct non-null values of ``column`` that occur more than once."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL, all counted in one pass."""
    counts = df.agg(*[count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])))


def data_tests(layers: dict[str, DataFrame]) -> DataFrame:
    """Run the declared unique and not-null tests; one row per test with its status."""
    parts = []
    for relation, (key, not_null) in DECLARED_TESTS.items():
        df = layers[relation]
        parts.append(check_unique(df, key).select(
            F.lit(relation).alias("relation"), F.lit(key).alias("column_name"),
            F.lit("unique").alias("test"), "failures"))
        parts.append(check_not_null(df, not_null).select(
            F.lit(relation).alias("relation"), "column_name", F.lit("not_null").alias("test"),
            "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("failures")))


def load_audit(raw: DataFrame) -> DataFrame:
    """One row per column: position, name, type and the table's row count."""
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(raw.schema.fields)]
    total = raw.agg(F.count(F.lit(1)).alias("row_count"))
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(p).cast("int").alias("position"), F.lit(n).alias("column_name"),
                 F.lit(t).alias("data_type")) for p, n, t in cols])), "row_count")


def null_counts(raw: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing for doubles)."""
    exprs = []
    for f in raw.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(count_if(missing).cast("long").alias(f.name))
    counts = raw.agg(*exprs)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("null_count"))
        for f in raw.schema.fields])))


# Accepted values of key raw columns: (column, kind, accepted).
RANGE_RULES = [
    ("Age", "range", (0, 115)),
    ("LowIncome", "set", (0, 1)),
    ("Hypertension", "set", (0, 1)),
    ("Diabetes", "set", (0, 1)),
    ("SubstanceUseDisorder", "set", (0, 1)),
    ("SMSReminder", "set", (0, 1)),
    ("Disability", "range", (0, 4)),
    ("Gender", "set", ("F", "M")),
    ("NoShow", "set", ("Yes", "No")),
]


def range_checks(raw: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """Per column: non-null values outside the accepted range or set, and NULLs."""
    exprs = []
    for column, kind, accepted in rules:
        c = F.col(column)
        ok = c.between(accepted[0], accepted[1]) if kind == "range" else c.isin(*accepted)
        exprs.append(count_if(c.isNotNull() & ~ok).cast("long").alias(f"v_{column}"))
        exprs.append(count_if(c.isNull()).cast("long").alias(f"n_{column}"))
    counts = raw.agg(*exprs)
    out = counts.select(F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.col(f"v_{column}").alias("violations"),
                 F.col(f"n_{column}").alias("nulls")) for column, _, _ in rules])))
    return out.withColumn("status", _status(F.col("violations")))


def drop_reason(flagged: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> F.Column:
    """Why a flagged row is not in the mart ('kept' when it is); the first reason wins."""
    appt_date = F.to_date("appointment_at")
    in_calendar = appt_date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    kept = (~F.col("lead_time_genuinely_negative") & ~F.col("age_invalid") & in_calendar)
    return (F.when(F.coalesce(kept, F.lit(False)), "kept")
            .when(F.col("scheduled_at").isNull() | F.col("appointment_at").isNull(), "null_timestamp")
            .when(F.col("lead_time_genuinely_negative"), "backdated")
            .when(F.col("age").isNull(), "null_age")
            .when(F.col("age_invalid"), "invalid_age")
            .when(~in_calendar, "outside_calendar")
            .otherwise("other"))


def reconcile_layer_counts(flagged: DataFrame) -> DataFrame:
    """Rows per reason from raw to mart; the counts sum to the raw row count."""
    return flagged.groupBy(drop_reason(flagged).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"))


def eda_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Six quality counts on the raw extract, each marked FLAG or OK, in a fixed order."""
    lead = lead_days_round_even(F.col("ScheduledDay"), F.col("AppointmentDay"), 2)
    counts = raw.agg(
        count_if(lead < 0).alias("negative_lead_time"),
        count_if(F.col("Age") == 0).alias("age_zero"),
        count_if(F.col("Age") < 0).alias("age_negative"),
        count_if(F.col("Age") > 110).alias("age_over_110"),
        (F.count(F.lit(1)) - F.count_distinct("AppointmentID")).alias("duplicate_appointment_ids"),
        count_if(F.col("Disability") > 1).alias("disability_over_1"),
    )
    names = ["negative_lead_time", "age_zero", "age_negative", "age_over_110",
             "duplicate_appointment_ids", "disability_over_1"]
    out = counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("count")) for n in names])))
    return out.withColumn("status", _status(F.col("count"), "FLAG", "OK"))


def unexpected_values(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Distinct values outside an allowed set, NULL included, with their row counts."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(*allowed)).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"))
