"""Staging and the audit layer.

Staging casts and renames the 14 source columns one to one. The audit layer
repairs patient IDs, computes lead time and adds quality flags without
dropping a row; only the mart filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendance.functions import is_fractional, lead_days_round_away, strip_decimal_point
from attendance.schemas import FLAGGED_COLUMNS, RAW_SCHEMA, SOURCE_COLUMNS, STAGED_NAMES


class SourceSchemaError(ValueError):
    """A source column is missing or renamed."""


def source_schema_problems(columns: list[str], expected: list[str] = SOURCE_COLUMNS) -> list[tuple[str, str]]:
    """(problem, column) pairs: 'missing' source names and 'unexpected' extra names."""
    have = set(columns)
    want = set(expected)
    problems = [("missing", c) for c in expected if c not in have]
    problems += [("unexpected", c) for c in columns if c not in want]
    return problems


def check_source_schema(df: DataFrame, expected: list[str] = SOURCE_COLUMNS) -> None:
    """Stop before staging when a source column is missing or renamed."""
    missing = [c for p, c in source_schema_problems(df.columns, expected) if p == "missing"]
    if missing:
        raise SourceSchemaError(f"source columns missing or renamed: {', '.join(missing)}")


def _bool_from_int(c: Column, name: str) -> Column:
    # An integer casts to boolean as SQL does: 0 is false, any other value true.
    return c.cast("int").cast("boolean")


def _bool_from_yes_no(c: Column, name: str) -> Column:
    return (F.when(c.isNull(), F.lit(None).cast("boolean"))
            .when(c == "Yes", F.lit(True))
            .when(c == "No", F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit(f"{name}: cannot cast to boolean: "), c)))
            .cast("boolean"))


def stage(raw: DataFrame) -> DataFrame:
    """Cast and rename the source columns; a bad value fails the query when it runs."""
    check_source_schema(raw)
    types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    cols = []
    for src in SOURCE_COLUMNS:
        c = F.col(src)
        if src == "SMSReminder":
            out = _bool_from_int(c, src)
        elif src == "NoShow":
            out = _bool_from_yes_no(c, src)
        elif isinstance(types[src], T.TimestampType):
            out = c.cast("timestamp")
        else:
            out = c.cast(types[src])
        cols.append(out.alias(STAGED_NAMES[src]))
    return raw.select(*cols)


def repair_patient_id(patient_id: Column) -> Column:
    """Whole IDs cast to long; a fractional ID loses its decimal point (not its digits)."""
    return F.when(is_fractional(patient_id), strip_decimal_point(patient_id)).otherwise(
        patient_id.cast("long"))


def flagged_appointments(stg: DataFrame) -> DataFrame:
    """The audit layer: every staged row, IDs repaired, lead time and quality flags added."""
    appt_date = F.to_date("appointment_at")
    sched_date = F.to_date("scheduled_at")
    out = stg.select(
        "*",
        repair_patient_id(F.col("patient_id")).alias("_pid"),
        (F.col("age") < 0).alias("age_invalid"),
        lead_days_round_away(F.col("scheduled_at"), F.col("appointment_at"), 2).alias("lead_time_days"),
        (appt_date == sched_date).alias("same_day_appointment"),
        (appt_date < sched_date).alias("lead_time_genuinely_negative"),
    )
    return out.drop("patient_id").withColumnRenamed("_pid", "patient_id").select(*FLAGGED_COLUMNS)
