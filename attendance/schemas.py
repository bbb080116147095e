"""Declared schemas and column names of the source and the built layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 source columns of a scheduling extract, in the system's spelling.
SOURCE_COLUMNS = [
    "AppointmentID", "PatientId", "Clinic", "Gender", "Age", "LowIncome", "Hypertension",
    "Diabetes", "SubstanceUseDisorder", "Disability", "SMSReminder", "ScheduledDay",
    "AppointmentDay", "NoShow",
]

RAW_SCHEMA = T.StructType([
    T.StructField("AppointmentID", T.LongType()),
    T.StructField("PatientId", T.DoubleType()),
    T.StructField("Clinic", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("LowIncome", T.IntegerType()),
    T.StructField("Hypertension", T.IntegerType()),
    T.StructField("Diabetes", T.IntegerType()),
    T.StructField("SubstanceUseDisorder", T.IntegerType()),
    T.StructField("Disability", T.IntegerType()),
    T.StructField("SMSReminder", T.IntegerType()),
    T.StructField("ScheduledDay", T.TimestampType()),
    T.StructField("AppointmentDay", T.TimestampType()),
    T.StructField("NoShow", T.StringType()),
])

# Change-feed columns that follow the 14 appointment columns.
CHANGE_EXTRA = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("source_feed", T.StringType()),
])

CHANGE_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("event_type", T.StringType())]
    + list(RAW_SCHEMA.fields) + list(CHANGE_EXTRA.fields)
)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

# Staged name for each source column.
STAGED_NAMES = {
    "AppointmentID": "appointment_id",
    "PatientId": "patient_id",
    "Clinic": "clinic_name",
    "Gender": "gender",
    "Age": "age",
    "LowIncome": "low_income",
    "Hypertension": "hypertension",
    "Diabetes": "diabetes",
    "SubstanceUseDisorder": "substance_use_disorder",
    "Disability": "disability",
    "SMSReminder": "sms_sent",
    "ScheduledDay": "scheduled_at",
    "AppointmentDay": "appointment_at",
    "NoShow": "no_show",
}

# Condition columns carried through every layer.
CONDITIONS = ["low_income", "hypertension", "diabetes", "substance_use_disorder", "disability"]
# The four 0/1 risk flags.
RISK_FLAGS = ["low_income", "hypertension", "diabetes", "substance_use_disorder"]
RAW_RISK_FLAGS = ["LowIncome", "Hypertension", "Diabetes", "SubstanceUseDisorder"]

FLAGGED_COLUMNS = [
    "appointment_id", "patient_id", "clinic_name", "gender", "age", "age_invalid",
    *CONDITIONS, "sms_sent", "scheduled_at", "appointment_at", "no_show",
    "lead_time_days", "same_day_appointment", "lead_time_genuinely_negative",
]

CALENDAR_COLUMNS = ["year", "quarter", "month", "month_name", "week_of_year", "day_of_week", "day_name"]

MART_COLUMNS = [
    "appointment_id", "no_show", "is_utilized", "sms_sent", "lead_time_days",
    "same_day_appointment", "scheduled_at", "appointment_at", "clinic_name", *CALENDAR_COLUMNS,
    "patient_id", "age", "gender", *CONDITIONS,
]

PATIENT_ATTRIBUTES = ["gender", "age", *CONDITIONS]
