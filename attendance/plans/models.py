"""The models: staging, audit layer, calendar, marts and the flagship analysis.

Each job takes a session and the folder holding the input tables and
returns a DataFrame. Stored models are written whole under the session's
work folder and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendance.operators import marts
from attendance.operators.checks import data_tests
from attendance.operators.cleanse import flagged_appointments as flag_rows
from attendance.operators.cleanse import stage
from attendance.plans import common
from attendance.schemas import MART_COLUMNS
from attendance.sources.storage import publish_view, table_path, write_table
from attendance.sources.tables import read_extract


def stage_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged layer, published as the view ``stage_appointments``."""
    return publish_view(common.staged(spark, data_dir), "stage_appointments")


def flagged_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit layer, published as the view ``flagged_appointments``."""
    return publish_view(common.flagged(spark, data_dir), "flagged_appointments")


def store_mart(mart: DataFrame, path: str) -> DataFrame:
    """Write the mart whole, partitioned by year and month, and return it in column order.

    Dashboards filter by month, so reads prune partitions. The rebalance hint
    groups rows by month for few files per folder while adaptive execution
    splits a month that holds a large share of the rows.
    """
    stored = write_table(mart.hint("rebalance", "year", "month"), path, partition_by=["year", "month"])
    return stored.select(*MART_COLUMNS)


def appointments_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide appointment mart, written whole."""
    return store_mart(common.mart(spark, data_dir), table_path(spark, data_dir, "appointments_mart"))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient mart, written whole."""
    out = marts.patient_summary(common.mart(spark, data_dir))
    return write_table(out, table_path(spark, data_dir, "patient_summary"))


def clinic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic mart, written whole, busiest clinic first."""
    out = marts.clinic_summary(common.mart(spark, data_dir))
    stored = write_table(out, table_path(spark, data_dir, "clinic_summary"))
    return stored.orderBy(F.desc("total_appointments"), F.asc("clinic_name"))


def no_show_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship analysis table, written whole, in bucket then reminder order."""
    out = marts.no_show_by_lead_time(common.mart(spark, data_dir))
    stored = write_table(out, table_path(spark, data_dir, "no_show_by_lead_time"))
    return stored.orderBy("lead_time_bucket", "sms_sent")


def lead_time_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate per flagship bucket without the reminder split."""
    return marts.lead_time_effect(common.mart(spark, data_dir))


def latest_patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent mart row of each patient."""
    return marts.latest_patient_attributes(common.mart(spark, data_dir))


MODEL_ORDER = [
    ("stage_appointments", "view"),
    ("flagged_appointments", "view"),
    ("date_spine", "table"),
    ("appointments_mart", "table"),
    ("patient_summary", "table"),
    ("clinic_summary", "table"),
    ("no_show_by_lead_time", "table"),
]


def build_all(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Rebuild every model from the raw table in dependency order.

    Staging is validated by one pass that evaluates every staged column, so a
    bad value stops the build before any downstream model is written.
    """
    stg = publish_view(stage(read_extract(spark, data_dir)), "stage_appointments")
    check = stg.agg(F.count(F.lit(1)).alias("n"),
                    *[F.count(c).alias(f"_{i}") for i, c in enumerate(stg.columns)]).first()
    counts = {"stage_appointments": int(check["n"])}
    flg = publish_view(flag_rows(stg), "flagged_appointments")
    counts["flagged_appointments"] = counts["stage_appointments"]  # the audit layer drops no row
    spine = write_table(marts.date_spine(spark), table_path(spark, data_dir, "date_spine"))
    mart = store_mart(marts.appointments(flg, spine, marts.calendar_days()),
                      table_path(spark, data_dir, "appointments_mart"))
    built = {"stage_appointments": stg, "flagged_appointments": flg, "date_spine": spine,
             "appointments_mart": mart}
    built["patient_summary"] = write_table(marts.patient_summary(mart),
                                           table_path(spark, data_dir, "patient_summary"))
    built["clinic_summary"] = write_table(marts.clinic_summary(mart),
                                          table_path(spark, data_dir, "clinic_summary"))
    built["no_show_by_lead_time"] = write_table(marts.no_show_by_lead_time(mart),
                                                table_path(spark, data_dir, "no_show_by_lead_time"))
    for name in ("date_spine", "appointments_mart", "patient_summary", "clinic_summary",
                 "no_show_by_lead_time"):
        counts[name] = built[name].count()
    return built, counts


def full_refresh_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every model, run the data tests, and report each model's row count."""
    built, counts = build_all(spark, data_dir)
    write_table(data_tests(built), table_path(spark, data_dir, "model_data_tests"))
    rows = [(name, kind, counts[name]) for name, kind in MODEL_ORDER]
    schema = T.StructType([T.StructField("model", T.StringType()),
                           T.StructField("materialization", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 declared unique and not-null tests over the layers built from the raw table."""
    flg = common.flagged(spark, data_dir)
    # The mart is built once; its tests and both summaries read the stored rows.
    mart = write_table(common.mart(spark, data_dir), table_path(spark, data_dir, "tested_appointments_mart"))
    layers = {
        "stage_appointments": common.staged(spark, data_dir),
        "flagged_appointments": flg,
        "appointments_mart": mart,
        "clinic_summary": marts.clinic_summary(mart),
        "patient_summary": marts.patient_summary(mart),
        "date_spine": marts.date_spine(spark),
    }
    return data_tests(layers)


def no_show_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate per weekday and reminder status from the mart, walk-ins excluded."""
    return marts.no_show_by_weekday(common.mart(spark, data_dir))


def reminder_effect_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead-time bucket: rate with and without a reminder and their difference."""
    return marts.reminder_effect_by_lead_time(common.mart(spark, data_dir))


def repeat_no_show_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with two or more missed visits in the mart, for reminder outreach."""
    return marts.repeat_no_show_patients(common.mart(spark, data_dir))
