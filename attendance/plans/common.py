"""Building blocks the jobs share: the lazily built layers of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendance.operators.cleanse import flagged_appointments, stage
from attendance.operators.marts import appointments, calendar_days, date_spine
from attendance.sources.tables import read_extract


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(read_extract(spark, data_dir))


def flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_appointments(staged(spark, data_dir))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appointment mart, built lazily from the raw extract."""
    return appointments(flagged(spark, data_dir), date_spine(spark), calendar_days())
