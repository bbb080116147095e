"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendance.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded scheduling extract, one row per appointment."""
    return read_table(spark, data_dir, "appointment_extract")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed, one row per delivered event (replays included)."""
    return read_table(spark, data_dir, "appointment_changes")


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extractor runs, one row per run."""
    return read_table(spark, data_dir, "load_log")


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files as text, one row per line."""
    return read_table(spark, data_dir, "extract_lines")


def read_raw_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A headed CSV extract; with no schema, types are inferred."""
    use_utc(spark)
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssX")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)
