"""Extract-file ingestion: header checks, parsing and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendance.sources.csv_extract import (header_problems, parse_extract_lines, parsed_rows,
                                            quarantined_rows)
from attendance.sources.csv_extract import quarantine_report as _quarantine_report
from attendance.sources.storage import path_exists, table_path, write_table
from attendance.sources.tables import read_extract_lines


QUARANTINE_SCHEMA = "file_name string, line_no long, reason string, line string"


def parse_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line with its outcome, as stored; lines that do not parse also go to ``extract_quarantine``."""
    staged = write_table(parse_extract_lines(read_extract_lines(spark, data_dir)),
                         table_path(spark, data_dir, "extract_parse"), partition_by=["outcome"])
    write_table(quarantined_rows(staged), table_path(spark, data_dir, "extract_quarantine"))
    return staged


def ingest_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every extract file into the raw table, replacing it whole.

    Lines that do not parse are quarantined with their file, line number and
    reason; the parsed rows are returned as stored.
    """
    return write_table(parsed_rows(parse_and_quarantine(spark, data_dir)), table_path(spark, data_dir, "extract_raw"))


def _field_sql(name: str) -> str:
    """The unquoted, trimmed text of the field under header ``name`` (NULL when blank)."""
    raw = f"trim(CASE WHEN list_position(names, '{name}') > 0 THEN fields[list_position(names, '{name}')] END)"
    unquoted = (f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
                f"THEN trim(replace({raw}[2:-2], '\"\"', '\"')) ELSE {raw} END")
    return f"nullif({unquoted}, '')"


def _typed_sql(name: str, kind: str) -> tuple[str, str]:
    """(value, ok) expressions for one field in the reference SQL."""
    t = f"t_{name}"
    if kind in ("BIGINT", "INTEGER"):
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {kind}) END",
                f"({t} IS NULL OR (regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS {kind}) IS NOT NULL))")
    if kind == "DOUBLE":
        pattern = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
        return (f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DOUBLE) END",
                f"({t} IS NULL OR regexp_full_match({t}, '{pattern}'))")
    if kind == "TIMESTAMPTZ":
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
        value = f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_STRPTIME({t}, '%Y-%m-%dT%H:%M:%SZ') END"
        return (f"CAST({value} AS TIMESTAMPTZ)", f"({t} IS NULL OR {value} IS NOT NULL)")
    return t, "TRUE"


# Source columns and their types in the reference SQL.
SOURCE_TYPES_SQL = [
    ("AppointmentID", "BIGINT"), ("PatientId", "DOUBLE"), ("Clinic", "VARCHAR"), ("Gender", "VARCHAR"),
    ("Age", "INTEGER"), ("LowIncome", "INTEGER"), ("Hypertension", "INTEGER"), ("Diabetes", "INTEGER"),
    ("SubstanceUseDisorder", "INTEGER"), ("Disability", "INTEGER"), ("SMSReminder", "INTEGER"),
    ("ScheduledDay", "TIMESTAMPTZ"), ("AppointmentDay", "TIMESTAMPTZ"), ("NoShow", "VARCHAR"),
]

# Every data line of every file with its values and, when it fails, the first reason.
EXTRACT_LINES_CTE = (
    r"""h AS (SELECT DISTINCT file_name,
                  list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x)) AS names
           FROM extract_lines WHERE line_no = 1),
hs AS (SELECT *, list_sort(names) = list_sort(['AppointmentID', 'PatientId', 'Clinic', 'Gender', 'Age',
        'LowIncome', 'Hypertension', 'Diabetes', 'SubstanceUseDisorder', 'Disability', 'SMSReminder', 'ScheduledDay',
        'AppointmentDay', 'NoShow']) AS accepted FROM h),
l AS (SELECT e.file_name, e.line_no, hs.names, hs.accepted, regexp_replace(e.line, '\r$', '') AS text
      FROM extract_lines e LEFT JOIN hs USING (file_name) WHERE e.line_no > 1),
p AS (SELECT *, regexp_extract_all(text, '(?:^|,)(\s*"(?:[^"]|"")*"\s*|[^,"]*)', 1) AS fields,
             list_sum(list_transform(regexp_extract_all(text, '(?:^|,)(\s*"(?:[^"]|"")*"\s*|[^,"]*)', 0),
                                     lambda t: length(t))) AS consumed
      FROM l),
t AS (SELECT file_name, line_no, accepted, text, consumed, len(fields) AS n_fields, """
    + ", ".join(f"{_field_sql(c)} AS t_{c}" for c, _ in SOURCE_TYPES_SQL)
    + " FROM p),\nv AS (SELECT file_name, line_no, "
    + ", ".join(f"{_typed_sql(c, k)[0]} AS {c}" for c, k in SOURCE_TYPES_SQL)
    + ",\n  CASE WHEN accepted IS NULL THEN 'no_header' WHEN NOT accepted THEN 'rejected_header'"
    + " WHEN text = '' THEN 'empty_line' WHEN coalesce(consumed, 0) != length(text) THEN 'unbalanced_quotes'"
    + " WHEN n_fields != 14 THEN 'field_count' WHEN NOT ("
    + " AND ".join(_typed_sql(c, k)[1] for c, k in SOURCE_TYPES_SQL)
    + ") THEN 'unparsable_value' END AS reason FROM t)")

INGEST_EXTRACT_FILES_SQL = ("WITH " + EXTRACT_LINES_CTE + "\nSELECT "
                            + ", ".join(c for c, _ in SOURCE_TYPES_SQL) + " FROM v WHERE reason IS NULL")

QUARANTINE_REPORT_SQL = ("WITH " + EXTRACT_LINES_CTE + "\nSELECT file_name, reason, count(*) AS lines, "
                         "min(line_no) AS first_line_no, max(line_no) AS last_line_no "
                         "FROM v WHERE reason IS NOT NULL GROUP BY ALL ORDER BY 1, 2")


def check_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header misses, renames or adds source columns."""
    return header_problems(read_extract_lines(spark, data_dir))


CHECK_SOURCE_SCHEMA_SQL = r"""
WITH h AS (SELECT DISTINCT file_name,
                  list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x)) AS names
           FROM extract_lines WHERE line_no = 1),
src AS (SELECT unnest(['AppointmentID', 'PatientId', 'Clinic', 'Gender', 'Age', 'LowIncome', 'Hypertension',
                       'Diabetes', 'SubstanceUseDisorder', 'Disability', 'SMSReminder', 'ScheduledDay',
                       'AppointmentDay', 'NoShow']) AS c)
SELECT DISTINCT file_name, 'missing' AS problem, c AS column_name FROM h, src WHERE NOT list_contains(names, c)
UNION
SELECT DISTINCT file_name, 'unexpected', n FROM (SELECT file_name, unnest(names) AS n FROM h)
WHERE n NOT IN (SELECT c FROM src)"""


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file and reason, the lines ingestion quarantined; ingests first if that has not been done."""
    path = table_path(spark, data_dir, "extract_quarantine")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        ingest_extract_files(spark, data_dir)
    return _quarantine_report(spark.read.schema(QUARANTINE_SCHEMA).parquet(path))
