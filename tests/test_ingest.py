"""Extract-file parsing against hand-written lines and a brute-force parser."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import types as T

from attendance.schemas import SOURCE_COLUMNS
from attendance.sources.csv_extract import (header_problems, parse_extract_lines, parsed_rows,
                                            quarantined_rows)

LINES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                             T.StructField("line", T.StringType())])
HEADER = ",".join(SOURCE_COLUMNS)
# Made-up extract lines for the test: quoted clinic with a comma, padded gender,
# exponent IDs, blanks, carriage returns, junk and malformed lines.
GOOD = [
    '1,1.5000154329E+08,"Oak, North",F,30,0,1,0,0,0,1,2016-05-01T08:00:00Z,2016-05-09T00:00:00Z,No',
    '2,15000154328950.0,Elm, M ,,0,0,0,0,0,0,2016-05-02T09:30:00Z,2016-05-09T00:00:00Z,Yes\r',
    '3,7.0,"Say ""Hi""",F,5,0,0,0,0,0,0,,2016-05-09T00:00:00Z,No',
]
BAD = [
    ("", "empty_line"),
    ("#" + "x" * 500, "field_count"),
    ("4,7.0,Elm,F,abc,0,0,0,0,0,0,2016-05-02T09:30:00Z,2016-05-09T00:00:00Z,No", "unparsable_value"),
    ("5,7.0,Elm,F,3,0,0,0,0,0,0,2016-13-02T09:30:00Z,2016-05-09T00:00:00Z,No", "unparsable_value"),
    ("6,7.0,Elm,F,3,0,0,0,0,0,0,2016-05-02T09:30:00Z,2016-05-09T00:00:00Z", "field_count"),
    ('7,7.0,"Elm,F,3,0,0,0,0,0,0,2016-05-02T09:30:00Z,2016-05-09T00:00:00Z,No', "unbalanced_quotes"),
]


def _lines(spark):
    rows = [("a.csv", 1, HEADER + "\r")]
    rows += [("a.csv", i + 2, line) for i, line in enumerate(GOOD + [b for b, _ in BAD])]
    renamed = HEADER.replace("SMSReminder", "SMS_received")
    rows += [("b.csv", 1, renamed), ("b.csv", 2, GOOD[0])]
    reordered = ",".join(reversed(SOURCE_COLUMNS))
    rows += [("c.csv", 1, reordered), ("c.csv", 2, "No,2016-05-09T00:00:00Z,2016-05-01T08:00:00Z,1,0,0,0,0,0,40,F,Elm,9.0,8")]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.fixture(scope="module")
def staged(spark):
    return parse_extract_lines(_lines(spark)).cache()


def test_good_lines_parse(staged):
    rows = {r.AppointmentID: r for r in parsed_rows(staged).collect()}
    assert sorted(rows) == [1, 2, 3, 8]
    assert rows[1].Clinic == "Oak, North" and rows[1].PatientId == 150001543.29
    assert rows[2].Gender == "M" and rows[2].Age is None and rows[2].NoShow == "Yes"
    assert rows[3].Clinic == 'Say "Hi"' and rows[3].ScheduledDay is None
    assert rows[1].ScheduledDay == dt.datetime(2016, 5, 1, 8, 0)
    assert rows[8].Age == 40 and rows[8].PatientId == 9.0 and rows[8].NoShow == "No"


def test_bad_lines_are_quarantined_with_a_reason(staged):
    got = {(r.file_name, r.line_no): r.reason for r in quarantined_rows(staged).collect()}
    for i, (_, reason) in enumerate(BAD):
        assert got[("a.csv", len(GOOD) + i + 2)] == reason
    assert got[("b.csv", 2)] == "rejected_header"


def test_header_problems(spark):
    got = {tuple(r) for r in header_problems(_lines(spark)).collect()}
    assert got == {("b.csv", "missing", "SMSReminder"), ("b.csv", "unexpected", "SMS_received")}


INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
KINDS = {"AppointmentID": "i", "PatientId": "d", "Age": "i", "LowIncome": "i", "Hypertension": "i", "Diabetes": "i",
         "SubstanceUseDisorder": "i", "Disability": "i", "SMSReminder": "i", "ScheduledDay": "t",
         "AppointmentDay": "t"}


def _brute_force(path: str) -> list[tuple]:
    """Parse the extract lines one by one with Python's csv module."""
    lines = pd.read_parquet(path).sort_values(["file_name", "line_no"])
    out = []
    for _, g in lines.groupby("file_name"):
        head = [h.strip() for h in g.iloc[0].line.rstrip("\r").split(",")]
        if sorted(head) != sorted(SOURCE_COLUMNS):
            continue
        for line in g.iloc[1:].line:
            text = line[:-1] if line.endswith("\r") else line
            if not text:
                continue
            try:
                rec = next(csv.reader([text], strict=True))
            except csv.Error:
                continue
            if len(rec) != len(SOURCE_COLUMNS):
                continue
            row, ok = {}, True
            for name, value in zip(head, rec):
                value = value.strip()
                if len(value) >= 2 and value[0] == value[-1] == '"':
                    value = value[1:-1].replace('""', '"').strip()
                kind = KINDS.get(name, "s")
                if value == "":
                    row[name] = None
                elif kind == "i" and INT.match(value):
                    row[name] = int(value)
                elif kind == "d" and NUM.match(value):
                    row[name] = float(value)
                elif kind == "t" and INSTANT.match(value):
                    try:
                        row[name] = dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ")
                    except ValueError:
                        ok = False
                elif kind == "s":
                    row[name] = value
                else:
                    ok = False
            if ok:
                out.append(tuple(row[c] for c in SOURCE_COLUMNS))
    return out


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force_parser(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    staged = parse_extract_lines(spark.read.parquet(f"{root}/extract_lines.parquet")).cache()
    got = [tuple(r) for r in parsed_rows(staged).collect()]
    assert sorted(got, key=_key) == sorted(_brute_force(f"{root}/extract_lines.parquet"), key=_key)


def test_quarantine_report_counts_lines_per_file_and_reason(staged):
    from attendance.sources.csv_extract import quarantine_report
    got = {(r.file_name, r.reason): r.lines for r in quarantine_report(quarantined_rows(staged)).collect()}
    assert got[("a.csv", "field_count")] == 2
    assert got[("a.csv", "unparsable_value")] == 2
    assert got[("b.csv", "rejected_header")] == 1
    assert sum(got.values()) == quarantined_rows(staged).count()


def test_parsed_rows_feed_the_models(spark, staged):
    from attendance.operators.cleanse import flagged_appointments, stage
    parsed = parsed_rows(staged)
    assert flagged_appointments(stage(parsed)).count() == parsed.count()


def test_fields_of_any_length_and_blank_first_fields(spark):
    """Lines made up for the test: a blank first field, a very long quoted one, and tabs around values."""
    from pyspark.sql import functions as F

    from attendance.sources.csv_extract import split_fields, well_quoted
    long = "x,y" * 70_000
    lines = [(",a,b", ["", "a", "b"], True), (f'1,"{long}",2', ["1", f'"{long}"', "2"], True),
             ('"a ""b"", c",d', ['"a ""b"", c"', "d"], True), ("", [""], True), ("\t7 ,", ["\t7 ", ""], True),
             ('a"b"c,d', ['a"b"c', "d"], False), ('"a,b', None, False)]
    df = spark.createDataFrame([(n, line) for n, (line, _, _) in enumerate(lines)], "n int, line string")
    got = df.select("n", split_fields(F.col("line")).alias("f"),
                    well_quoted(F.col("line"), split_fields(F.col("line"))).alias("ok")).orderBy("n").collect()
    for row, (_, fields, ok) in zip(got, lines, strict=True):
        assert row.ok == ok
        assert fields is None or row.f == fields


def test_header_names_are_trimmed_and_nothing_else(spark):
    """Headers made up for the test: blanks around names are fine, a digit behind one isn't."""
    from attendance.schemas import SOURCE_COLUMNS
    from attendance.sources.csv_extract import header_problems, parse_extract_lines
    renamed = ["PatientId", *[c for c in SOURCE_COLUMNS if c not in ("PatientId", "SMSReminder")]]
    renamed.insert(10, "SMSReminder10")
    values = "7,1001.0,North,F,30,0,0,0,0,0,1,2016-05-01T10:00:00Z,2016-06-01T00:00:00Z,No"
    lines = spark.createDataFrame([("blank.csv", 1, " , ".join(SOURCE_COLUMNS) + " \t"), ("blank.csv", 2, values),
                                   ("renamed.csv", 1, ",".join(renamed)), ("renamed.csv", 2, values)],
                                  "file_name string, line_no long, line string")
    assert {tuple(r) for r in header_problems(lines).collect()} == {
        ("renamed.csv", "missing", "SMSReminder"), ("renamed.csv", "unexpected", "SMSReminder10")}
    outcomes = {r.file_name: r.outcome for r in parse_extract_lines(lines).collect()}
    assert outcomes == {"blank.csv": "parsed", "renamed.csv": "quarantined"}
