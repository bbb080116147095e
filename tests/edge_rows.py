"""Small hand-built inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from attendance.schemas import RAW_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Ten appointments, made up for the tests, covering walk-ins, bucket edges,
# fractional IDs, ties, a backdated booking, invalid and missing ages and a
# date past the calendar.
EDGE_ROWS = [
    (1, 1001.0, "North", "F", 30, 0, 0, 0, 0, 0, 0, ts("2016-05-02 09:00"), ts("2016-05-02 00:00"), "No"),
    (2, 1001.0, "North", "F", 30, 0, 0, 0, 0, 0, 1, ts("2016-05-02 12:00"), ts("2016-05-09 00:00"), "Yes"),
    (3, 1001.0, "South", "F", 31, 0, 0, 0, 0, 0, 0, ts("2016-05-02 00:00"), ts("2016-05-09 00:00"), "No"),
    (4, 54321.12345, "South", "F", 0, 0, 0, 0, 0, 0, 1, ts("2016-05-01 21:00"), ts("2016-05-09 00:00"), "No"),
    (5, 12345678.5, "South", "F", 115, 0, 0, 0, 0, 0, 0, ts("2016-05-08 23:56"), ts("2016-05-09 00:00"), "No"),
    (6, 1002.0, "North", "F", 40, 0, 0, 0, 0, 0, 0, ts("2016-05-11 12:00"), ts("2016-05-09 00:00"), "Yes"),
    (7, 1003.0, "North", "F", -1, 0, 0, 0, 0, 0, 0, ts("2016-05-02 00:00"), ts("2016-05-09 00:00"), "No"),
    (8, 1004.0, "North", "F", 50, 0, 0, 0, 0, 0, 1, ts("2015-10-01 00:00"), ts("2016-01-03 00:00"), "Yes"),
    (9, 1005.0, "North", "F", 20, 0, 0, 0, 0, 0, 0, ts("2030-01-01 00:00"), ts("2030-01-02 00:00"), "No"),
    (10, 1006.0, "North", "F", None, 0, 0, 0, 0, 0, 0, ts("2016-05-02 00:00"), ts("2016-05-09 00:00"), "No"),
]


def edge_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else EDGE_ROWS, RAW_SCHEMA)
