"""Sources and sinks: a CSV extract round trip, stored tables and views, snapshots."""

from __future__ import annotations

import os
import tempfile

from attendance.operators import marts
from attendance.plans import common
from attendance.schemas import RAW_SCHEMA
from attendance.sources.snapshots import SnapshotTable
from attendance.sources.storage import publish_view, write_table
from attendance.sources.tables import read_extract, read_raw_csv


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_csv_round_trip(spark, sf_small):
    raw = read_extract(spark, sf_small)
    folder = os.path.join(tempfile.mkdtemp(prefix="attendance-csv-"), "extract")
    (raw.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_raw_csv(spark, folder, RAW_SCHEMA)
    assert _rows(back, "AppointmentID") == _rows(raw, "AppointmentID")
    inferred = read_raw_csv(spark, folder)
    assert set(inferred.columns) == set(raw.columns)


def test_write_table_replaces_whole_and_views_publish(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="attendance-table-"), "clinic_summary")
    mart = common.mart(spark, sf_small)
    first = _rows(write_table(marts.clinic_summary(mart), path), "clinic_name")
    again = _rows(write_table(marts.clinic_summary(mart), path), "clinic_name")
    assert first == again
    publish_view(mart, "appointments_mart_view")
    assert spark.table("appointments_mart_view").count() == mart.count()


def test_snapshots_publish_only_after_commit(spark):
    table = SnapshotTable(spark, os.path.join(tempfile.mkdtemp(prefix="attendance-snap-"), "t"))
    assert table.latest() is None
    table.commit(spark.range(3), {"applied": ["a"]})
    staged = table.stage(spark.range(5))
    assert table.latest()[0] == 1 and table.read().count() == 3
    table.commit(spark.range(7), {"applied": ["a", "b"]})
    assert table.latest() == (staged + 1, {"applied": ["a", "b"]})
    assert table.read().count() == 7


def test_repartitioning_changes_nothing(spark, sf_small):
    raw = read_extract(spark, sf_small)
    from attendance.operators import analysis, sequences
    from attendance.operators.cleanse import flagged_appointments, stage
    for op, key in [(analysis.first_patient_attributes, "PatientId"), (sequences.visit_transitions, "appointment_id")]:
        assert _rows(op(raw.repartition(7)), key) == _rows(op(raw.coalesce(1)), key)
    spine = marts.date_spine(spark)
    a = marts.patient_summary(marts.appointments(flagged_appointments(stage(raw.repartition(5))), spine,
                                                 marts.calendar_days()))
    b = marts.patient_summary(marts.appointments(flagged_appointments(stage(raw.coalesce(1))), spine,
                                                 marts.calendar_days()))
    assert _rows(a, "patient_id") == _rows(b, "patient_id")


def test_superseded_versions_of_this_run_are_removed(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="attendance-expire-"), "t")
    earlier = SnapshotTable(spark, root)
    earlier.commit(spark.range(1), {})
    table = SnapshotTable(spark, root)
    for n in (2, 3, 4):
        table.commit(spark.range(n), {})
    table.drop_superseded()
    # The version an earlier run wrote stays; of this run's, only the newest stays.
    assert table.versions() == [1, 4]
    assert table.read().count() == 4 and table.read(1).count() == 1


def test_stored_results_belong_to_one_version_of_one_folder(spark, tmp_path):
    from attendance.session import dataset_tag
    one, two = str(tmp_path / "a" / "same"), str(tmp_path / "b" / "same")
    spark.range(3).write.parquet(f"{one}/t.parquet")
    spark.range(3).write.parquet(f"{two}/t.parquet")
    first = dataset_tag(spark, one)
    assert first == dataset_tag(spark, one) != dataset_tag(spark, two)
    spark.range(4).write.mode("overwrite").parquet(f"{one}/t.parquet")
    assert dataset_tag(spark, one) != first


def test_an_empty_partitioned_table_reads_back_empty(spark, tmp_path):
    from attendance.sources.storage import write_table
    df = spark.range(3).selectExpr("id", "id % 2 AS part", "'x' AS name")
    assert write_table(df.where("id > 9"), str(tmp_path / "t"), ["part"]).collect() == []
    assert write_table(df, str(tmp_path / "u"), ["part"]).columns == ["id", "part", "name"]
