"""The nightly run: what it publishes, what a fault blocks, and what stays readable."""

from __future__ import annotations

from pyspark.sql import functions as F

from attendance.operators import changes as ch
from attendance.plans import nightly
from attendance.plans.nightly import Publisher, nightly_refresh
from attendance.schemas import CHANGE_SCHEMA, SOURCE_COLUMNS
from attendance.sources.tables import read_changes, read_extract
from tests.test_changes import _event

MODELS = list(nightly.MODELS)


def test_a_run_publishes_every_model_and_repeats_itself(spark, sf_small):
    first = nightly_refresh(spark, sf_small).collect()
    assert [(r.model, r.status, r.failed_tests) for r in first] == [(m, "published", 0) for m in MODELS]
    rows = {r.model: r for r in first}
    assert rows["stage_appointments"].row_count == rows["flagged_appointments"].row_count
    assert len({rows[m].no_shows for m in ("appointments_mart", "patient_summary", "clinic_summary")}) == 1
    assert rows["date_spine"].no_shows is None
    assert nightly_refresh(spark, sf_small).collect() == first


def test_a_stale_feed_blocks_every_model(spark, sf_small):
    report = nightly_refresh(spark, sf_small, now="2030-01-01T00:00:00Z").collect()
    assert {(r.status, r.failed_tests, r.row_count, r.no_shows) for r in report} == {("blocked", 0, None, None)}
    assert [r.model for r in report] == MODELS


def test_faults_block_only_dependent_models_and_old_versions_stay(spark, sf_small, tmp_path):
    raw = read_extract(spark, sf_small)
    publisher = Publisher(spark, str(tmp_path))
    good = {r[0]: r for r in publisher.run(raw)}
    assert {r[1] for r in good.values()} == {"published"}

    # A repeated appointment fails one test of the first model.
    report = {r[0]: r for r in publisher.run(raw.unionByName(raw.orderBy("AppointmentID").limit(1)))}
    assert report["stage_appointments"] == ("stage_appointments", "failed", 1, None, None)
    assert report["date_spine"][1] == "published"
    assert {report[m][1:3] for m in MODELS[3:] + MODELS[1:2]} == {("blocked", 0)}

    # An outcome that is neither Yes nor No can't be staged at all.
    broken = raw.withColumn("NoShow", F.when(F.col("AppointmentID") % 500 == 3, "maybe").otherwise(F.col("NoShow")))
    report = {r[0]: r for r in publisher.run(broken)}
    assert report["stage_appointments"][1:3] == ("failed", 0) and report["clinic_summary"][1] == "blocked"

    for name in MODELS:
        assert publisher.read(name).count() == good[name][3]
    assert spark.table("stage_appointments").count() == good["stage_appointments"][3]


def test_changes_outrank_files_and_files_outrank_the_extract(spark):
    def rows(*events):
        return spark.createDataFrame(list(events), CHANGE_SCHEMA)

    extract = rows(*[_event(0, n, "2016-01-01 00:00") for n in (1, 2, 3, 4)]).select(*SOURCE_COLUMNS)
    state = ch.rebuild_state(extract, rows(_event(5, 1, "2016-06-02 10:00"), _event(6, 2, "2016-06-02 10:00", deleted=True)))
    filed = rows(*[_event(0, n, "2016-01-01 00:00") for n in (1, 2, 3, 3, 9)], _event(0, None, "2016-01-01 00:00"),
                 _event(0, None, "2016-01-01 00:00")).select(*SOURCE_COLUMNS).coalesce(1)
    filed = filed.withColumn("line_no", F.monotonically_increasing_id() + 2).withColumn("file_name", F.lit("a.csv")).withColumn(
        "Clinic", F.concat(F.lit("line "), F.col("line_no")))
    got = sorted(((r.AppointmentID, r.Clinic) for r in ch.merged_raw(state, filed).collect()), key=str)
    assert got == [(1, "North"), (3, "line 5"), (4, "North"), (9, "line 6"), (None, "line 7"), (None, "line 8")]


def test_feed_of_a_data_folder_is_fresh(spark, sf_small):
    assert ch.source_freshness(read_changes(spark, sf_small), "2016-09-01T12:00:00Z").first()["status"] != "error"
