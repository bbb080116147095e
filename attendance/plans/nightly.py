"""The scheduled run: one current raw state, every model rebuilt and tested, and only what passes published.

A model is built into a new snapshot that nobody reads yet, then tested.
Publishing it is one small commit record, so readers change from the last good
version to the new one at once. A model that fails keeps its last published
version, and the models that read it are not built.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendance.operators import changes as ch
from attendance.operators import marts
from attendance.operators.checks import DECLARED_TESTS, check_unique
from attendance.operators.cleanse import flagged_appointments, stage
from attendance.plans.changes import DATES_PER_BATCH, FRESHNESS_NOW, landed_changes, lasting_path
from attendance.plans.incremental import IncrementalAppointments
from attendance.plans.ingest import parse_and_quarantine
from attendance.sources.snapshots import SnapshotTable
from attendance.sources.storage import publish_view
from attendance.sources.tables import read_changes, read_extract

LOG = logging.getLogger(__name__)
REPORT = "model string, status string, failed_tests long, row_count long, no_shows long"


class Model(NamedTuple):
    """A model: the models it reads, how it is built from them, and how its missed appointments are counted."""

    reads: list[str]
    build: Callable[..., DataFrame]
    no_shows: str = "NULL"
    view: bool = False


MISSED, COUNTED = "count_if(no_show)", "coalesce(sum(no_show_count), 0)"

# In building order. Views are built from the raw state, or from other views.
MODELS = {
    "stage_appointments": Model([], stage, MISSED, view=True),
    "flagged_appointments": Model(["stage_appointments"], flagged_appointments, MISSED, view=True),
    "date_spine": Model([], lambda raw: marts.date_spine(raw.sparkSession)),
    "appointments_mart": Model(["flagged_appointments", "date_spine"], lambda flagged, spine: marts.appointments(
        flagged, spine, marts.calendar_days()), MISSED),
    "patient_summary": Model(["appointments_mart"], marts.patient_summary, COUNTED),
    "clinic_summary": Model(["appointments_mart"], marts.clinic_summary, COUNTED),
    "no_show_by_lead_time": Model(["appointments_mart"], marts.no_show_by_lead_time, COUNTED),
}


class Publisher:
    """Published models under ``root``, each with its own last good version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = SnapshotTable(spark, f"{root}/raw_state")
        self.tables = {name: SnapshotTable(spark, f"{root}/{name}") for name, m in MODELS.items() if not m.view}

    def read(self, name: str) -> DataFrame:
        """The last published version of a model."""
        model = MODELS[name]
        if not model.view:
            return self.tables[name].read()
        version = self.raw.pinned(name)
        if version is None:
            raise FileNotFoundError(f"{name} was never published")
        built = self.raw.read(version)
        for step in [*model.reads, name]:
            built = MODELS[step].build(built)
        return built

    def build(self, name: str, inputs: list[DataFrame]) -> tuple[int, int, int | None]:
        """Build and test a model, and publish it if every test passes: (failed tests, rows, no-shows)."""
        model = MODELS[name]
        df, version = model.build(*inputs), None
        if not model.view:
            version = self.tables[name].stage(df)
            df = self.spark.read.schema(df.schema).parquet(f"{self.tables[name].root}/v={version}")
        key, required = DECLARED_TESTS.get(name, (None, []))
        # Counting every column evaluates it, so a value that can't be cast shows here and not in a later reader.
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.expr(model.no_shows).cast("long").alias("missed"),
                        *[F.count(c).alias(f"n_{c}") for c in df.columns]).first()
        failed = sum(counts[f"n_{c}"] < counts["rows"] for c in required)
        if key is not None:
            failed += check_unique(df, key).first()["failures"] > 0
        if not failed:
            if model.view:
                self.raw.pin(name)
                publish_view(df, name)
            else:
                self.tables[name].publish(version, {})
        return failed, counts["rows"], counts["missed"]

    def run(self, raw: DataFrame) -> list[tuple]:
        """Store the raw state and build every model from it; one report row per model."""
        state = self.raw.commit(raw, {})
        report, published = [], set()
        for name, model in MODELS.items():
            if not published.issuperset(model.reads):
                report.append((name, "blocked", 0, None, None))
                continue
            failed, rows, missed = 0, None, None
            try:
                failed, rows, missed = self.build(name, [self.read(r) for r in model.reads] or [state])
                good = not failed
            except (PySparkException, Py4JJavaError) as error:
                LOG.error("%s could not be built: %s", name, error)
                good = False
            if good:
                published.add(name)
            report.append((name, "published", 0, rows, missed) if good else (name, "failed", failed, None, None))
        for table in [self.raw, *self.tables.values()]:
            table.drop_superseded()
        return report


def nightly_refresh(spark: SparkSession, data_dir: str, now: str = FRESHNESS_NOW) -> DataFrame:
    """Merge extract, delivered files and change feed, then rebuild, test and publish every model.

    When the change feed is too old at ``now``, nothing is built and every model is 'blocked'.
    """
    if ch.source_freshness(read_changes(spark, data_dir), now).first()["status"] == "error":
        return spark.createDataFrame([(name, "blocked", 0, None, None) for name in MODELS], REPORT)
    parsed = parse_and_quarantine(spark, data_dir).where("outcome = 'parsed'")
    target = IncrementalAppointments(spark, lasting_path(spark, data_dir, "appointments_state"))
    state = target.run(read_extract(spark, data_dir), landed_changes(spark, data_dir), DATES_PER_BATCH)
    publisher = Publisher(spark, lasting_path(spark, data_dir, "published"))
    return spark.createDataFrame(publisher.run(ch.merged_raw(state, parsed)), REPORT)
