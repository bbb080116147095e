"""Versioned tables: each change writes a new snapshot folder, then a commit record.

A snapshot is visible only once its commit record exists, so a run stopped
mid-write leaves the last committed snapshot intact and the next run simply
writes a new one. Commit records carry the run's bookkeeping (for example
the load dates already merged) so a resumed run neither loses nor repeats work.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attendance.sources.storage import delete_made, list_dirs, list_files, path_exists, read_text, write_text

FILES_PER_PART = 32
COMPRESSION = "zstd"     # tables that are kept and written anew at every change are worth the denser form


def lies_by_part(rows: DataFrame, part: Column) -> bool:
    """Whether each task reads few parts of ``rows``, so that writing them by part as they lie gives few files.

    In a table ordered by ``part`` only neighbouring tasks share a part.
    """
    places = rows.select(F.spark_partition_id().alias("task"), part.alias("part")).distinct()
    found = places.agg(F.count(F.lit(1)).alias("files"), F.count_distinct("task").alias("tasks"),
                       F.count_distinct(F.coalesce(F.col("part").cast("string"), F.lit(""))).alias("parts")).first()
    return found["files"] <= 2 * (found["tasks"] + found["parts"])


class SnapshotTable:
    """A table kept as ``<root>/v=<n>`` folders with ``<root>/_commits/<n>.json`` records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: list[int] = []

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def versions(self) -> list[int]:
        if not path_exists(self.spark, self._commit_dir()):
            return []
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self._commit_dir())
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [st.getPath().getName() for st in fs.listStatus(jpath)]
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def latest(self) -> tuple[int, dict] | None:
        """The newest committed version and its record, or None for an empty table."""
        versions = self.versions()
        if not versions:
            return None
        v = versions[-1]
        return v, json.loads(read_text(self.spark, f"{self._commit_dir()}/{v}.json") or "{}")

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            latest = self.latest()
            if latest is None:
                raise FileNotFoundError(f"no committed snapshot under {self.root}")
            version = latest[0]
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def stage(self, df: DataFrame) -> int:
        """Write ``df`` as a new, not yet visible version and return its number.

        Version numbers above the last commit that already hold files are
        leftovers of a stopped run and are skipped, never overwritten.
        """
        latest = self.latest()
        version = self._next_version(latest[0] if latest else 0)
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(f"{self.root}/v={version}")
        return version

    def _next_version(self, latest: int) -> int:
        taken = {int(d.split("=")[1]) for d in list_dirs(self.spark, self.root) if d.startswith("v=")}
        version = latest + 1
        while version in taken:
            version += 1
        self.made.append(version)
        return version

    def publish(self, version: int, record: dict) -> DataFrame:
        """Make a staged version the current one by writing its commit record."""
        write_text(self.spark, f"{self._commit_dir()}/{version}.json", json.dumps(record))
        return self.read(version)

    def pin(self, name: str) -> int:
        """Keep the current version readable under ``name``, whatever is written or cleaned up later."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        write_text(self.spark, f"{self.root}/_pins/{name}", str(latest[0]))
        return latest[0]

    def pinned(self, name: str) -> int | None:
        """The version kept under ``name``."""
        version = read_text(self.spark, f"{self.root}/_pins/{name}")
        return int(version) if version else None

    def _pins(self) -> set[int]:
        return {self.pinned(name) for name in list_files(self.spark, f"{self.root}/_pins")}

    def drop_superseded(self) -> None:
        """Remove the versions this object wrote that a newer published version replaced.

        Only versions staged by this object in this run are removed, so a copy
        made by an earlier run, or by another writer, is never touched. Pinned
        versions stay.
        """
        latest = self.latest()
        if latest is None:
            return
        pins = self._pins()
        gone = [v for v in self.made if v < latest[0] and v not in pins]
        for path in self._unused(gone, latest[0]):
            delete_made(self.spark, path)
        self.made = [v for v in self.made if v not in gone]

    def _unused(self, gone: list[int], latest: int) -> list[str]:
        """Paths that no version reads once those in ``gone`` are removed."""
        return [p for v in gone for p in (f"{self._commit_dir()}/{v}.json", f"{self.root}/v={v}")]

    def commit(self, df: DataFrame, record: dict) -> DataFrame:
        """Write ``df`` as the next version and publish it; return it read back."""
        return self.publish(self.stage(df), record)


class PartedTable(SnapshotTable):
    """A snapshot table in parts, such as load dates or ranges of a key.

    A change writes only the parts it touches. The commit record names the
    version that wrote each part, so a snapshot is the newest copy of every
    part and the untouched ones are neither read nor written.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.layouts: dict[int, dict] = {}   # of staged versions

    def record(self, version: int | None = None) -> dict:
        """The commit record of a version, the newest by default; empty for an empty table."""
        if version is None:
            latest = self.latest()
            return latest[1] if latest else {}
        return json.loads(read_text(self.spark, f"{self._commit_dir()}/{version}.json") or "{}")

    def read(self, version: int | None = None, parts: Collection[str] | None = None) -> DataFrame:
        """A version's rows, or only those of some parts."""
        record = self.record(version)
        if not record:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self._read(record, parts)

    def read_staged(self, version: int, parts: Collection[str] | None = None) -> DataFrame:
        """The rows as they will be once the staged version is published."""
        return self._read(self.layouts[version], parts)

    def _read(self, layout: dict, parts: Collection[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        paths = [f"{self.root}/v={v}/part={p}" for p, v in layout["parts"].items() if parts is None or p in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def stage(self, df: DataFrame | None, part: Column | None = None, replaced: Collection[str] | None = None,
              settled: DataFrame | None = None) -> int:
        """Write ``df`` by ``part``; its parts take the place of those in ``replaced``, of all parts when None.

        ``settled`` rows are written too. They lie together by part already, as
        those read from a table with the same parts do, and aren't shuffled.
        """
        name = F.lit("all") if part is None else part.cast("string")
        pieces = [] if df is None else [df.withColumn("part", name)]
        if settled is not None:
            settled = settled.withColumn("part", name)
            # Each change adds a file to a part; once they are many, the part's rows are gathered again.
            scattered = replaced is not None and len(settled.inputFiles()) > FILES_PER_PART * max(1, len(replaced))
            pieces += [settled] if scattered else []
        gathered = [reduce(DataFrame.unionByName, pieces).hint("rebalance", "part")] if pieces else []
        cut = reduce(DataFrame.unionByName, gathered + ([] if settled is None or scattered else [settled]))
        schema = cut.drop("part").schema
        latest = self.latest()
        version = self._next_version(latest[0] if latest else 0)
        cut.write.mode("errorifexists").partitionBy("part").option("compression", COMPRESSION).parquet(
            f"{self.root}/v={version}")
        kept = {} if replaced is None or latest is None else {
            p: v for p, v in latest[1]["parts"].items() if p not in set(replaced)}
        new = {d.removeprefix("part="): version for d in list_dirs(self.spark, f"{self.root}/v={version}")
               if d.startswith("part=")}
        self.layouts[version] = {"schema": schema.jsonValue(), "parts": kept | new}
        return version

    def publish(self, version: int, record: dict) -> DataFrame:
        return super().publish(version, record | self.layouts[version])

    def _unused(self, gone: list[int], latest: int) -> list[str]:
        # Only versions written later in this run can share a part with one of them.
        read = {f"{self.root}/v={v}/part={p}" for version in self.versions() if version >= min(gone, default=latest)
                and version not in gone for p, v in self.record(version)["parts"].items()}
        folders = [f"{self.root}/v={v}/{d}" for v in gone for d in list_dirs(self.spark, f"{self.root}/v={v}")]
        return [f"{self._commit_dir()}/{v}.json" for v in gone] + [f for f in folders if f not in read]
