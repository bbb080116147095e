"""Session settings and the shared work folder every job writes to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "attendance.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "attendance", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE with skew joins."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Every instant in the data is UTC; dates are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster it must be set (a machine-local folder would vanish with its
    executor). In local mode, when nothing is set, a fresh folder is made.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="attendance-"))
    # Spark adds a sub-folder of its own; report that one on every call.
    return sc.getCheckpointDir().rstrip("/")


def _files(spark: SparkSession, path: str) -> list[str]:
    """Full path, size and time of each file in a folder and in its direct sub-folders."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(fs.makeQualified(root))]
    if fs.exists(root):
        for table in fs.listStatus(root):
            files = fs.listStatus(table.getPath()) if table.isDirectory() else [table]
            found += [f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files]
    return sorted(found)


def _tag(data_dir: str, *parts: str) -> str:
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(os.path.normpath(data_dir)) or "data")
    return f"{base}-{hashlib.sha256('|'.join(parts).encode()).hexdigest()[:16]}"


def files_tag(spark: SparkSession, path: str) -> str:
    """A name for one version of a table's files."""
    return _tag(path, *_files(spark, path))


def dataset_tag(spark: SparkSession, data_dir: str) -> str:
    """A folder name for one version of an input folder.

    It ends in a digest of the full path and of every table's files with size
    and time, so stored results never serve another folder of the same name or
    tables that have changed since.
    """
    return files_tag(spark, data_dir)


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return (root or f"{work_dir(spark)}/attendance_warehouse").rstrip("/")


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the stored models built from ``data_dir`` live."""
    return f"{warehouse_root(spark)}/{dataset_tag(spark, data_dir)}"


def lasting_dir(spark: SparkSession, data_dir: str, start: str) -> str:
    """Where tables live that outlast deliveries to ``data_dir``.

    The place depends on the folder's path and on ``start``, which names the
    contents the tables started from, and not on the files delivered since.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{warehouse_root(spark)}/lasting/{_tag(data_dir, str(fs.makeQualified(root)), start)}"
