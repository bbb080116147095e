"""Sinks: stored tables replaced whole, named views and the raw landing zone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from attendance.session import warehouse_dir, warehouse_root


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a stored model built from ``data_dir``."""
    return f"{warehouse_dir(spark, data_dir)}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` whole and return it read back.

    Reading back cuts the lineage, so later steps start from stored files
    and a lost executor costs a re-read, not a recomputation.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also serves a table without rows, which may hold no file to infer one from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_working(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table that several steps read to a fresh shared folder and return it read back."""
    path = f"{warehouse_root(df.sparkSession)}/working/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a layer by name for later scans and ad-hoc SQL, without storing it."""
    df.createOrReplaceTempView(name)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory() == folders)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return _names(spark, path, folders=True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    return _names(spark, path, folders=False)


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller itself made in this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (such as a commit record) atomically enough for one writer."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when absent (read directly, without a job)."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_at_once(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` to a new folder that readers see only when it is complete."""
    spark = df.sparkSession
    arriving = f"{path.rsplit('/', 1)[0]}_arriving/{uuid.uuid4().hex}"
    df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(arriving)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(hadoop.Path(arriving), target):
        raise OSError(f"cannot move the written files to {path}")
