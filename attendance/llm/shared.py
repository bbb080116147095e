"""Helpers the text operators share: stored intermediates, bounded samples, words, sums over partitions."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attendance.session import work_dir

BROADCAST_ROWS = 2_000_000      # of a few dozen bytes each
FAN_IN = 8                      # arrays a task, and in the end the driver, adds up
SLICE = 500                     # rows handled at a time where large batches bring nothing
BATCH_BYTES = "4m"              # of text in one Arrow batch, held by the JVM and the Python worker at once
WORD = re.compile(r"\w+")


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps start from files every executor can read, so a lost executor
    costs a re-read and expensive steps run once.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/llm/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is small; Spark chooses the join otherwise. ``df`` should be stored."""
    return F.broadcast(df) if df.count() <= limit else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_rows(documents: DataFrame, keys: list[str], dropped: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` without the keys in ``dropped``, and with one row of each key in ``repeated``.

    Both lists are short beside the documents, so while they are small no text
    is shuffled but that of repeated rows.
    """
    def same(listed: DataFrame) -> F.Column:
        condition = F.lit(True)
        for key in keys:
            condition = condition & documents[key].eqNullSafe(listed[key])
        return condition

    dropped, repeated = stored(dropped.select(*keys), "dropped"), stored(repeated.select(*keys), "repeated")
    kept = documents.join(small := sized(dropped), same(small), "left_anti")
    if repeated.isEmpty():
        return kept
    listed, copy = sized(repeated), unused_name(documents, "copy")
    once = kept.join(listed, same(listed), "left_semi").withColumn(
        copy, F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))).where(F.col(copy) == 1).drop(copy)
    return kept.join(listed, same(listed), "left_anti").unionByName(once)


def words(text: str) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return WORD.findall(text.lower())


def in_training_fold(key: str, modulus: int, held_out: int) -> F.Column:
    """True for rows a model may learn from: crc32 of the key as text, modulo, is not ``held_out``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus != held_out


def bounded_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """Up to about ``per_class`` rows of each label value, chosen by a hash of the key.

    Classes smaller than the bound are kept whole, so a rare class is not
    lost beside one that holds most rows. The sample's size does not grow
    with the data, which makes it safe to broadcast. ``weight`` is the number
    of rows that each chosen one stands for.
    """
    counts = rows.groupBy(label).count().collect()
    chance = F.lit(0.0)
    for row in counts:
        chance = F.when(F.col(label) == F.lit(row[label]), min(1.0, per_class / row["count"])).otherwise(chance)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / 1_000_003.0
    return rows.where(draw < chance).withColumn("weight", F.try_divide(F.lit(1.0), chance))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, modulus: int, held_out: int,
                   per_class: int) -> DataFrame:
    """(doc_id, text, label, weight) of a bounded sample of the labelled training fold.

    A document labelled more than once with one value counts once; with
    contradicting values it is left out.
    """
    usable = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .where(in_training_fold("doc_id", modulus, held_out))
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
              .where(F.col("label") == F.col("_other")).drop("_other"))
    sample = bounded_sample(usable, "label", "doc_id", per_class)
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, which bounds the texts held as Python objects; nothing is copied."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@lru_cache(maxsize=1)
def kept(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, kept by each Python worker for later tasks until it turns to other work."""
    return make(*args)


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType, keeps: bool = False) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes, as texts differ widely in length.

    The bound is a setting of the session and stays set, since the result is computed later.
    Work that ``keeps`` nothing first frees what earlier work has left in the Python worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not keeps:
            kept.cache_clear()
        return work(batches)

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(run, schema)


def map_texts(df: DataFrame, columns: list[str], schema: str,
              make: Callable[[], Callable[[pa.RecordBatch], dict]], sliced: bool = False,
              keeps: bool = False) -> DataFrame:
    """Run a per-batch function over ``columns``; ``make`` builds it once in each task.

    ``sliced`` gives the function few rows at a time, for work that gains nothing from large batches.
    ``keeps`` says that it uses what ``kept`` holds from earlier tasks.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in in_slices(batches) if sliced else batches:
            work = work or make()
            out = work(batch)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return map_batches(df.select(*columns), run, schema, keeps)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, with null read as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def sum_arrays(df: DataFrame, columns: list[str], add: Callable[[np.ndarray | None, pa.RecordBatch], np.ndarray]
               ) -> np.ndarray | None:
    """Fold every partition into one float64 array and add the arrays up in a tree of tasks.

    Each partition sends one array of fixed size, whatever the number of its
    rows; the driver receives only the last few sums. None for no rows.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = add(total, batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [np.asarray(total, np.float64).tobytes()]})

    partial = map_batches(df.select(*columns), fold, "sums binary")
    arrays = partial.rdd.map(lambda row: np.frombuffer(row["sums"], np.float64))
    depth = max(2, math.ceil(math.log(max(2, arrays.getNumPartitions()), FAN_IN)))
    return arrays.treeAggregate(None, _plus, _plus, depth)


def _plus(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
    if a is None or b is None:
        return b if a is None else a
    return a + b
