"""Exact quantiles computed without gathering a column's values in one task.

Spark's ``percentile`` aggregate merges a value-to-count map of the whole
column in a single task, which is fine for small domains (ages, disability
levels) but not for a column with tens of millions of distinct values. Here
values are counted in ranges of equal width first. The counts say which ranges
hold the wanted ranks, and only the values of those ranges are put in order;
the two order statistics around each quantile are then interpolated
(``q × (n − 1)``, as NumPy and Spark's ``percentile`` do).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One count per range reaches the driver.
RANGES = 4096


def exact_quantiles(df: DataFrame, column: str, probs: list[float], ranges: int = RANGES) -> DataFrame:
    """One row: ``q0, q1, ...`` exact quantiles of the non-null values of ``column`` (NULL when empty)."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    low, high = values.agg(F.min("v"), F.max("v")).first()
    if low is None:
        return df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(f"q{i}") for i in range(len(probs))])
    width = (high - low) / ranges or 1.0
    ranged = values.withColumn("part", F.least(F.floor((F.col("v") - low) / width), F.lit(ranges - 1)))
    before, starts = 0, {}
    for part, count in sorted(tuple(r) for r in ranged.groupBy("part").count().collect()):
        starts[part] = before
        before += count

    def holder(rank: int) -> int:
        return max(p for p, start in starts.items() if start <= rank)

    ranks = [math.floor((before - 1) * p) for p in probs]
    wanted = sorted({holder(k) for r in ranks for k in (r, min(r + 1, before - 1))})
    start = F.lit(0).cast("long")
    for part in wanted:
        start = F.when(F.col("part") == part, F.lit(starts[part])).otherwise(start)
    counted = ranged.where(F.col("part").isin(wanted)).groupBy("part", "v").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumn("end", start + F.sum("c").over(upto)).withColumn("begin", F.col("end") - F.col("c"))

    def at(rank: int) -> F.Column:
        return F.max(F.when((F.col("begin") <= rank) & (F.lit(rank) < F.col("end")), F.col("v")))

    out = []
    for i, (p, k) in enumerate(zip(probs, ranks, strict=True)):
        first, second = at(k), at(min(k + 1, before - 1))
        out.append((first + (second - first) * ((before - 1) * p - k)).alias(f"q{i}"))
    return placed.agg(*out)
