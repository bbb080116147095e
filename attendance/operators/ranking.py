"""Global row numbers without a single-partition window.

Rows are counted per value of a leading column, such as the day; the counts of
earlier values are added up, and rows are numbered within their own value. Only
the counts pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, lead: str, then: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based position in the order of ``lead`` (nulls last) and, within it, of ``then``.

    ``lead`` should have few distinct values beside the number of rows.
    """
    before = Window.orderBy(F.col("_lead").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(F.col(lead).alias("_lead")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_lead", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = df.withColumn("_own", F.row_number().over(Window.partitionBy(lead).orderBy(*then)))
    return numbered.join(offsets, F.col(lead).eqNullSafe(F.col("_lead"))).select(
        *[numbered[c] for c in df.columns], (F.col("_before") + F.col("_own")).cast("int").alias(name))
