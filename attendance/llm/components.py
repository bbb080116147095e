"""Connected components of a link table, in rounds of joins over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it is connected to.

    Each round hangs every node below the smallest root of its neighbours and
    then follows roots one step, so chains shorten quickly. A hub with many
    links is reduced by partial aggregation before any shuffle.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("new"))
        jumped = lower.join(roots.select(F.col("node").alias("new"), F.col("root").alias("further")), "new", "left")
        after = stored(jumped.select("node", F.least("new", "further").alias("root"),
                                     (F.least("new", "further") != F.col("root")).alias("moved")), "roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
