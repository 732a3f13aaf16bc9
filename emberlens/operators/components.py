"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.operators.lineage import materialize


def _roots(links: DataFrame) -> DataFrame:
    """``node, root``: every node that has a smaller neighbour follows the smallest until there is none."""
    up = materialize(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), "roots")
    while True:
        step = up.select(F.col("node").alias("root"), F.col("root").alias("further"))
        moved = materialize(up.join(step, "root", "left").select("node", F.coalesce("further", "root").alias("root"),
                                                                 F.col("further").isNotNull().alias("moved")), "roots")
        up = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return up


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node, the component being named by its smallest node.

    Each round merges every node into the smallest node it leads to and draws
    the remaining links between what is left, so the table of links shrinks
    quickly and no component has to fit one task.  Links to oneself don't count.
    """
    ends = lambda x, y: (F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
    links = materialize(links.where(F.col(a) != F.col(b)).select(*ends(a, b)).distinct(), "links")
    found = None
    while True:
        roots = _roots(links)
        found = roots if found is None else materialize(
            found.join(roots.select(F.col("node").alias("root"), F.col("root").alias("further")), "root", "left")
            .select("node", F.coalesce("further", "root").alias("root")).unionByName(
                roots.join(found.select("node"), "node", "left_anti")), "found")
        for end in ("high", "low"):
            links = links.join(roots.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = materialize(links.where("high <> low").select(*ends("high", "low")).distinct(), "links")
        if links.isEmpty():
            break
    tops = found.select(F.col("root").alias("node"), "root").distinct()
    return found.unionByName(tops).select("node", F.col("root").alias("component"))
