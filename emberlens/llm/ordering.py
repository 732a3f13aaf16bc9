"""Places of rows in an order, without bringing a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emberlens.llm.common import stored
from emberlens.operators.joins import broadcast_if_small


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0) in its group by ``order``, nulls first, and ``size``, the group's rows.

    ``group`` must not be null.  The rows are sorted across all tasks; what a
    task counts per group is then added to the counts of the tasks before it.
    """
    by = [F.col(group).asc(), *[F.col(c).asc_nulls_first() for c in order]]
    sorted_rows = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "sorted")
    task = F.shiftright("at", 33)  # the upper bits hold the task's number
    runs = sorted_rows.groupBy(F.col(group).alias("run_group"), task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = W.partitionBy("run_group")
    before = whole.orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    runs = stored(runs.select("run_group", "task", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size")), "runs")
    found = sorted_rows.join(broadcast_if_small(runs), (F.col(group) == F.col("run_group")) & (task == F.col("task")))
    return found.select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size")
