"""Nearest-neighbour search and voting on Spark.

``grid_knn`` is exact k-nearest-neighbour search in two dimensions without a
cross join.  Training points are bucketed into square cells; each query
point is joined with the 3 x 3 block of cells around it.  Each query starts
at a width set by the training density around it, so queries inside dense
clusters search small cells.  Any point outside
that block is at least one cell width away, so a query whose k-th candidate
is strictly closer than the cell width is settled exactly.  Unsettled
queries retry with wider cells: twice as wide, or at once wider than their
k-th candidate distance when they already have k candidates (every true
neighbour lies within it).  Once a cell spans the whole extent of the data
the block holds every point, so the search always finishes with the exact
answer.  Exact coordinate duplicates in the training data are
thinned to the k lowest keys per coordinate first, because no query can
prefer a higher key at the same place; this bounds the work a pile of
identical points can cause.  Both sides of every join grow with the data, so
they are merged and never gathered on the driver for a broadcast.

``majority_vote`` turns neighbour lists into a predicted label.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.operators.frames import literal_rows
from emberlens.operators.lineage import checkpoint_root, materialize

# Neighbour offsets of the 3 x 3 block of cells.
_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _thin_duplicates(train: DataFrame, x: str, y: str, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(x, y).orderBy(key)
    return train.withColumn("_dup", F.row_number().over(order)).where(F.col("_dup") <= k).drop("_dup")


def _local_start(train: DataFrame, queries: DataFrame, x: str, y: str, k: int, extent: float) -> DataFrame:
    """Give each query a first cell width from the training density around it.

    Training points are counted on a fine grid (one aggregation, one row per
    occupied cell).  A query whose fine cell holds ``c`` points starts at the
    width where its cell would hold about k / 2 points, so queries inside
    dense clusters search tiny cells and meet few candidates, while queries
    in sparse areas start wide.  Widths stay between extent / 65536 and the extent.
    """
    fine = extent / 1024.0
    density = train.groupBy(
        F.floor(F.col(x) / fine).alias("_fx"), F.floor(F.col(y) / fine).alias("_fy")
    ).agg(F.count(F.lit(1)).alias("_c"))
    located = queries.withColumn("_fx", F.floor(F.col("_qx") / fine)).withColumn("_fy", F.floor(F.col("_qy") / fine))
    need = F.lit(fine) * F.sqrt(F.lit(k / 2.0) / F.greatest(F.coalesce(F.col("_c"), F.lit(0)), F.lit(1)))
    return located.join(density.hint("merge"), ["_fx", "_fy"], "left").select(
        "_q", "_qx", "_qy",
        F.least(F.lit(extent), F.greatest(F.lit(extent / 65536.0), need)).alias("_need"),
    )


def grid_knn(train: DataFrame, test: DataFrame, k: int, x: str = "x", y: str = "y", key: str = "key",
             payload: str = "label", start_cell: float | None = None) -> DataFrame:
    """Exact k nearest training rows of every test row, ties to the lower key.

    ``train`` has ``key, x, y, payload``; ``test`` has ``key, x, y``.
    Returns ``(query, rank, neighbour, payload, d2)`` with ranks 1..k (fewer
    only when the training set has fewer than k rows).
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    train = _thin_duplicates(train.select(key, x, y, payload), x, y, key, k).persist(StorageLevel.MEMORY_AND_DISK)
    bounds = train.agg(F.min(x), F.max(x), F.min(y), F.max(y), F.count(F.lit(1))).first()
    n_train = bounds[4]
    queries = materialize(test.select(F.col(key), F.col(x), F.col(y)), "knn-queries").select(F.col(key).alias("_q"), F.col(x).alias("_qx"), F.col(y).alias("_qy"))
    if not n_train:
        train.unpersist()
        return literal_rows(spark, [], f"query {test.schema[key].dataType.simpleString()}, rank int, "
                                         f"neighbour {train.schema[key].dataType.simpleString()}, "
                                         f"{payload} {train.schema[payload].dataType.simpleString()}, d2 double")
    qb = queries.agg(F.min("_qx"), F.max("_qx"), F.min("_qy"), F.max("_qy")).first()
    xs = [v for v in (bounds[0], bounds[1], qb[0], qb[1]) if v is not None]
    ys = [v for v in (bounds[2], bounds[3], qb[2], qb[3]) if v is not None]
    extent = max(max(xs) - min(xs), max(ys) - min(ys), 1e-9)
    # _need: the smallest cell width at which a query is searched next.
    if start_cell is None:
        pending = materialize(_local_start(train, queries, x, y, k, extent), "knn-pending")
        cell = pending.agg(F.min("_need")).first()[0]
    else:
        pending = queries.withColumn("_need", F.lit(float(start_cell)))
        cell = float(start_cell)
    parts = []
    try:
        while True:
            final = cell >= extent
            active = pending.where(F.col("_need") <= F.lit(cell)) if not final else pending
            waiting = pending.where(F.col("_need") > F.lit(cell)) if not final else None
            cells = train.select(
                F.floor(F.col(x) / cell).cast("long").alias("_cx"), F.floor(F.col(y) / cell).cast("long").alias("_cy"),
                F.col(key).alias("_n"), F.col(x).alias("_nx"), F.col(y).alias("_ny"), F.col(payload).alias("_p"),
            )
            block = active.select(
                "_q", "_qx", "_qy",
                F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])).alias("_o"),
            ).select(
                "_q", "_qx", "_qy",
                (F.floor(F.col("_qx") / cell).cast("long") + F.col("_o.dx")).alias("_cx"),
                (F.floor(F.col("_qy") / cell).cast("long") + F.col("_o.dy")).alias("_cy"),
            )
            pairs = block.join(cells.hint("merge"), ["_cx", "_cy"]).select(
                "_q", "_n", "_p",
                ((F.col("_qx") - F.col("_nx")) ** 2 + (F.col("_qy") - F.col("_ny")) ** 2).alias("d2"),
            )
            # row_number <= k lets Spark keep k rows per query in each map task before the shuffle.
            ranked = pairs.withColumn(
                "rank", F.row_number().over(Window.partitionBy("_q").orderBy("d2", "_n"))
            ).where(F.col("rank") <= k)
            ranked = materialize(ranked, "knn-candidates")
            status = ranked.groupBy("_q").agg(F.count(F.lit(1)).alias("c"), F.max("d2").alias("far"))
            if final:
                done = status.select("_q")
            else:
                done = status.where((F.col("c") == k) & (F.col("far") < F.lit(cell * cell))).select("_q")
            parts.append(ranked.join(done.hint("merge"), "_q", "left_semi"))
            if final:
                break
            # A query with k candidates has all its neighbours within the k-th
            # candidate distance, so it next needs a cell wider than that.
            unsettled = active.join(done.hint("merge"), "_q", "left_anti").join(status.hint("merge"), "_q", "left").select(
                "_q", "_qx", "_qy",
                F.when(F.col("c") == k, F.greatest(F.lit(2.0 * cell), F.sqrt("far") * F.lit(1.0 + 1e-9)))
                .otherwise(F.lit(2.0 * cell)).alias("_need"),
            )
            pending = materialize(waiting.unionByName(unsettled), "knn-pending")
            left, nearest_need = pending.agg(F.count(F.lit(1)), F.min("_need")).first()
            if not left:
                break
            # Skip widths no pending query is due at.
            cell = max(2.0 * cell, nearest_need)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return materialize(out.select(
            F.col("_q").alias("query"), F.col("rank").cast("int"), F.col("_n").alias("neighbour"),
            F.col("_p").alias(payload), "d2",
        ), "knn-neighbours")
    finally:
        train.unpersist()


def majority_vote(neighbours: DataFrame, payload: str = "label") -> DataFrame:
    """Most frequent payload per query, ties to the smaller payload value."""
    votes = neighbours.groupBy("query", payload).agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("query").agg(
        F.min_by(payload, F.struct(-F.col("votes"), F.col(payload))).alias("predicted")
    )
