"""Column selection, row cleaning and per-group ranking on any table."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def select_ranges(df: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Columns by half-open position ranges, concatenated in the order given.

    For layouts where column order is the contract, e.g. ``[(19, 29), (30, 32)]``.
    """
    names = df.columns
    return df.select(*[names[i] for start, stop in ranges for i in range(start, min(stop, len(names)))])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating-point column, in ``subset`` (default all)."""
    cols = list(subset) if subset else df.columns
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def category_counts(df: DataFrame, col: str, count: str = "count") -> DataFrame:
    """Rows per value of ``col``; null is a group of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count))


def rank_in_group(df: DataFrame, by: str | Sequence[str], order: str, rank: str = "rank") -> DataFrame:
    """Append ``rank`` within each ``by`` group, ``order`` descending, nulls last; ties share a rank."""
    by = [by] if isinstance(by, str) else list(by)
    window = Window.partitionBy(*by).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn(rank, F.rank().over(window))


def top_n_per_group(df: DataFrame, by: str | Sequence[str], order: str, n: int, rank: str = "rank") -> DataFrame:
    """Rows whose descending rank within their group is at most ``n``; ties at the cut are kept.

    Spark applies the limit inside each map task before the shuffle
    (window group limit), so a large group is cut down early.
    """
    return rank_in_group(df, by, order, rank).where(F.col(rank) <= n)

