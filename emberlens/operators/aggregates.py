"""Grouped statistics over any table: frequencies, ranks, correlations,
histograms, grids, trends and column profiles.

Every operator aggregates first (partial aggregation on the map side, then one
shuffle on the group key) and only then applies windows, so windows without a
partition key only ever see aggregated rows, whose number is bounded by the
number of groups and not by the data.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pearson coefficients are rounded to this many decimals so that results do
# not depend on the order in which partial sums were combined.
CORRELATION_DIGITS = 12


def frequency_ranking(df: DataFrame, col: str, position: str = "position", count: str = "count") -> DataFrame:
    """Rows per value of ``col``, numbered from 0 by count descending.

    Ties are broken by value ascending with null last; null values form a
    group of their own.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count))
    order = Window.orderBy(F.desc(count), F.col(col).asc_nulls_last())
    return counts.select(
        (F.row_number().over(order) - 1).cast("int").alias(position), F.col(col), F.col(count)
    )


def with_share_and_rank(
    df: DataFrame,
    count_col: str,
    share_col: str | None = "share",
    rank_col: str | None = "rank",
    rank_by: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``share`` = count / total and ``rank`` = 1 + groups with a larger value.

    ``rank_by`` defaults to ``count_col``; ties share a rank.  With
    ``partition_by`` both are computed within each partition.
    """
    total = Window.partitionBy(*partition_by)
    out = df
    if share_col:
        # try_divide: a group set whose counts are all zero gets a null share, not an error.
        out = out.withColumn(share_col, F.try_divide(F.col(count_col), F.sum(count_col).over(total)))
    if rank_col:
        order = total.orderBy(F.desc(rank_by or count_col))
        out = out.withColumn(rank_col, F.rank().over(order).cast("int"))
    return out


def exact_sum(values: Column) -> Column:
    """Exact sum of decimal values, returned as a double.

    Summing decimals makes the total independent of partitioning and of the
    order in which partial sums meet.
    """
    return F.sum(values).cast("double")


def exact_sum_or_zero(values: Column) -> Column:
    return F.coalesce(exact_sum(values), F.lit(0.0))


def correlation_matrix(df: DataFrame, cols: Sequence[str], digits: int = CORRELATION_DIGITS) -> DataFrame:
    """Pairwise Pearson correlation for every ordered pair of ``cols``.

    Each pair uses only the rows where both columns are present, as pandas
    does.  Returns ``(col_a, col_b, n, r)``; ``r`` is null when ``n < 2`` or a
    side has no variance on those rows.  All pairs come from one aggregation.
    """
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    aggs = []
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        aggs += [
            F.regr_count(a, b).alias(f"n_{i}_{j}"),
            F.regr_sxx(a, b).alias(f"sbb_{i}_{j}"),
            F.regr_syy(a, b).alias(f"saa_{i}_{j}"),
            F.regr_sxy(a, b).alias(f"sab_{i}_{j}"),
        ]
    stats = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n = F.col(f"n_{i}_{j}")
        saa, sbb, sab = F.col(f"saa_{i}_{j}"), F.col(f"sbb_{i}_{j}"), F.col(f"sab_{i}_{j}")
        defined = (n >= 2) & (saa > 0) & (sbb > 0)
        if i == j:
            r = F.when(defined, F.lit(1.0))
        else:
            raw = sab / F.sqrt(saa * sbb)
            r = F.when(defined, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)), digits))
        entries.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), n.alias("n"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), n.alias("n"), r.alias("r")))
    return stats.select(F.inline(F.array(*entries))).select(
        "col_a", "col_b", F.col("n").cast("long").alias("n"), F.col("r").cast("double").alias("r")
    )


def equal_width_histogram(df: DataFrame, col: str, bins: int, count: str = "count") -> DataFrame:
    """Equal-width histogram ``(bin, lo, hi, count)`` with every bin present.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)`` and the maximum falls in the
    last bin.  When all values are equal, every value is in bin 1 and ``w`` is 0.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The two bounds are the only values that reach the driver.
    lo_all, hi_all = values.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo_all is None:
        frame = spark.range(1, bins + 1).select(
            F.col("id").alias("bin"), F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi")
        )
        return frame.select(F.col("bin").cast("int"), "lo", "hi", F.lit(0).cast("long").alias(count))
    lo, w = F.lit(lo_all), (F.lit(hi_all) - F.lit(lo_all)) / F.lit(bins)
    b = F.when(w > 0, F.floor((F.col("v") - lo) / w) + 1).otherwise(F.lit(1))
    counted = values.select(F.least(F.lit(bins), b).cast("int").alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias(count)
    )
    frame = spark.range(1, bins + 1).select(
        F.col("id").alias("bin"),
        (lo + (F.col("id") - 1) * w).alias("lo"),
        (lo + F.col("id") * w).alias("hi"),
    )
    return frame.join(counted, "bin", "left").select(
        F.col("bin").cast("int"), "lo", "hi", F.coalesce(F.col(count), F.lit(0)).cast("long").alias(count)
    )


def grid_cells(
    df: DataFrame,
    lat: Column,
    lon: Column,
    cell: float,
    count: str = "fires",
    weight: Column | None = None,
    weight_name: str = "acres",
) -> DataFrame:
    """Count (and optionally sum a weight) per occupied latitude-longitude cell.

    Cell ``(floor(lat / cell), floor(lon / cell))``; a point on a grid line
    falls in the cell north and east of it.  Empty cells are absent.  A cell
    number that no int can hold, from a corrupt coordinate, is null.
    """
    scale = F.lit(float(cell))
    lat_cell = F.floor(lat if cell == 1 else lat / scale)
    lon_cell = F.floor(lon if cell == 1 else lon / scale)
    located = df.where(lat.isNotNull() & lon.isNotNull())
    aggs = [F.count(F.lit(1)).alias(count)]
    if weight is not None:
        aggs.append(exact_sum_or_zero(weight).alias(weight_name))
    return located.groupBy(lat_cell.try_cast("int").alias("lat_cell"), lon_cell.try_cast("int").alias("lon_cell")).agg(*aggs)


def least_squares_slope(x: Column, y: Column) -> Column:
    """Aggregate: slope of ``y`` on ``x`` for whole-number columns, exactly.

    Sums are kept in 64-bit integers and divided once, so the result does not
    depend on partitioning.  Null when there is one distinct ``x`` or fewer.
    """
    xl, yl = x.cast("long"), y.cast("long")
    n = F.count(F.lit(1)).cast("decimal(38,0)")
    sx = F.sum(xl).cast("decimal(38,0)")
    sy = F.sum(yl).cast("decimal(38,0)")
    sxy = F.sum(xl * yl).cast("decimal(38,0)")
    sxx = F.sum(xl * xl).cast("decimal(38,0)")
    num = (n * sxy - sx * sy).cast("double")
    den = (n * sxx - sx * sx).cast("double")
    return F.when(den != 0, num / den)


def fill_series(counts: DataFrame, key: str, lo: Column, hi: Column, fill: dict) -> DataFrame:
    """Give every whole-number key from ``lo`` to ``hi`` a row, filling gaps.

    ``counts`` must be already aggregated (one row per key); the span comes
    from the same rows, so the dense frame is bounded by the key range.
    """
    span = counts.agg(lo.alias("_lo"), hi.alias("_hi"))
    frame = span.select(F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias(key))
    out = frame.join(counts, key, "left")
    for c, v in fill.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def profile_columns(df: DataFrame, cols: Iterable[str], numeric) -> DataFrame:
    """Per-column profile: rows, blanks, distinct non-blank values and numeric range.

    ``numeric`` maps a column's text to its parsed number.  The table is read
    and shuffled once, as counts of (column, value) that are combined before the
    shuffle; every figure follows from them, so each distinct value is parsed
    once however many rows repeat it.
    """
    cols = list(cols)
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("value")) for c in cols])))
    values = cells.groupBy("col", "value").agg(F.count(F.lit(1)).alias("n")).select(
        "col", "n", (F.col("value").isNull() | (F.trim("value") == "")).alias("blank"), numeric(F.col("value")).alias("number"),
        numeric_decimal(F.col("value")).try_cast("decimal(24,10)").alias("exact"))
    # The product keeps all ten decimals; numbers of more than 14 digits are summed as doubles.
    product = F.col("exact") * F.col("n").cast("decimal(13,0)")
    rest = F.when(F.col("exact").isNull(), F.col("number") * F.col("n"))
    stats = values.groupBy("col").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blanks"), F.count(F.when(~F.col("blank"), 1)).alias("distinct_values"),
        F.sum(F.when(F.col("number").isNotNull(), F.col("n")).otherwise(0)).alias("numeric"), F.min("number").alias("min_value"), F.max("number").alias("max_value"),
        F.sum(product).cast("double").alias("exact"), F.sum(rest).alias("rest"))
    total = F.when(F.col("numeric") > 0, F.coalesce("exact", F.lit(0.0)) + F.coalesce("rest", F.lit(0.0)))
    # A table without rows still has its columns.
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("col"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(stats, "col", "left").select(
        "col", *map(count, ("rows", "blanks", "distinct_values", "numeric")), "min_value", "max_value", total.alias("sum_value"))


def numeric_decimal(text: Column) -> Column:
    """Decimal text as an exact decimal, for order-independent sums."""
    from emberlens.functions.parsing import num_decimal

    return num_decimal(text)
