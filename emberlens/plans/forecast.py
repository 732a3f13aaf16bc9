"""Where and in which month fires will occur."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.parsing import julian_to_date, num
from emberlens.operators.frames import literal_rows
from emberlens.operators.lineage import materialize
from emberlens.operators.models import forest
from emberlens.sources.archive import records

FEATURES = ["lat_cell", "lon_cell", "month", "same_month", "near_months", "all_months", "recent"]


def fires_per_cell_month(raw: DataFrame) -> DataFrame:
    """``lat_cell, lon_cell, year, month, fires`` on a one-degree grid, from located fires with a day."""
    day, lat, lon = julian_to_date("discovery_date"), num("latitude"), num("longitude")
    located = records(raw, "discovery_date", "latitude", "longitude").select(day.alias("day"), lat.alias("lat"), lon.alias("lon")).where(
        F.col("day").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return located.groupBy(F.floor("lat").cast("int").alias("lat_cell"), F.floor("lon").cast("int").alias("lon_cell"),
                           F.year("day").alias("year"), F.month("day").alias("month")).agg(F.count(F.lit(1)).alias("fires"))


def cell_months(counts: DataFrame, first: int, last: int) -> DataFrame:
    """Every cell with a fire before ``last``, in every month of the years ``first`` to ``last``.

    Features are shares of *other* years, all before ``last``, in which the cell
    had a fire: in the same month, in that and the two months beside it, and in
    any month; ``recent`` is its fires in the three years before.  They hold
    nothing of the row's own month, nor of year ``last`` in any row.
    """
    past = counts.where(F.col("year") < last)
    hits = F.collect_list(F.struct("year", "month", "fires")).alias("past")
    cells = past.groupBy("lat_cell", "lon_cell").agg(hits)  # at most 12 entries a year
    grid = cells.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    other = F.filter("past", lambda p: p["year"] != F.col("year"))
    apart = lambda p: F.abs(p["month"] - F.col("month"))
    others = F.when(F.col("year") == last, last - first).otherwise(F.greatest(F.lit(last - first - 1), F.lit(1)))
    return grid.withColumn("other", other).select(
        "lat_cell", "lon_cell", "year", "month",
        (F.size(F.filter("other", lambda p: p["month"] == F.col("month"))) / others).alias("same_month"),
        (F.size(F.filter("other", lambda p: (apart(p) <= 1) | (apart(p) == 11))) / (3 * others)).alias("near_months"),
        (F.size("other") / (12 * others)).alias("all_months"),
        F.aggregate("past", F.lit(0.0), lambda total, p: total + F.when((p["year"] < F.col("year")) & (p["year"] >= F.col("year") - 3), p["fires"]).otherwise(0)).alias("recent"))


def fire_risk_forecast(raw: DataFrame) -> DataFrame:
    """Probability of any fire per one-degree cell and month of the latest year, learned from the years before.

    Every cell with an earlier fire gets twelve rows, beside the fires that the
    year then had.  Without an earlier year there is nothing to learn from and
    the result is empty.  The grid and the calendar bound the training table:
    more fires make it no longer.
    """
    counts = materialize(fires_per_cell_month(raw), "cell-months")
    first, last = counts.agg(F.min("year"), F.max("year")).first()
    if first is None or first == last:
        return literal_rows(raw.sparkSession, [], "lat_cell int, lon_cell int, month int, fires long, probability double")
    place = ["lat_cell", "lon_cell", "year", "month"]
    rows = cell_months(counts, first, last).join(counts, place, "left")
    rows = rows.select(*place, *FEATURES[3:], F.coalesce("fires", F.lit(0)).cast("long").alias("fires"))
    rows = materialize(rows.withColumn("label", (F.col("fires") > 0).cast("double")), "risk-rows")
    encoded = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    latest = encoded.where(F.col("year") == last)
    earlier = encoded.where(F.col("year") < last)
    # With one class only there is no forest to fit; its probability is certain.
    if earlier.agg(F.min("label") == F.max("label")).first()[0]:
        return latest.select("lat_cell", "lon_cell", "month", "fires", F.lit(1.0).alias("probability"))
    scored = forest(max_depth=8).fit(earlier.select("label", "features")).transform(latest)
    return scored.select("lat_cell", "lon_cell", "month", "fires", vector_to_array("probability")[1].alias("probability"))
