"""Counts kept up to date while archive files arrive, read as a stream.

A record may arrive more than once; each objectid counts once.  The stream
drops repeated objectids with its deduplication state (kept by the state
store, checkpointed with the query), then maintains the aggregate in update
mode.  On a large archive configure a disk-backed state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.parsing import num, to_int
from emberlens.streaming.runner import latest_rows, new_run_dir, read_parquet_stream, run_update_stream

YEARLY_SCHEMA = T.StructType([T.StructField("fire_year", T.IntegerType()), T.StructField("fires", T.LongType())])
GRID_SCHEMA = T.StructType([
    T.StructField("lat_cell", T.IntegerType()), T.StructField("lon_cell", T.IntegerType()),
    T.StructField("fires", T.LongType()),
])


def yearly_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct objectids per integer fire year (null year kept)."""
    unique = stream.select("objectid", "fire_year").dropDuplicates(["objectid"])
    return unique.groupBy(to_int("fire_year").alias("fire_year")).agg(F.count(F.lit(1)).alias("fires"))


def grid_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct objectids per occupied one-degree cell."""
    unique = stream.select("objectid", "latitude", "longitude").dropDuplicates(["objectid"])
    lat, lon = num("latitude"), num("longitude")
    located = unique.where(lat.isNotNull() & lon.isNotNull())
    return located.groupBy(
        F.floor(lat).try_cast("int").alias("lat_cell"), F.floor(lon).try_cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("fires"))


def stream_yearly_counts(spark: SparkSession, archive_path: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the yearly count over the archive files present and return the final table."""
    run_dir = run_dir or new_run_dir(spark, "yearly_counts")
    stream = read_parquet_stream(spark, archive_path, max_files_per_trigger=max_files_per_trigger)
    sink = run_update_stream(yearly_counts(stream), run_dir)
    return latest_rows(spark, sink, ["fire_year"], YEARLY_SCHEMA)


def stream_heat_grid(spark: SparkSession, archive_path: str, run_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the one-degree heat-map count over the archive files present and return it."""
    run_dir = run_dir or new_run_dir(spark, "heat_grid")
    stream = read_parquet_stream(spark, archive_path, max_files_per_trigger=max_files_per_trigger)
    sink = run_update_stream(grid_counts(stream), run_dir)
    return latest_rows(spark, sink, ["lat_cell", "lon_cell"], GRID_SCHEMA)
