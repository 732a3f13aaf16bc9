"""Late files of a stream and corrupt coordinates neither lose rows nor stop a job."""

from pyspark.sql import functions as F

from emberlens.operators.aggregates import grid_cells


def test_grid_survives_a_coordinate_outside_any_cell(spark):
    points = spark.createDataFrame([(40.5, -100.5), (99999999999.0, -100.5)], "lat double, lon double")
    cells = grid_cells(points, F.col("lat"), F.col("lon"), 1.0).collect()
    assert {(r["lat_cell"], r["lon_cell"], r["fires"]) for r in cells} == {(40, -101, 1), (None, -101, 1)}
