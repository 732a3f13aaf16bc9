"""Nearest weather against all pairs; what the forecast and the weather comparison promise."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from emberlens.plans import forecast, jobs
from emberlens.sources.archive import fire_reports


def _rows_stored(spark, run) -> int:
    """Rows of the intermediate tables that ``run`` leaves under the checkpoint folder."""
    folder = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "tables")
    tables = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = tables()
    run()
    return sum(spark.read.parquet(os.path.join(folder, t)).count() for t in tables() - before)


def test_forecast(spark, sf001):
    raw = fire_reports(spark, sf001)
    rows = forecast.fire_risk_forecast(raw).collect()
    counts = forecast.fires_per_cell_month(raw).collect()
    last, first = max(r["year"] for r in counts), min(r["year"] for r in counts)
    cells = {(r["lat_cell"], r["lon_cell"]) for r in counts if r["year"] < last}
    assert {(r["lat_cell"], r["lon_cell"], r["month"]) for r in rows} == {(*c, m) for c in cells for m in range(1, 13)}
    assert len(rows) == 12 * len(cells)
    now = {(r["lat_cell"], r["lon_cell"], r["month"]): r["fires"] for r in counts if r["year"] == last}
    assert all(r["fires"] == now.get((r["lat_cell"], r["lon_cell"], r["month"]), 0) for r in rows)
    share = sum(r["year"] < last for r in counts) / (12 * len(cells) * (last - first))
    error = lambda guess: sum((guess(r) - (r["fires"] > 0)) ** 2 for r in rows) / len(rows)
    assert error(lambda r: r["probability"]) < error(lambda r: share)


def test_forecast_ignores_the_latest_year(spark, sf0001):
    """Without most of the latest year's fires the probabilities are the same."""
    raw = fire_reports(spark, sf0001).persist()
    key = lambda r: (r["lat_cell"], r["lon_cell"], r["month"])
    whole = {key(r): r["probability"] for r in forecast.fire_risk_forecast(raw).collect()}
    fewer = raw.where((F.col("fire_year") < "2015") | (F.col("discovery_doy").cast("int") > 330))
    part = {key(r): r["probability"] for r in forecast.fire_risk_forecast(fewer).collect()}
    assert whole == pytest.approx(part)


def test_forecast_needs_two_years(spark, sf0001):
    raw = fire_reports(spark, sf0001)
    assert forecast.fire_risk_forecast(raw.limit(0)).isEmpty()
    assert forecast.fire_risk_forecast(raw.where("fire_year = '2001'")).isEmpty()


def test_weather_gain(spark, sf001):
    rows = {r["target"]: r for r in jobs.weather_prediction_gain(spark, sf001).collect()}
    assert set(rows) == {"size", "cause"}
    for r in rows.values():
        assert r["n_train"] > 3 * r["n_test"] > 0
        assert min(r["accuracy_with"], r["accuracy_without"]) >= r["majority_accuracy"] - 0.05
        assert r["gain"] == pytest.approx(r["accuracy_with"] - r["accuracy_without"])
