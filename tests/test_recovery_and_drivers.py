"""Recovered values, nearest places in a group, attribute importance and surge warnings."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from emberlens.plans import jobs, recovery, severity
from emberlens.sources.archive import ARCHIVE_SCHEMA, cause_codes, fire_reports


def test_missing_causes_are_filled(spark, sf001):
    raw, causes = fire_reports(spark, sf001), cause_codes(spark, sf001)
    rows = recovery.missing_cause_fill(raw, causes).collect()
    sides = {r["objectid"]: r["side"] for r in jobs.keyed_split(spark, sf001).collect()}
    known = {r["cause_code"] for r in causes.where("cause_group <> 'Unknown'").collect()}
    codes = {r["objectid"]: r["code"] for r in raw.select("objectid", F.expr("try_cast(trim(stat_cause_code) as double)").cast("int").alias("code")).distinct().collect()}
    assert len(rows) == len({r["objectid"] for r in rows})
    assert {r["objectid"] for r in rows} == {i for i, c in codes.items() if c not in known or sides[i] == "test"}
    assert all(r["recorded_cause"] == (codes[r["objectid"]] if codes[r["objectid"]] in known else None) for r in rows)
    assert all(r["predicted_cause"] in known and 0 < r["probability"] <= 1 for r in rows)
    held = [r for r in rows if r["recorded_cause"] is not None]
    most = Counter(r["recorded_cause"] for r in held).most_common(1)[0][1]
    assert sum(r["predicted_cause"] == r["recorded_cause"] for r in held) > most


def test_causes_without_any_known(spark, sf0001):
    """Nothing to learn from: every record is listed without a prediction."""
    raw = fire_reports(spark, sf0001).withColumn("stat_cause_code", F.lit(None).cast("string"))
    rows = recovery.missing_cause_fill(raw, cause_codes(spark, sf0001)).collect()
    assert len(rows) == raw.select("objectid").distinct().count() and all(r["predicted_cause"] is None for r in rows)
    assert recovery.missing_cause_fill(spark.createDataFrame([], ARCHIVE_SCHEMA), cause_codes(spark, sf0001)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 500])
def test_exchange_keeps_every_value(spark, monkeypatch, n):
    monkeypatch.setattr(severity, "EXCHANGE_ROWS", 100)
    rows = spark.range(n).select(F.col("id").alias("objectid"), (F.col("id") * 7).alias("v"))
    out = severity.exchanged(rows, ["v"], n).select("v", "other.v").toDF("v", "other").collect()
    assert sorted(r["other"] for r in out) == sorted(r["v"] for r in out) == [7 * i for i in range(n)]
    assert n < 3 or sum(r["other"] == r["v"] for r in out) < n / 50


def test_severity_drivers(spark, sf001):
    raw = fire_reports(spark, sf001)
    rows = severity.severity_drivers(raw.withColumn("county", F.when(F.col("county").isNotNull(), "7"))).collect()
    assert {r["attribute"] for r in rows} == set(severity.ATTRIBUTES)
    assert len({(r["n_test"], r["accuracy"]) for r in rows}) == 1
    for r in rows:
        assert r["accuracy_drop"] == pytest.approx(r["accuracy"] - r["shuffled_accuracy"])
        assert r["rank"] == 1 + sum(o["accuracy_drop"] > r["accuracy_drop"] for o in rows)
    # An attribute with a single value tells the forest nothing.
    assert next(r for r in rows if r["attribute"] == "county")["accuracy_drop"] == 0
    assert max(r["accuracy_drop"] for r in rows) > 0
