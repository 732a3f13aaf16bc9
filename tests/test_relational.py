"""Selection, cleaning and ranking helpers, and the remaining model and clustering helpers."""

import math
from pyspark.sql import functions as F
from emberlens.operators.joins import split_by_keys
from emberlens.operators.relational import (
    category_counts, drop_incomplete, rank_in_group, select_ranges, top_n_per_group,
)


def test_select_ranges_concatenates_in_order(spark):
    df = spark.createDataFrame([tuple(range(6))], "a int, b int, c int, d int, e int, f int")
    assert select_ranges(df, [(4, 6), (0, 2)]).columns == ["e", "f", "a", "b"]


def test_drop_incomplete_drops_null_and_nan(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, "y"), (2.0, None)], "x double, s string")
    assert [r.x for r in drop_incomplete(df).collect()] == [1.0]
    assert len(drop_incomplete(df, ["x"]).collect()) == 2


def test_rank_ties_share_a_rank_and_leave_gaps(spark):
    df = spark.createDataFrame([("g", "9.0"), ("g", "9.0"), ("g", "13.0"), ("g", "1.0")], "g string, code string")
    ranks = sorted((r.code, r["rank"]) for r in rank_in_group(df, "g", "code").collect())
    # Codes compare as text, descending: "9.0" > "13.0" > "1.0".
    assert ranks == [("1.0", 4), ("13.0", 3), ("9.0", 1), ("9.0", 1)]
    assert len(top_n_per_group(df, "g", "code", 1).collect()) == 2


def test_category_counts_keep_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "v string")
    assert sorted(((r.v or ""), r["count"]) for r in category_counts(df, "v").collect()) == [("", 1), ("a", 2)]


def test_split_by_keys(spark):
    """Every row is in one part; no listed one, nor a null that is listed, is in the second, and few others are in the first."""
    rows = spark.range(20_000).select(F.when(F.col("id") > 1, F.col("id")).alias("k"), F.lit("x").alias("v"))
    listed = rows.where("k % 10 = 0 or k is null")
    maybe, never = split_by_keys(rows, listed, "k")
    assert maybe.columns == never.columns == ["k", "v"]
    assert maybe.count() + never.count() == 20_000 and maybe.count() < 4_000
    assert never.where("k % 10 = 0 or k is null").isEmpty()
