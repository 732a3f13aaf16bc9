"""Generic operators against brute force and hand-worked cases."""

import math
import random

import numpy as np
from emberlens.operators.aggregates import correlation_matrix, equal_width_histogram, frequency_ranking
from emberlens.operators.features import minmax_scale, principal_components, project
from emberlens.operators.neighbors import grid_knn, majority_vote


def test_pairwise_correlation_uses_rows_where_both_are_present(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (4.0, 4.0), (None, 9.0)], "a double, b double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")][0] == 3 and abs(got[("a", "b")][1] - 0.785714) < 1e-6
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == (4, 1.0)


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_frequency_ranking_breaks_ties_by_text_with_null_last(spark):
    df = spark.createDataFrame([("9.0",), ("9.0",), ("13.0",), ("1.0",), (None,), ("1.0",)], "v string")
    got = [(r.position, r.v, r["count"]) for r in frequency_ranking(df, "v").orderBy("position").collect()]
    assert got == [(0, "1.0", 2), (1, "9.0", 2), (2, "13.0", 1), (3, None, 1)]


def test_histogram_includes_empty_bins_and_puts_the_maximum_last(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    rows = equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0, 1]
    assert rows[0].lo == 0.0 and rows[-1].hi == 10.0
    same = equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in same] == [2, 0, 0, 0]


def test_grid_knn_matches_brute_force_with_duplicates_and_ties(spark):
    rnd = random.Random(7)
    train = [(i, round(rnd.uniform(30, 40), 2), round(rnd.uniform(-100, -90), 2), rnd.randint(1, 4)) for i in range(400)]
    train += [(400 + i, 35.0, -95.0, 2) for i in range(30)]          # a pile of identical points
    train += [(500, 39.99, -90.01, 3)]                               # a lone corner point
    test = [(1000 + i, round(rnd.uniform(29, 41), 2), round(rnd.uniform(-101, -89), 2)) for i in range(60)]
    test += [(2000, 35.0, -95.0)]
    tdf = spark.createDataFrame(train, "key long, x double, y double, label int")
    qdf = spark.createDataFrame(test, "key long, x double, y double")
    got = {}
    for r in grid_knn(tdf, qdf, 5).collect():
        got.setdefault(r.query, []).append((r.rank, r.neighbour))
    for q, qx, qy in test:
        ranked = sorted(((qx - x) ** 2 + (qy - y) ** 2, k) for k, x, y, _ in train)[:5]
        assert [n for _, n in sorted(got[q])] == [k for _, k in ranked], q
    votes = {r.query: r.predicted for r in majority_vote(grid_knn(tdf, qdf, 5)).collect()}
    assert votes[2000] == 2


def test_minmax_constant_column_is_zero(spark):
    df = spark.createDataFrame([(10.0, 20.0, 5.0), (11.0, 21.0, 5.0), (12.0, 22.0, 5.0)], "a double, b double, c double")
    rows = minmax_scale(df, ["a", "c"]).orderBy("a").collect()
    assert [r.a for r in rows] == [0.0, 0.5, 1.0] and [r.c for r in rows] == [0.0, 0.0, 0.0]


def test_pca_matches_numpy_svd(spark):
    rnd = np.random.default_rng(3)
    data = rnd.normal(size=(300, 4)) @ np.array([[3, 0, 0, 0], [1, 2, 0, 0], [0, 0, 1, 0], [0, 0, 0.5, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    means, vectors, values = principal_components(df, cols, 2)
    centred = data - data.mean(axis=0)
    _, s, vt = np.linalg.svd(centred, full_matrices=False)
    for j in range(2):
        assert abs(abs(vt[j] @ vectors[:, j]) - 1) < 1e-8
        assert abs(values[j] - s[j] ** 2 / (len(data) - 1)) < 1e-8 * max(1, values[j])
    out = np.array([(r.pca1, r.pca2) for r in project(df, cols, means, vectors, ["pca1", "pca2"]).collect()])
    assert np.allclose(out.mean(axis=0), 0, atol=1e-9)
    assert abs(np.corrcoef(out.T)[0, 1]) < 1e-8
    assert abs(out[:, 0].var(ddof=1) - values[0]) < 1e-6 * values[0]
