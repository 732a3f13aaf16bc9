"""Laws of the model, clustering and approximate jobs, on the sf0.01 tables."""

import math

import duckdb
import numpy as np
from pyspark.sql import functions as F
from emberlens.plans import jobs, neighbors
from emberlens.plans.sql import reference_sql
from tests.compare import duckdb_result


def _training_rows(sf001, name):
    return len(duckdb_result(sf001, reference_sql(name))[1])


def test_forest_jobs_beat_the_majority_class(spark, sf001):
    size_rows = _training_rows(sf001, "size_training_set")
    cause_rows = _training_rows(sf001, "cause_training_set")
    for name, rows in (("size_prediction", size_rows), ("cause_prediction", cause_rows),
                       ("decision_tree", cause_rows), ("size_class_prediction", size_rows)):
        r = getattr(jobs, name)(spark, sf001).first()
        assert r.n_train + r.n_test == rows, name
        assert r.accuracy >= r.majority_accuracy - 0.01, name
        assert abs(r.test_error - (1 - r.accuracy)) < 1e-12


def test_undersampled_forest_caps_training_labels(spark, sf001):
    r = jobs.undersampled_cause_prediction(spark, sf001).first()
    assert r.n_test > 0 and 0 <= r.balanced_accuracy <= 1 and r.accuracy >= 0


def test_duration_forest_beats_the_mean(spark, sf001):
    r = jobs.duration_prediction(spark, sf001).first()
    assert r.n_test > 0 and r.rmse < r.baseline_rmse and r.mae <= r.rmse


def test_hotspot_ranking_covers_every_point(spark, sf001):
    rows = jobs.hotspot_ranking(spark, sf001).collect()
    located = jobs.geo_clusters(spark, sf001).count()
    assert sum(r.fires for r in rows) == located
    assert abs(sum(r.share for r in rows) - 1) < 1e-9
    assert min(r.rank for r in rows) == 1


def test_elbows(spark, sf001):
    geo = {r.k: r for r in jobs.geo_elbow(spark, sf001).collect()}
    assert sorted(geo) == list(range(3, 10)) and all(r.score == -r.inertia for r in geo.values())
    prof = {r.k: r.inertia for r in jobs.profile_elbow(spark, sf001).collect()}
    rows = jobs.cluster_input(spark, sf001).toPandas()
    scaled = rows[["latitude", "longitude", "fire_size", "duration"]].astype(float)
    scaled = (scaled - scaled.min()) / (scaled.max() - scaled.min()).replace(0, 1)
    exact = float(((scaled - scaled.mean()) ** 2).sum().sum())
    assert sorted(prof) == list(range(1, 15)) and math.isclose(prof[1], exact, rel_tol=1e-9)
    assert prof[14] < prof[1]


def test_geo_elbow_falls_and_matches_the_clusters(spark, sf001):
    """At six clusters the curve is the inertia of the clusters that geo_clusters returns."""
    pts = jobs.geo_clusters(spark, sf001).select("cluster_label", *[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]).toPandas()
    values = pts[["latitude", "longitude"]].to_numpy()
    centres = pts.groupby("cluster_label").mean().to_numpy()
    exact = ((values - centres[pts["cluster_label"].to_numpy()]) ** 2).sum()
    curve = {r.k: r.inertia for r in jobs.geo_elbow(spark, sf001).collect()}
    assert math.isclose(curve[6], exact, rel_tol=1e-6)


def test_profile_clusters_are_nearest_to_their_own_mean(spark, sf001):
    labels = jobs.profile_clusters(spark, sf001).select("objectid", "cluster_label").distinct()
    rows = jobs.cluster_input(spark, sf001).join(labels, "objectid").toPandas()
    values = rows[["latitude", "longitude", "fire_size", "duration"]].to_numpy(dtype=float)
    names = sorted(rows["cluster_label"].unique())
    means = np.array([values[rows["cluster_label"] == n].mean(axis=0) for n in names])
    nearest_mean = ((values[:, None, :] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (np.array(names)[nearest_mean] == rows["cluster_label"]).all()


def test_profile_clusters_projection_moments(spark, sf001):
    out = jobs.profile_clusters(spark, sf001).toPandas()
    assert set(out.cluster_label) <= set(range(5))
    p = out[["pca1", "pca2"]].to_numpy()
    assert np.allclose(p.mean(axis=0), 0, atol=1e-6)
    assert abs(np.corrcoef(p.T)[0, 1]) < 1e-6


def test_per_state_hotspots_account_for_every_point(spark, sf001):
    rows = jobs.per_state_hotspots(spark, sf001).collect()
    con = duckdb.connect()
    counts = dict(con.execute(f"""
        SELECT state, count(*) FROM read_parquet('{sf001}/fire_reports.parquet')
        WHERE TRY_CAST(trim(latitude) AS FLOAT) IS NOT NULL AND TRY_CAST(trim(longitude) AS FLOAT) IS NOT NULL
          AND regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
          AND regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        GROUP BY state HAVING count(*) >= 50""").fetchall())
    got = {}
    for r in rows:
        got[r.state] = got.get(r.state, 0) + r.fires
        assert 0 <= r.cluster_label <= 2
    assert got == counts


def test_quantiles_are_within_one_percent_of_rank(spark, sf001):
    rows = {r.fire_size_class: r for r in jobs.size_quantiles_by_class(spark, sf001).collect()}
    con = duckdb.connect()
    sizes = con.execute(f"""
        SELECT fire_size_class, CAST(trim(fire_size) AS DOUBLE) FROM
        (SELECT DISTINCT objectid, fire_size_class, fire_size FROM read_parquet('{sf001}/fire_reports.parquet'))
        WHERE regexp_full_match(trim(fire_size), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')""").fetchall()
    by = {}
    for c, v in sizes:
        by.setdefault(c, []).append(v)
    for c, values in by.items():
        values.sort()
        r = rows[c]
        assert r.fires == len(values) and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_distinct_names_within_five_percent(spark, sf001):
    got = {r.state: r.names for r in jobs.distinct_fire_names_by_state(spark, sf001).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        SELECT state, count(DISTINCT upper(nullif(trim(fire_name), ''))) FROM
        (SELECT DISTINCT objectid, state, fire_name FROM read_parquet('{sf001}/fire_reports.parquet')) GROUP BY state""").fetchall())
    for s, n in exact.items():
        assert got[s] == n if n < 100 else abs(got[s] - n) <= 0.05 * n


def test_score_new_reports_laws(spark, sf001):
    rows = jobs.score_new_reports(spark, sf001).collect()
    assert rows and all(0 < r.probability <= 1 and 1 <= r.predicted_cause <= 13 for r in rows)
    assert len({r.objectid for r in rows}) == len(rows)


def test_model_selection_has_one_winner(spark, sf0001):
    rows = jobs.model_selection(spark, sf0001).collect()
    assert len(rows) == 6 and sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.accuracy == max(r.accuracy for r in rows)


def test_approx_knn_covers_test_fires_and_beats_the_majority_class(spark, sf001):
    out = jobs.approx_knn_classify(spark, sf001)
    r = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("correct").cast("double")).alias("acc"),
        F.avg((F.col("neighbours") > 0).cast("double")).alias("covered"),
        F.max("neighbours").alias("most"),
    ).first()
    exact = jobs.knn_classify(spark, sf001)
    majority = exact.groupBy("stat_cause_code").count().orderBy(F.desc("count")).first()[1] / exact.count()
    assert r.n == exact.count() and r.most <= 5
    assert r.covered >= 0.95
    assert r.acc >= majority - 0.02


def test_approx_knn_gathers_no_side_on_the_driver(spark, capsys):
    # Made-up fires: 40 earlier ones on a line and 4 of the tested year.
    fires = spark.range(44).selectExpr(
        "id AS objectid", "string(30 + id / 10) AS latitude", "string(-100 - id % 7) AS longitude", "string(1 + id % 2) AS stat_cause_code",
        "if(id < 40, '2014', '2015') AS fire_year", "string(1 + id) AS discovery_doy", "'1.5' AS fire_size", "if(id % 3 = 0, 'TX', 'OK') AS state", "'B' AS fire_size_class")
    out = neighbors.approx_knn_classify(fires)
    out.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {(r.objectid, r.neighbours) for r in out.collect()} == {(i, 5) for i in range(40, 44)}
