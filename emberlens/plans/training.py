"""Training sets and held-out evaluations for the fire size, cause and
containment models.

The size and cause training sets are built in a fixed order, which decides
which rows survive: rows incomplete in the chosen raw columns are dropped,
text is cast, rows made null by a cast are dropped, categories are indexed by
frequency and one-hot encoded, and the numeric columns are appended unscaled.  Splits and folds are
keyed by objectid, so every layout gives the same sides.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.functions.parsing import blank, doy_duration, num, to_float, to_int
from emberlens.operators.aggregates import frequency_ranking
from emberlens.operators.frames import literal_rows
from emberlens.operators.features import (
    is_label_stage,
    as_array,
    category_values,
    encoding_stages,
    fit_encoding,
    label_values,
)
from emberlens.operators.models import (
    CLASSIFICATION_SCHEMA,
    SEED,
    balanced_accuracy,
    classification_metrics,
    forest,
    forest_regressor,
    one_row,
    tree,
)
from emberlens.operators.relational import select_ranges
from emberlens.operators.sampling import capped_sample, keyed_folds, train_test

# Raw columns that must be present for a record to enter the size model.
SIZE_SOURCE_COLUMNS = [
    "fire_year", "discovery_date", "discovery_doy", "discovery_time", "stat_cause_code", "stat_cause_descr",
    "cont_date", "cont_doy", "cont_time", "fire_size", "latitude", "longitude", "state", "county",
]
# Where those columns stand in the archive's layout, for archives with other header names.
SIZE_POSITIONS = [(19, 29), (30, 32), (34, 36)]
# Raw columns that must be present for a record to enter the cause model.
CAUSE_SOURCE_COLUMNS = [
    "fire_year", "discovery_doy", "cont_doy", "stat_cause_code", "fire_size_class", "latitude", "longitude",
]
SIZE_NUMERIC = ["stat_cause_code", "latitude", "longitude", "county", "duration"]
CAUSE_NUMERIC = ["latitude", "longitude"]


@dataclass
class TrainingSet:
    """Encoded rows plus the side tables computed on the way."""

    rows: DataFrame
    correlation: DataFrame | None = None
    cause_frequency: DataFrame | None = None


def _none_blank(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~blank(c)
    return cond


def size_columns_by_position(raw: DataFrame) -> DataFrame:
    """Complete rows of the size model's raw columns, picked by position; header names don't matter."""
    return select_ranges(raw, SIZE_POSITIONS).toDF(*SIZE_SOURCE_COLUMNS).where(_none_blank(SIZE_SOURCE_COLUMNS))


def size_rows(raw: DataFrame) -> DataFrame:
    """Typed rows of the size model before encoding, objectid carried."""
    kept = raw.where(_none_blank(SIZE_SOURCE_COLUMNS))
    typed = kept.select(
        F.col("objectid").cast("long").alias("objectid"),
        to_int("stat_cause_code").alias("stat_cause_code"),
        to_int("fire_size").alias("fire_size"),
        to_float("latitude").alias("latitude"),
        to_float("longitude").alias("longitude"),
        F.col("state"),
        to_int("county").alias("county"),
        doy_duration().alias("duration"),
        F.col("fire_size_class"),
        F.col("fire_size").alias("fire_size_text"),
        F.col("cont_date"),
        F.col("discovery_date"),
        F.col("fire_year"),
        F.col("discovery_doy"),
    )
    return typed.na.drop(subset=["stat_cause_code", "fire_size", "latitude", "longitude", "state", "county", "duration"])


def cause_rows(raw: DataFrame) -> DataFrame:
    """Typed rows of the cause model before encoding, objectid carried."""
    kept = raw.where(_none_blank(CAUSE_SOURCE_COLUMNS))
    typed = kept.select(
        F.col("objectid").cast("long").alias("objectid"),
        to_int("fire_year").alias("fire_year"),
        F.col("discovery_doy"),
        F.col("cont_doy"),
        to_int("stat_cause_code").alias("stat_cause_code"),
        F.col("fire_size_class"),
        to_float("latitude").alias("latitude"),
        to_float("longitude").alias("longitude"),
        doy_duration().alias("duration"),
    )
    return typed.na.drop()


def encode(rows: DataFrame, categorical, numeric, label: str) -> DataFrame:
    """Fit frequency indexers, one-hot encoder and assembler; add label and features."""
    model = fit_encoding(rows, categorical, numeric, label)
    return model.transform(rows)


def size_training_set(raw: DataFrame, keep_key: bool = False) -> TrainingSet:
    """Labelled rows for predicting whole-acre size: label = size rank, one-hot state first."""
    from emberlens.plans.reports import size_feature_correlation

    rows = size_rows(raw)
    encoded = encode(rows, ["state"], SIZE_NUMERIC, "fire_size")
    cols = ["label", "features", "stat_cause_code", "fire_size", "latitude", "longitude", "state", "county", "duration"]
    if keep_key:
        cols = ["objectid"] + cols
    return TrainingSet(rows=as_array(encoded.select(*cols)), correlation=size_feature_correlation(raw))


def cause_training_set(raw: DataFrame, keep_key: bool = False) -> TrainingSet:
    """Labelled rows for predicting cause: label = cause-code rank, one-hot size class first."""
    from emberlens.plans.reports import cause_feature_correlation

    rows = cause_rows(raw)
    encoded = encode(rows, ["fire_size_class"], CAUSE_NUMERIC, "stat_cause_code")
    cols = ["label", "features", "fire_year", "discovery_doy", "cont_doy", "stat_cause_code", "fire_size_class",
            "latitude", "longitude", "duration"]
    if keep_key:
        cols = ["objectid"] + cols
    return TrainingSet(
        rows=as_array(encoded.select(*cols)),
        correlation=cause_feature_correlation(raw),
        cause_frequency=frequency_ranking(raw, "stat_cause_descr"),
    )


def _evaluate_classifier(estimator, encoded: DataFrame) -> DataFrame:
    """Keyed 80/20 split, fit, score; one row of held-out metrics."""
    spark = encoded.sparkSession
    data = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = train_test(data)
        model = estimator.fit(train)
        metrics = classification_metrics(train, model.transform(test))
    finally:
        data.unpersist()
    return one_row(spark, metrics, CLASSIFICATION_SCHEMA)


def size_prediction(raw: DataFrame) -> DataFrame:
    """Held-out accuracy of a 20-tree forest predicting whole-acre size rank."""
    encoded = encode(size_rows(raw), ["state"], SIZE_NUMERIC, "fire_size")
    return _evaluate_classifier(forest(), encoded.select("objectid", "label", "features"))


def cause_prediction(raw: DataFrame) -> DataFrame:
    """Held-out accuracy of a 20-tree forest predicting cause from size class and location."""
    encoded = encode(cause_rows(raw), ["fire_size_class"], CAUSE_NUMERIC, "stat_cause_code")
    return _evaluate_classifier(forest(), encoded.select("objectid", "label", "features"))


def decision_tree(raw: DataFrame) -> DataFrame:
    """Held-out accuracy of one depth-5 tree on the cause training rows."""
    encoded = encode(cause_rows(raw), ["fire_size_class"], CAUSE_NUMERIC, "stat_cause_code")
    return _evaluate_classifier(tree(), encoded.select("objectid", "label", "features"))


def size_class_prediction(raw: DataFrame) -> DataFrame:
    """Held-out accuracy of a forest predicting size class A-G from the size features."""
    encoded = encode(size_rows(raw), ["state"], SIZE_NUMERIC, "fire_size_class")
    return _evaluate_classifier(forest(), encoded.select("objectid", "label", "features"))


def cause_prediction_with_date(raw: DataFrame) -> DataFrame:
    """Cause forest with year, discovery day of year and duration added as features."""
    rows = cause_rows(raw).withColumn("discovery_day", to_int("discovery_doy")).where(
        F.col("discovery_day").isNotNull()
    )
    numeric = ["latitude", "longitude", "fire_year", "discovery_day", "duration"]
    encoded = encode(rows, ["fire_size_class"], numeric, "stat_cause_code")
    return _evaluate_classifier(forest(), encoded.select("objectid", "label", "features"))


UNDERSAMPLED_SCHEMA = T.StructType([
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("balanced_accuracy", T.DoubleType()),
    T.StructField("majority_accuracy", T.DoubleType()),
])


def undersampled_cause_prediction(raw: DataFrame, cap: int = 150000) -> DataFrame:
    """Cause forest trained on rows capped at ``cap`` per label; test rows untouched."""
    encoded = encode(cause_rows(raw), ["fire_size_class"], CAUSE_NUMERIC, "stat_cause_code")
    data = encoded.select("objectid", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = train_test(data)
        capped = capped_sample(train, "label", cap, key="objectid", seed=SEED).persist(StorageLevel.MEMORY_AND_DISK)
        model = forest().fit(capped)
        scored = model.transform(test).persist(StorageLevel.MEMORY_AND_DISK)
        metrics = classification_metrics(capped, scored)
        metrics["balanced_accuracy"] = balanced_accuracy(scored)
        scored.unpersist()
        capped.unpersist()
    finally:
        data.unpersist()
    return one_row(encoded.sparkSession, metrics, UNDERSAMPLED_SCHEMA)


REGRESSION_SCHEMA = T.StructType([
    T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("baseline_rmse", T.DoubleType()),
])


def duration_prediction(raw: DataFrame) -> DataFrame:
    """Forest regressor for calendar days to containment; RMSE and MAE against the mean."""
    rows = size_rows(raw).withColumn("days", num("cont_date") - num("discovery_date") + F.lit(1.0)).withColumn(
        "size_acres", num("fire_size_text")
    ).where(F.col("days").isNotNull())
    numeric = ["stat_cause_code", "latitude", "longitude", "county", "size_acres"]
    encoded = fit_encoding(rows, ["state"], numeric, None).transform(rows).select("objectid", "days", "features")
    data = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = train_test(data)
        model = forest_regressor(label="days").fit(train)
        mean = train.agg(F.avg("days")).first()[0]
        err = model.transform(test).select((F.col("prediction") - F.col("days")).alias("e"), "days")
        row = err.agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
            F.avg(F.abs("e")).alias("mae"),
            F.sqrt(F.avg((F.col("days") - F.lit(mean)) ** 2)).alias("base"),
        ).first()
    finally:
        data.unpersist()
    values = {"n_test": row["n"], "rmse": row["rmse"], "mae": row["mae"], "baseline_rmse": row["base"]}
    return one_row(encoded.sparkSession, values, REGRESSION_SCHEMA)


SELECTION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


@dataclass
class Selection:
    table: DataFrame
    best_model: object


def cause_candidates() -> list[tuple]:
    """``(model, params, estimator)`` of the classifiers compared for the cause model."""
    forests = [("forest", f"trees={n},depth={d}", forest(num_trees=n, max_depth=d)) for n in (20, 50) for d in (5, 10)]
    return forests + [("tree", f"depth={d}", tree(max_depth=d)) for d in (5, 10)]


def model_selection(raw: DataFrame, folds: int = 3, concurrent_fits: int = 6) -> Selection:
    """Three-fold keyed cross-validation of forests and trees for the cause model.

    Indexers and encoder are fitted once per fold, on its training rows only,
    and every candidate is trained on the rows they give.  The winner (highest
    mean accuracy, ties to the earlier candidate) is refitted on all rows.
    """
    rows = keyed_folds(cause_rows(raw), folds, key="objectid", seed=SEED).persist(StorageLevel.MEMORY_AND_DISK)
    stages = encoding_stages(["fire_size_class"], CAUSE_NUMERIC, "stat_cause_code", category_invalid="keep")
    candidates = cause_candidates()
    accuracies = [[] for _ in candidates]
    try:
        for fold in range(folds):
            earlier = rows.where(F.col("fold") != fold)
            encoded = Pipeline(stages=stages).fit(earlier).transform(rows).select("fold", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
            train, test = encoded.where(F.col("fold") != fold), encoded.where(F.col("fold") == fold)
            hit = F.avg((F.col("prediction") == F.col("label")).cast("double"))
            tried = lambda candidate: candidate[2].fit(train).transform(test).agg(hit).first()[0] or 0.0
            # Candidates don't depend on each other: their jobs share the cluster.
            with ThreadPoolExecutor(max_workers=concurrent_fits) as pool:
                for found, accuracy in zip(accuracies, pool.map(tried, candidates)):
                    found.append(accuracy)
            encoded.unpersist()
        means = [sum(found) / folds for found in accuracies]
        best = max(range(len(means)), key=lambda i: (means[i], -i))
        best_model = Pipeline(stages=[*stages, candidates[best][2]]).fit(rows)
    finally:
        rows.unpersist()
    table = [(model, params, mean, i == best) for i, ((model, params, _), mean) in enumerate(zip(candidates, means))]
    return Selection(table=literal_rows(raw.sparkSession, table, SELECTION_SCHEMA), best_model=best_model)


SCORE_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("predicted_cause", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])


def score_new_reports(raw: DataFrame, new_fires: DataFrame) -> DataFrame:
    """Predict the cause of new fires with a cause forest trained on the whole archive.

    ``new_fires`` are parsed feed rows (archive layout, text values).  Rows
    need a parseable location and a size class seen in training.
    """
    from pyspark.ml.functions import vector_to_array

    rows = cause_rows(raw)
    encoding = fit_encoding(rows, ["fire_size_class"], CAUSE_NUMERIC, "stat_cause_code")
    train = encoding.transform(rows).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = forest().fit(train)
    finally:
        train.unpersist()
    codes = [int(v) for v in label_values(encoding)]
    seen_classes = category_values(encoding, "fire_size_class")
    candidates = new_fires.select(
        F.col("objectid").cast("long").alias("objectid"),
        F.col("fire_size_class"),
        to_float("latitude").alias("latitude"),
        to_float("longitude").alias("longitude"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("fire_size_class").isin(seen_classes))
    scored = model.transform(_apply_without_label(encoding, candidates))
    prob = vector_to_array("probability")
    code_map = F.create_map(*[x for i, c in enumerate(codes) for x in (F.lit(float(i)), F.lit(c))])
    return scored.select(
        "objectid",
        code_map[F.col("prediction")].cast("int").alias("predicted_cause"),
        F.element_at(prob, F.col("prediction").cast("int") + 1).alias("probability"),
    )


def _apply_without_label(encoding, df: DataFrame) -> DataFrame:
    """Run a fitted encoding's feature stages only (no label indexer)."""
    out = df
    for stage in encoding.stages:
        if is_label_stage(stage):
            continue
        out = stage.transform(out)
    return out
