"""Cause prediction from nearby earlier fires."""

from __future__ import annotations

from pyspark.ml.feature import PCA, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.parsing import num, to_float, to_int
from emberlens.operators.lineage import materialize
from emberlens.operators.neighbors import grid_knn, majority_vote
from emberlens.sources.archive import records


def _usable(raw: DataFrame) -> DataFrame:
    rec = records(raw, "latitude", "longitude", "stat_cause_code", "fire_year")
    return rec.select(
        F.col("objectid").cast("long").alias("objectid"),
        to_float("latitude").cast("double").alias("x"),
        to_float("longitude").cast("double").alias("y"),
        to_int("stat_cause_code").alias("stat_cause_code"),
        to_int("fire_year").alias("year"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("stat_cause_code").isNotNull())


def knn_classify(raw: DataFrame, k: int = 5, test_year: int = 2015) -> DataFrame:
    """Cause of each fire of ``test_year`` voted by its ``k`` nearest earlier fires.

    Distances are planar on (latitude, longitude); distance ties go to the
    lower objectid and vote ties to the lower cause code.  The search is
    exact (see ``grid_knn``).
    """
    usable = _usable(raw)
    train = usable.where(F.col("year") < test_year).select(F.col("objectid").alias("key"), "x", "y",
                                                           F.col("stat_cause_code").alias("label"))
    test = usable.where(F.col("year") == test_year)
    neighbours = grid_knn(train, test.select(F.col("objectid").alias("key"), "x", "y"), k)
    votes = majority_vote(neighbours)
    return test.join(votes.hint("merge"), test["objectid"] == votes["query"]).select(
        "objectid", "stat_cause_code", F.col("predicted").cast("int").alias("predicted_cause"),
        (F.col("predicted") == F.col("stat_cause_code")).alias("correct"),
    )


def approx_knn_classify(raw: DataFrame, k: int = 5, test_year: int = 2015, candidates_per_neighbour: int = 4) -> DataFrame:
    """Approximate k-nearest-neighbour cause vote over wide, standardised feature vectors.

    Features: location, discovery day of year (as a point on the annual
    circle), year, log size and one-hot state and size class, each
    standardised.  Candidates come from the exact grid search on the two
    leading principal components of those features
    (``candidates_per_neighbour * k`` per fire); they are re-ranked by the
    full-dimensional distance and the ``k`` closest vote.  The projection is
    what makes the search approximate; the work per fire stays bounded by the
    grid search, with no all-pairs comparison inside dense regions.
    ``neighbours`` reports how many voted.
    """
    rec = records(raw, "latitude", "longitude", "stat_cause_code", "fire_year", "discovery_doy", "fire_size",
                  "state", "fire_size_class")
    doy = to_int("discovery_doy").cast("double")
    # Fitting and searching read these rows many times.
    typed = materialize(rec.select(
        F.col("objectid").cast("long").alias("key"),
        num("latitude").alias("lat"),
        num("longitude").alias("lon"),
        to_int("stat_cause_code").alias("label"),
        to_int("fire_year").alias("year"),
        F.sin(doy * F.lit(6.283185307179586 / 366.0)).alias("doy_sin"),
        F.cos(doy * F.lit(6.283185307179586 / 366.0)).alias("doy_cos"),
        F.log1p(F.greatest(num("fire_size"), F.lit(0.0))).alias("log_size"),
        F.coalesce(F.col("state"), F.lit("")).alias("state"),
        F.coalesce(F.col("fire_size_class"), F.lit("")).alias("size_class"),
    ).na.drop(), "knn-attributes")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["state", "size_class"], outputCols=["state_i", "class_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_i", "class_i"], outputCols=["state_v", "class_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["lat", "lon", "doy_sin", "doy_cos", "year", "log_size", "state_v", "class_v"],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        PCA(k=2, inputCol="features", outputCol="plane"),
    ])
    train_rows = typed.where(F.col("year") < test_year)
    model = pipeline.fit(train_rows)
    plane = vector_to_array("plane")
    # Features stay sparse vectors, a fifth the size of arrays, until two rows are compared.
    train = model.transform(train_rows).select("key", "label", F.col("features").alias("f"), plane[0].alias("x"), plane[1].alias("y"))
    test = model.transform(typed.where(F.col("year") == test_year)).select(
        "key", "label", F.col("features").alias("f"), plane[0].alias("x"), plane[1].alias("y"))
    shortlist = grid_knn(train.select("key", "x", "y", "label"), test.select("key", "x", "y"),
                         k * candidates_per_neighbour)
    distance = F.aggregate(
        F.zip_with(vector_to_array("qf"), vector_to_array("nf"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    )
    # Both sides grow with the archive, so neither may be gathered on the driver for a broadcast.
    scored = (
        shortlist.join(test.select(F.col("key").alias("query"), F.col("f").alias("qf")).hint("merge"), "query")
        .join(train.select(F.col("key").alias("neighbour"), F.col("f").alias("nf")).hint("merge"), "neighbour")
        .select("query", "neighbour", "label", distance.alias("d2"))
    )
    top = scored.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("d2", "neighbour"))).where(
        F.col("rank") <= k
    )
    votes = majority_vote(top).join(top.groupBy("query").agg(F.count(F.lit(1)).alias("neighbours")).hint("merge"), "query")
    return test.join(votes.hint("merge"), test["key"] == votes["query"], "left").select(
        F.col("key").alias("objectid"), F.col("label").alias("stat_cause_code"),
        F.col("predicted").cast("int").alias("predicted_cause"),
        F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).alias("correct"),
        F.coalesce(F.col("neighbours"), F.lit(0)).cast("int").alias("neighbours"),
    )
