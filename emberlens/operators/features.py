"""Feature encoding with MLlib stages.

Categories are indexed by frequency (most frequent first, ties by text),
one-hot encoded with the last category dropped, and assembled with numeric
columns into one vector.  Vocabularies, bounds and covariances are the only
values that reach the driver; rows stay distributed.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encoding_stages(categorical: Sequence[str], continuous: Sequence[str], label: str | None,
                    label_invalid: str = "keep", category_invalid: str = "error",
                    features: str = "features") -> list:
    """Index, one-hot and assemble stages: one-hot blocks first, then numbers."""
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=[f"{c}Index" for c in categorical],
                                    stringOrderType="frequencyDesc", handleInvalid=category_invalid))
        stages.append(OneHotEncoder(inputCols=[f"{c}Index" for c in categorical],
                                    outputCols=[f"{c}classVec" for c in categorical], dropLast=True,
                                    handleInvalid="error" if category_invalid == "error" else "keep"))
    if label is not None:
        stages.append(StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc",
                                    handleInvalid=label_invalid))
    stages.append(VectorAssembler(inputCols=[f"{c}classVec" for c in categorical] + list(continuous),
                                  outputCol=features))
    return stages


def fit_encoding(df: DataFrame, categorical: Sequence[str], continuous: Sequence[str], label: str | None) -> PipelineModel:
    return Pipeline(stages=encoding_stages(categorical, continuous, label)).fit(df)


def is_label_stage(stage) -> bool:
    return stage.hasParam("outputCol") and stage.isDefined("outputCol") and stage.getOutputCol() == "label"


def label_values(model: PipelineModel) -> list[str]:
    """Label vocabulary of a fitted encoding, index order."""
    for stage in model.stages:
        if is_label_stage(stage):
            return list(stage.labels)
    raise ValueError("encoding has no label indexer")


def category_values(model: PipelineModel, col: str) -> list[str]:
    """Vocabulary of categorical column ``col`` in a fitted encoding, index order."""
    for stage in model.stages:
        if stage.hasParam("outputCols") and stage.isDefined("outputCols") and f"{col}Index" in stage.getOutputCols():
            return list(stage.labelsArray[stage.getOutputCols().index(f"{col}Index")])
    raise ValueError(f"encoding has no indexer for {col}")


def as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by an array<double> column of the same name."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def minmax_scale(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """(x - min) / (max - min) per column over the whole table; 0 when max = min.

    One aggregation finds the bounds; they are applied as literals.
    """
    bounds = df.agg(*[F.min(c).cast("double").alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).cast("double").alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    out = df
    for i, c in enumerate(cols):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        if lo is None or hi is None or hi == lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(c + suffix, scaled)
    return out


def principal_components(df: DataFrame, cols: Sequence[str], k: int = 2):
    """Means and the leading ``k`` eigenvectors of the columns' covariance.

    The d x d covariance comes from one aggregation; only it reaches the
    driver.  Each eigenvector is signed so that its largest-magnitude
    component is positive.  Returns ``(means, vectors, eigenvalues)``.
    """
    d = len(cols)
    aggs = [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    picked = vectors[:, order]
    for j in range(picked.shape[1]):
        lead = np.argmax(np.abs(picked[:, j]))
        if picked[lead, j] < 0:
            picked[:, j] = -picked[:, j]
    return means, picked, values[order]


def project(df: DataFrame, cols: Sequence[str], means, vectors, names: Sequence[str]) -> DataFrame:
    """Centre ``cols`` on ``means`` and project onto ``vectors`` as new columns."""
    out = df
    for j, name in enumerate(names):
        expr = F.lit(0.0)
        for i, c in enumerate(cols):
            expr = expr + (F.col(c).cast("double") - F.lit(float(means[i]))) * F.lit(float(vectors[i, j]))
        out = out.withColumn(name, expr)
    return out
