"""Ordinal text quality: a cumulative-link model over hashed words.

Grades are ordered.  One weight per hashed word gives a text a position on a
line, and ordered thresholds on that line separate the grades; the model
yields the probability of each grade, the expected grade and the probability
of reaching a wanted one.
"""

from __future__ import annotations

import re
import zlib
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.common import share_package, whole_text

FEATURES = 1 << 18
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
REMEMBERED_WORDS = 500_000
_known: dict[str, tuple[int, int]] = {}


def word_features(word: str) -> tuple[int, int]:
    """Hashed classes of a word: its letters without case and marks, and its shape."""
    if word not in _known:
        if len(_known) >= REMEMBERED_WORDS:
            _known.clear()
        core = word.strip(EDGES)
        case = "A" if core.isupper() and len(core) > 1 else "a" if core else "-"
        shape = f"shape {case} {re.sub(r'(.)\1+', r'\1', word[len(word.rstrip(EDGES)):])}"
        _known[word] = (zlib.crc32(core.lower().encode()) % FEATURES, zlib.crc32(shape.encode()) % FEATURES)
    return _known[word]


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Classes of a text and their weights.

    A word counts once however often it occurs and however long the text is,
    so a few telling words aren't drowned; shapes count by their share.
    """
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    pairs = np.array([word_features(w) for w in words], dtype=np.int64)
    cores = np.unique(pairs[:, 0])
    shapes, counts = np.unique(pairs[:, 1], return_counts=True)
    return np.concatenate([cores, shapes]), np.concatenate([np.ones(len(cores)), 12 * counts / len(words)])


class CumulativeLink:
    """P(grade <= k) = logistic(threshold_k - weights . features), thresholds ascending."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def position(self, features: tuple[np.ndarray, np.ndarray]) -> float:
        classes, values = features
        return float(self.weights[classes] @ values)

    def tails(self, position) -> np.ndarray:
        """P(grade > k) for every threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(position)[..., None], -50, 50)))


def fit(samples: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int, steps: int = 300,
        rate: float = 0.1, decay: float = 1e-5, telling: float = 60.0) -> CumulativeLink:
    """Maximum likelihood by Adam over all samples at once.

    Only classes whose spread over the grades has a chi-square of at least
    ``telling`` get a weight: the other words of a long text would add up to noise.
    """
    used, column = np.unique(np.concatenate([c for c, _ in samples]), return_inverse=True)
    value, row = np.concatenate([v for _, v in samples]), np.repeat(np.arange(len(samples)), [len(c) for c, _ in samples])
    texts = np.zeros((len(used), n_grades))
    np.add.at(texts, (column, grades[row]), 1)
    expected = texts.sum(axis=1, keepdims=True) * np.bincount(grades, minlength=n_grades).clip(0.5) / len(grades)
    chosen = ((texts - expected) ** 2 / expected).sum(axis=1) >= telling
    inside = chosen[column]
    column, value, row, used = (np.cumsum(chosen) - 1)[column[inside]], value[inside], row[inside], used[chosen]
    # The gaps between thresholds are exponentials, so that thresholds stay in order.
    parameters = np.zeros(len(used) + n_grades - 1)
    parameters[len(used)] = -1.0
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    share = 1 / np.bincount(grades, minlength=n_grades).clip(1)
    share = share[grades] / share[grades].sum()
    for step in range(1, steps + 1):
        first, gaps = parameters[len(used)], np.exp(parameters[len(used) + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        position = np.bincount(row, parameters[column] * value, minlength=len(samples))
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = (1 / (1 + np.exp(-np.clip(edge[grades + k] - position, -50, 50))) for k in (1, 0))
        likely = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        slope = (up - low) * share
        at = np.zeros(n_grades - 1)
        np.add.at(at, np.minimum(grades, n_grades - 2), np.where(grades < n_grades - 1, -up * share, 0))
        np.add.at(at, np.maximum(grades - 1, 0), np.where(grades > 0, low * share, 0))
        gradient = np.concatenate([np.bincount(column, slope[row] * value, minlength=len(used)) + decay * parameters[:len(used)],
                                   [at.sum()], np.cumsum(at[::-1])[::-1][1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        parameters -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[used] = parameters[:len(used)]
    return CumulativeLink(weights, parameters[len(used)] + np.concatenate([[0], np.cumsum(np.exp(parameters[len(used) + 1:]))]))


def train(docs: DataFrame, grades: DataFrame, n_grades: int, most_rows: int = 6000) -> CumulativeLink:
    """Fit the model to at most ``most_rows`` graded documents, as many of each grade, chosen by hash; equal texts count once.

    ``grades`` has ``doc_id`` and ``grade`` from 0; grades outside 0 to
    ``n_grades`` - 1 and null ones aren't used.
    """
    share_package(docs.sparkSession)
    graded = grades.where(F.col("grade").between(0, n_grades - 1)).select("doc_id", F.col("grade").cast("int").alias("grade"))
    draw = F.xxhash64("doc_id", F.lit("train"))
    chosen = None
    for grade in range(n_grades):
        part = graded.where(F.col("grade") == grade).orderBy(draw, "doc_id").limit(most_rows // n_grades)
        chosen = part if chosen is None else chosen.unionByName(part)

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(t) for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "classes": [c.astype(np.int32).tobytes() for c, _ in found],
                                "weights": [v.astype(np.float32).tobytes() for _, v in found]})

    texts = docs.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id").dropDuplicates(["text"])
    rows = texts.select("grade", "text").mapInPandas(featurise, "grade int, classes binary, weights binary").collect()
    samples = [(np.frombuffer(r["classes"], dtype=np.int32).astype(np.int64), np.frombuffer(r["weights"], dtype=np.float32)) for r in rows]
    if not any(len(c) for c, _ in samples):
        return CumulativeLink(np.zeros(FEATURES, dtype=np.float32), np.arange(n_grades - 1, dtype=float) - n_grades)
    return fit(samples, np.array([r["grade"] for r in rows]), n_grades)


def grade_texts(docs: DataFrame, model: CumulativeLink, wanted: int, least: float = 0.1) -> DataFrame:
    """One row per document: ``doc_id, expected_grade, tail_probability, kept``.

    The tail is the probability of grade ``wanted`` or better; documents with
    at least ``least`` are kept, so only those that are clearly worse go.  Texts without words get what the thresholds
    alone say.  Repeated rows are graded alike.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            positions = np.array([shared.value.position(text_features(t)) for t in batch["text"]])
            tails = shared.value.tails(positions)
            tail = tails[:, wanted - 1]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "expected_grade": tails.sum(axis=1), "tail_probability": tail, "kept": tail >= least})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(
        grade, f"doc_id {kind}, expected_grade double, tail_probability double, kept boolean")
