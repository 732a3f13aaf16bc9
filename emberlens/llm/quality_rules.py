"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Per language and source, the centre and covariance of the transformed
statistics are estimated from the three quarters of the documents that give
the smallest covariance determinant (MCD).  Starting from two simple estimates,
concentration steps re-estimate from the documents nearest to the last estimate
until the determinant stays; the better start wins.  Documents far from their
group in Mahalanobis distance are rejected.  Every step is a small aggregation
over a table of numbers; no group has to fit one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emberlens.llm.common import SPACE, stored, unused, whole_text

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
# The vector, and for each part two spreads.  The first is never unusual: most documents have, say,
# no symbol at all, and a spread of zero would make any symbol an outlier.  The second is what ordinary
# prose shows at most; it counts like PRIOR_ROWS documents, so that it decides in small groups only.
VECTOR = {
    "ln(word_chars / n_words)": (0.05, 0.1),
    "ln(1 + n_symbols / n_words)": (0.05, 0.05),
    "ln(1 + n_marks / n_words)": (0.05, 0.05),
    "ln(1 + n_capitals / n_words)": (0.07, 0.1),
    "n_dup_lines / n_words": (0.01, 0.01),
    "n_repeat_words / n_words": (0.1, 0.1),
}
PRIOR_ROWS = 20
SUBSET = 0.75
# Makes the covariance of the nearest three quarters of a 6-dimensional normal sample that of the whole.
CONSISTENCY = 1.36


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole text, named as in ``COUNTS``.

    ``word_chars`` counts code points in words, ``n_symbols`` any of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one,
    ``n_repeat_words`` words within three-word windows that occur twice or more
    in the text, ``n_marks`` exclamation and question marks and ``n_capitals``
    A to Z.  A null or empty text has 0 of each.  Columns of ``docs`` with
    such a name are replaced.
    """
    keep = [c for c in docs.columns if c.lower() not in COUNTS]
    whole, words, lines, windows, repeated = unused(docs, "whole", "words", "lines", "windows", "repeated")
    out = docs.select(*keep, whole_text().alias(whole))
    out = out.withColumn(words, F.array_remove(F.split(whole, SPACE), "")).withColumn("n_words", F.size(words).cast("long"))
    out = out.withColumn(lines, F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    out = out.withColumn(windows, F.expr(
        f"transform({words}, (w, i) -> xxhash64(w, get({words}, i + 1), get({words}, i + 2)))"))
    out = out.withColumn(windows, F.when(F.col("n_words") > 2, F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))))
    # Where windows repeat, sorting their hashes with their places brings equal ones together.
    out = out.withColumn(windows, F.expr(
        f"if(size(array_distinct({windows})) < size({windows}), sort_array(transform({windows}, (w, i) -> struct(w, i))), null)"))
    out = out.withColumn(repeated, F.expr(
        f"filter({windows}, (w, i) -> w.w = get({windows}, i - 1).w or w.w = get({windows}, i + 1).w)"))
    covered = F.expr(f"size(array_distinct(flatten(transform({repeated}, w -> array(w.i, w.i + 1, w.i + 2)))))")
    counts = {
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.col(repeated).isNull(), 0).otherwise(covered),
        "n_marks": F.regexp_count(whole, F.lit("[!?]")),
        "n_capitals": F.regexp_count(whole, F.lit("[A-Z]")),
    }
    return out.select(*keep, "n_words", *[c.cast("long").alias(n) for n, c in counts.items()])


def base_failed() -> Column:
    """Too few words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _factor(moments: DataFrame, p: int) -> DataFrame:
    """Turn ``n``, sums ``s_i`` and products ``q_i_j`` into a centre, a Cholesky factor and the log determinant."""
    floors, usual = [v[0] for v in VECTOR.values()], [v[1] for v in VECTOR.values()]
    own = F.col("n") / (F.col("n") + PRIOR_ROWS)
    out = moments
    for i in range(p):
        out = out.withColumn(f"m_{i}", F.col(f"s_{i}") / F.col("n"))
    for i in range(p):
        for j in range(i + 1):
            value = (F.col(f"q_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}")) * F.col("scale")
            value = value * own + ((1 - own) * usual[i] ** 2 + floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(floors[i] ** 2 / 4))) if i == j else value / F.col(f"l_{j}_{j}"))
    log_det = sum((F.log(F.col(f"l_{i}_{i}")) for i in range(p)), F.lit(0.0))
    return out.select("cell", "start", log_det.alias("log_det"), *[f"m_{i}" for i in range(p)],
                      *[f"l_{i}_{j}" for i in range(p) for j in range(i + 1)])


def _distance(rows: DataFrame, p: int) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the estimate joined to each row."""
    for i in range(p):
        value = F.col(f"x_{i}") - F.col(f"m_{i}")
        for j in range(i):
            value = value - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        rows = rows.withColumn(f"z_{i}", value / F.col(f"l_{i}_{i}"))
    return rows.withColumn("distance", sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(p)), F.lit(0.0)))


def _moments(rows: DataFrame, p: int, scale: float) -> DataFrame:
    x = [F.col(f"x_{i}") for i in range(p)]
    return rows.groupBy("cell", "start").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x[i]).alias(f"s_{i}") for i in range(p)],
        *[F.sum(x[i] * x[j]).alias(f"q_{i}_{j}") for i in range(p) for j in range(i + 1)]).withColumn("scale", F.lit(scale))


def fit_estimates(points: DataFrame, p: int) -> DataFrame:
    """MCD estimate of every ``cell`` over its rows ``x_0..x_(p-1)``."""
    rows = points.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    # First start: all rows.  Second start: rows within the central half of every part.
    middle = points.groupBy("cell").agg(*[F.percentile_approx(f"x_{i}", [0.125, 0.875], 1000).alias(f"r_{i}") for i in range(p)])
    central = F.lit(True)
    for i in range(p):
        central = central & F.col(f"x_{i}").between(F.col(f"r_{i}")[0], F.col(f"r_{i}")[1])
    first = _moments(rows.join(middle, "cell").where((F.col("start") == 0) | central), p, CONSISTENCY)
    moving, settled = stored(_factor(first, p), "estimates"), []
    while not moving.isEmpty():
        near = _distance(rows.join(moving, ["cell", "start"]), p).withColumn(
            "ring", F.floor(F.log(F.col("distance") + 1e-9) * 64))
        along = W.partitionBy("cell", "start").orderBy("ring")
        total = F.sum("rows").over(W.partitionBy("cell", "start"))
        rings = near.groupBy("cell", "start", "ring").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "inner", F.sum("rows").over(along) - F.col("rows") < SUBSET * total)
        edge = rings.where("inner").groupBy("cell", "start").agg(F.max("ring").alias("edge"))
        subset = near.join(edge, ["cell", "start"]).where("ring <= edge").select("cell", "start", *[f"x_{i}" for i in range(p)])
        before = moving.select("cell", "start", F.col("log_det").alias("before"))
        found = stored(_factor(_moments(subset, p, CONSISTENCY), p).join(before, ["cell", "start"]), "estimates")
        # Each group goes on for as long as its own determinant falls.
        falls = F.col("log_det") < F.col("before") - 1e-3
        settled.append(found.where(~falls).drop("before"))
        moving = found.where(falls).drop("before")
    estimates = reduce(DataFrame.unionByName, settled, moving)
    best = W.partitionBy("cell").orderBy("log_det", "start")
    return estimates.withColumn("nth", F.row_number().over(best)).where("nth = 1").drop("nth", "start", "log_det")


def judge_quality(docs: DataFrame, cutoff: float = 40.0) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    Returns ``doc_id, lang, source``, the counts of :func:`text_statistics` and
    the verdict.  Documents that fail the base rules aren't used for the
    estimates.  No verdict depends on other languages or sources; where a group
    has few documents, usual spreads (see ``VECTOR``) stand in for its own.  A
    null language or source is a value of its own.  Documents whose squared distance exceeds
    ``cutoff`` are rejected.  Null, empty and short texts fail the base rules;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    p = len(VECTOR)
    counts = text_statistics(docs.select("doc_id", "lang", "source", "text")).withColumn("text_hash", F.xxhash64("text")).drop("text")
    counts = stored(counts.withColumn("base_failed", base_failed()), "text-statistics")
    some = F.greatest(F.col("n_words"), F.lit(1))
    cell = F.xxhash64(F.coalesce("lang", F.lit("")), F.isnull("lang"), F.coalesce("source", F.lit("")), F.isnull("source"))
    points = counts.where(~F.col("base_failed")).withColumn("n_words", some).withColumn("cell", cell)
    vector = [F.expr(e).alias(f"x_{i}") for i, e in enumerate(VECTOR)]
    columns = ["doc_id", "lang", "source", "text_hash", *COUNTS, "base_failed"]
    points = points.select("cell", *columns, *vector)
    far = _distance(points.join(fit_estimates(points.select("cell", *[f"x_{i}" for i in range(p)]), p), "cell"), p)
    judged = far.select(*columns, "distance", (F.col("distance") <= cutoff).alias("kept"))
    failed = counts.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(failed)


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`judge_quality` rejects; all columns stay."""
    bad = judge_quality(docs).where("not kept").select(*[F.col(c).alias(f"bad_{c}") for c in ("doc_id", "lang", "source", "text_hash")]).distinct()
    same = F.xxhash64(docs["text"]) == bad["bad_text_hash"]
    for c in ("doc_id", "lang", "source"):
        same = same & docs[c].eqNullSafe(bad[f"bad_{c}"])
    return docs.join(bad, same, "left_anti")
