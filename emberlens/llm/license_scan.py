"""Licence notices found by diagonal voting.

Every run of three words of a text is hashed and joined with the places where
the same run stands in a notice.  A notice that occurs in a text puts its hits
on one diagonal (place in the text minus place in the notice); edits shift the
rest of it to a neighbouring one.  Hits are counted per diagonal, neighbouring
diagonals are merged into a span, whose words are then compared with the
notice's one by one.
"""

from __future__ import annotations

import re
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emberlens.llm.common import CAPITALS, SMALL, stored, whole_text
from emberlens.llm.license_texts import NOTICES
from emberlens.operators.frames import literal_rows

RUN = 3
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases whose every occurrence is reported, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SPANS = "array<struct<first_word:bigint,last_word:bigint,label:string,score:double>>"


def _span(first: Column, last: Column, score: Column) -> Column:
    return F.struct(first.cast("long").alias("first_word"), last.cast("long").alias("last_word"), F.col("label").alias("label"), score.alias("score"))


def _template(text: str) -> tuple[list[str], list[int]]:
    """Words of a notice, and the places of the runs within its square brackets."""
    words: list[str] = []
    fixed: list[int] = []
    for i, part in enumerate(re.split(r"[\[\]]", text)):
        start = len(words)
        words += [w for w in re.split(BETWEEN, part.lower()) if w]
        if i % 2:
            fixed += range(start, len(words) - RUN + 1)
    return words, fixed


def _runs(notices: DataFrame) -> DataFrame:
    """Hash and place of every run of words in the notices."""
    return notices.select("notice", "label", "exact", F.size("words").alias("length"), F.posexplode(F.expr(
        f"transform(sequence(0, size(words) - {RUN}), i -> xxhash64(words[i], words[i + 1], words[i + 2]))")).alias("place", "hash"))


def _changes(most: int) -> Column:
    """Words to add, drop or replace to turn ``found`` into ``words``, of which there are ``most`` at most.

    Each word becomes one letter, so that the edit distance of letters is that of words.
    """
    letters = "".join(chr(0x4E00 + i) for i in range(most + 1))
    coded = "array_join(transform({}, w -> substring('" + letters + "', cast(array_position(words, w) as int) + 1, 1)), '')"
    return F.expr(f"levenshtein({coded.format('found')}, {coded.format('words')})")


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  least: float = 0.9, shift: int = 3) -> DataFrame:
    """One row per document with the licences its text names.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, spans``: all places of a phrase with the smallest and largest
    start (words from 0), their labels, those and the labels of the notices
    found, the best score (1 for a phrase), and where each phrase and notice
    stands, by its first and last word.  A notice's score is the share of its
    words that need no change; it is found from ``least`` on, or with a single
    word changed, if what it has in brackets is unchanged.  ``shift`` is the most
    words by which neighbouring diagonals differ.  Phrases and notices have
    three words or more and some ten thousand words in all at most, as they are
    sent to every task.  Null and empty texts have no words, no labels (empty
    strings) and no spans.  Rows repeating id and text get equal results.
    """
    spark = docs.sparkSession
    rows = [(i, *_template(text), label, exact) for i, (text, label, exact) in enumerate(
        [(p, label, True) for p, label in phrases.items()] + [(p, label, False) for p, label in notices.items()])]
    longest = max((len(r[1]) for r in rows), default=0)
    templates = literal_rows(spark, rows, "notice int, words array<string>, fixed array<int>, label string, exact boolean")
    runs = _runs(templates)
    known = [r["hash"] for r in runs.select("hash").distinct().collect()]
    text = F.translate(whole_text(), CAPITALS, SMALL)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.array_remove(F.split(text, BETWEEN), "").alias("words"))
    # Only runs that some notice has go on, each with the words around it that a notice there can take up.
    reach = longest + longest // 4 + shift
    hashes = F.expr("transform(words, (w, i) -> struct(i as at, xxhash64(w, get(words, i + 1), get(words, i + 2)) as hash))")
    near = F.filter(hashes, lambda h: h["hash"].isin(known))
    around = F.transform(near, lambda h: F.struct(h["at"].alias("at"), h["hash"].alias("hash"), F.array_join(
        F.slice("words", F.greatest(h["at"] - reach, F.lit(0)) + 1, F.lit(2 * reach)), " ").alias("around")))
    # Stored, as phrases, notices and sizes each read them and the texts are to be split only once.
    read = stored(words.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), around.alias("hits")), "license-hits")
    hits = read.select("doc_id", "text_hash", F.explode("hits").alias("hit")).select("doc_id", "text_hash", "hit.*").join(F.broadcast(runs), "hash")
    key = ["doc_id", "text_hash", "notice", "label", "exact", "length"]
    diagonals = hits.groupBy(*key, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.max("place").alias("end"),
        F.min(F.struct("place", "at", F.when(~F.col("exact"), F.col("around")).alias("around"))).alias("head"))
    # A phrase stands where its whole diagonal is hit.
    whole = F.size("places") == F.col("length") - RUN + 1
    base = diagonals.where(F.col("exact") & whole).groupBy("doc_id", "text_hash").agg(
        F.count(F.lit(1)).alias("n_base"), F.min("diagonal").cast("long").alias("first_word"), F.max("diagonal").cast("long").alias("last_word"),
        F.collect_set("label").alias("base_labels"), F.lit(1.0).alias("base_score"),
        F.collect_list(_span(F.col("diagonal"), F.col("diagonal") + F.col("length") - 1, F.lit(1.0))).alias("base_spans"))
    # Diagonals at most `shift` apart are one occurrence with words added or left out.
    along = W.partitionBy(*key).orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > shift, F.lit(True)).cast("int")
    merged = diagonals.where(~F.col("exact")).withColumn("new", new).withColumn("group", F.sum("new").over(along))
    spans = merged.groupBy("doc_id", "text_hash", "notice", "length", "group").agg(
        F.flatten(F.collect_list("places")).alias("places"), F.min("head").alias("head"), F.max(F.struct("end", "diagonal")).alias("tail"))
    first = F.greatest(F.col("head.at") - F.col("head.place"), F.lit(0))
    spans = spans.withColumn("first", first).withColumn("found", F.slice(
        F.split("head.around", " "), F.col("first") - F.greatest(F.col("head.at") - reach, F.lit(0)) + 1,
        F.greatest(F.col("tail.diagonal") + F.col("length") - F.col("first"), F.lit(0))))
    compared = spans.join(F.broadcast(templates.select("notice", "words", "fixed", "label")), "notice").withColumn("changes", _changes(longest))
    compared = compared.withColumn("score", F.greatest(1 - F.col("changes") / F.col("length"), F.lit(0.0)))
    fits = ((F.col("score") >= least) | (F.col("changes") <= 1)) & (F.size(F.array_except("fixed", "places")) == 0)
    found = compared.withColumn("fits", fits).groupBy("doc_id", "text_hash").agg(
        F.max("score").alias("score"), F.collect_set(F.when(F.col("fits"), F.col("label"))).alias("labels"),
        F.collect_list(F.when(F.col("fits"), _span(F.col("first"), F.col("first") + F.size("found") - 1, F.col("score")))).alias("spans"))
    all_found = base.join(found, ["doc_id", "text_hash"], "full_outer")
    none = F.array().cast("array<string>")
    all_found = all_found.select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.coalesce("base_labels", none)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(F.coalesce("base_labels", none), F.coalesce("labels", none))), ",").alias("labels"),
        F.greatest(F.coalesce("base_score", F.lit(0.0)), F.coalesce("score", F.lit(0.0))).alias("score"),
        F.array_sort(F.concat(F.coalesce("base_spans", F.array().cast(SPANS)), F.coalesce("spans", F.array().cast(SPANS)))).alias("spans"))
    sizes = read.select("doc_id", "text_hash", "n_words")
    same = sizes["doc_id"].eqNullSafe(all_found["found_id"]) & (sizes["text_hash"] == all_found["found_hash"])
    return sizes.join(all_found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
