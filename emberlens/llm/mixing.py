"""Mixing sources to target weights.

Each source gets a target number of words.  Its documents are put in a random
but repeatable order by a hash key; a prefix sum of sizes over that order is
cut exactly at the target, after as many whole passes as the target holds.

The order is found without holding a source in one task: the key range of a
source is divided into about as many buckets as a bucket has rows (the square
root of the source's rows), sizes are summed per bucket, the sums are added up
along the buckets, and rows are only sorted within the bucket that reaches the
target.  The key found there tells every document, where it lies, what it gives.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emberlens.llm.common import WORD, stored, unused, whole_text
from emberlens.operators.joins import broadcast_if_small


def text_size(column: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of every source.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code point
    order, null last, take the ``weights`` in turn.  Together they get
    ``share`` times all words; no source gets over ``most`` times its own, and
    what it can't take is spread over the others by weight.

    Returns ``source, place, source_size, n_rows, target``.  The windows run
    over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    order = W.orderBy(F.col("source").asc_nulls_last())
    totals = totals.withColumn("place", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # Sources that reach their limit first come first.  What each later source would get per unit
    # of weight, once all before it are full, peaks where the sources stop being full.
    full_first = W.orderBy(F.col("limit") / F.col("weight"), "place")
    before = F.coalesce(F.sum("limit").over(full_first.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(full_first.rowsBetween(0, W.unboundedFollowing))
    budget = F.lit(float(share)) * F.sum("source_size").over(W.partitionBy())
    totals = totals.withColumn("rate", (budget - before) / rest)
    rate = F.max("rate").over(W.partitionBy())
    return totals.withColumn("target", F.least(F.col("limit"), rate * F.col("weight"))).select(
        "source", "place", "source_size", "n_rows", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """``docs`` with ``size, source_size, target`` and ``taken``, the words the mix takes of each document.

    ``taken`` counts repeats; the document at which a source's target is
    reached gives only its first words.  Null texts and texts without words
    have size 0 and give nothing; a null source is a source of its own.  Rows
    that repeat id and text take the same; if the target is reached at such
    rows, they share what is left, rounded down.  Input columns named like an
    added one are replaced.  The same rows give the same mix however they are
    partitioned.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "taken")])
    key, source, passes, cut, left = unused(docs, "mix_key", "mix_source", "mix_passes", "mix_cut", "mix_left")
    sized = docs.withColumn("size", text_size()).withColumn(key, F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1))
    # Texts stay where they are: all that is sorted and summed are their sizes.
    sizes = stored(sized.select("source", "size", F.col(key).alias("key")), "mix-sizes")
    ends = broadcast_if_small(stored(_pass_ends(sizes, source_targets(sizes, weights, share, most)), "mix-ends").select(
        F.col("source").alias(source), "source_size", "target", F.col("passes").alias(passes), F.col("cut").alias(cut), F.col("left").alias(left)))
    mixed = sized.join(ends, sized["source"].eqNullSafe(ends[source]))
    again = F.when(F.col(key) < F.col(cut), F.col("size")).when(F.col(key) == F.col(cut), F.least("size", left)).otherwise(0)
    return mixed.withColumn("taken", (F.col(passes) * F.col("size") + again).cast("long")).drop(key, source, passes, cut, left)


def _pass_ends(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the whole ``passes`` over each source and where its last, partial one ends.

    Documents with a key below ``cut`` are taken once more, those at it give
    ``left`` words each; ``cut`` is null if whole passes reach the target.
    """
    whole = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("passes", passes.cast("long")).withColumn("part", whole - F.col("passes") * F.col("source_size")), "mix-targets")
    places = broadcast_if_small(targets.select(F.col("source").alias("of"), "place", "n_rows", "part").where("part > 0"))
    bucket = F.floor(F.col("key") / F.lit(float(1 << 63)) * F.ceil(F.sqrt("n_rows")))
    placed = sizes.join(places, sizes["source"].eqNullSafe(places["of"])).select("place", "part", "key", "size", bucket.alias("bucket"))

    def reached(sums: DataFrame, along: str) -> DataFrame:
        """The one row per source whose words reach its target, with the words ``before`` it."""
        order = W.partitionBy("place").orderBy(along).rowsBetween(W.unboundedPreceding, -1)
        before = F.col("start") + F.coalesce(F.sum("words").over(order), F.lit(0))
        return sums.withColumn("before", before).where((F.col("before") < F.col("part")) & (F.col("part") <= F.col("before") + F.col("words")))

    buckets = placed.groupBy("place", "part", "bucket").agg(F.sum("size").alias("words")).withColumn("start", F.lit(0))
    last = reached(buckets, "bucket").select("place", "bucket", F.col("before").alias("start"))
    keys = placed.join(last, ["place", "bucket"]).groupBy("place", "part", "start", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"))
    cuts = reached(keys, "key").select("place", F.col("key").alias("cut"), F.floor((F.col("part") - F.col("before")) / F.col("copies")).alias("left"))
    return targets.join(cuts, "place", "left")


def repeat_as_taken(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as it was taken, the last time perhaps only its first words.

    Takes the result of :func:`mix_sources` and returns its rows without the added columns.
    """
    words, = unused(mixed, "mix_words")
    passes = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    left = F.col("taken") - F.col(words) * F.col("size")
    copies = mixed.where("taken > 0").withColumn(words, F.explode(F.sequence(F.lit(0), passes - 1)))
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, 1, left.cast("int")), "")
    text = F.when(left < F.col("size"), cut).otherwise(F.col("text"))
    return copies.withColumn("text", text).drop("size", "source_size", "target", "taken", words)
