"""Join helpers that broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.operators.lineage import materialize

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs one count over the lookup table (code lists and unit
    registers are a few hundred rows).  A larger table is returned unmarked,
    so the join falls back to a shuffle join and adaptive execution decides.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


# Marks of listed keys that a task holds: at most so many parts of 512 words with 64 bits, 16 MB in all.
MARK_PARTS, MARK_WORDS = 4096, 512


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a ``key`` listed in ``keys``, and those that certainly have none.

    The first part holds every row with a listed key and a few others, so what
    is done to it must leave those as they are.  Only ``keys`` are shuffled:
    each task looks rows up in one bit per hash of a key.
    """
    keys = materialize(keys.select(key), "listed-keys")
    parts = min(MARK_PARTS, keys.count() * 16 // (MARK_WORDS * 64) + 1)
    draw = F.xxhash64(key)
    part, word, bit = F.pmod(draw, F.lit(parts)), F.shiftrightunsigned(draw, 32).bitwiseAND(MARK_WORDS - 1), F.shiftrightunsigned(draw, 48).bitwiseAND(63)
    # One zero for each word, so that a word's place in its part is its number.
    number = F.col("id")
    zeros = rows.sparkSession.range(parts * MARK_WORDS).select((number % parts).alias("part"), F.floor(number / parts).alias("word"), F.lit(0).cast("long").alias("bits"))
    marks = keys.select(part.alias("part"), word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")).alias("bits"))
    marks = marks.unionByName(zeros).groupBy("part", "word").agg(F.bit_or("bits").alias("bits"))
    marks = marks.groupBy(F.col("part").alias("marked_part")).agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("marked_words"))
    looked_up = rows.join(F.broadcast(materialize(marks, "key-marks")), part == F.col("marked_part"))
    listed = F.call_function("shiftrightunsigned", F.get("marked_words", word.cast("int")), bit.cast("int")).bitwiseAND(1) == 1
    return looked_up.where(listed).select(*rows.columns), looked_up.where(~listed).select(*rows.columns)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that more than one row has."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
