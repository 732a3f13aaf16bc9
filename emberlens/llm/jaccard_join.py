"""Size-aware similarity join of documents on five-word shingles.

Documents with equal shingle sets count as one set.  Two sets link when their
intersection is at least 0.8 of their union.  Shingles are ordered by a hash,
with frequent ones last and the most frequent at the very end, so linked sets
must share one of their first few shingles, and with one more in front, two.
Sets that only have a common passage in them therefore rarely meet, however
many there are.  Large sets therefore meet in the
inverted lists of single shingles, small sets in lists of enumerated pairs,
which are far more selective for texts made of common passages.  The size at
which one takes over from the other follows from the cost of both.

Lists are worked off in two rounds, so that a group of near copies never turns
into all its pairs: first each set is compared with the first of its list, and
only sets that are still in different components then are compared directly.
"""

from __future__ import annotations

import functools
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.common import drop_keyed, share_package, stored, unused, whole_text
from emberlens.llm.components import connected_components

SHINGLE = 5
# Bytes of text worked on at a time, if no single text is longer.
BLOCK_BYTES = 2_000_000
# Meeting one set in a list costs this much of writing one list entry.
MEETING_COST = 0.05
# A shingle in more documents than this is frequent, if every task can hold the frequent ones: at most so many.
USUAL = 16
MOST_FREQUENT = 2_000_000
# Each byte as it counts (A to Z as a to z), which bytes are white space, and an odd base with its inverse modulo 2**64.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    bases = np.full((2, size), [[BASE], [INVERSE]], dtype=np.uint64)
    bases[:, 0] = 1
    return tuple(np.multiply.accumulate(bases, axis=1))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles; a text of fewer words is one shingle.

    Words are hashed all at once, as differences of one running polynomial sum over the bytes.
    """
    whole = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    powers, inverses = _powers(1 << max(22, int(len(whole)).bit_length()))
    space = IS_SPACE[whole]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum(LOWER[whole] * powers[:len(whole)])
    words = _mixed((sums[ends - 1] - sums[starts - 1]) * inverses[starts] + (ends - starts).astype(np.uint64))
    windows = np.full(len(words), SHINGLE, dtype=np.uint64)
    for k in range(min(SHINGLE, len(words))):
        windows[:len(words) - k] = _mixed(windows[:len(words) - k] + words[k:])
    edges = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(windows[a:b - SHINGLE + 1]))
        elif a < b:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = _mixed(short + words[k])
            out.append(short)
        else:
            out.append(words[:0])
    return out


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) >> 1


def _blocks(batches: Iterator[pd.DataFrame]):
    """Parts of the batches, with the shingle sets of their texts."""
    for batch in batches:
        edges, size = [0], 0
        for i, text in enumerate(batch["text"]):
            size += len(text)
            if size > BLOCK_BYTES:
                edges.append(i + 1)
                size = 0
        for a, b in zip(edges, [*edges[1:], len(batch)]):
            if a < b:
                part = batch.iloc[a:b]
                yield part, shingle_sets(part["text"].tolist())


def _deal(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``values`` by bucket, and the bucket of each in that order."""
    bucket = ((values >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def _levels(counts: np.ndarray) -> np.ndarray:
    """0 for shingles in at most ``USUAL`` documents, and one more for every doubling above that."""
    return np.frexp((counts - 1) // USUAL)[1].astype(np.uint8)


def _frequent(texts: DataFrame, buckets: int, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray, float]:
    """Frequent shingles (without their bucket's bits), their levels, and the mean length of another shingle's list.

    Those of the highest levels are taken, as many whole levels as have no more than ``most`` shingles.
    """

    def deal(batches):
        for _, sets in _blocks(batches):
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            order, bucket = _deal(values, buckets)
            low, counts = values[order].astype(np.uint32), counts[order]
            many = counts > 1
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else [0]
            yield pd.DataFrame([(int(bucket[a]), low[a:b].tobytes(), low[a:b][many[a:b]].tobytes(),
                                 counts[a:b][many[a:b]].astype(np.uint32).tobytes()) for a, b in zip(edges[:-1], edges[1:])],
                               columns=["bucket", "shingles", "repeated", "counts"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        every = np.frombuffer(b"".join(rows["shingles"]), dtype=np.uint32)
        again = np.frombuffer(b"".join(rows["repeated"]), dtype=np.uint32)
        values, counts = np.unique(every, return_counts=True)
        np.add.at(counts, np.searchsorted(values, again), np.frombuffer(b"".join(rows["counts"]), dtype=np.uint32) - 1)
        levels, out = _levels(counts), []
        for level in np.unique(levels):
            here = levels == level
            keys = (np.uint64(rows["bucket"].iloc[0]) << np.uint64(32)) | values[here].astype(np.uint64)
            length = counts[here].astype(float)
            out.append((int(level), len(keys), keys.tobytes() if level else b"", length.sum(), (length ** 2).sum()))
        return pd.DataFrame(out, columns=["level", "size", "keys", "total", "squares"])

    dealt = texts.mapInPandas(deal, "bucket long, shingles binary, repeated binary, counts binary")
    counted = stored(dealt.groupBy("bucket").applyInPandas(count, "level int, size long, keys binary, total double, squares double"), "frequent")
    sums = counted.groupBy("level").agg(*[F.sum(c).alias(c) for c in ("size", "total", "squares")]).orderBy(F.desc("level")).collect()
    lowest, room = 1 + max((r["level"] for r in sums), default=0), most
    for row in sums:
        room -= row["size"]
        if room < 0 or not row["level"]:
            break
        lowest = row["level"]
    found = counted.where(F.col("level") >= lowest).select("level", "size", "keys").collect()
    keys = np.frombuffer(b"".join(bytes(r["keys"]) for r in found), dtype=np.uint64)
    levels = np.repeat(np.array([r["level"] for r in found], dtype=np.uint8), [r["size"] for r in found])
    order = np.argsort(keys)
    others = [r for r in sums if r["level"] < lowest]
    return keys[order], levels[order], sum(r["squares"] for r in others) / max(1.0, sum(r["total"] for r in others))


def prefix_length(n: int, percent: int, shared: int) -> int:
    """Linked sets, one of size ``n``, share ``shared`` of so many first shingles (if they share as many at all)."""
    return min(n, n - -(-n * percent // 100) + shared)


def size_boundary(list_length: float, percent: int) -> int:
    """Largest size for which enumerating pairs of shingles costs no more than scanning single lists."""
    n = 1
    while True:
        pairs, singles = prefix_length(n + 1, percent, 2), prefix_length(n + 1, percent, 1)
        if pairs * (pairs - 1) / 2 > singles * (1 + MEETING_COST * list_length):
            return n
        n += 1


def _signatures(shingles: np.ndarray, frequent: np.ndarray, levels: np.ndarray, buckets: int, boundary: int,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lists that a set joins, and how far back in its order each stands."""
    n = len(shingles)
    key = ((((shingles >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)) << np.uint64(32)) | (shingles & np.uint64(0xFFFFFFFF))
    at = np.searchsorted(frequent, key)
    at = np.minimum(at, len(frequent) - 1)
    late = np.where(frequent[at] == key, levels[at], 0) if len(frequent) else np.zeros(n, dtype=np.uint8)
    ordered = shingles[np.argsort(late, kind="stable")]
    out, places = [], []
    if n > boundary or n == 1:
        out.append(ordered[:prefix_length(n, percent, 1)])
        places.append(np.arange(len(out[-1])))
    if 1 < n <= boundary * 100 // percent:
        first = ordered[:prefix_length(n, percent, 2)]
        i, j = np.triu_indices(len(first), 1)
        # Both orders of a pair can occur when two sets meet, so the smaller hash goes first.
        out.append(_mixed(_mixed(np.minimum(first[i], first[j])) + np.maximum(first[i], first[j])))
        places.append(j - 1)
    return np.concatenate(out), np.concatenate(places).astype(np.int32)


def _lists(texts: DataFrame, frequent: np.ndarray, levels: np.ndarray, buckets: int, boundary: int, percent: int) -> DataFrame:
    """Lists with two sets or more: ``list_id, set_id, n, place``, the place being the first shared one."""
    known = texts.sparkSession.sparkContext.broadcast((frequent, levels))

    def deal(batches):
        for _, sets in _blocks(batches):
            distinct = {_set_id(s): s for s in sets if len(s)}
            if not distinct:
                continue
            signatures, places = zip(*[_signatures(s, *known.value, buckets, boundary, percent) for s in distinct.values()])
            lengths = [len(s) for s in signatures]
            values, places = np.concatenate(signatures), np.concatenate(places)
            ids = np.repeat(np.fromiter(distinct, dtype=np.int64), lengths)
            sizes = np.repeat(np.array([len(s) for s in distinct.values()], dtype=np.int32), lengths)
            order, bucket = _deal(values, buckets)
            values, ids, sizes, places = values[order], ids[order], sizes[order], places[order]
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            yield pd.DataFrame([(int(bucket[a]), values[a:b].tobytes(), ids[a:b].tobytes(), sizes[a:b].tobytes(), places[a:b].tobytes())
                                for a, b in zip(edges[:-1], edges[1:])], columns=["bucket", "signatures", "ids", "sizes", "places"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(rows["signatures"]), dtype=np.uint64)
        ids = np.frombuffer(b"".join(rows["ids"]), dtype=np.int64)
        sizes = np.frombuffer(b"".join(rows["sizes"]), dtype=np.int32)
        places = np.frombuffer(b"".join(rows["places"]), dtype=np.int32)
        order = np.lexsort((ids, values))
        values, ids, sizes, places = values[order], ids[order], sizes[order], places[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (ids[1:] != ids[:-1])
        values, ids, sizes, places = values[new], ids[new], sizes[new], places[new]
        edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
        # Near copies share many lists with the same members: one of them is enough, with the first place of each.
        kept: dict[int, tuple[int, int]] = {}
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                c, d = kept.setdefault(xxhash.xxh64_intdigest(ids[a:b].tobytes()) >> 1, (a, b))
                places[c:d] = np.minimum(places[c:d], places[a:b])
        chosen = np.concatenate([np.arange(a, b) for a, b in kept.values()]) if kept else np.zeros(0, dtype=np.int64)
        names = np.repeat(np.fromiter(kept, dtype=np.int64, count=len(kept)), [b - a for a, b in kept.values()])
        return pd.DataFrame({"list_id": names, "set_id": ids[chosen], "n": sizes[chosen], "place": places[chosen]})

    dealt = texts.mapInPandas(deal, "bucket long, signatures binary, ids binary, sizes binary, places binary")
    met = dealt.groupBy("bucket").applyInPandas(meet, "list_id long, set_id long, n int, place int")
    return met.groupBy("list_id", "set_id", "n").agg(F.min("place").alias("place"))


def _outline(shingles: np.ndarray) -> bytes:
    """2048 bits, each telling whether an odd number of shingles falls on it.

    Outlines differ in no more bits than there are shingles in one set only.
    """
    odd = np.bincount((shingles >> np.uint64(53)).astype(np.int64), minlength=2048) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _possible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a, b`` with sizes ``m, n``) without those whose outlines already differ too much."""
    outlines = rows.select("set_id", "outline").dropDuplicates(["set_id"])
    full = pairs.join(outlines.select(F.col("set_id").alias("a"), F.col("outline").alias("x")), "a")
    full = full.join(outlines.select(F.col("set_id").alias("b"), F.col("outline").alias("y")), "b")

    def compare(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c]), dtype=np.uint64).reshape(len(batch), -1) for c in "xy")
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            yield batch.loc[apart * (100 + percent) <= (batch["m"] + batch["n"]) * (100 - percent), ["a", "b"]]

    return full.select("a", "b", "m", "n", "x", "y").mapInPandas(compare, "a long, b long")


def _linked(pairs: DataFrame, rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` whose sets are similar enough."""
    pairs = stored(_possible(pairs, rows, percent), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # A bitmap of fixed size tells each task which sets may be wanted; the joins below are exact.
    words = 1 << 18
    marks = np.zeros(words, dtype=np.uint64)
    word = F.col("set_id").bitwiseAND(words - 1)
    for row in wanted.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(shiftright(set_id, 18) & 63 as int)))").alias("bits")).collect():
        marks[row["word"]] = np.uint64(row["bits"] & 0xFFFFFFFFFFFFFFFF)
    known = texts.sparkSession.sparkContext.broadcast(marks)

    def spell_out(batches):
        for _, sets in _blocks(batches):
            named = {_set_id(s): s for s in sets}
            named = {i: s for i, s in named.items() if int(known.value[i & (words - 1)]) >> ((i >> 18) & 63) & 1}
            yield pd.DataFrame({"set_id": list(named), "shingles": [s.tobytes() for s in named.values()]}).astype({"set_id": "int64"})

    spelled = texts.select("text").mapInPandas(spell_out, "set_id long, shingles binary")
    sets = stored(spelled.dropDuplicates(["set_id"]), "sets")

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    full = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    full = full.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    return full.select("a", "b", "x", "y").mapInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at least
    ``percent`` similarity reach, the document included.  Null texts and texts
    without words have no shingles and link with nothing, not even each other.
    A null id never names a component that has another; repeated rows are
    copies of each other.  An empty table gives an empty result.
    """
    share_package(docs.sparkSession)
    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"))

    def summarise(batches):
        for part, sets in _blocks(batches):
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_shingles": [len(s) for s in sets],
                                "set_id": [_set_id(s) for s in sets], "outline": [_outline(s) for s in sets]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInPandas(summarise, f"doc_id {kind}, n_shingles long, set_id long, outline binary"), "shingle-sets")
    total = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    # A bucket's shingles fit a task.
    buckets = max(1, total // 2_000_000)
    only_text = texts.select("text")
    frequent, levels, list_length = _frequent(only_text, buckets)
    lists = stored(_lists(only_text, frequent, levels, buckets, size_boundary(list_length, percent), percent), "lists")

    # The set in most lists comes first: of near copies, that is the text they were made from.
    often = lists.groupBy("set_id").agg(F.count(F.lit(1)).alias("often"))
    first = lists.join(often, "set_id").groupBy("list_id").agg(F.max(F.struct("often", "set_id", "n", "place")).alias("first"))
    # The first shingle that linked sets share is followed, in both, by all others that they must share.
    shared = F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent))
    near = (F.col("place") <= F.col("n") - shared) & (F.col("other_place") <= F.col("m") - shared)
    stars = lists.join(first, "list_id").select(F.col("first.set_id").alias("a"), F.col("first.n").alias("m"), F.col("first.place").alias("other_place"), F.col("set_id").alias("b"), "n", "place")
    stars = stars.where((F.col("a") != F.col("b")) & near).select("a", "m", "b", "n").distinct()
    links = stored(_linked(stars, rows, texts, percent), "links")
    parts = connected_components(links)

    labelled = lists.join(parts, lists["set_id"] == parts["node"], "left").select(
        "list_id", "set_id", "n", "place", F.coalesce("component", "set_id").alias("component"))
    mixed = labelled.groupBy("list_id").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("list_id")
    open_lists = stored(labelled.join(mixed, "list_id", "left_semi"), "open-lists")
    other = open_lists.select("list_id", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("place").alias("other_place"), F.col("component").alias("other"))
    rest = open_lists.join(other, "list_id").where((F.col("component") < F.col("other")) & near)
    rest = rest.select(F.col("set_id").alias("a"), F.col("n"), "b", "m").distinct()
    parts = connected_components(links.unionByName(_linked(rest, rows, texts, percent)))

    grouped = rows.join(parts, rows["set_id"] == parts["node"], "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    some = grouped.where("n_shingles > 0").join(lowest, "component").select("doc_id", "n_shingles", "component_id")
    return some.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies; all columns stay.

    Rows without words are no copies of each other and stay.
    """
    key, = unused(docs, "copy_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = group_near_copies(keyed.select(F.col(key).alias("doc_id"), "text"))
    fates = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("fate")).agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("kept"), F.count(F.lit(1)).alias("n"))
    return drop_keyed(keyed, fates.where("not kept or n > 1"), key)
