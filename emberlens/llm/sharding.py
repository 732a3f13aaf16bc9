"""Sharding by a weighted hash tree.

A document descends from region to rack to shard.  At each level every child
draws an exponential time from a hash of the document's key and the child's
name, divided by the child's weight, and the earliest wins.  A child whose
weight grows can only win documents, one that shrinks only lose them, so
documents move only into or out of subtrees whose weights changed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emberlens.llm.common import unit_draw, unused, whole_text

Tree = dict[str, "Tree | tuple[int, float]"]


def shard_tree(weights: Sequence[float], shards_per_rack: int = 4, racks_per_region: int = 3) -> Tree:
    """Regions of racks of shards, filled in order; a leaf is (shard number, weight).

    A shard that no longer fits the last region opens a region of its own and
    then takes documents only into itself.
    """
    tree: Tree = {}
    for shard, weight in enumerate(weights):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region {rack // racks_per_region}", {})
        region.setdefault(f"rack {rack}", {})[f"shard {shard}"] = (shard, float(weight))
    return tree


def _weight(node) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node.values()))


def choose_shard(key: Column, node: Tree) -> Column:
    """The shard number that ``key`` reaches from ``node``."""
    if isinstance(node, tuple):
        return F.lit(node[0])
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    if len(children) == 1:
        return choose_shard(key, children[0][1])
    draws = [F.struct((-F.log(unit_draw(F.xxhash64(key, F.lit(name)))) / _weight(child)).alias("time"), F.lit(i).alias("child"))
             for i, (name, child) in enumerate(children)]
    # One comparison of all draws; only the winner's subtree is then evaluated.
    first = F.array_min(F.array(*draws))["child"]
    pick = F.transform(F.array(first), lambda won: _branch(won, key, [c for _, c in children]))
    return pick[0]


def _branch(won: Column, key: Column, children: list) -> Column:
    out = F.when(won == 0, choose_shard(key, children[0]))
    for i, child in enumerate(children[1:], 1):
        out = out.when(won == i, choose_shard(key, child))
    return out


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * 24) -> DataFrame:
    """One row per document: its shard, its place there, and its shard if one more is added.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.  Only
    ``doc_id`` and the tree decide, so rows without an id share a shard, as do
    rows that repeat one.  A null text has no bytes.  Slots count from 0
    without gaps; they are found per hash bucket and shifted by the buckets
    before, so a shard needn't fit one task.
    """
    rows = docs.select("doc_id", (F.octet_length(whole_text()) + 8).cast("long").alias("size"),
                       F.crc32(whole_text().cast("binary")).alias("text_crc32"))
    key = F.xxhash64("doc_id")
    total = docs.count()
    buckets = max(1, round((total / max(1, len(weights))) ** 0.5))
    rows = (rows.withColumn("law", F.lit("key"))
            .withColumn("shard", choose_shard(key, shard_tree(weights)))
            .withColumn("grown_shard", choose_shard(key, shard_tree([*weights, 1.0])))
            .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets))))
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    along = W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("start"))
    within = W.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("slot", F.row_number().over(within) - 1).join(starts, ["shard", "bucket"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") + F.col("start")).cast("long").alias("slot"),
                         "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = (1.0,) * 24) -> None:
    """Write whole documents below ``path``, one folder ``shard=N`` for each shard."""
    shard, = unused(docs, "shard")
    docs.withColumn(shard, choose_shard(F.xxhash64("doc_id"), shard_tree(weights))).write.partitionBy(shard).parquet(path)
