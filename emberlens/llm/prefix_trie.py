"""The trie of all beginnings that conversations share.

Each conversation becomes the sequence of its turns' digests, and the sequences
are sorted.  Within a block of sorted neighbours, edges weighted by the number
of turns that two neighbours share (their longest common prefix) are joined by
union-find, deepest first: every merge of two components makes a branching
node.  Blocks are then contracted to the nodes on their outer paths, and those
are merged across block boundaries, so no node needs its members in one task.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emberlens.llm.common import share_package, stored
from emberlens.operators.joins import broadcast_if_small

DIGITS = 32  # hex digits of a turn's digest
NODE = ["key", "parent_key", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "tokens", "distinct_tokens", "ends"]
NODE_SCHEMA = ("key string, parent_key string, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
               "tokens long, distinct_tokens long, ends string")
EDGE_SCHEMA = ", edge int, path string, lengths array<int>"


def prefix_keys(path: str) -> list[str]:
    """A digest of each beginning of a path, from no turn to all."""
    running = hashlib.sha256()
    keys = [running.hexdigest()]
    for at in range(0, len(path), DIGITS):
        running.update(path[at:at + DIGITS].encode())
        keys.append(running.hexdigest())
    return keys


def shared_turns(one: str, other: str) -> int:
    """Number of turns that two paths have in common at their start."""
    low, high = 0, min(len(one), len(other)) // DIGITS
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * DIGITS:middle * DIGITS] == other[low * DIGITS:middle * DIGITS]:
            low = middle
        else:
            high = middle - 1
    return low


def seam(left: str, lengths: list[int], right: str) -> list[tuple]:
    """What two neighbouring blocks both counted: corrections for the nodes on the path that they share."""
    shared = shared_turns(left, right)
    keys, repeated, out = prefix_keys(left[:shared * DIGITS]), 0, []
    childless = len(left) == shared * DIGITS  # the left block took the last shared node for a leaf
    for depth in range(shared, -1, -1):
        repeated += lengths[depth - 1] if depth else 0
        out.append((keys[depth], keys[depth - 1] if depth else None, None, None, depth, 0, -(depth < shared), -childless, 0, -repeated, None))
    return out


class Component:
    """Neighbouring conversations and the top of the subtree that they span so far."""

    __slots__ = ("first", "last", "depth", "low", "size", "children", "n_children", "leaves", "tokens", "distinct", "ended")

    def __init__(self, row: int, conv_id: int, lengths: list[int]):
        self.first = self.last = row
        self.depth, self.low, self.size = len(lengths), conv_id, 1
        self.children: list[int] = []
        self.n_children, self.leaves, self.ended = 0, 1, 1
        self.tokens = self.distinct = lengths[-1] if len(lengths) else 0


def forest(ids: list[int], paths: list[str], lengths: list[list[int]]) -> list[list]:
    """The trie nodes of a block of sorted conversations, as rows of ``NODE``.

    Nodes with members at the block's edge may go on in its neighbours: they
    have a ``key``, and ``ends`` lists their own conversations.  For all others
    the row is final and ``ends`` is that list's digest.
    """
    last = len(ids) - 1
    parts = [Component(i, c, n) for i, (c, n) in enumerate(zip(ids, lengths))]
    root = list(range(len(ids)))
    outer = {0: prefix_keys(paths[0]), last: prefix_keys(paths[last])}
    nodes: list[list] = []
    parent: list[int | None] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def lift(part: Component, depth: int) -> None:
        """Close the nodes of a component down to ``depth``, where it will be merged."""
        texts = lengths[part.first]
        while part.depth > depth:
            at = part.depth
            key = outer[0][at] if part.first == 0 else outer[last][at] if part.last == last else None
            above = None if key is None or at == 0 else (outer[0] if part.first == 0 else outer[last])[at - 1]
            ends = ",".join(map(str, ids[part.first:part.first + part.ended]))
            if key is None:
                ends = hashlib.sha256(ends.encode()).hexdigest()
            nodes.append([key, above, part.low, None, at, part.size, part.n_children, part.leaves, part.tokens, part.distinct, ends])
            parent.append(None)
            for child in part.children:
                parent[child] = len(nodes) - 1
            part.children, part.n_children, part.ended, part.depth = [len(nodes) - 1], 1, 0, at - 1
            if at > 1:
                part.tokens += part.size * texts[at - 2]
                part.distinct += texts[at - 2]

    edges = [(shared_turns(a, b), i) for i, (a, b) in enumerate(zip(paths, paths[1:]))]
    for depth, i in sorted(edges, key=lambda e: -e[0]):
        left, right = find(i), find(i + 1)
        one, other = parts[left], parts[right]
        lift(one, depth)
        lift(other, depth)
        # Both now end in the same node: its own text counts once, and it is a leaf only if it has no children.
        one.leaves = (one.leaves if one.n_children else 0) + (other.leaves if other.n_children else 0) or 1
        one.distinct += other.distinct - (lengths[one.first][depth - 1] if depth else 0)
        one.tokens += other.tokens
        one.n_children += other.n_children
        one.ended += other.ended
        one.size += other.size
        one.low, one.last = min(one.low, other.low), other.last
        if len(one.children) < len(other.children):
            one.children, other.children = other.children, one.children
        one.children += other.children
        root[right] = left
    lift(parts[find(0)], -1)
    for node, above in zip(nodes, parent):
        if node[0] is None and above is not None:
            if nodes[above][0] is None:
                node[3] = nodes[above][2]
            else:
                node[1] = nodes[above][0]
    return nodes


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of every block of a task, the seams between them, and the task's first and last path."""
    task, before = TaskContext.get().partitionId(), None
    for batch in batches:
        if batch.empty:
            continue
        paths, lengths = batch["path"].tolist(), batch["lengths"].tolist()
        rows = [[*node, None, None, None] for node in forest(batch["conv_id"].tolist(), paths, lengths)]
        if before is None:
            rows.append([None] * len(NODE) + [2 * task, paths[0], lengths[0]])
        else:
            rows += [[*r, None, None, None] for r in seam(*before, paths[0])]
        before = paths[-1], lengths[-1]
        yield _frame(rows, [*NODE, "edge", "path", "lengths"])
    if before:
        yield _frame([[None] * len(NODE) + [2 * task + 1, *before]], [*NODE, "edge", "path", "lengths"])


def _frame(rows: list, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns, dtype=object)


def _seams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            yield _frame(seam(row.path, row.lengths, row.next_path), NODE)


def _end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each key's lists, which come in order: only one digest's state is held."""
    key, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for k, ends in zip(batch["key"], batch["ends"]):
            if k == key:
                running.update(b",")
            else:
                done += [(key, running.hexdigest())] * (key is not None)
                key, running = k, hashlib.sha256()
            running.update(ends.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"], dtype=object)
    if key is not None:
        yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"], dtype=object)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, lengths``: digests and text lengths of each conversation's turns, in order."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGITS)
    one = F.struct("turn", digest.alias("digest"), F.length(text).alias("length"))
    found = turns.select("conv_id", one.alias("one")).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    if conversations is not None:
        found = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    return found.select("conv_id", F.coalesce(F.array_join(F.col("all")["digest"], ""), F.lit("")).alias("path"),
                        F.coalesce(F.col("all")["length"], F.array().cast("array<int>")).alias("lengths"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id`` (the smallest with this beginning), ``depth`` (turns in
    it), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (characters of text that its subtree holds
    once instead of once per conversation) and ``ends_sha256`` (digest of the
    ids that end there, ascending and joined by commas).

    Turns without a number come first; equal numbers are ordered by content.
    A null role or text is empty, and so equal to one.  ``conversations`` may
    name further ids, which have no turns.  No conversation gives no rows.  A
    task holds the digests of a conversation, never its texts.
    """
    share_package(turns.sparkSession)
    order = ["path", "conv_id"]
    paths = stored(turn_paths(turns, conversations), "paths")
    blocks = stored(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_forests, NODE_SCHEMA + EDGE_SCHEMA), "forests")
    # Two rows per task: its first and its last path.
    edges = blocks.where("edge is not null").select("edge", "path", "lengths").withColumn("next_path", F.lead("path").over(W.orderBy("edge")))
    seams = edges.where("edge % 2 = 1 and next_path is not null").mapInPandas(_seams, NODE_SCHEMA)
    nodes = blocks.where("edge is null").select(*NODE)
    pieces = nodes.where("key is not null")
    lists = pieces.where("ends <> ''").select("key", F.element_at(F.split("ends", ",", 2), 1).cast("long").alias("first"), "ends")
    ends = lists.repartition("key").sortWithinPartitions("key", "first").select("key", "ends").mapInPandas(_end_digests, "key string, ends_sha256 string")
    merged = pieces.unionByName(seams).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "tokens", "distinct_tokens")])
    merged = stored(merged.join(ends, "key", "left").withColumn("ends", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("ends_sha256"), "merged")
    above = broadcast_if_small(merged.select(F.col("key").alias("above"), F.col("conv_id").alias("above_conv_id")))
    inner = nodes.where("key is null and parent_key is null")
    outer = nodes.where("key is null and parent_key is not null").drop("key", "parent_conv_id").unionByName(merged.drop("key"))
    outer = outer.join(above, outer["parent_key"] == above["above"], "left").withColumn("parent_conv_id", F.col("above_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               (F.col("tokens") - F.col("distinct_tokens")).alias("saved_tokens"), F.col("ends").alias("ends_sha256")]
    return inner.select(*columns).unionByName(outer.select(*columns))
