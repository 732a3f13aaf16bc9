"""Packing documents into training sequences with a grouping genetic algorithm.

Documents become token ids; the pieces are dealt into groups of bounded size,
and each group is packed on several islands.  A packing evolves by crossover of
whole sequences: well-filled ones of one parent are injected into the other,
sequences that now hold a piece twice are dissolved, and their displaced pieces
go to the fullest sequence with room, largest first.  Between epochs each
island's best packing migrates to the next.  Sequences left with much room are
dissolved and their pieces meet those of other groups, until one group is left.
"""

from __future__ import annotations

import functools
import itertools
import os
import random
import re
import zlib
from array import array
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emberlens.llm.common import share_package, stored, whole_text

END = 1
# Characters that are turned into ids at a time, and distinct words that a task remembers.
BLOCK_CHARACTERS, REMEMBERED_WORDS = 1_000_000, 700_000
# Latin letters, perhaps with ASCII marks behind them: the tokenizer splits between the two and nowhere else.
LATIN_WORD = re.compile(b"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-&(-/:-@\\[-`{-~]*)")
# Words of letters that are encoded in one call, which costs less than a call for each.
WORDS_A_CALL = 100


class WordTokenizer:
    """Ids of texts from a tokenizer that treats words between white space one by one and ignores case.

    Each distinct word is encoded once and remembered as a place in one long array.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.lengths = array("I"), array("q"), array("i")

    def _add(self, words: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Remember words whose ids lie one after another."""
        first = len(self.starts)
        self.known.update(zip(words, range(first, first + len(words))))
        ends = np.cumsum(lengths)
        self.starts.frombytes((ends - lengths + len(self.ids)).astype(np.int64).tobytes())
        self.lengths.frombytes(lengths.astype(np.int32).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the remembered words at these places, one after another, and where each word ends."""
        lengths = np.frombuffer(self.lengths, dtype=np.int32)[at].astype(np.int64)
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(np.frombuffer(self.starts, dtype=np.int64)[at] - (ends - lengths), lengths)
        return np.frombuffer(self.ids, dtype=np.uint32)[places], ends

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words, those of letters and marks from their two parts."""
        letters, others, parts = set(), [], {}
        for word in words:
            match = LATIN_WORD.fullmatch(word)
            if not match:
                others.append(word)
            elif match[2]:
                parts[word] = match.groups()
            else:
                letters.add(word)
        marks = {mark for _, mark in parts.values()}
        others += marks.difference(self.known, others)
        letters = list(letters.union(word for word, _ in parts.values()).difference(self.known))
        encode = functools.partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        if letters:
            joined = [b" ".join(letters[i:i + WORDS_A_CALL]).decode() for i in range(0, len(letters), WORDS_A_CALL)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in encode(joined)])
            self._add(letters, ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        if others:
            found = [e.ids for e in encode([word.decode() for word in others])]
            self._add(others, np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found]))
        if parts:
            at = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(parts.values())), np.int64, 2 * len(parts))
            ids, ends = self._gather(at)
            self._add(list(parts), ids, np.diff(ends[1::2], prepend=0))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, then the end id."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        # Bytes split at ASCII white space alone.  A capital sigma's small form depends on its place in Python only.
        words = [t.replace("Σ", "σ").lower().encode().split() for t in texts]
        flat = list(itertools.chain.from_iterable(words))
        at = np.fromiter(map(self.known.get, flat, itertools.repeat(-1)), dtype=np.int64, count=len(flat))
        new = np.flatnonzero(at < 0)
        if len(new):
            unseen = [flat[i] for i in new]
            self._learn(set(unseen))
            at[new] = np.fromiter(map(self.known.__getitem__, unseen), dtype=np.int64, count=len(unseen))
        ids, ends = self._gather(at) if len(flat) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        ends = np.concatenate([[0], ends])
        cuts = ends[np.cumsum([0] + [len(ws) for ws in words])]
        return [np.append(ids[a:b], np.uint32(END)) for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    return WordTokenizer(path)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``.

    A document is its ids and an end id; only documents of more than
    ``capacity`` ids are cut.  A null text is empty and gives the end id alone.
    """
    share_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            texts, doc_ids = batch["text"].tolist(), batch["doc_id"].array
            edges, size = [0], 0
            for i, text in enumerate(texts):
                size += len(text)
                if size > BLOCK_CHARACTERS:
                    edges.append(i + 1)
                    size = 0
            for a, b in zip(edges, edges[1:] + [len(texts)]):
                rows = []
                for i, ids in enumerate(encoder.encode(texts[a:b]), a):
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((i, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), part if keep_ids else None))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                out["doc_id"] = doc_ids.take(out["doc_id"].to_numpy(dtype=np.int64))
                yield out if keep_ids else out.drop(columns="ids")

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(cut, schema)


class Packing:
    """Items in sequences of limited capacity, found by their free room."""

    def __init__(self, sizes: list[int], capacity: int, sequences=()):
        self.sizes, self.capacity = sizes, capacity
        self.sequences: list[list[int]] = []
        self.room: list[int] = []
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set if a sequence has room r
        for items in sequences:
            self._open(list(items), capacity - sum(sizes[i] for i in items))

    def _open(self, items: list[int], room: int) -> None:
        self.sequences.append(items)
        self.room.append(room)
        self._file(len(self.room) - 1, room)

    def _file(self, sequence: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(sequence)
        self.rooms |= 1 << room

    def add(self, items: list[int]) -> "Packing":
        """Put each item into the sequence with the least sufficient room."""
        for item in items:
            size = self.sizes[item]
            enough = self.rooms >> size
            if not enough:
                self._open([item], self.capacity - size)
                continue
            room = size + (enough & -enough).bit_length() - 1
            same = self.by_room[room]
            sequence = same.pop()
            if not same:
                self.rooms ^= 1 << room
            self.sequences[sequence].append(item)
            self.room[sequence] = room - size
            self._file(sequence, room - size)
        return self

    def cost(self) -> tuple[int, int]:
        """Fewer sequences first, then room gathered in few of them."""
        return len(self.room), -sum(r * r for r in self.room)


def crossover(one: Packing, other: Packing, chance: random.Random) -> Packing:
    """``one`` with half of the fuller sequences of ``other`` in it."""
    order = sorted(range(len(other.room)), key=lambda s: (other.room[s], chance.random()))
    injected = [other.sequences[s] for s in order[:max(1, len(order) * 3 // 4)] if chance.random() < 0.5]
    inside = {i for items in injected for i in items}
    kept, displaced = [], []
    for items in one.sequences:
        if inside.isdisjoint(items):
            kept.append(items)
        else:
            displaced += [i for i in items if i not in inside]
    displaced.sort(key=lambda i: -one.sizes[i])
    return Packing(one.sizes, one.capacity, injected + kept).add(displaced)


def fewest(sizes: list[int], capacity: int) -> int:
    """No packing has fewer sequences than this."""
    return max(-(-sum(sizes) // capacity), sum(2 * s > capacity for s in sizes))


def evolve(sizes: list[int], capacity: int, migrants: list[list[list[int]]], chance: random.Random,
           population: int = 6, generations: int = 30) -> Packing:
    """The best packing an island finds, starting from ``migrants`` and best-fit packings of shaken orders."""
    bound, people = fewest(sizes, capacity), [Packing(sizes, capacity, m) for m in migrants]
    shake = 0.0
    while len(people) < population:
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + shake * chance.random()))
        people.append(Packing(sizes, capacity).add(order))
        if len(people[-1].room) == bound:
            return people[-1]
        shake = chance.random() / 4
    for _ in range(generations):
        people.sort(key=Packing.cost)
        if len(people[0].room) == bound:
            break
        one, other = chance.sample(people[:-1], 2)
        people[-1] = crossover(one, other, chance)
    return min(people, key=Packing.cost)


def _island(capacity: int):
    """Function for one group on one island: rows ``uid, length, sequence, migrant`` to its best packing."""

    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        level, group, island = (int(k) for k in key)
        items = rows.drop_duplicates("uid").sort_values("uid", ignore_index=True)
        number = {u: i for i, u in enumerate(items["uid"])}
        migrants = []
        for _, packed in rows[rows["sequence"] >= 0].groupby("migrant"):
            sequences: dict[int, list[int]] = {}
            for uid, sequence in zip(packed["uid"], packed["sequence"]):
                sequences.setdefault(sequence, []).append(number[uid])
            migrants.append(list(sequences.values()))
        sizes = items["length"].tolist()
        best = evolve(sizes, capacity, migrants, random.Random(f"{level} {group} {island} {len(migrants)}"))
        place = [(i, s, best.room[s]) for s, members in enumerate(best.sequences) for i in members]
        out = pd.DataFrame(place, columns=["item", "sequence", "room"])
        out["uid"], out["length"] = items["uid"].to_numpy()[out["item"]], items["length"].to_numpy()[out["item"]]
        n, cost = best.cost()
        return out.assign(level=level, group=group, island=island, n_sequences=n, cost=cost,
                          done=n == fewest(sizes, capacity))[[c.split()[0] for c in PLACED.split(", ")]]

    return run


PLACED = "level int, group long, island int, uid long, length long, sequence long, room long, n_sequences long, cost long, done boolean"


def _pack_groups(items: DataFrame, capacity: int, islands: int, epochs: int) -> DataFrame:
    """Best packing of every group of ``items`` (``level, group, uid, length``)."""
    on_islands = items.withColumn("island", F.explode(F.array(*map(F.lit, range(islands))))).withColumn(
        "sequence", F.lit(-1).cast("long")).withColumn("migrant", F.lit(0))
    best, finished = W.partitionBy("level", "group", "uid").orderBy("n_sequences", "cost", "island"), None
    for epoch in range(epochs):
        packed = stored(on_islands.groupBy("level", "group", "island").applyInPandas(_island(capacity), PLACED), "packed")
        # A group is finished once any island has as few sequences as there can be.
        ready = packed.where("done").select("level", "group").distinct()
        won = packed if epoch == epochs - 1 else packed.join(ready, ["level", "group"], "left_semi")
        won = won.withColumn("nth", F.row_number().over(best)).where("nth = 1").select("level", "group", "uid", "length", "sequence", "room")
        finished = won if finished is None else finished.unionByName(won)
        rest = packed.join(ready, ["level", "group"], "left_anti")
        if epoch == epochs - 1 or rest.isEmpty():
            break
        # The best packing of each island stays there and also goes to the next.
        moves = F.explode(F.array(F.struct("island", F.lit(0).alias("migrant")),
                                  F.struct(((F.col("island") + 1) % islands).alias("island"), F.lit(1).alias("migrant"))))
        on_islands = rest.withColumn("move", moves).select(
            "level", "group", "uid", "length", "sequence", "move.island", "move.migrant")
    return finished


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, group_size: int = 2000, islands: int = 3,
                   epochs: int = 3, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    (and ``ids``).  ``tokenizer`` is a file that every executor can open.  Null
    and empty texts are packed as their end id; null or repeated ids and
    repeated rows are packed row by row; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, keep_ids).withColumn("uid", F.monotonically_increasing_id()), "pieces")
    items, level, placed = pieces.select("uid", "length"), 0, None
    count = items.count()
    while True:
        groups = max(1, -(-count // group_size))
        dealt = items.select(F.lit(level).alias("level"), F.pmod(F.xxhash64("uid", F.lit(level)), F.lit(groups)).alias("group"), "uid", "length")
        packed = stored(_pack_groups(dealt, capacity, islands, epochs), "sequences")
        # All but the last group's emptier sequences are dissolved and meet those of other groups.
        loose = F.col("room") > capacity // 64
        left = packed.where(loose).count() if groups > 1 else 0
        again = 0 < left < count
        kept = packed.where(~loose) if again else packed
        placed = kept if placed is None else placed.unionByName(kept)
        if not again:
            break
        items, count, level = packed.where(loose).select("uid", "length"), left, level + 1
    sequence = F.shiftleft(F.col("level").cast("long"), 56) + F.shiftleft("group", 20) + F.col("sequence")
    before = W.partitionBy("level", "group", "sequence").orderBy("uid").rowsBetween(W.unboundedPreceding, -1)
    places = placed.select("uid", sequence.alias("sequence_id"), F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(places, "uid").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids)
