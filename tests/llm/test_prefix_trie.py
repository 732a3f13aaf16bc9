"""The trie against one built turn by turn in plain Python, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from emberlens.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth long"


def trie(conversations):
    """{conv_id: [(role, text)]} to the set of rows."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def check(spark, conversations, also=()):
    rows = [(c, i, role, text, "p", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *also]], "conv_id long")
    assert found(build_trie(turns, ids)) == trie(conversations | {c: [] for c in also})


@pytest.mark.parametrize("block", [3, 10_000])
def test_trie(spark, block):
    """Few words make many shared beginnings; blocks of three rows make many boundaries."""
    chance = random.Random(block)
    turn = lambda: (chance.choice(["user", "assistant"]), chance.choice(["", "a", "bb é"]))
    conversations = {i * 7 % 1009: [turn() for _ in range(chance.randrange(1, 6))] for i in range(300)}
    conversations |= {2000 + i: [("user", "same"), ("assistant", "copy")] for i in range(100)}
    conversations[5000] = [("user", "long")] * 700
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        check(spark, conversations, also=[3000, 3001])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_turns(spark):
    """Null numbers come first, null texts are empty, and a repeated turn counts twice."""
    rows = [(1, None, "user", "first", "", 1), (1, 0, None, None, "", 1), (2, 4, "user", "first", "", 1), (2, 5, "", "", "", 1), (2, 5, "", "", "", 1)]
    expected = {1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", ""), ("", "")]}
    assert found(build_trie(spark.createDataFrame(rows, SCHEMA))) == trie(expected)


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
