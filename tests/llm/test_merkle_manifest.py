"""The manifest against a recursive one in plain Python, on made-up documents."""

import hashlib

import pytest

from emberlens.llm.merkle_manifest import build_manifest, verify_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, size long, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """Top digest and, for each leaf, the (before, after) siblings up to it."""
    proofs, at, nodes = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(nodes) > 1:
        for i, n in enumerate(at):
            start = n // 8 * 8
            proofs[i].append(("".join(nodes[start:n]), "".join(nodes[n + 1:start + 8])))
            at[i] = n // 8
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def manifest(rows):
    parts, found = {}, []
    for row in rows:
        parts.setdefault(row["lang"], []).append(row)
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {}
    for lang in order:
        own = sorted(parts[lang], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        tops[lang] = own, *climb([leaf(r, r["text"]) for r in own])
    root, upper = climb([tops[lang][1] for lang in order])
    for lang, above in zip(order, upper):
        own, top, proofs = tops[lang]
        for row, proof in zip(own, proofs):
            folded = leaf(row, row["received"])
            for before, after in proof + above:
                folded = sha(before, folded, after)
            found.append((row["doc_id"], leaf(row, row["text"]), top, root, sha(*(a + b for a, b in proof + above)), folded, folded == root))
    return found


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in verify_documents(docs, "received").collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(found, key=key) == sorted(manifest([r.asDict() for r in docs.collect()]), key=key)
    return found


@pytest.mark.parametrize("count, langs", [(1, ["en"]), (9, ["en"]), (150, ["en", "en", "de", None, "", "é"]), (90, [f"l{i}" for i in range(11)])])
def test_manifest(spark, count, langs):
    rows = [(i * 7 % 1009, f"Text {i} é" * (i % 4), langs[i % len(langs)], [None, "web"][i % 2], i, f"Text {i} é" * (i % 4) if i % 3 else "altered", 1, "t")
            for i in range(count)]
    found = check(spark, rows)
    assert sum(not r[-1] for r in found) == len(range(0, count, 3))


def test_odd_rows(spark):
    """Null ids and texts, repeated rows and ids, a long text."""
    rows = [(None, None, None, None, None, None, 1, "t")] * 3 + [(1, "a", "en", "s", 1, "a", 1, "t")] * 10 + [
        (1, "b", "en", "s", 1, "", 1, "t"), (2, "", "en", "s", 1, None, 1, "t"), (3, "long " * 300_000, "en", "s", 1, "long " * 300_000, 1, "t")]
    found = check(spark, rows)
    assert sum(not r[-1] for r in found) == 2


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
