"""Corpus operators against plain Python on made-up rows, odd ones included."""

import math
import os
import random
import time
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.llm import (exact_dedup, jaccard_join, license_scan, mixing, packing, quality_classifier, quality_rules,
                           sharding, token_counts, url_filter)
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, bucket int"


def _texts():
    """Made-up texts: random words, copies, near copies, repeated lines, and odd ones."""
    chance = random.Random(5)
    words = [a + b for a in ("ta", "re", "ën", "Lo") for b in ("mi", "so", "ka.", "ul")] + ["###", "x"]
    texts = [" ".join(chance.choice(words) for _ in range(chance.choice([3, 7, 40, 90, 400]))) for _ in range(60)]
    for i in range(12):
        near = texts[4 + i % 3].split(" ")
        near[chance.randrange(len(near))] = "changed"
        texts += [" ".join(near), texts[i].replace(" ", "\n\t", 2), texts[i].upper()]
    return texts + [None, None, "", " \n", "a", "A ", "one two three four", "x " * 3000, "same line\n" * 30,
                    "Under the MIT License. under the mit license", "CC BY-NC 4.0", "Apache License, Version 2.0",
                    "licensed under the gnu general public license version 3", "a\x1cb\x85c d", "É é Σ ΑΣ \U0001F600"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, [None, "en", "fr"][i % 3], ["a", "b", None, "é", "a", "a"][i % 6], 1, "k", "s", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def rows(docs):
    return {r["doc_id"]: r for r in docs.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, rows that repeat, ids that repeat with other texts."""
    return spark.createDataFrame([(None, "a b", None, None, 1, "k", "s", 1)] * 2 + [(1, "c d e", "en", "a", 1, "k", "s", 1)] * 3
                                 + [(1, "other words", "en", "a", 1, "k", "s", 1), (2, None, "en", "a", 1, "k", "s", 1)], SCHEMA)


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_copies(docs, rows):
    for digits in (64, 1):  # one hex digit makes different texts share a key
        found = {r["doc_id"]: tuple(r)[1:] for r in exact_dedup.find_copies(docs, digits).collect()}
        assert found == brute.copies([(i, r["text"]) for i, r in rows.items()])


def test_near_copies(docs, rows):
    found = {r["doc_id"]: tuple(r)[1:] for r in jaccard_join.group_near_copies(docs).collect()}
    assert found == brute.components([(i, r["text"]) for i, r in rows.items()])


def test_common_passages_do_not_make_sets_meet(spark):
    """Ten groups of near copies that also share a passage: sets meet inside their group only."""
    word = lambda *parts: "-".join(map(str, parts))
    shared = " ".join(word("all", k) for k in range(44))
    texts = [" ".join([shared, *(word("group", i % 10, k) for k in range(110)), *(word("own", i, k) for k in range(8))]) for i in range(250)]
    table = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(3)
    frequent, levels, _ = jaccard_join._frequent(table, 2)
    assert len(frequent) == 40 + 10 * 110 and np.bincount(levels).tolist() == [0, 1100, 0, 0, 40]
    assert len(jaccard_join._frequent(table, 2, most=1000)[0]) == 40
    lists = jaccard_join._lists(table, frequent, levels, 2, 4, 80)
    assert {r["n"] for r in lists.groupBy("list_id").agg(F.count(F.lit(1)).alias("n")).collect()} == {25}


def test_statistics_and_verdicts(docs, rows):
    found = quality_rules.judge_quality(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        n = brute.statistics(rows[r["doc_id"]]["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        assert r["base_failed"] == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r["base_failed"] and r["kept"])


def test_licenses(docs, rows):
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for i, row in rows.items():
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == brute.phrase_places(
            row["text"], license_scan.PHRASES)
    assert "gpl-3" in {r["labels"] for r in found.values()}


def test_license_headers_and_passages(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = {gpl.format("", 3): "gpl-3", gpl.format("", 2): "gpl-2", gpl.format("Lesser ", 3): "",
             "Intro. The above copyright notice and this permission notice must be included in all copies or substantial portions of the Software.": "mit",
             "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": "bsd",
             "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis, "
             "without warranties or conditions of any kind, either express or implied.": "apache-2",
             "licensed under the new GNU General Public License, version 3": "gpl-3", "the terms of the contract": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i]["labels"] for i in range(len(texts))] == list(texts.values())
    (span,) = found[3]["spans"]
    assert (span["first_word"], span["last_word"], span["label"]) == (1, 20, "mit") and span["score"] == 0.95


def test_mix(docs, rows):
    found = mixing.mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in found:
        assert r["size"] == brute.statistics(rows[r["doc_id"]]["text"])[0] and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    wanted = brute.targets(sizes, (5, 2, 1), 1.5, 2)
    assert all(abs(r["target"] - wanted[r["source"]]) < 1e-6 for r in found)
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    words = mixing.repeat_as_taken(mixing.mix_sources(docs)).select(F.sum(mixing.text_size())).first()[0]
    assert words == sum(taken.values())


def test_mix_is_cut_in_hash_order(spark):
    """Against a plain running sum over the same order, with rows that repeat id and text."""
    chance = random.Random(4)
    texts = [(i, "w " * chance.randrange(30), chance.choice(["a", "a", "b", None])) for i in range(500)]
    docs = spark.createDataFrame(texts + texts[:50], "doc_id long, text string, source string")
    keyed = docs.withColumn("key", F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id", "text"), 1)).collect()
    found = {}
    for r in mixing.mix_sources(docs.repartition(7)).collect():
        found.setdefault((r["doc_id"], r["source"]), []).append((r["taken"], round(r["target"])))
    for source in ("a", "b", None):
        rows = sorted((r["key"], r["doc_id"], len(r["text"].split())) for r in keyed if r["source"] == source)
        passes, left = divmod(found[rows[0][1], source][0][1], sum(r[2] for r in rows))
        for _, same in groupby(rows):
            same = list(same)
            share = min(same[0][2], max(0, left) // len(same))
            left -= same[0][2] * len(same)
            assert [t for t, _ in found[same[0][1], source]] == [passes * same[0][2] + share] * len(same)


def test_repeated_words_of_a_long_text(spark):
    """Two million words, of which only the first window comes again."""
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), F.concat(F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(2_000_000)), lambda i: i.cast("string")), " "), F.lit(" 1 2 3")).alias("text"))
    assert quality_rules.text_statistics(docs).first()["n_repeat_words"] == 6


def test_verdicts_do_not_depend_on_other_sources(spark, docs):
    other = docs.withColumn("source", F.lit("new")).withColumn("doc_id", F.col("doc_id") + 10_000)
    alone = {r["doc_id"]: (r["kept"], r["distance"]) for r in quality_rules.judge_quality(docs).collect()}
    among = {r["doc_id"]: (r["kept"], r["distance"]) for r in quality_rules.judge_quality(docs.unionByName(other)).collect()}
    for i, (kept, distance) in alone.items():
        assert among[i][0] == kept and (distance is None or among[i][1] == pytest.approx(distance, rel=1e-3))


def test_shards(docs, rows):
    found = sharding.assign_shards(docs).collect()
    for r in found:
        text = rows[r["doc_id"]]["text"]
        assert (r["size"], r["text_crc32"]) == (len((text or "").encode()) + 8, brute.crc(text))
        assert r["grown_shard"] in (r["shard"], 24)
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, capacity=512, group_size=40, keep_ids=True).collect()
    ids, sequences = {}, {}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and r["length"] == len(r["ids"])
        ids[r["doc_id"]] += r["ids"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: encode.encode(r["text"] or "", add_special_tokens=False).ids + [1] for i, r in rows.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(map(len, ids.values()))
    assert len(sequences) <= 1.1 * -(-total // 512) + 1


def test_token_counts(docs, rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = _tokenizer("piece_bpe_32k.model")
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *token_counts.read_vocabulary(path)], 0, False))
    whole.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    for r in token_counts.count_tokens(docs, path).collect():
        assert r["n_tokens"] == len(whole.encode(rows[r["doc_id"]]["text"] or "").ids)


def test_urls(spark):
    urls = ["http://a.COM/x", "https://example.com/en/1", "http://www.example.com/en/2?q", "http://b.net/es/#c", "http://b.net/de",
            None, "no scheme", "http://xcom/en/"]
    pages = spark.createDataFrame([(i, u, "<p>some words here</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(pages).collect()}
    assert found == {0: ("a.com", "/x", "com/"), 1: ("example.com", "/en/1", "example.com/en/"), 2: ("www.example.com", "/en/2", "www.example.com/en/"),
                     3: ("b.net", "/es/", "net/es/"), 4: ("b.net", "/de", None), 5: ("", "", None), 6: ("", "", None), 7: ("xcom", "/en/", None)}
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_names_split_into_the_most_probable_words(spark):
    """Against every way to cut a name; rare words, names without any known word, and one too long for a host."""
    chance = random.Random(8)
    counts = {"".join(chance.choice("abc") for _ in range(chance.randint(1, 4))): chance.randint(1, 500) for _ in range(40)}
    names = {"".join(chance.choice("abcd") for _ in range(chance.randint(1, 9))) for _ in range(60)} | {"zz", "ab" * 40}
    total = sum(counts.values())

    def score(words):
        return sum(math.log(counts[w] / total) if w in counts else -len(w) * math.log(10 * total) for w in words)

    found = url_filter.split_names(spark.createDataFrame([(n,) for n in names] * 2, "name string"),
                                   spark.createDataFrame(list(counts.items()), "word string, n long"))
    found = {r["name"]: r["words"] for r in found.collect()}
    assert found.keys() == names and found["ab" * 40] == ["ab" * 40]
    for name in names - {"ab" * 40}:
        ways = [[name[a:b] for a, b in zip((0, *cuts), (*cuts, len(name)))] for n in range(len(name)) for cuts in combinations(range(1, len(name)), n)]
        assert "".join(found[name]) == name and score(found[name]) == pytest.approx(max(map(score, ways)))


def test_visible_text():
    page = "<p>one<script a='b'> if (a < b) hidden </SCRIPT >two<style>x</style><br/>three < four <script>five"
    assert url_filter.visible_text(page).split() == ["one", "two", "three", "<", "four", "five"]
    start = time.monotonic()
    for part in ("<script>", "<script", "<", "<style></script>", "</script "):
        url_filter.visible_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


def test_names_that_no_rule_decides(spark):
    # Made-up hosts.  The rules block most of .net, which must not count against the rest of it.
    urls = {f"http://{name}.net/{path}/{i}": None for i, name in enumerate(["quiet-river", "oldbridge"]) for path in ("es", "fr")}
    urls |= {"http://quiet-river.net/de/1": "allow", "http://oldbridge.net/en/2": "allow", "http://city-library.org/fr/3": "allow",
             "http://www.casinobonus.org/de/4": "block", "http://cheap-pills.net/en/5": "block"}
    pages = spark.createDataFrame([(i, u, "<p>quiet river old bridge</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert {u: found[i] for i, u in enumerate(urls) if urls[u]} == {u: v for u, v in urls.items() if v}


def test_ordinal_model_on_held_out_texts():
    chance = random.Random(3)
    tell = ["awful", "dull", "fine"]  # made-up words that tell the grade
    grades = np.array([i % 3 for i in range(900)])
    texts = [" ".join([chance.choice("abcdefgh") for _ in range(30)] + [tell[g]]) for g in grades]
    found = [quality_classifier.text_features(t) for t in texts]
    model = quality_classifier.fit(found[:600], grades[:600], 3)
    tails = model.tails(np.array([model.position(f) for f in found[600:]]))
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.round(tails.sum(axis=1)) == grades[600:]).mean() > 0.95


def test_odd_and_empty_tables(spark, odd):
    word, piece = _tokenizer("word_bpe_49k.json"), _tokenizer("piece_bpe_32k.model")
    operators = [exact_dedup.find_copies, jaccard_join.group_near_copies, quality_rules.judge_quality, license_scan.scan_licenses,
                 mixing.mix_sources, sharding.assign_shards, lambda d: packing.pack_documents(d, word),
                 lambda d: token_counts.count_tokens(d, piece)]
    for operator in operators:
        assert operator(odd).count() == 7
        assert operator(odd.where("false")).count() == 0
    assert exact_dedup.drop_copies(odd).count() == 4
    assert jaccard_join.drop_near_copies(odd).count() == 4
