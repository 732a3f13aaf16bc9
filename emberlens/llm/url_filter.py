"""URL verdicts: rules first, then naive Bayes over segmented names.

Host names often run words together.  A unigram Viterbi pass splits them into
the words that all pages' texts are made of; a multinomial naive Bayes model
then scores the words of host and path.  It learns from example names with
known verdicts.  The rules' own verdicts are no examples: they go by domain and
language, which tell nothing about the names below them.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from typing import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.common import CAPITALS, SMALL, share_package, stored
from emberlens.operators.frames import literal_rows
from emberlens.operators.joins import broadcast_if_small

# Host and path start, and what a fitting URL gets.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Names as hosts have them, without their domain, by the verdict they deserve.
EXAMPLES = {
    "block": """
        online-casino casino-bonus royal-casino live-casino-slots free-slots jackpot-slots poker-bonus online-poker sports-bets
        best-bets betting-odds online-betting lucky-jackpot online-gambling gambling-bonus cheap-pills diet-pills buy-viagra
        cheap-viagra cialis-pills buy-cialis adult-videos adult-dating adult-chat free-porn porn-videos porn-tube xxx-videos
        xxx-tube nude-cams live-nude-girls escort-girls escort-service erotic-chat erotic-videos payday-loans instant-payday-cash
        spam-mailer bulk-spam spam-links ads-tracker popup-ads ads-server click-tracker replica-watches cheap-replica-bags
        cracked-software warez-downloads free-warez keygen-crack torrent-warez malware-download phishing-login""",
    "allow": """
        city-library public-library national-museum art-museum science-news daily-news local-news evening-news world-history
        family-history high-school music-school primary-school state-university open-university medical-school health-service
        public-health children-hospital city-hospital weather-service travel-guide city-guide garden-guide cooking-recipes
        family-recipes free-software open-software software-forum photo-blog travel-blog my-blog book-reviews film-reviews
        online-books online-shop book-shop bike-shop organic-farm family-farm sports-club football-club chess-club live-music
        music-videos mail-server web-server web-mail best-practice cheap-flights buy-local girls-school watches-museum
        research-institute community-forum help-center download-center tech-support job-service instant-messenger""",
}
# (Possessive, so that a "<" without its end costs no second look at what follows.)
TAG = re.compile(r"<([A-Za-z]*+)[^<>]*+>")
HIDDEN = {name: re.compile(rf"</{name}\s*+>", re.I) for name in ("script", "style")}
LETTERS = re.compile(r"[^\W\d_]+")
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
# A label of a host name has no more letters than this; longer runs of letters aren't split.
LONGEST_NAME = 63


def split_url(urls: DataFrame) -> DataFrame:
    """Add ``host`` (lower case) and ``path`` to a table with ``url``; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return urls.withColumn("host", F.translate(rest, CAPITALS, SMALL)).withColumn("path", path)


def apply_rules(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``rule`` and ``ruled``, its verdict: of the fitting rules the longest, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, ruled = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(ruled)
    return urls.withColumn("rule", rule).withColumn("ruled", ruled)


def visible_text(html: str) -> str:
    """The page without its tags, scripts and styles; each place is looked at once, whatever is left unclosed."""
    parts, at, unclosed = [], 0, set()
    for tag in TAG.finditer(html):
        if tag.start() < at:
            continue
        parts.append(html[at:tag.start()])
        at, name = tag.end(), tag[1].lower()
        if name in HIDDEN and name not in unclosed:
            end = HIDDEN[name].search(html, at)
            if end:
                at = end.end()
            else:
                unclosed.add(name)
    return " ".join([*parts, html[at:]])


def count_words(pages: DataFrame) -> DataFrame:
    """Every ``word`` of all pages' text, lower-cased, with its count ``n``."""
    share_package(pages.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[str] = Counter()
        for batch in batches:
            for html in batch["html"]:
                words.update(LETTERS.findall(visible_text(html).lower()))
                if len(words) > COUNTED_WORDS:
                    yield pd.DataFrame(words.items(), columns=["word", "n"])
                    words.clear()
        yield pd.DataFrame(words.items(), columns=["word", "n"]).astype({"word": "object", "n": "int64"})

    counts = pages.where("html is not null").select("html").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def split_name(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """The most probable words that ``name`` is made of; ``total`` is the number of words counted."""
    # A letter outside any known word costs more than every word.
    unknown = -math.log(10 * total)
    scores = {w: math.log(n / total) for w, n in counts.items()}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = [(best[end - 1][0] + unknown, end - 1)]
        ways += [(best[start][0] + scores[name[start:end]], start) for start in range(end) if name[start:end] in scores]
        best.append(max(ways, key=lambda w: (w[0], -w[1])))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct ``name`` with its ``words``.

    A name meets just those words that occur in it, so it needs no lexicon of
    all words, and no word is too rare to count.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    names = stored(names.select("name").distinct(), "host-names")
    parts = names.where(F.length("name") <= LONGEST_NAME).select("name", F.explode(F.expr(
        "array_distinct(flatten(transform(sequence(1, length(name)), i -> transform(sequence(1, length(name) - i + 1), n -> substring(name, i, n)))))")).alias("word"))
    known = broadcast_if_small(stored(counts.join(parts.select("word").distinct(), "word", "left_semi"), "host-words"))
    found = parts.join(known, "word").groupBy("name").agg(F.collect_list("word").alias("found"), F.collect_list("n").alias("n"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_name(*row, total) for row in zip(batch["name"], map(dict, map(zip, batch["found"], batch["n"])))]
            yield pd.DataFrame({"name": batch["name"], "words": words})

    whole = F.coalesce("words", F.array("name")).alias("words")
    return names.join(found.mapInPandas(split, "name string, words array<string>"), "name", "left").select("name", whole)


def learn_words(examples: Mapping[str, str]) -> dict[str, float]:
    """Log odds of blocking for every word of the example names, which ``examples`` lists by verdict."""
    seen = {v: Counter(LETTERS.findall(examples.get(v, "").lower())) for v in ("block", "allow")}
    words = seen["block"].keys() | seen["allow"].keys()
    if not all(seen.values()):
        return {}
    sums = {v: sum(c.values()) + len(words) for v, c in seen.items()}
    return {w: math.log((seen["block"][w] + 1) / sums["block"]) - math.log((seen["allow"][w] + 1) / sums["allow"]) for w in words}


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, examples: Mapping[str, str] = EXAMPLES) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    ``score`` is the log odds of blocking that the words give, both verdicts
    being equally likely beforehand.  It decides the verdict where no rule does;
    a score of 0, as without any word of the examples, allows.  Words that the
    rules name, and top-level domains, do not count: judging by them is left to
    the rules.  Null URLs, and those without ``://``, have an empty host and
    path; repeated rows are judged alike.  An empty table gives an empty result.
    """
    odds = learn_words(examples)
    named = {w for host, path, _ in rules for w in LETTERS.findall(f"{host} {path}".lower())}
    weights = F.from_json(F.lit(json.dumps({w: o for w, o in odds.items() if w not in named})), "map<string,double>")

    def weigh(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda sum, w: sum + F.coalesce(weights[w], F.lit(0.0)))

    # Names are to be split at the examples' words even if no page's text has them.
    seen = literal_rows(pages.sparkSession, [(w, 1) for w in odds], "word string, n long")
    counts = stored(count_words(pages).unionByName(seen).groupBy("word").agg(F.max("n").alias("n")), "page-words")
    urls = apply_rules(split_url(pages.select("page_id", "url")), rules)
    letters = F.lit(r"\p{L}+")
    hosts = stored(urls.select("host").distinct(), "hosts").select("host", F.explode(F.regexp_extract_all(
        F.regexp_extract("host", r"(?s)^(.*)\.", 1), letters, F.lit(0))).alias("name"))
    scores = hosts.join(split_names(hosts, counts), "name").groupBy("host").agg(F.sum(weigh(F.col("words"))).alias("host_score"))
    judged = urls.join(broadcast_if_small(stored(scores, "host-scores")), "host", "left").withColumn(
        "score", F.coalesce("host_score", F.lit(0.0)) + weigh(F.regexp_extract_all(F.lower("path"), letters, F.lit(0))))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
