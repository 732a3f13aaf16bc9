"""Main text of web pages by comparing each page with its neighbours on the site.

A page is cut into lines of text, one per block element.  Pages of a host are
ordered by URL path; each page's lines are aligned with those of the nearest
pages by longest common subsequence, and shared lines, the site's template, are
deleted.  Markup settles the lines for which it is explicit: what stands in an
article is text even if another page repeats it, and menus, forms or adverts
that no neighbour happens to share are no text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.common import share_package, stored
from emberlens.llm.ordering import numbered

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
MARK = re.compile(r"<(?:[a-zA-Z/!?])")
HINT = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")

# Elements without text of their own, up to their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
REPEATED = set("li dt dd tr td th option".split())  # a new one ends the last
# Elements, and words in classes, ids and roles, of what surrounds an article.
AROUND = set("nav footer aside form button select dialog menu".split())
AROUND_HINTS = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu
 breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay comment comments
 disqus replies share sharing social related recommended newsletter subscribe signup login search pagination pager widget toolbar
 complementary contentinfo""".split())
LAYOUT = {"with", "has", "no", "without"}  # "with-sidebar" tells of the layout, not of the element
ARTICLE, AROUND_IT, UNMARKED = "a", "-", "?"


def _hinted(attributes: str) -> bool:
    """Whether a class, id or role says that the element stands beside the article."""
    for match in HINT.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            words = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower())
            if not LAYOUT.intersection(words) and AROUND_HINTS.intersection(words):
                return True
    return False


def page_lines(page: str) -> tuple[list[str], str]:
    """Lines of text of a page, one per block, and a mark for each: in an article, around it, or neither.

    Runs in linear time on any input.  Unclosed elements end with their parent;
    what follows an unclosed comment, script or tag belongs to it.
    """
    lines, marks, pieces = [], [], []
    stack, opened = [("", UNMARKED)], Counter()
    at, end = 0, len(page)

    def close_line() -> None:
        line = SPACES.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        if line:
            lines.append(line)
            marks.append(stack[-1][1])

    def close(name: str) -> None:
        while True:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == name:
                return

    while at < end:
        found = MARK.search(page, at)
        if not found:
            pieces.append(page[at:])
            break
        start = found.start()
        pieces.append(page[at:start])
        if page.startswith("<!--", start):
            at = page.find("-->", start + 4)
            at = end if at < 0 else at + 3
            continue
        tag = TAG.match(page, start)
        if not tag:
            # A declaration or a broken end tag; an unfinished tag takes the rest.
            at = end if page[start + 1].isalpha() else page.find(">", start) + 1 or end
            continue
        at, name = tag.end(), tag[2].lower()
        if name == "br":
            pieces.append(" ")
            continue
        if name in VOID and name != "hr":
            continue
        if name not in INLINE:
            close_line()
        if tag[1]:
            if opened[name]:
                close(name)
            continue
        if name in RAW:
            finish = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*>", re.I).search(page, at)
            at = finish.end() if finish else end
            continue
        if name == "hr" or tag[3].endswith("/") and name not in INLINE and not tag[3].rstrip("/").strip():
            continue
        if name not in INLINE and opened["p"]:
            close("p")
        if name in REPEATED:
            while len(stack) > 1 and stack[-1][0] in INLINE:
                opened[stack.pop()[0]] -= 1
            if stack[-1][0] == name:
                close(name)
        mark = stack[-1][1]
        if mark != AROUND_IT and name not in ("html", "body"):
            inside = mark == ARTICLE
            if name in AROUND or name == "header" and not inside or name == "article" and opened["article"] or _hinted(tag[3]):
                mark = AROUND_IT
            elif name == "article":
                mark = ARTICLE
        stack.append((name, mark))
        opened[name] += 1
    close_line()
    return lines, "".join(marks)


def _prefix_lengths(one: list[int], other: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``other`` with each beginning of ``one``."""
    return np.concatenate([[0], np.cumsum(1 - _bits(_rows(one, other)[-1], len(one)))])


def _bits(number: int, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(number.to_bytes(n // 8 + 1, "little"), np.uint8), bitorder="little")[:n].astype(np.int64)


def _rows(one: list[int], other: list[int]) -> list[int]:
    """After each line of ``other``, a number whose bit i is 0 where line i of ``one`` lengthens the subsequence."""
    places: dict[int, int] = {}
    for i, line in enumerate(one):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(one)) - 1
    rows = [full]
    for line in other:
        same = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + same | rows[-1] - same) & full)
    return rows


def shared_lines(one: list[int], other: list[int], largest: int = 1 << 28) -> list[int]:
    """Places in ``one`` of a longest common subsequence with ``other``.

    Tables of more than ``largest`` bits are halved first, so memory stays bounded.
    """
    known, own = set(other), set(one)
    at = [i for i, line in enumerate(one) if line in known]
    one, other = [one[i] for i in at], [line for line in other if line in own]
    if not one:
        return []
    if len(one) * len(other) > largest and len(other) > 1:
        half = len(other) // 2
        left = _prefix_lengths(one, other[:half])
        right = _prefix_lengths(one[::-1], other[half:][::-1])[::-1]
        cut = int(np.argmax(left + right))
        found = shared_lines(one[:cut], other[:half], largest) + [cut + i for i in shared_lines(one[cut:], other[half:], largest)]
        return [at[i] for i in found]
    rows, found = _rows(one, other), []
    i, j = len(one) - 1, len(other)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.append(at[i])
            i, j = i - 1, j - 1
    return found[::-1]


def candidates(lines: list[str], marks: str) -> list[str]:
    """The lines with empty ones in place of those that markup alone rules out."""
    wanted = ARTICLE if ARTICLE in marks else UNMARKED
    return [line if mark == wanted else "" for line, mark in zip(lines, marks)]


def template_lines(hashes: list[int], neighbours: list[list[int]], copy_share: float = 0.8) -> set[int]:
    """Places of the lines that a page shares with its neighbours.

    A neighbour that shares ``copy_share`` of the lines or more is a copy of the
    page and tells nothing about the template.
    """
    template: set[int] = set()
    for other in neighbours:
        shared = shared_lines(hashes, other)
        if len(shared) < copy_share * len(hashes):
            template.update(shared)
    return template


def _hashes(lines: list[str]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63) for line in lines]


def _hash_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["host", "path"]].assign(hashes=[_hashes(page_lines(page)[0]) for page in batch["html"]])


def _cut_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's candidate lines, compressed for their way through the shuffle, and the hashes of all its lines."""
    for batch in batches:
        found = [page_lines(page) for page in batch["html"]]
        yield batch.drop(columns="html").assign(
            body=[zlib.compress("\n".join(candidates(lines, marks)).encode("utf-8", "surrogatepass")) for lines, marks in found],
            in_article=[ARTICLE in marks for _, marks in found], hashes=[_hashes(lines) for lines, _ in found])


def _join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        templates = [template_lines(list(own), [list(o) for o in (before, after) if o is not None])
                     for own, before, after in zip(batch["hashes"], batch["before"], batch["after"])]
        texts = []
        for body, in_article, template in zip(batch["body"], batch["in_article"], templates):
            lines = zlib.decompress(body).decode("utf-8", "replace").split("\n")
            texts.append("\n\n".join(line for i, line in enumerate(lines) if line and (in_article or i not in template)))
        yield batch[["page_id", "url"]].assign(text=texts, n_shared_lines=[len(t) for t in templates])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars, n_shared_lines`` for every page.

    ``text`` holds the blocks in page order with an empty line between them;
    ``n_shared_lines`` counts the page's lines that its neighbours share, kept
    or not.  Neighbours are the pages before and after it by path on its host.
    A null page is empty, and a page without text gives an empty one.  Null
    URLs form a host of their own; rows that repeat stay.  Columns besides
    ``page_id``, ``url`` and ``html`` are ignored.

    Pages are cut into lines twice, once for their neighbours and once for
    their own text: storing the lines in between would take more disk than the
    pages themselves.
    """
    share_package(pages.sparkSession)
    kind = pages.schema["page_id"].dataType.simpleString()
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://(.*)$", 1)
    source = pages.select("page_id", "url", F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0)).alias("host"),
                          F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"), F.coalesce("html", F.lit("")).alias("html"))
    cut = source.mapInPandas(_cut_pages, f"page_id {kind}, url string, host string, path string, body binary, in_article boolean, hashes array<long>")
    # One page stands for each path; it gives its lines to the paths before and after it.
    paths = source.select("host", "path", "html").mapInPandas(_hash_pages, "host string, path string, hashes array<long>").groupBy("host", "path").agg(F.min("hashes").alias("hashes"))
    paths = stored(numbered(paths, "host", ["path"]), "paths")
    near = paths.select("host", "path", "place")
    for name, step in (("before", 1), ("after", -1)):
        side = paths.select(F.col("host").alias("side_host"), (F.col("place") + step).alias("side_place"), F.col("hashes").alias(name))
        near = near.join(side, (F.col("host") == F.col("side_host")) & (F.col("place") == F.col("side_place")), "left").drop("side_host", "side_place")
    found = cut.join(near, ["host", "path"]).mapInPandas(_join_lines, f"page_id {kind}, url string, text string, n_shared_lines long")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared_lines")
