"""Text extraction on made-up pages, and line alignment against the textbook table."""

import random

import pytest

from emberlens.llm.page_text import extract_text, page_lines, shared_lines

SCHEMA = "page_id long, url string, html string, lines string, host string"


def longest(one, other):
    table = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("largest", [1 << 28, 20])
def test_shared_lines(largest):
    chance = random.Random(1)
    for _ in range(300):
        one, other = ([chance.randrange(6) for _ in range(chance.randrange(14))] for _ in range(2))
        found = shared_lines(one, other, largest)
        assert found == sorted(set(found)) and len(found) == longest(one, other)
        rest = iter(other)
        assert all(one[i] in rest for i in found)  # in the same order


def text_of(page):
    lines, marks = page_lines(page)
    return [line for line, mark in zip(lines, marks) if mark == "a"]


def test_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="with-sidebar">
    <header><p>Site</p></header><nav><ul><li><a href="/a>b">Menu</a><li>More</ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <article class="post"><header><h1>Head &amp; line</h1></header><p>One <b>bold<br>two\n three<p title='>'>Next &lt;p&gt; 5 < 6</p>
    <div id="cookieNotice">Cookies</div><ul><li>first<li>second</ul><aside>Side</aside><form><p>Mail</form>
    <section class="comments"><article><p>A reader's view</p></article></section>Tail</article><footer>&copy;</footer></body></html>"""
    assert text_of(page) == ["Head & line", "One bold two three", "Next <p> 5 < 6", "first", "second", "Tail"]


@pytest.mark.parametrize("page", ["<script>" * 200_000, "<a \"" * 200_000, "<p>" * 200_000, "</p>" * 200_000, "<!--" * 200_000, "<div><p>" * 100_000, "<" * 500_000])
def test_broken_pages_take_linear_time(page):
    assert page_lines(page)[0] in ([], ["<" * 500_000])


def test_pages_without_markup_lose_what_neighbours_share(spark):
    """Four pages of one site made of plain blocks; two of them are copies."""
    page = lambda *lines: "<html><body>" + "".join(f"<div>{line}</div>" for line in lines) + "</body></html>"
    menu, end = ["Home", "News", "Weather"], ["Contact", "All rights reserved"]
    rows = [(1, "http://a.example/x/1", page(*menu, "Rain in the north", "It rained.", *end), "", ""),
            (2, "http://A.example/x/2?q=1", page(*menu, "Sun in the south", "It shone.", "All day.", *end), "", ""),
            (3, "https://a.example/x/3", page(*menu, "Snow", "It snowed.", "A lot.", *end), "", ""),
            (4, "https://a.example/x/3", page(*menu, "Snow", "It snowed.", "A lot.", *end), "", ""),
            (5, "https://b.example/", page("Alone"), "", ""), (6, None, None, "", ""), (7, "", "<p>x</p>", "", ""), (7, "", "<p>x</p>", "", "")]
    found = sorted(tuple(r) for r in extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).select("page_id", "text", "n_chars").collect())
    texts = ["Rain in the north\n\nIt rained.", "Sun in the south\n\nIt shone.\n\nAll day.", "Snow\n\nIt snowed.\n\nA lot.", "Snow\n\nIt snowed.\n\nA lot.", "Alone", "", "x", "x"]
    assert [t for _, t, _ in found] == texts
    assert all(n == len(t) for _, t, n in found)


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_numeric_references_to_no_character(spark):
    """References to surrogates and to zero don't break the page."""
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>a&#xD800;b&#0;c&nbsp;d</p>", "", "")], SCHEMA)
    assert extract_text(pages).first()["text"] == "a�b�c d"
