"""Tests that main-text extraction returns the full article without boilerplate. The inline pages are synthetic."""

import html
import random
import re

import pytest

from stopclock.llm import queries
from stopclock.llm.html_extraction import extract_main_text, score_paths
from stopclock.llm.html_page import Page
from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    make_df,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)


def main_text(markup: str) -> str:
    page = Page(markup)
    scores = score_paths(page)
    return page.text_at(max(scores, key=scores.get))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<article><h1>A</h1><p>b<b>c</b>\n\td<br>e<p>f", "A bc d e f"),
        ("<p>&amp;amp; &#233;&nbsp;&lt;p&gt;", "&amp; é\u00a0<p>"),
        (
            '<p>a<script>var t = "</p><p>no";</script>b<style>p{}</style><!-- <p>no --> c',
            "ab c",
        ),
        (
            "<header>no</header><nav>no</nav><main><p>yes</main><aside>no</aside><footer>no",
            "yes",
        ),
        (
            '<article><p>a<div class="ad-slot">no</div><p class="cookie-notice">no<p>b<form>no</form></article>',
            "a b",
        ),
        (
            f'<article><p>yes</article><section id="comments"><article><p>{prose(1)}</article></section>',
            "yes",
        ),
        (
            f"<ul>{NAV_LINKS_HTML}</ul><h1>Title</h1><p>See <a href='/x'>this</a>.",
            "Title See this.",
        ),
        (
            "<article><h1>T</h1><section><p>one two three</section><section><p>four</section>",
            "T one two three four",
        ),
        (
            '<form><div class="sidebar-layout"><main><p>yes</p></main></div></form>',
            "yes",
        ),
        (
            '<div class="post has-sidebar" title="a > b"><P>1 < 2 > 0</P><p hidden>no</p></div>',
            "1 < 2 > 0",
        ),
        (
            '<table><tr><td class="menu">no<td>one<table><tr><td>two</table>three</table>',
            "one two three",
        ),
        ('<div><ul><li>a<ul><li>b</ul><li class="share">no<li>c</ul></div>', "a b c"),
        ("<title>no</title><nav>no</nav><article></article><footer>no</footer>", ""),
        (
            "<header><h1>no</h1></header><article><header><h1>T</h1></header><p>a<footer>no</footer>",
            "T a",
        ),
        (
            '<div class="a"><h1>T</h1><div class="b"><p>the story</div></div><div class="c">no',
            "T the story",
        ),
        (
            '<div class="a"><h1>T</h1><p>short story</div>'
            + '<div class="b">no no no no</div>' * 3,
            "T short story",
        ),
        (
            '<div class="sidebar-left"><div class="sidebar">no</div><div><h1>T</h1><p>the story</div>',
            "T the story",
        ),
        ("plain text", "plain text"),
        ('<p>cut off <a href="', "cut off"),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert main_text(markup) == expected


def test_parses_malformed_and_deeply_nested_html():
    rng = random.Random(1)
    tokens = [
        *"<>/=\"' a&",
        *"<p> </p> <div> </div> <a> </a> <li> <td> <tr> <nav> <svg> </svg> <script> <!--".split(),
    ]
    for _ in range(3000):
        main_text("".join(rng.choices(tokens, k=30)))
    assert main_text("<div><b>" * 30_000 + "deep" + "</i>" * 30_000) == "deep"


def make_page_html(item_id: int, article: str, boilerplate: str) -> str:
    return f'<div class="x"><p>{boilerplate}</p></div><div class="y item-{item_id}"><p>{article}</p></div>'


def test_host_consensus_overrides_per_page_best_path(spark):
    boilerplate = prose(0, 30)
    articles = [prose(1), prose(2), prose(3), "Short.", ""]
    pages = [
        (n, f"https://One.example:{n}/{n}", make_page_html(n, article, boilerplate))
        for n, article in enumerate(articles)
    ]
    other_layout = [
        (n, f"https://one.example/{n}", f"<section><p>{prose(n)}</section>")
        for n in (5, 6)
    ]
    standalone_pages = [
        (7, "https://two.example/", pages[3][2]),
        (8, None, pages[3][2]),
    ]
    results = collect_by_id(
        extract_main_text(
            make_df(spark, pages + other_layout + standalone_pages, PAGE_SCHEMA)
        )
    )
    assert [results[n].text for n in range(9)] == [
        *articles,
        prose(5),
        prose(6),
        boilerplate,
        boilerplate,
    ]
    assert [results[n].by_consensus for n in range(9)] == [True] * 7 + [False] * 2
    assert results[3].path == "body>div.item-#.y"


@pytest.mark.parametrize("winners_per_row", [0, 64, 1000])
def test_consensus_applies_to_every_layout_of_a_host(spark, winners_per_row):
    class_names = [first + second for first in "klmnopqrst" for second in "klmnopqrst"]
    articles = [prose(1), prose(2), "Short."]
    pages = [
        (
            f"https://{host}.example/",
            f'<div class="{class_name}">{make_page_html(0, article, prose(0, 30))}</div>',
            article,
        )
        for host, layouts in (("many", class_names), ("few", class_names[:2]))
        for class_name in layouts
        for article in articles
    ]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(pages)]
    rows += [
        rows[0],
        (-1, "https://many.example/", "<p>On its own"),
        (-2, "https://many.example/", None),
    ]
    result_df = extract_main_text(
        make_df(spark, rows, PAGE_SCHEMA), winners_per_row=winners_per_row
    )
    expected = [
        (page_id, article, True) for page_id, (_, _, article) in enumerate(pages)
    ]
    expected += [expected[0], (-1, "On its own", False), (-2, "", False)]
    assert_same_rows(result_df.select("page_id", "text", "by_consensus"), expected)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, "//a.example", None),
        (2, "not a url", ""),
        (None, None, f"<p>{long_text}"),
        *[(3, "//a.example", "x")] * 2,
    ]
    pages_df = with_clashing_columns(
        make_df(spark, rows, PAGE_SCHEMA), "text", "host", "path", "winners", "pages"
    )
    assert sorted(row.text for row in extract_main_text(pages_df).collect()) == sorted(
        ["", "", long_text, "x", "x"]
    )
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_articles_from_sample_corpus(spark, corpus):
    results = collect_by_id(queries.page_texts(spark, str(corpus)))
    for row in read_parquet_rows(corpus, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert results[row["page_id"]][1:4] == (row["url"], expected, len(expected))
