"""Main text of pages with known articles.  All pages are made up for the tests."""

import random

import pytest

from territoria.llm.page_text import article_text, main_texts

SCHEMA = "page_id long, url string, html string, site string, named boolean"


def sentence(rng, words=12):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(words))


def unnamed(rng, k, blocks):
    """A layout without any telling names."""
    text = "".join(f"<p>{b}</p>" for b in blocks)
    return (f"<html><body><div><a href=/>Home</a> <a href=/{k}>News</a></div><div><h2>{blocks[0]}</h2>{text}</div>"
            f"<div>Subscribe to our letter</div><div>Page by Example Media, all rights reserved</div></body></html>")


def named(rng, k, blocks):
    """Adverts and comments are new on every page; their names give them away."""
    text = "".join(f"<p>{b}" for b in blocks)
    return (f"<!DOCTYPE html><html><head><title>{k}</title><style>p{{}}</style></head><body class='has-sidebar'>"
            f"<header><h1>{sentence(rng)}</h1></header><form action='/'><label>{sentence(rng)}</label></form>"
            f"<form id=page><main><header><h2>{blocks[0]}</h2></header>{text}<div class=\"share-box\">{sentence(rng)}</div></main></form>"
            f"<script>var a = '</p><p>{k}';</script><aside>{sentence(rng)}</aside><ol class='commentList'><li><article><p>"
            f"{sentence(rng)}</article></ol><div id='cookieNotice'>{sentence(rng)}</div><footer>{sentence(rng)}")


@pytest.mark.parametrize("layout", [unnamed, named])
def test_articles_without_their_surroundings(spark, layout):
    rng, rows, want = random.Random(3), [], {}
    copied = [sentence(rng, 30) for _ in range(3)]
    for k in range(120):
        blocks = copied if k % 3 == 0 else [sentence(rng) for _ in range(rng.randrange(1, 6))]
        if k % 4 == 0:
            blocks = [*blocks, "This line is part of many articles"]
        rows.append((k, f"https://Example.org:80/{k}", layout(rng, k, blocks), "x", True))
        want[k] = "\n".join([blocks[0], *blocks])
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_odd_pages(spark):
    page = "<article><h1>One  &amp; two</h1><p>a<br>b &lt;c&gt; d</article><nav>menu</nav>"
    rows = [(1, None, page, "x", True), (1, None, page, "x", True), (2, "no address", None, "x", True),
            (3, "http://a.example/", "", "x", True), (None, "http://a.example/", "plain 1 < 2 text", "x", True),
            (4, "http://b.example/", "<nav>only a menu</nav>", "x", True)]
    got = sorted((r["page_id"] or 0, r["text"]) for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect())
    article = "One & two\na b <c> d"
    assert got == [(0, "plain 1 < 2 text"), (1, article), (1, article), (2, ""), (3, ""), (4, "")]
    assert not main_texts(spark.createDataFrame([], SCHEMA)).count()


@pytest.mark.parametrize("html, text", [
    ("<p>one<p>two</p></p>three", "one\ntwo\nthree"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", "a\nb\nc"),
    ("<p>a <b>bo</b>ld</p><!-- <p>hidden</p> --><p>b", "a bold\nb"),
    ("a<!-- never closed <p>b", "a"),
    ("<p title=\"x > y\">in</p><a href=\"open>out</a><p>next", "in\nout\nnext"),
    ("<script>if (a</b) '</p>'</SCRIPT >after", "after"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
    ("&nbsp;x&#233;&amp;amp; &am", "xé&amp; &am"),
    ("cut <div clas", "cut"),
    ("<b>" * 5000 + "deep" + "</i>" * 5000, "deep"),
])
def test_markup_is_read_as_browsers_do(html, text):
    assert article_text(html, frozenset()) == text


def test_long_pages_take_linear_time():
    assert len(article_text("<a b='" * 200_000 + "x", frozenset())) < 10
    assert len(article_text("1 < 2 " * 200_000, frozenset())) == 6 * 200_000 - 1
