"""Article extraction on the page table and on made-up pages of other layouts."""

from __future__ import annotations

import html
import re
import time

import pytest

from clickweave.llm.html_text import extract, html_text_job, main_text
from clickweave.sources.tables import read_table

LONG = "This paragraph belongs to the article and says a good deal about its subject, sentence by sentence."


def test_page_table(spark, sf001):
    """The table's pages keep their text in one article element with h1 and p blocks."""
    expected = {}
    for r in read_table(spark, sf001, "pages").collect():
        article = re.search(r"<article>(.*)</article>", r["html"], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        lines = [" ".join(html.unescape(re.sub(r"<[^>]+>", " ", b)).split()) for b in blocks]
        expected[r["page_id"]] = (r["url"], "\n".join(x for x in lines if x))
    got = html_text_job(spark, sf001).collect()
    assert {r["page_id"]: (r["url"], r["text"]) for r in got} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in got)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("just text", "just text"),
    (f"<body><div id=nav><a href=1>Home</a></div><h1>Title</h1><div class=text><p>{LONG}<p>Short &amp; sweet.</div>"
     "<div class='cookie notice'>We use cookies on this site for many reasons you may read about.</div></body>",
     f"Title\n{LONG}\nShort & sweet."),
    (f"<main><section><p>{LONG}<p>{LONG}</section><section><p>{LONG}</section>"
     f"<section id=comments><p>{LONG} {LONG} {LONG} {LONG}</section></main>", "\n".join([LONG] * 3)),
    (f"<div><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div></div>"
     "<ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul>", "\n".join([LONG] * 3)),
    (f"<article><header><h1>A <i>long</i>\n title</h1></header><p>{LONG}<br>next&nbsp;line</p><form>Mail <input></form>"
     f"<ul><li>one<li>two</ul><script>var a='<p>x</p>'</script></article><footer>{LONG * 5}</footer>",
     f"A long title\n{LONG} next line\none\ntwo"),
    (f"<article><p><b>{LONG}</p><p>a</b> c</p></article>", f"{LONG}\na c"),
])
def test_layouts(page, text):
    assert main_text(page) == text


BODY = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p>"
BODY_TEXT = "\n".join(["Title"] + [LONG] * 3)
SIDEBAR = "<div class=sidebar><p>More to read on this site, picked for you.</p><a href=1>One</a></div>"


@pytest.mark.parametrize("start, end", [
    ("<div class='has-sidebar'>", "</div>"), ("<div class='header-fixed'>", "</div>"), ("<form action=x>", "</form>"),
    ("<form><div class='page menu-open'><div id=share-root>", "</div></div></form>"),
    ("<div class='post comments-open'>", "</div>"), ("<main><div class='has-sidebar'>", "</div></main>"),
    ("<head><title>Site</title><body class=x><div>", "</div>"),
])
@pytest.mark.parametrize("body", [BODY, f"<article>{BODY}</article>"])
def test_wrappers_around_the_page_keep_its_text(start, end, body):
    footer = "<footer>All rights reserved.</footer>"
    assert main_text(f"{start}<div>{body}</div>{SIDEBAR}{end}{footer}") == BODY_TEXT


def test_parts_beside_the_article_stay_out():
    thread = "".join(f"<li><article class=comment-body><p>{LONG} {LONG}</p></article>" for _ in range(9))
    cards = "".join(f"<article><h3>Other</h3><p>{LONG[:50]}</p></article>" for _ in range(9))
    for page in (f"<article>{BODY}</article><div id=comments><ol>{thread}</ol></div>",
                 f"<div>{BODY}</div><div id=comments><ol>{thread}</ol></div>",
                 f"<main><div>{BODY}</div><div id=comments><ol>{thread}</ol></div></main>",
                 f"<article>{BODY}</article><aside class=related>{cards}</aside>"):
        assert main_text(page) == BODY_TEXT


@pytest.mark.parametrize("part, stays", [
    (f"<section class='related work'><h2>Related work</h2><p>{LONG}</p></section>", True),
    (f"<div class=share-price><p>{LONG}</p></div>", True), ("<p class=ad-hoc>Made up on the spot.</p>", True),
    ("<div class='related posts'>More: <a href=1>One long title</a> <a href=2>Another title</a></div>", False),
    ("<div class=ad>Cheap shoes, this week only.</div>", False), (f"<div class=comments><p>{LONG}</p></div>", False),
    (f"<nav>{LONG}</nav>", False), ("<div id=share><a href=1>Post</a></div>", False),
])
def test_names_inside_an_article_dont_decide_alone(part, stays):
    text = main_text(f"<article>{BODY}{part}<p>The end.</p></article>")
    assert text.startswith(BODY_TEXT) and text.endswith("The end.")
    assert (len(text.splitlines()) > 5) == stays


def test_broken_pages_take_time_in_proportion():
    """A megabyte of elements that never end, among end tags of others."""
    start = time.process_time()
    assert main_text("<div></span></p></section>x" * 40_000).endswith("x")
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    rows = [(1, "u", None, 0), (1, "u", None, 0), (2, None, "<p>" * 20_000 + "deep", 1), (None, "v", "x " * 300_000, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    got = sorted((str(r["page_id"]), r["n_chars"]) for r in extract(pages).collect())
    assert got == [("1", 0), ("1", 0), ("2", 4), ("None", 599_999)]
    assert extract(pages.limit(0)).count() == 0
