"""Main text of web pages by composite text density.

A page becomes a tree of elements. An element's density is its characters
outside links for each tag below it. Articles are runs of dense paragraphs, so
the element whose children's densities have the largest sum is the core of the
article. The lowest density on its path to the body is the threshold at which
other parts along that path belong to the article too.

Parts whose tag, role, class or id tells of navigation, notices or readers'
comments are left out first. Such names also occur on wrappers around the whole
page ("has-sidebar"), so a part that holds the article or most of the page's text is
judged by its density like any other. Inside an article element a class or id
never decides alone: a part named only like an advert or notice has to be
denser than the article, and one whose name has other words too ("related
work") goes only when most of it is links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickweave.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others start and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset("h1 h2 h3".split())
NEVER_TEXT = frozenset("""title script style noscript template button select textarea iframe object svg canvas
    audio video""".split())
SIDE_TAGS = frozenset("nav footer aside menu dialog".split())
# Roles and words of class or id that mark parts around an article.
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
SIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    consent cookie cookies footer masthead menu modal nav navbar navigation newsletter notice
    notices popup promo promoted promotion related share sharing sidebar signup social sponsor sponsored
    subscribe toolbar""".split())
# Readers' comments can outweigh the article, and each may be an article element.
COMMENT_WORDS = frozenset("comment comments disqus".split())
# What an element's names say about it.
PLAIN, WRAPPER_OR_SIDE, SIDE, COMMENTS, LIKE_A_SIDE, PARTLY_LIKE_A_SIDE = range(6)
DENSER = 2  # how much denser than its article a part named like an advert has to be
# A start tag that ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}


def _words(attrs: dict[str, str | None]) -> set[str]:
    """The words of an element's class and id."""
    return set(re.split(r"[^a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower()))


class Page(HTMLParser):
    """The elements of a page in page order, and its text in blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["body"], [-1]
        self.never = [False]   # is or lies in an element that never holds page text
        self.named = [PLAIN]
        self.linked = [False]
        self.article = [False]  # an article or main element that is no comment
        self.frame = [0]       # the article or main element that it is or lies in
        self.open = [0]
        self.n_open: Counter[str] = Counter()  # by tag, so that stray end tags cost nothing
        self.block = 0
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.feed(html)
        self.close()
        self.side = self._sides()  # is or lies in a part that is no article text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag not in INLINE:
            self.block += 1
            self._end("p", stop=("article", "div", "section", "td", "li", "blockquote"))
            for kind in ENDS.get(tag, ()):
                self._end(kind, stop=("table", "ul", "ol", "dl", "select"))
        if tag in VOID:
            if tag == "br":
                self.texts.append((self.open[-1], self.block, " "))
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        values = dict(attrs)
        self.never.append(self.never[self.open[-1]] or tag in NEVER_TEXT or "hidden" in values)
        self.named.append(self._named(tag, values))
        self.linked.append(self.linked[self.open[-1]] or tag == "a")
        framing = tag in ("article", "main")
        self.article.append(framing and not self.never[-1] and not COMMENT_WORDS & _words(values))
        self.frame.append(len(self.tags) - 1 if framing else self.frame[self.open[-1]])
        self.open.append(len(self.tags) - 1)
        self.n_open[tag] += 1

    def _named(self, tag: str, attrs: dict[str, str | None]) -> int:
        words = _words(attrs)
        if tag in SIDE_TAGS or (attrs.get("role") or "").lower() in SIDE_ROLES:
            return SIDE
        if tag in ("article", "main"):
            return PLAIN
        if words & COMMENT_WORDS:
            return COMMENTS
        # An article's own header holds its title.
        header = (tag == "header" or "header" in words) and not self.frame[self.open[-1]]
        if header or tag == "form":
            return WRAPPER_OR_SIDE
        if tag == "header" or not words & SIDE_WORDS:
            return PLAIN
        if not self.frame[self.open[-1]]:
            return WRAPPER_OR_SIDE
        return LIKE_A_SIDE if words - {""} <= SIDE_WORDS else PARTLY_LIKE_A_SIDE

    def _around(self, i: int) -> set[int]:
        """The elements that an element lies in."""
        out = set()
        while i > 0:
            i = self.parents[i]
            out.add(i)
        return out

    def _sides(self) -> list[bool]:
        """Each element's ``side``: names count unless the element is a wrapper around the article."""
        n = len(self.tags)
        chars, links, tags = [0] * n, [0] * n, [1] * n  # outside links, in links, elements
        for i, _, text in self.texts:
            (links if self.linked[i] else chars)[i] += len(text.strip())
        for i in range(n - 1, 0, -1):
            for counts in (chars, links, tags):
                counts[self.parents[i]] += counts[i]
        # The longest article or main element, and the page's title.
        article = max((i for i in range(n) if self.article[i]), key=chars.__getitem__, default=0)
        title = next((i for i in range(n) if self.tags[i] == "h1" and not self.never[i]), 0)
        around, titled = self._around(article), self._around(title)

        def sides(named: list[int]) -> list[bool]:
            side = [False]
            for i in range(1, n):
                up = self.parents[i]
                frame = self.frame[up]
                most = 2 * chars[i] > chars[frame]
                judged_by_density = (
                    named[i] == PLAIN
                    or named[i] == WRAPPER_OR_SIDE and (most or i in around)
                    or named[i] == LIKE_A_SIDE and (
                        most or i in around or chars[i] * tags[frame] >= DENSER * chars[frame] * tags[i] > 0)
                    or named[i] == PARTLY_LIKE_A_SIDE and chars[i] >= links[i]
                    or named[i] == SIDE and most and (i in around or not article)
                    or named[i] == COMMENTS and (i in around or most and i in titled))
                side.append(side[up] or self.never[i] or not judged_by_density)
            return side

        side = sides(self.named)
        if all(side[i] or self.linked[i] or not text.strip() for i, _, text in self.texts):
            # Nothing is left beside the comments, so they are none.
            side = sides([WRAPPER_OR_SIDE if name == COMMENTS else name for name in self.named])
        return side

    def _end(self, tag: str, stop: tuple[str, ...] = ()) -> None:
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name == tag:
                self.n_open.subtract(self.tags[i] for i in self.open[at:])
                del self.open[at:]
                return
            if name in stop or (tag in INLINE and name not in INLINE):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self.never[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))


def article_elements(page: Page) -> list[bool]:
    """For each element, whether its text belongs to the article."""
    n = len(page.tags)
    chars, tags, own = [0] * n, [0] * n, [0] * n
    for i, _, text in page.texts:
        if not page.linked[i] and not page.side[i]:
            own[i] += len(text.strip())
    for i in range(n - 1, -1, -1):
        chars[i] += own[i]
        if i and not page.side[i]:
            chars[page.parents[i]] += chars[i]
            tags[page.parents[i]] += tags[i] + 1
    density = [c / max(1, t) for c, t in zip(chars, tags)]
    total = [float(c) for c in own]  # text outside any child counts as one
    for i in range(1, n):
        if not page.side[i]:
            total[page.parents[i]] += density[i]
    # Inline elements are parts of their block; the first of equals is the outer one.
    core = max((i for i in range(n) if page.tags[i] not in INLINE and not page.side[i]), key=lambda i: total[i])
    path = [core]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    # An article element around the core bounds the article.
    frame = next((i for i in path if page.tags[i] in ("article", "main")), None)
    inside = [False] * n
    if frame is not None:
        inside[frame] = True
    else:
        inside[core] = True
        on_path = set(path)
        for i in range(1, n):
            if page.parents[i] in on_path and i not in on_path and page.parents[i] != core:
                inside[i] = density[i] >= threshold or page.tags[i] in HEADINGS
        for i in path[1:]:
            if own[i] >= threshold:  # text that stands beside the core without an element
                inside[i] = True
                break
    for i in range(1, n):
        inside[i] = (inside[i] or inside[page.parents[i]]) and not page.side[i]
    return inside


def main_text(html: str | None) -> str:
    """The article's blocks, one a line. Empty for a page without text."""
    if not html:
        return ""
    page = Page(html)
    inside = article_elements(page)
    blocks: dict[int, list[str]] = {}
    for i, block, text in page.texts:
        if inside[i]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    White space inside a block becomes one space, and blocks follow in page
    order, one a line. Null and empty pages, and pages without an article,
    have an empty text. Other columns are ignored.
    """
    return pages.select("page_id", "url", _main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def html_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, data_dir, "pages"))
