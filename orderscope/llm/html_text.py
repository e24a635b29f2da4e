"""Main text of web pages by tag-path ratios.

Text nodes are grouped by the path of tags from the root to them. Each path gets
its mean text length and mean punctuation per node, each counted up to what a full
paragraph has; both are smoothed over neighbouring paths and multiplied, and paths above
a threshold are content. What stands in the same section as a content path belongs to
it, so headings and short paragraphs stay; without an article or main element, the
section is the smallest one around all content and headings. Menus, headers, footers, side bars, notices, adverts, forms and
reader comments are left out first, by tag or by the names in their class and id, unless
the article itself turns out to be in them.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from orderscope.llm.shared import computed

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags inside a line of text: they neither end a block nor count in a path.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is no part of the page's own.
UNREAD = frozenset("head script style noscript template iframe object svg canvas button select textarea dialog".split())
OUTSIDE = frozenset("nav header footer aside form menu".split())
_BLOCK = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|side-?bar|"
          r"complementary|notices?|alert|cookies?|consent|gdpr|comments?|disqus|replies|respond|social|share|sharing|related|"
          r"newsletter|subscribe|subscription|popup|modal|search|login|signup|contentinfo)")
#: Whole names in a class, id or role that mark an element as not part of the article.
#: Names that only contain such a word, as in has-sidebar or comments-open, do not.
MARKS = re.compile(
    rf"(?<!\S)(?:(?:site|main|top|bottom|left|right|primary|secondary|global|mobile|user|reader|google|more)[_-]+)?{_BLOCK}"
    rf"(?:[_-]+(?:{_BLOCK}|wrap|wrapper|container|inner|box|bar|area|block|section|list|links?|buttons?|icons?|form|widget|"
    r"unit|slot|posts|articles|stories|content|thread|\d+))*(?!\S)", re.I)
#: Starting one of these ends an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr main menu nav ol p pre section table ul".split())
#: Elements inside more others than this become neighbours, as in browsers.
DEEPEST = 512
#: Starting one of these ends an open one, unless a list or table was opened since.
ENDS_ITEM = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}
#: A path is content from this share of the best path's score.
THRESHOLD = 0.2
#: Characters and punctuation marks of a full paragraph. What a block has beyond them does
#: not count, so one long block cannot outweigh the others.
FULL_LENGTH, FULL_MARKS = 200, 4
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Open(NamedTuple):
    """An open element: whether its text is read, and the numbers of the innermost marked
    element and of the innermost article or main element around its text."""

    tag: str
    unread: bool = False
    mark: int | None = None
    article: int | None = None


class _Blocks(HTMLParser):
    """Collects the path of every block and its pieces of text, each with the numbers of the
    marked element and the article it is in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        #: Tag and surrounding marked element of each marked element.
        self.marked: list[tuple[str, int | None]] = []
        self.articles = 0
        self.blocks: list[tuple[tuple[str, ...], list[tuple[str, int | None, int | None]]]] = []
        self.text: list[tuple[str, int | None, int | None]] = []

    def parse_html_declaration(self, i: int) -> int:
        # Marked sections have no meaning in HTML; browsers skip them like comments.
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def end_block(self) -> None:
        if not any(data.strip() for data, _, _ in self.text):
            self.text = []
            return
        path = tuple(x.tag for x in self.open if x.tag not in INLINE)
        self.blocks.append((path, self.text))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in ENDS_P and any(x.tag == "p" for x in self.open):
            self.close_tag("p")
        for i in range(len(self.open) - 1, -1, -1) if tag in ENDS_ITEM else ():
            if self.open[i].tag in ENDS_ITEM[tag]:
                del self.open[i:]
            elif self.open[i].tag in ("ul", "ol", "dl", "table"):
                break
        if tag in VOID:
            return
        words = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        _, unread, mark, article = self.open[-1] if self.open else _Open("")
        if tag in OUTSIDE or tag not in ("html", "body") and any(MARKS.search(v) for v in words.values()):
            self.marked.append((tag, mark))
            mark = len(self.marked) - 1
        if tag in ("article", "main"):
            self.articles += 1
            article = self.articles
        del self.open[DEEPEST:]
        self.open.append(_Open(tag, unread or tag in UNREAD or "hidden" in words, mark, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def close_tag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                kept = [x for x in self.open[i + 1:] if tag == "p" and x.tag in INLINE]
                self.open[i:] = kept
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_tag(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].unread):
            _, _, mark, article = self.open[-1] if self.open else _Open("")
            self.text.append((data, mark, article))

    def page_blocks(self) -> list[tuple[tuple[str, ...], str]]:
        """Blocks outside marked elements. A marked element stays if it holds the page's
        longest article or main element or, on pages without these, over half of the text
        (menus excepted); marked elements inside it are judged on their own."""
        sizes, articles = Counter(), Counter()
        for data, mark, article in (piece for _, pieces in self.blocks for piece in pieces):
            if size := len(data.strip()):
                sizes[mark] += size
                if article:
                    articles[mark, article if mark is not None else None] += size
        if articles:
            stays = max(articles, key=lambda x: (articles[x], x[0] is None))[0]
        else:
            stays = next((m for m, n in sizes.items() if 2 * n > sizes.total()), None)
            stays = None if stays is not None and self.marked[stays][0] in ("nav", "menu") else stays
        kept = {None}
        while stays is not None:
            kept.add(stays)
            stays = self.marked[stays][1]
        texts = ((path, " ".join("".join(data for data, mark, _ in pieces if mark in kept).split())) for path, pieces in self.blocks)
        return [(path, text) for path, text in texts if text]


def _smooth(values: list[float]) -> list[float]:
    """Each value with a quarter of its neighbours'."""
    padded = [0.0, *values, 0.0]
    return [v + (a + b) / 4 for a, v, b in zip(padded, values, padded[2:])]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by a space; empty if there is none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    paths: dict[tuple[str, ...], list[float]] = {}
    blocks = page.page_blocks()
    for path, text in blocks:
        total = paths.setdefault(path, [0, 0, 0])
        total[0] += 1
        total[1] += min(len(text), FULL_LENGTH)
        total[2] += min(sum(map(text.count, ".,;:!?")), FULL_MARKS)
    if not paths:
        return ""
    lengths = _smooth([n_chars / n for n, n_chars, _ in paths.values()])
    marks = _smooth([n_marks / n for n, _, n_marks in paths.values()])
    scores = [a * (1 + b) for a, b in zip(lengths, marks)]
    content = {path for path, score in zip(paths, scores) if score >= THRESHOLD * max(scores)}
    sections = {_section(path) for path in content}
    if not any(tag in ("article", "main") for path in content for tag in path):
        sections |= {_section(path) for path in paths if not HEADINGS.isdisjoint(path)}
        sections = {tuple(os.path.commonprefix(list(sections)))}
    return " ".join(text for path, text in blocks if any(path[:len(s)] == s for s in sections))


def _section(path: tuple[str, ...]) -> tuple[str, ...]:
    """What holds a path's block: its article or main element, or else its parent."""
    for i, tag in enumerate(path):
        if tag in ("article", "main"):
            return path[:i + 1]
    return path[:-1] if len(path) > 1 and path[-1] not in ("html", "body") else path


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``into``; null and empty
    pages give an empty text."""
    return computed(pages, html, into, pa.string(), lambda: main_text)
