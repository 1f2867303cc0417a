"""Main text of web pages by the distribution of text over lines.

A page is cut into lines at block tags. Menus, forms, scripts and other parts that
their tags or class names mark as not being the article leave blank lines. Text
lengths are summed over a sliding window of lines: where the sum rises from zero
text surges, and where it falls back to zero it dives. The article is the text
between a surge and a dive, chosen by whether the page marks it, or else by length.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# A stretch of text with at least this share of the longest one's length is kept with it,
# and so is all text between such stretches.
NEAR_LONGEST = 0.25

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>])"
    r".*?(?:</\1\s*+>|\Z)|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav header footer aside form menu dialog button".split())
ARTICLE = frozenset("article main".split())
FRAMES = frozenset("html body article main h1 h2 h3 h4 p".split())
ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))",
                       re.I)
# Parts of class names, ids and roles that mark what is not the article.
OTHER = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|sidebar|side|menu|nav\w*|breadcrumbs?"
    r"|cookies?|notice|notices|consent|gdpr|popup|modal|overlay|newsletter|subscribe|signup|login"
    r"|share|sharing|social|related|recommended|comments?|commentlist|discussion|respond|replies"
    r"|disqus|footer|masthead|topbar|toolbar|search|copyright|widget|alert)(?![a-z])", re.I)

# Class names that tell what an element has around or inside it, not what it is.
STATE = re.compile(r"(?<![\w-])(?:has|with|without|no)[-_][\w-]*", re.I)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The input with one more column: the article's text, empty if there is none.

    White space inside a block becomes one space and blocks are joined by one space.
    Character references are decoded. Null pages count as empty. Rows stay as they are,
    repeated or not; a column named like ``text_col`` is replaced.
    """
    @F.pandas_udf("string")
    def article(column):
        return column.map(lambda page: main_text(page or ""))

    return pages.withColumn(text_col, article(F.col(html_col).cast("string")))


class Element:
    """An element from one of the page's tags to another, by their places."""

    __slots__ = ("name", "start", "end", "parent", "closed", "other")

    def __init__(self, name: str, start: int, end: int, parent: Element | None, other: bool):
        self.name, self.start, self.end, self.parent, self.other = name, start, end, parent, other
        self.closed = False  # by a tag of its own


def page_elements(tags: list[re.Match]) -> list[Element]:
    """All elements, the page itself first. Those without a closing tag end with what holds them."""
    root = Element("", -1, len(tags), None, False)
    found, path, blocks = [root], [root], [0]
    places: dict[str, list[int]] = defaultdict(list)  # depths of the open elements of a name

    def leave(depth: int, at: int) -> None:
        while len(path) > depth:
            element = path.pop()
            element.end = at
            places[element.name].pop()
            if blocks[-1] == len(path):
                blocks.pop()

    for at, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not name or name in VOID:
            continue
        if tag[2]:
            if places[name] and (name not in INLINE or places[name][-1] > blocks[-1]):
                path[places[name][-1]].closed = True
                leave(places[name][-1], at)
            continue
        if name not in INLINE:
            if path[blocks[-1]].name == "p":  # a paragraph holds no blocks
                leave(blocks[-1], at)
            blocks.append(len(path))
        places[name].append(len(path))
        path.append(Element(name, at, len(tags), path[-1], name in ASIDE or marked_other(name, tag[4])))
        found.append(path[-1])
    return found


def left_out(page: str, tags: list[re.Match]) -> dict[int, Element]:
    """Elements that are not the article, by the place of their first tag.

    Forms and elements marked by their names stay if they hold a main element or an
    article, or most of the text of a page without these. Teasers and comments may be
    article elements too, so an article counts only if it isn't short beside the others
    and the unmarked text.
    """
    elements = page_elements(tags)
    others = [e for e in elements if e.other and (e.closed or e.name == "footer")]
    if not others:
        return {}
    edges = [0, *(x for tag in tags for x in tag.span()), len(page)]
    before = [0, *accumulate(len("".join(page[a:z].split())) for a, z in zip(edges[::2], edges[1::2]))]

    def size(element: Element) -> int:
        return before[element.end + 1] - before[element.start + 1]

    unmarked, end = before[-1], -1
    for element in others:
        if element.start > end:
            unmarked, end = unmarked - size(element), element.end
    articles = [e for e in elements if e.name in ARTICLE]
    least = NEAR_LONGEST * max([unmarked, *(size(e) for e in articles if e.name == "article")])
    starts = [e.start for e in articles if e.name == "main" or size(e) >= least]

    def holds_article(element: Element) -> bool:
        if element.name in ASIDE and element.name != "form":
            return False
        if starts:
            return bisect(starts, element.start) < bisect(starts, element.end)
        return 2 * size(element) > before[-1]

    return {e.start: e for e in others if not holds_article(e)}


def page_lines(page: str) -> Iterator[tuple[str, bool]]:
    """``(text, inside an article element)`` for each line.

    Parts that are left out leave blank lines, unless the text before and after them lies
    in the element that held them.
    """
    tags = list(MARKUP.finditer(page))
    skipped = left_out(page, tags)
    text, at, depth, place = [], 0, 0, 0
    last, gap = -1, None  # place of the last text; first and last place in what held the parts since
    while place <= len(tags):
        tag = tags[place] if place < len(tags) else None
        piece = page[at:tag.start() if tag else len(page)]
        if piece and not piece.isspace():
            if gap and not depth and not gap[0] < last <= place <= gap[1]:
                yield from [("", False)] * WINDOW
            last, gap = place, None
        text.append(piece)
        if not tag:
            break
        at, name, part = tag.end(), (tag[3] or "").lower(), skipped.get(place)
        place += 1
        if part:
            line = "".join(text)
            if line.strip():
                yield line, depth > 0
            text, holder = [], part.parent
            gap = gap or (holder.start, holder.end)
            gap = max(gap[0], holder.start), min(gap[1], holder.end)
            place = part.end + part.closed
            if part.end < len(tags):
                at = tags[part.end].end() if part.closed else tags[part.end].start()
            else:
                at = len(page)
        elif name and name not in INLINE:
            yield "".join(text), depth > 0
            text = []
            if name in ARTICLE:
                depth = max(0, depth + (-1 if tag[2] else 1))
                yield from [("", False)] * WINDOW
    yield "".join(text), depth > 0


def marked_other(name: str, attributes: str | None) -> bool:
    if not attributes or name in FRAMES or name in INLINE:  # words of a sentence stay
        return False
    return any(OTHER.search(STATE.sub("", m[1] or m[2] or m[3] or ""))
               for m in ATTRIBUTE.finditer(attributes))


def main_text(page: str) -> str:
    lines = [(" ".join(html.unescape(text).split()), inside) for text, inside in page_lines(page)]
    sizes = np.array([len(text) for text, _ in lines])
    sums = np.convolve(sizes, np.ones(WINDOW, np.int64))  # text in a line and those just before it
    flow = np.concatenate([[0], sums > 0, [0]])
    surges = np.flatnonzero(np.diff(flow) > 0)
    dives = np.flatnonzero(np.diff(flow) < 0)
    runs = [lines[a:z] for a, z in zip(surges, dives)]
    if any(inside and text for text, inside in lines):
        runs = [run for run in runs if any(inside and text for text, inside in run)]
    else:
        lengths = [sum(len(text) for text, _ in run) for run in runs]
        long = [i for i, n in enumerate(lengths) if n >= NEAR_LONGEST * max(lengths)]
        runs = runs[long[0]:long[-1] + 1] if long else []
    return " ".join(text for run in runs for text, _ in run if text)
