"""The main text of web pages, found by tag-path ratios.

Text that belongs together sits under the same path of tags, such as
body/div/p.  For each path the text length and the punctuation per text node are
summed up over the page; the two ratios are smoothed over neighbouring nodes, fused
by multiplication and compared with the page's mean.  Paths above it hold prose.

The article is the element around the prose: the innermost one that has most of it, and from there outwards
as long as more prose comes in than other text, or to the end of an ``article`` or ``main`` element.  Its headings, lists
and short paragraphs belong to the text too.  Menus, forms and the like are left out by their element, and
adverts, notices and reader comments inside the article by the name that their element bears.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Attributes as browsers read them: a quote inside an unquoted value is part of it, and a stray one begins a name.
_VALUE = r"""\s*+=\s*+("[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+)(?:>|\Z)",
    re.S | re.I)
_ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+){_VALUE}", re.S)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var td th".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset("p li dt dd blockquote pre figcaption caption tr".split())
_ENDS_PARAGRAPH = _PROSE | frozenset("div ul ol table section article footer header aside nav form".split())
# Elements of what surrounds an article, and names that such elements bear, alone or before others or words for parts of a page.
_AROUND = frozenset("nav footer aside form head button select dialog menu".split())
_NAME = (
    "(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
    "newsletter|subscribe|subscription|signup|login|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|"
    "respond|reply|replies|share|sharing|social|related|recommended|widget|search|pagination|toolbar|complementary|contentinfo)")
_PART = r"(?:area|bar|block|box|container|form|items?|links?|list|posts?|section|thread|wrap|wrapper|\d+)"
_AROUND_NAME = re.compile(rf"{_NAME}(?:[-_](?:{_NAME}|{_PART}))*", re.I)

#: A path holds prose if its fused ratio reaches this share of the page's mean, and the innermost element that has this share of
#: the prose is where the article is looked for.
LEAST_RATIO, MOST_PROSE = 0.5, 0.8


@dataclass
class _Element:
    tag: str
    above: int
    path: int
    in_article: bool
    around: bool  # by its element or that of one above
    named: bool  # the same by name


@dataclass
class _Block:
    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _bears_name(tag: str, attributes: str) -> bool:
    """Whether class, id or role name something that surrounds an article; headings and paragraphs are named after what they say."""
    if not attributes or tag in _PROSE or tag in ("html", "body", "main"):
        return False
    names = [value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")]
    return any(_AROUND_NAME.fullmatch(x) for name in names for x in name.split())


def _blocks(html: str) -> tuple[list[_Element], list[_Block]]:
    """The page's elements, and its text by the block that holds it, in page order."""
    elements = [_Element("", 0, 0, False, False, False)]
    paths: dict[tuple[int, str], int] = {}
    open_, times, blocks, links, done = [0], {"": 1}, [_Block(0)], 0, 0

    def text(part: str) -> None:
        if part:
            blocks[-1].parts.append(part)
            blocks[-1].linked += len(part) if links else 0

    def close() -> str:
        tag = elements[open_.pop()].tag
        times[tag] -= 1
        return tag

    for found in _TOKEN.finditer(html):
        text(html[done: found.start()])
        done = found.end()
        if not found[3]:
            continue
        tag, closes = found[3].lower(), bool(found[2])
        named = not closes and _bears_name(tag, found[4])
        if tag in _INLINE or tag in _VOID:
            if tag == "a":
                links = 0 if closes else 1
            if tag in ("br", "hr", "td", "th", "img"):
                blocks[-1].parts.append(" ")
            if tag in _VOID or not named and not times.get(tag):
                continue
        if closes:
            while times.get(tag) and close() != tag:
                pass
        else:
            if tag in _ENDS_PARAGRAPH and (elements[open_[-1]].tag in _HEADINGS | {"p"} or tag == elements[open_[-1]].tag == "li"):
                close()  # a paragraph ends where the next block begins
            up = elements[open_[-1]]
            elements.append(_Element(
                tag, open_[-1], paths.setdefault((up.path, tag), len(paths) + 1), up.in_article or tag in ("article", "main"),
                up.around or tag in _AROUND or tag == "header" and not up.in_article, up.named or named))
            open_.append(len(elements) - 1)
            times[tag] = times.get(tag, 0) + 1
        blocks.append(_Block(open_[-1]))
    text(html[done:])
    return elements, blocks


def _prose(path: np.ndarray, texts: list[str]) -> np.ndarray:
    """Which texts lie under a path that holds prose, given the path of each."""
    size = np.array([len(x) for x in texts], float)
    marks = np.array([sum(map(x.count, ".,;:!?。、")) for x in texts], float)
    number = np.unique(path, return_inverse=True)[1]
    count = np.bincount(number)
    node = np.stack([np.bincount(number, size) / count, (1 + np.bincount(number, marks)) / count], axis=1)[number]
    around = np.pad(node, ((1, 1), (0, 0)), mode="edge")
    fused = ((around[:-2] + 2 * node + around[2:]) / 4).prod(axis=1)
    by_path = np.zeros(len(count), bool)
    by_path[number[fused >= LEAST_RATIO * np.average(fused, weights=size)]] = True
    return by_path[number]


def _article(elements: list[_Element], at: list[int], size: np.ndarray, prose: np.ndarray) -> int:
    """The element that holds the article, given the element and length of each text."""
    inside = np.zeros((len(elements), 2))  # all text, and prose
    np.add.at(inside, at, np.stack([size, size * prose], axis=1))
    for i in range(len(elements) - 1, 0, -1):  # elements come after those around them
        inside[elements[i].above] += inside[i]
    body = max(i for i, e in enumerate(elements) if inside[i, 1] >= MOST_PROSE * inside[0, 1] and e.tag not in _PROSE)
    while elements[elements[body].above].in_article:
        body = elements[body].above
    while body and not elements[body].in_article:
        more, more_prose = inside[elements[body].above] - inside[body]
        if more and more_prose < more / 2:
            break
        body = elements[body].above
    return body


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if there is none.

    Time and memory grow in proportion to the page, however deeply its elements are nested; elements that are never closed end with the
    page, and ends without a beginning count for nothing.
    """
    elements, blocks = _blocks(html)
    kept = []
    for block in blocks:
        if block.parts and not elements[block.element].around:
            words = " ".join(unescape("".join(block.parts)).split())
            if words:
                kept.append((block.element, words, block.linked > len(words) * 2 / 3 and elements[block.element].tag != "p"))
    others = [x for x in kept if not elements[x[0]].named]
    if 20 * sum(len(x[1]) for x in others) > sum(len(x[1]) for x in kept):
        kept = others  # otherwise the page names everything so, and names tell nothing
    if not kept:
        return ""
    at, texts = [e for e, *_ in kept], [words for _, words, _ in kept]
    size = np.array([len(x) * (not links) for _, x, links in kept], float)
    body = _article(elements, at, size, _prose(np.array([elements[e].path for e in at]), texts))
    whole_page = elements[body].tag in ("", "html", "body")  # then menus can stand in it too, but no menu is a heading
    inside = [False] * len(elements)
    for i, e in enumerate(elements):
        inside[i] = i == body or i > 0 and inside[e.above]

    def belongs(e: int, links: bool) -> bool:
        if inside[e]:
            return not links or not whole_page or elements[e].tag in _HEADINGS
        return not links and elements[e].tag == "h1" and e < body

    return "\n".join(words for e, words, links in kept if belongs(e, links))


def extracted(html: Column) -> Column:
    """``main_text`` of a column; null counts as an empty page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(html, F.lit("")))
