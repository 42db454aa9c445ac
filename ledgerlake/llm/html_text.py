"""Main text of web pages: flat blocks of text, told apart by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

#: Comments, declarations, elements whose content is no markup, and tags with their attributes. A quote counts only after "=".
_ATTRIBUTES = r"(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])" + _ATTRIBUTES + r"(?<=/)>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)(" + _ATTRIBUTES + r")(?:>|\Z)", re.S | re.I)
#: Tags inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Containers of what is no main text, by tag or role, and by words in class and id.
ASIDE_TAGS = frozenset("nav header footer aside form menu button select option dialog head fieldset".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
ASIDE_WORDS = frozenset(
    "nav navbar navigation menu header masthead footer sidebar side aside ad ads advert advertisement advertising adsense sponsor sponsored promo "
    "promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login form search "
    "comment comments respond reply replies discussion disqus share sharing social related recommended breadcrumb breadcrumbs pagination pager "
    "widget toolbar copyright legal disclaimer skip".split())
#: Words before these tell of the state of a layout (has-sidebar, no-comments), not of what an element holds.
STATE_WORDS = frozenset("has have no not with without hide hides show shows".split())
#: Words that as a part of a longer name (legal-news) may tell of a topic or a layout instead.
TOPIC_WORDS = frozenset("ad alert banner copyright disclaimer form header legal notice notices promotion related search share side skip social subscription".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Plain words that side matter must hold to be taken for the main text of a page that has next to none elsewhere, and how many times those elsewhere.
LEAST_WORDS, MANY_TIMES = 20, 10
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Labelled blocks, made up from typical pages. Columns: words, share of words in links, the same two of the block before
#: and of the next one, inside a container of side matter, inside article or main, heading, main text.
LABELLED = """
 6 1.00  0 0.00  5 1.00 1 0 0 0
 2 1.00  2 1.00  2 1.00 1 0 0 0
25 0.00 12 0.00 40 0.00 1 0 0 0
60 0.02 30 0.00 10 0.00 1 1 0 0
 9 0.00 30 0.00 20 0.00 1 1 0 0
80 0.00 60 0.00 70 0.00 1 0 0 0
 4 0.00  0 0.00 12 0.00 1 0 1 0
15 0.10  9 0.00  3 1.00 1 1 1 0
 8 0.00  4 0.00 55 0.00 0 1 1 1
 3 0.00 40 0.00 35 0.00 0 1 1 1
70 0.01  8 0.00 60 0.00 0 1 0 1
12 0.00 60 0.00 45 0.00 0 1 0 1
 2 0.00 30 0.00 20 0.00 0 1 0 1
 1 0.00  8 0.00  0 0.00 0 1 0 1
20 0.40 50 0.00 30 0.00 0 1 0 1
 5 1.00 40 0.00 35 0.00 0 1 0 1
 6 0.00  0 0.00  0 0.00 0 1 0 1
 3 1.00  2 1.00  3 1.00 0 0 0 0
 2 1.00  0 0.00  1 1.00 0 0 0 0
 4 1.00 12 0.00  9 0.00 0 0 0 0
 1 1.00 30 0.00 40 0.00 0 0 0 0
 2 1.00  1 1.00 35 0.00 0 0 0 0
 1 1.00  1 1.00  1 1.00 0 0 0 0
12 0.90 10 0.95 14 1.00 0 0 0 0
 7 0.50  3 1.00  6 0.80 0 0 0 0
 5 0.00  3 1.00  2 1.00 0 0 0 0
 4 0.00  2 0.50  6 1.00 0 0 0 0
10 0.00  5 1.00  4 1.00 0 0 0 0
 6 0.00  4 0.00  3 1.00 0 0 0 0
 8 0.00  2 1.00  7 0.00 0 0 0 0
30 0.00  2 1.00 45 0.00 0 0 0 1
45 0.05 30 0.00 60 0.00 0 0 0 1
90 0.00 70 0.00  4 1.00 0 0 0 1
22 0.00 50 0.00 41 0.02 0 0 0 1
18 0.20 60 0.00 35 0.00 0 0 0 1
 9 0.00 45 0.00 50 0.00 0 0 0 1
 5 0.00 60 0.00 38 0.00 0 0 0 1
 7 0.00  3 1.00 66 0.00 0 0 1 1
 4 0.00 50 0.00 48 0.00 0 0 1 1
25 0.85 40 0.00 30 0.00 0 0 0 0
60 0.00 40 0.00  5 0.00 0 0 0 1
35 0.00 30 0.00  0 0.00 0 0 0 1
24 0.04 22 0.00  8 1.00 0 0 0 1
50 0.00  0 0.00  0 0.00 0 0 0 1
28 0.00  3 0.00 24 0.03 0 0 0 1
 4 0.00  1 1.00 30 0.00 0 0 1 1
 9 0.00 20 0.10 33 0.00 0 0 1 1
 6 0.00  6 1.00  7 0.00 0 1 1 1
 5 0.20  0 0.00  4 0.00 0 1 1 1
 9 1.00  3 1.00  6 1.00 0 1 0 1
40 0.90  2 1.00  5 1.00 0 1 0 1
 3 0.00  2 1.00  2 0.00 0 1 0 1
11 0.00  9 0.00  8 1.00 0 1 0 1
14 0.60 11 0.90 16 0.70 0 1 0 1
33 0.00  6 0.00 10 0.00 0 1 0 1
25 0.00 60 0.00  4 1.00 0 1 0 1
 8 0.00 35 0.00  2 1.00 0 1 0 1
70 0.00 20 0.00  6 1.00 0 1 0 1
17 0.00 44 0.00  1 1.00 0 1 0 1
 2 0.00  5 1.00  3 1.00 0 1 1 1
 4 1.00 12 1.00  9 1.00 0 1 0 1
 1 0.00  3 1.00 28 0.00 0 1 0 1
55 0.00  1 1.00  2 1.00 0 1 0 1
16 0.90  7 1.00  8 0.90 0 1 0 1
10 0.00  8 0.80  5 0.80 0 1 0 1
90 0.00 80 0.00 75 0.00 1 1 0 0
30 0.00  4 0.00 60 0.00 1 0 0 0
45 0.05 30 0.00 50 0.00 1 0 0 0
22 0.00 50 0.00 41 0.02 1 0 0 0
 7 0.00 45 0.00 50 0.00 1 0 1 0
18 0.20 60 0.00 35 0.00 1 1 0 0
60 0.70  5 1.00  8 1.00 0 0 0 0
 3 0.00  0 0.00  8 0.00 0 0 1 1
 2 0.00  4 1.00  7 0.00 0 0 1 1
 4 0.00  2 1.00 12 0.00 0 0 1 1
 8 0.00  3 0.00  9 0.00 0 0 0 1
 9 0.00  8 0.00  0 0.00 0 0 0 1
 6 0.00  4 0.00  5 0.00 0 0 0 1
 7 0.00  6 0.00  0 0.00 0 0 0 1
12 0.00  9 0.00  4 1.00 0 0 0 1
11 0.00  2 0.00 10 0.00 0 0 0 1
 1 0.00 40 0.00 35 0.00 0 0 0 1
 1 0.00 25 0.00  1 0.00 0 0 0 1
 1 0.00  1 0.00 40 0.00 0 0 0 1
 2 0.00 60 0.00 20 0.00 0 0 0 1
"""
FEATURES = 9


@dataclass
class Block:
    """Text between two block tags, with the features of its place."""

    text: str
    words: int
    links: float
    aside: bool
    main: bool
    heading: bool


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if not attributes or tag in ("body", "html", "article", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        for value in "".join(values).lower().split():
            found = re.split(r"[^a-z]+", value)
            if name.lower() == "role":
                if not ASIDE_ROLES.isdisjoint(found):
                    return True
            elif not ASIDE_WORDS.isdisjoint(found) and STATE_WORDS.isdisjoint(found):
                return True
    return False


def _may_wrap(tag: str, attributes: str) -> bool:
    """Whether an element of side matter is one by its class or id only, or a form, and so can be a layout around the main text."""
    roles = {word for name, *values in ATTRIBUTE.findall(attributes) if name.lower() == "role" for word in "".join(values).lower().split()}
    return (tag == "form" or tag not in ASIDE_TAGS) and ASIDE_ROLES.isdisjoint(roles)


def _may_hold_text(tag: str, attributes: str) -> bool:
    """Whether it can be that even if no article or main element lies in it: all that speaks against it is a form or a part of a name."""
    names = [n for name, *values in ATTRIBUTE.findall(attributes) if name.lower() != "role" for n in "".join(values).lower().split()]
    parts = [re.split(r"[^a-z]+", n) for n in names]
    return _may_wrap(tag, attributes) and all(ASIDE_WORDS.isdisjoint(found) or (len(found) > 1 and TOPIC_WORDS.issuperset(ASIDE_WORDS & set(found)))
                                              or not STATE_WORDS.isdisjoint(found) for found in parts)


@dataclass
class Aside:
    """An element of side matter: the number of the one around it, and whether it can be a layout."""

    around: int
    depth: int
    wraps: bool
    holds: bool


def _layout(asides: list[Aside], found: list[Block], within: list[int]) -> set[int]:
    """Elements of side matter that hold the main text of a page without article or main: from outside in, those with nearly all plain words."""
    own, inner = [0.0] * (len(asides) + 1), [[] for _ in range(len(asides) + 1)]  # the last entry is the page
    for block, i in zip(found, within):
        own[i] += block.words * (1 - block.links)
    total = own[:]
    for i in reversed(range(len(asides))):
        total[asides[i].around] += total[i]
        if asides[i].holds:
            inner[asides[i].around].append(i)
    at, layout, seen = -1, set(), own[-1]
    while inner[at]:
        at = max(inner[at], key=total.__getitem__)
        if total[at] < LEAST_WORDS or total[at] <= MANY_TIMES * seen:
            break
        layout.add(at)
        seen += own[at]
    return layout


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Tags left open end with the element around them.

    Elements that look like side matter by their class, or that were never
    closed, but hold the article or main element that lies in the fewest of
    them, are layout, not side matter. Without such an element, those are that
    hold nearly all the text.
    """
    found: list[Block] = []
    within: list[int] = []  # for each block, the innermost element of side matter around it; -1 for none
    asides: list[Aside] = []
    stack: list[tuple[str, int]] = []
    places: dict[str, list[int]] = {}  # where each tag is on the stack
    solid: list[int] = []  # where tags are that are not inline
    text: list[str] = []
    aside, article = -1, None
    linked = main = heading = 0
    linked_words = 0

    def close() -> None:
        nonlocal linked_words
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            n = whole.count(" ") + 1
            found.append(Block(whole, n, min(1.0, linked_words / n), aside >= 0, main > 0, heading > 0))
            within.append(aside)
        text.clear()
        linked_words = 0

    def leave(closed: bool) -> None:
        nonlocal linked, main, heading, aside
        tag, number = stack.pop()
        places[tag].pop()
        if tag not in INLINE:
            solid.pop()
        linked -= tag == "a"
        if number >= 0:
            aside = asides[number].around
            if not closed:
                asides[number].wraps = asides[number].holds = True
        main -= tag in MAIN_TAGS
        heading -= tag[:1] == "h" and tag[1:].isdigit()

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
            if linked:
                linked_words += len(text[-1].split())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            text.append(" ")
        if m[2]:
            if places.get(tag) and (tag not in INLINE or not solid or solid[-1] < places[tag][-1]):
                depth = places[tag][-1]
                while len(stack) > depth + 1:
                    leave(False)
                leave(True)
        elif tag not in VOID and not m[4].endswith("/"):
            if stack and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1][0] == tag:
                leave(True)
            number = -1
            if _is_aside(tag, m[4]):
                number = len(asides)
                asides.append(Aside(aside, asides[aside].depth + 1 if aside >= 0 else 1, _may_wrap(tag, m[4]), _may_hold_text(tag, m[4])))
                aside = number
            places.setdefault(tag, []).append(len(stack))
            if tag not in INLINE:
                solid.append(len(stack))
            stack.append((tag, number))
            linked += tag == "a"
            if tag in MAIN_TAGS and (article is None or (aside >= 0 and asides[aside].depth) < (article >= 0 and asides[article].depth)):
                article = aside
            main += tag in MAIN_TAGS
            heading += tag[:1] == "h" and tag[1:].isdigit()
    text.append(page[at:])
    close()
    while stack:
        leave(False)

    layout: set[int] = set()
    if article is None:
        layout = _layout(asides, found, within)
    else:
        while article >= 0:
            layout.add(article)
            article = asides[article].around
        if not all(asides[i].wraps for i in layout):
            layout = set()
    apart = [False] * (len(asides) + 1)
    for i, element in enumerate(asides):
        apart[i] = i not in layout or apart[element.around]
    for block, i in zip(found, within):
        block.aside = apart[i]
    return found


def features(found: list[Block]) -> np.ndarray:
    """A row for each block: its word count and link density, those of its neighbours, and its place."""
    size = np.array([(0, 0.0), *((b.words, b.links) for b in found), (0, 0.0)], float)
    place = np.array([(b.aside, b.main, b.heading) for b in found], float).reshape(-1, 3)
    return np.hstack([size[1:-1], size[:-2], size[2:], place])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree: a label, or (feature, threshold, tree of rows up to it, tree of rows over it)."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= cut
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, f, float(cut)))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, f, cut = best
    low = rows[:, f] <= cut
    return f, cut, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def train(labelled: str = LABELLED):
    """The tree for a table of labelled blocks."""
    table = np.array([line.split() for line in labelled.strip().splitlines()], float)
    return grow(table[:, :FEATURES], table[:, FEATURES])


def is_main(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        f, cut, low, high = tree
        tree = low if row[f] <= cut else high
    return tree


def main_text(page: str | None, tree) -> str:
    """The blocks that the tree takes for main text, with an empty line between them."""
    found = blocks(page or "")
    return "\n\n".join(b.text for b, row in zip(found, features(found)) if is_main(tree, row)) if found else ""


def extract(page: Column, tree=None) -> Column:
    """The main text of each whole page; empty for null and for pages without one."""
    tree = train() if tree is None else tree

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(p.as_py(), tree) for p in batch], pa.string())

    return texts(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
