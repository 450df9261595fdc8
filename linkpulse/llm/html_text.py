"""Main text of web pages: a minimum cut separates its blocks from boilerplate.

A page is a sequence of text blocks. How likely each is to be content becomes
its capacity from the source or to the sink; blocks that are neighbours in the
text or in the document tree are tied together. The cheapest cut labels them.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.session import ship_package

#: Pages that the block classifier is trained on, at most about so many.
TRAINING_PAGES = 2000
#: Log-odds that markup naming a part of the page adds, and the most that the rest of a block's features add.
CUE, MOST = 4.0, 3.0
#: Ties between neighbours in the text, and between neighbours with the same parent.
NEXT, SIBLING = 0.5, 0.7

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|noscript|template|svg|title|iframe|object|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>""",
    re.S | re.I,
)
#: A whole attribute, so that words in its value aren't taken for names.
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Attributes whose value names a part of the page.
NAMING = {"class", "id", "role", "itemprop"}
#: Elements that don't end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in names of classes and roles, of parts that aren't the main text.
OTHER_TAGS = set("nav footer aside form menu dialog header head".split())
_OTHER = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|complementary|consent|cookies?|dialog|disqus|foot(?:er)?|gdpr|"
    r"head(?:er)?|legal|login|masthead|menus?|modal|nav\w*|newsletter|notices?|notification|pag(?:er|ination)|popup|promo\w*|recommend\w*|"
    r"related|replies|respond|search|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widget)(?:$|[^a-z])"
)
OTHER_WORDS = re.compile(rf"(?:^|[^a-z]){_OTHER}")
#: Names of parts inside the main text that don't belong to it, such as "ad" and "related-posts". Only the whole
#: name counts there: headings give their own words to what they head, as in "entry-header" or "search-algorithms".
_INSIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|menus?|nav|navigation|newsletter|pag(?:er|ination)|popup|promo\w*|"
    r"recommend\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
)
_PLAIN = r"(?:area|bar|block|box|buttons?|container|form|icons?|inner|items?|label|links?|list|outer|posts?|section|slot|top|bottom|unit|wrap|wrapper)"
INSIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLAIN}[-_]+)*{_INSIDE}(?:[-_]+(?:{_INSIDE}|{_PLAIN}|\d+))*(?!\S)")
#: Names that say which parts an element has or lacks, not which it is: "with-sidebar", "no-right-sidebar".
HAS_WORDS = re.compile(rf"(?<![a-z])(?:has|no|with|without)[-_]+(?:[a-z0-9]+[-_]+){{0,2}}?{_OTHER}")
#: Names such as "sidebar-left", which a sidebar may have, or else what holds it and the main text.
SIDE_WORDS = re.compile(r"(?<!\S)(?!side(?:bar)?(?!\S))(?:\S*[^a-z\s])?side(?:bar)?(?![a-z])\S*")
MAIN_TAGS = {"article", "main"}
#: Elements that hold the whole page, so that no name makes them another part.
WHOLE_TAGS = {"html", "body"}
MAIN_WORDS = re.compile(r"(?:^|[^a-z])(?:article(?:body)?|content|entry|main|post|story|text)(?:$|[^a-z])")


@dataclass
class Block:
    """A stretch of text, what its markup says (1 main text, -1 another part, 0 nothing), and its place in the tree."""

    text: str
    cue: int
    parent: int
    tag: str
    linked: int


def _cue(tag: str, attributes: str, outer: int) -> int:
    """What an element says of its text; if nothing, what the element around it says.

    -1 is for a part that may yet hold the main text under a name of its own, -2 for any other part that isn't it.
    """
    if tag in MAIN_TAGS:
        return 1
    if tag in OTHER_TAGS:
        return outer if tag == "header" and outer > 0 else -2
    if attributes:
        names = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)}
        if "hidden" in names or names.get("aria-hidden") == "true":
            return -2
        if outer > 0:
            inside = " ".join(value for name, value in names.items() if name in NAMING and name != "id")
            return -2 if INSIDE_NAMES.search(inside) else outer
        named = " ".join(value for name, value in names.items() if name in NAMING)
        beside = False
        if OTHER_WORDS.search(named) and tag not in WHOLE_TAGS:
            parts = HAS_WORDS.sub(" ", named)
            named = SIDE_WORDS.sub(" ", parts)
            beside = named != parts
            if OTHER_WORDS.search(named):
                return -2
        if outer > -2 and MAIN_WORDS.search(named):
            return 1
        if beside:
            return min(outer, -1)
    return outer


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single.

    Text of inline elements that are another part, such as an advert in a
    sentence or hidden words, is left out of its block.
    """
    found: list[Block] = []
    #: Open elements: name, what they say of their text, number, and where the nearest one is that makes a block.
    stack: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]
    parts: list[str] = []
    linked = links = number = done = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            tag, cue, _, block = stack[stack[-1][3]]
            found.append(Block(text, max(-1, cue), stack[max(0, block - 1)][2], tag, min(linked, len(text))))
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if stack[-1][1] > -2 or stack[stack[-1][3]][1] == -2:
            parts.append(text)
            linked += len(text) * (links > 0)

    for match in _TOKEN.finditer(html):
        if match.start() > done:
            take(html[done : match.start()])
        done = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close()
        if match[2]:
            at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if at:
                links -= sum(name == "a" for name, *_ in stack[at:])
                del stack[at:]
        elif tag not in VOID:
            if tag not in INLINE:  # a new block ends an open paragraph, and inline elements left open in it
                at = stack[-1][3]
                if at and stack[at][0] == "p" or stack[at][0] == tag == "li":
                    links -= sum(name == "a" for name, *_ in stack[at:])
                    del stack[at:]
            number += 1
            links += tag == "a"
            stack.append((tag, _cue(tag, match[4], stack[-1][1]), number, stack[-1][3] if tag in INLINE else len(stack)))
    take(html[done:])
    close()
    return found


def features(block: Block) -> list[float]:
    """What a block is like whatever its markup is called: length, share of links, sentence marks, kind of element."""
    words = block.text.count(" ") + 1
    ends = sum(map(block.text.count, ".,!?;:"))
    return [1.0, min(1, np.log1p(words) / 5), block.linked / len(block.text), min(1, ends / words * 4), float(block.tag == "p"), float(block.tag in ("li", "td", "th", "dt", "dd")), float(block.tag[:1] == "h" and len(block.tag) == 2)]


FEATURES = 7


def minimum_cut(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Label items by the cheapest cut: which lie on the source's side.

    An item with a gain has that capacity from the source, one with a loss
    to the sink; a tie has its capacity both ways. Augments along shortest
    paths, level by level (Dinic, 1970).
    """
    source, sink = len(gains), len(gains) + 1
    out: list[list[int]] = [[] for _ in range(sink + 1)]
    to: list[int] = []
    room: list[float] = []
    for a, b, there, back in [(source, i, g, 0.0) if g > 0 else (i, sink, -g, 0.0) for i, g in enumerate(gains) if g] + [(a, b, w, w) for a, b, w in ties]:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += [b, a]
        room += [there, back]
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for edge in out[a]:
                if room[edge] > 1e-9 and to[edge] not in level:
                    level[to[edge]] = level[a] + 1
                    queue.append(to[edge])
        if sink not in level:
            return [i in level for i in range(len(gains))]
        next_, path = [0] * len(out), []
        while True:
            a = to[path[-1]] if path else source
            if a == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                path = path[: next(k for k, edge in enumerate(path) if room[edge] <= 1e-9)]
                continue
            while next_[a] < len(out[a]):
                edge = out[a][next_[a]]
                if room[edge] > 1e-9 and level.get(to[edge]) == level[a] + 1:
                    path.append(edge)
                    break
                next_[a] += 1
            else:
                if not path:
                    break
                next_[to[path.pop() ^ 1]] += 1


def main_text(html: str, weights: np.ndarray) -> str:
    """The blocks of the main text, joined by spaces."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    own = np.clip(np.array([features(b) for b in blocks]) @ weights, -MOST, MOST)
    gains = (own + CUE * np.array([b.cue for b in blocks])).tolist()
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEXT))
        if block.parent in last:
            ties.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return " ".join(block.text for block, main in zip(blocks, minimum_cut(gains, ties)) if main)


def learn(pages: DataFrame, html_col: str = "html", most: int = TRAINING_PAGES) -> np.ndarray:
    """Weights of the block features, by logistic regression on about ``most`` pages.

    Learns from blocks whose markup names the part of the page they are in,
    for those whose markup doesn't. The driver receives seven numbers a block.
    """
    ship_package(pages.sparkSession)
    part = most / max(1, pages.count())
    drawn = pages.where(F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < 1_000_000 * part).limit(2 * most).select(F.col(html_col).alias("html"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[*features(b), float(b.cue)] for html in batch["html"].to_pylist() for b in blocks_of(html or "") if b.cue]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["x"])

    counted = drawn.mapInArrow(named, "x array<double>").groupBy("x").count().orderBy("x").toArrow()
    weights = np.zeros(FEATURES)
    if not len(counted):
        return weights
    x, n = np.array(counted["x"].to_pylist()), counted["count"].to_numpy().astype(float)
    y = x[:, -1] > 0
    x = x[:, :-1]
    for label in (y, ~y):
        n[label] /= max(1.0, 2 * n[label].sum())
    for _ in range(500):
        error = (1 / (1 + np.exp(-x @ weights)) - y) * n
        weights -= 2 * (x.T @ error + 1e-3 * weights)
    return weights


def extracted(html: Column, weights: np.ndarray) -> Column:
    """Main text of each whole page; empty if there is none or the page is null."""
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", weights) for page in pages], pa.string())

    return extract(html)
