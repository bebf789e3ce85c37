"""The main text of web pages.

The elements of a page are a tree of binary variables: part of the article, or not. Each
element has a potential given its tag, its names and its text, and each parent and child
share one. Messages go once from the leaves up and once from the root down, which gives
exact probabilities. The potentials are trained on the labelled pages beside this file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import pieces

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head title script style template noscript iframe object svg select textarea button annotation annotation-xml".split())
#: What can stand in a head. Anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta script style template noscript noframes".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br img "
                   "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
                   "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none".split())
#: Elements that end an open paragraph, and those that end an open element of their own kind.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
ENDS_OWN_KIND = frozenset("li dt dd tr td th option".split())
#: What tags, classes, IDs and roles say about an element. Each line is one feature.
NAMES = [re.compile(rf"(?<![a-z])(?:{words})") for words in (
    "article|story|post(?!ed)|entry", "main(?!tain)|content|body-?text|prose", "nav|menu|breadcrumb|toc|pagination|pager",
    "header|masthead|topbar|banner", "footer|copyright|colophon", "aside|side-?bar|widget|related|recommend|popular|trending",
    "comment|repl(?:y|ies)|respond|discussion|disqus", "ads?(?![a-z])|advert|sponsor|promo", "cookie|consent|notice|alert|gdpr|modal|popup|overlay",
    "form|newsletter|subscribe|sign-?up|login|search", "share|social|follow|byline|meta(?![a-z])|tags?(?![a-z])")]
TAGS = [frozenset(t.split()) for t in ("body html", "div section", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "li ul ol dl dt dd", "table tr td th tbody")]


class Element:
    """An element of a page, with its own text as blocks of ``(order, text)``. ``names`` and ``above``
    tell which of ``NAMES`` it matches itself, and which any element around it does."""

    __slots__ = ("tag", "names", "above", "parent", "blocks", "size", "linked", "mark")

    def __init__(self, tag: str, names: list[bool], above: list[bool], parent: int, mark: str | None):
        self.tag, self.names, self.above, self.parent, self.mark = tag, names, above, parent, mark
        self.blocks: list[tuple[int, str]] = []
        self.size = self.linked = 0


class Page(HTMLParser):
    """Reads a page into ``elements``, parents first. Inline elements belong to the block around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", [False] * len(NAMES), [False] * len(NAMES), -1, None)]
        self.open, self.text, self.order, self.links, self.silent = [0], [], 0, 0, []
        self.tags: Counter[str] = Counter()  # of the open elements
        self.feed(html)
        self.close()
        self._flush()
        for e in reversed(self.elements[1:]):
            self.elements[e.parent].size += e.size
            self.elements[e.parent].linked += e.linked

    def _flush(self) -> None:
        if text := " ".join("".join(self.text).split()):
            element = self.elements[self.open[-1]]
            element.blocks.append((self.order, text))
            element.size += len(text)
            self.order += 1
        self.text = []

    def _close(self, kinds: frozenset[str], within: frozenset[str]) -> None:
        """Ends the innermost open element of these kinds, unless one of ``within`` is open inside it."""
        if not any(self.tags[k] for k in kinds):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in kinds:
                self._flush()
                self.tags.subtract(self.elements[e].tag for e in self.open[at:])
                del self.open[at:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"] and tag not in IN_HEAD or tag == "body" and self.silent[:1] in (["head"], ["title"]):
            self.silent = []
        if tag in SILENT:
            self.silent.append(tag)
        if self.silent:
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        if tag in ENDS_PARAGRAPH:
            self._close(frozenset("p"), ENDS_PARAGRAPH - {"p"} | {"td", "th", "li"})
        if tag in ENDS_OWN_KIND:
            self._close(frozenset({tag}), frozenset({"ul", "ol", "dl", "table"}))
        self._flush()
        self.links = 0
        if tag not in VOID:
            given = dict(attrs)
            names = " ".join([tag, *(given.get(k) or "" for k in ("class", "id", "role"))]).lower()
            around = self.elements[self.open[-1]]
            above = [a or b for a, b in zip(around.above, around.names)]
            self.elements.append(Element(tag, [bool(n.search(names)) for n in NAMES], above, self.open[-1], given.get("data-part")))
            self.open.append(len(self.elements) - 1)
            self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif tag not in VOID:
            self._close(frozenset({tag}), frozenset())

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.elements[self.open[-1]].linked += len(data.strip())


def _features(e: Element) -> list[float]:
    share = min(1.0, e.linked / e.size) if e.size else 0.0
    return [1.0, *e.names, *e.above, *(e.tag in t for t in TAGS), share, share > 0.5,
            math.log1p(min(e.size, 2000)) / 8, e.size == 0]


class TreeModel(NamedTuple):
    """Weights of an element's features for being in the article, and of each pair of parent and child states."""

    weights: np.ndarray
    pairs: list[list[float]]


def article_odds(elements: list[Element], model: TreeModel) -> list[float]:
    """The log-odds that each element is part of the article, by sum-product over the tree."""
    own = (np.array([_features(e) for e in elements], float) @ model.weights).tolist()
    (a, b), (c, d) = model.pairs
    up, sent = own[:], [0.0] * len(own)
    for i in range(len(own) - 1, 0, -1):
        odds = math.exp(max(-30.0, min(30.0, up[i])))
        sent[i] = math.log((c + d * odds) / (a + b * odds))
        up[elements[i].parent] += sent[i]
    for i in range(1, len(own)):
        odds = math.exp(max(-30.0, min(30.0, up[elements[i].parent] - sent[i])))
        up[i] += math.log((b + d * odds) / (a + c * odds))
    return up


def fit_tree(pages: list[str], steps: int = 5000) -> TreeModel:
    """Trains on pages whose elements are marked ``data-part="main"`` or ``"rest"``; a mark holds
    for all that is inside, and what has none is rest."""
    x, labels, counts = [], [], np.ones((2, 2))
    for html in pages:
        elements, states = Page(html).elements, []
        for e in elements:
            above = states[e.parent] if e.parent >= 0 else 0
            states.append(int(e.mark == "main") if e.mark else above)
            if e.parent >= 0:
                counts[above, states[-1]] += 1
        x += map(_features, elements)
        labels += states
    x, labels = np.array(x, float), np.array(labels, float)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        weights += 0.5 * (x.T @ (labels - 1 / (1 + np.exp(-x @ weights))) / len(x) - 2e-4 * weights)
    return TreeModel(weights, (counts / counts.sum(axis=1, keepdims=True) / (counts.sum(axis=0) / counts.sum())).tolist())


def labelled_pages() -> list[str]:
    """The training pages: made up, in the layouts that are common on the web."""
    return re.split(r"(?m)^=+\n", Path(__file__).with_name("labelled_pages.html").read_text(encoding="utf-8"))


def main_text(html: str, model: TreeModel) -> str:
    """The blocks of the article in page order, one a line. White space in a block is one space."""
    elements = Page(html).elements
    return "\n".join(text for _, text in sorted(
        block for e, odds in zip(elements, article_odds(elements, model)) if odds > 0 for block in e.blocks))


def extract_main_text(pages: DataFrame, model: TreeModel, html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row. A null or empty page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "html"):
                texts = [main_text(h.as_py() or "", model) for h in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
