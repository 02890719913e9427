"""Main text of web pages: boosted trees judge every node, and a walk over the page settles them together."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import boosting
from cohortspark.llm.dom import TEXT, Page
from cohortspark.llm.layouts import MARK, ROLES, labelled_pages
from cohortspark.llm.tokens import by_bytes

#: Pages the model is trained on; they are made, so their number does not depend on the data.
TRAINING_PAGES = 500

TAG_GROUPS = [
    {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "button", "select", "option", "fieldset", "dialog"},
    {"ul", "ol", "li", "dl", "dt", "dd"}, {"p", "pre", "blockquote"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"table", "tr", "td", "th", "tbody", "thead"}, {TEXT},
]
GROUP_OF = {tag: n for n, tags in enumerate(TAG_GROUPS) for tag in tags}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
ROLE_OF = {word: n for n, words in enumerate(ROLES.values()) for word in words}


@cache
def attribute_roles(attributes: str) -> int:
    """A bit set of the roles that the words in class, id and role attributes name."""
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(NAMES.findall(attributes))).lower())
    return sum({1 << ROLE_OF[w] for w in words if w in ROLE_OF})


def node_features(pages: list[Page]) -> tuple[np.ndarray, np.ndarray]:
    """A row per node of all pages, and each node's parent among the rows (roots: themselves)."""
    sizes = np.array([len(p.tags) for p in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    column = lambda of: np.array([v for p in pages for v in of(p)])
    depth = column(lambda p: p.depths)
    parent = column(lambda p: p.parents) + first
    parent = np.where(depth == 0, first, parent)
    group = column(lambda p: [GROUP_OF.get(t, -1) for t in p.tags])
    roles = column(lambda p: [attribute_roles(a) if a else 0 for a in p.attributes])
    chars = column(lambda p: list(map(len, p.texts)))
    links = column(lambda p: p.links)
    stops = column(lambda p: [t.count(".") + t.count(",") for t in p.texts])
    # Nodes are in page order, so a subtree is a run that ends before the next node as high as its root.
    end = np.empty(len(depth), np.int64)
    stack: list[int] = []
    for n, d in enumerate(depth.tolist()):
        while stack and depth[stack[-1]] >= d:
            end[stack.pop()] = n
        stack.append(n)
    end[stack] = len(depth)
    start = np.arange(len(depth))

    def within(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[start]

    text, page = within(chars), within(chars)[first]
    nodes, runs = end - start, within((group == GROUP_OF[TEXT]).astype(int))
    before = np.concatenate([[0], np.cumsum(chars)])
    siblings = np.bincount(parent, minlength=len(depth))[parent]
    above = roles[parent] | (roles[parent[parent]])
    features = [
        np.log1p(text), within(links) / np.maximum(text, 1), within(stops) / np.maximum(text, 1), text / nodes, np.log1p(text / np.maximum(runs, 1)),
        text / np.maximum(page, 1), (before[start] - before[first]) / np.maximum(page, 1), depth, nodes, np.log1p(siblings), text / np.maximum(text[parent], 1),
        within(links)[parent] / np.maximum(text[parent], 1), within((group == GROUP_OF["p"]).astype(int)), within((group == GROUP_OF["h1"]).astype(int)), group[parent],
        *[(group == g).astype(int) for g in range(len(TAG_GROUPS))], *[roles >> r & 1 for r in range(len(ROLES))], *[above >> r & 1 for r in range(len(ROLES))],
    ]
    return np.stack(features, 1).astype(np.float64), parent


@cache
def trained_model(pages: int = TRAINING_PAGES, seed: int = 11) -> boosting.BoostedTrees:
    """The node model: is there main text in this node, given that there is some in its parent?

    Fitted once per process, from the nodes of made layouts whose parent has main text.
    """
    read = [Page(html) for html in labelled_pages(pages, seed)]
    x, parent = node_features(read)
    main = np.array([MARK in a for p in read for a in p.attributes])
    for n, up in enumerate(parent):  # down to all inside a marked block, then up to all around it
        main[n] |= main[up] and up != n
    for n in range(len(parent) - 1, -1, -1):
        main[parent[n]] |= main[n]
    asked = main[parent] & (parent != np.arange(len(parent)))
    return boosting.fit(x[asked], main[asked].astype(float))


def settle(odds: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes, from the page down.

    Each node's odds hold for a chosen parent, and nothing in a dropped node can be chosen, so
    no text is kept out of a dropped part.  The page itself is always chosen.
    """
    chosen = odds > 0
    for n, up in enumerate(parent.tolist()):
        chosen[n] = n == up or chosen[n] and chosen[up]
    return chosen


def extract(pages: list[str], model: boosting.BoostedTrees) -> list[str]:
    """The main text of each page: its chosen text runs in page order, joined by one space."""
    read = [Page(html) for html in pages]
    if not read:
        return []
    x, parent = node_features(read)
    chosen = settle(model.log_odds(x), parent)
    out, at = [], 0
    for page in read:
        out.append(" ".join(t for t, keep in zip(page.texts, chosen[at : at + len(page.texts)]) if t and keep))
        at += len(page.texts)
    return out


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row; a null or empty page and one without main text give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(trained_model())  # some thousand numbers

    def run(batches):
        for batch in batches:
            urls, at = batch.column(2), 0
            for ids, html in by_bytes([batch]):
                texts = extract([h.decode("utf-8", "replace") for h in html], shared.value)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), urls.slice(at, len(ids)), pa.array(texts, pa.string())], ["page_id", "url", "text"])
                at += len(ids)

    rows = pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary").alias("html"), "url")
    return rows.mapInArrow(run, "page_id long, url string, text string")
