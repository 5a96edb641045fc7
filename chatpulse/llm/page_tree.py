"""Read a page's markup into a tree of blocks with the measures of each.

Block elements are nodes; inline elements belong to the text of their block.
Text beside child blocks becomes a node of its own, so every piece of text has
exactly one node.  Missing end tags and cut-off pages are read as browsers do.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
table tbody td tfoot th thead tr ul""".split())
# Their content is never text of the page's body; that of RAW holds no tags.
SKIPPED = frozenset("""annotation annotation-xml audio button canvas datalist iframe noscript object script select style
svg template textarea title video""".split())
RAW = frozenset("iframe script style textarea title".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag of the key ends an open element of these names, up to the nearest of the others.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
# A quote delimits a value only right after "=", and only if it is closed.
_ATTRIBUTES = r"""(?:[\s/]|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
_TAG = re.compile(rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?/][^>]*(?:>|\Z))", re.S)
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\s*\Z""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _tags(html: str) -> list[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it is an end tag, and attributes of every tag outside skipped content.

    A skipped element counts as one tag.  Without an end tag only its opening
    tag is left out, so that the rest of the page stays.
    """
    found: list[tuple[int, int, str, bool, str]] = []
    begun: dict[str, list[tuple[int, int]]] = {}
    at = 0
    while tag := _TAG.search(html, at):
        at, name, closing = tag.end(), (tag[2] or "").lower(), bool(tag[1])
        if name in SKIPPED and closing:
            places = begun.get(name, [])
            # Those inside an element that has ended since are gone.
            while places and [x[0] for x in found[places[-1][0]:places[-1][0] + 1]] != [places[-1][1]]:
                places.pop()
            if places:
                first, start = places.pop()
                found[first:] = [(start, at, name, False, "")]
                continue
        elif name in SKIPPED and not _SELF_CLOSED.search(tag[3]):
            if name in RAW:
                end = re.compile(f"</{name}(?![^\\s/>])[^>]*(?:>|\\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                begun.setdefault(name, []).append((len(found), tag.start()))
        found.append((tag.start(), at, name, closing, tag[3] or ""))
    return found


class Page:
    """Nodes in page order: ``parents``, ``tokens`` (tag and attribute words), ``texts``, ``links`` (linked characters)."""

    def __init__(self, html: str) -> None:
        self.parents: list[int] = [-1]
        self.tokens: list[list[str]] = [["<page>"]]
        self.texts: list[str] = [""]
        self.links: list[int] = [0]
        self._open: list[tuple[str, int]] = [("", 0)]
        self._run: list[str] = []
        self._linked = 0
        self._read(html)
        self._close_run()
        self._lift_single_texts()

    def _read(self, html: str) -> None:
        at, in_link = 0, False
        for start, end, name, closing, attributes in [*_tags(html), (len(html), len(html), "", False, "")]:
            text = html[at:start]
            if text:
                self._run.append(text)
                self._linked += len(text) * in_link
            at = end
            if name in SKIPPED or name == "br":
                self._run.append(" ")
            elif name in BLOCKS:
                self._close_run()
                self._end(name) if closing else self._begin(name, attributes)
            elif name == "a":
                in_link = not closing

    def _add(self, parent: int, tokens: list[str], text: str = "", links: int = 0) -> None:
        self.parents.append(parent)
        self.tokens.append(tokens)
        self.texts.append(text)
        self.links.append(links)

    def _close_run(self) -> None:
        text = " ".join(unescape("".join(self._run)).split()) if self._run else ""
        if text:
            self._add(self._open[-1][1], ["<text>"], text, min(self._linked, len(text)))
        self._run, self._linked = [], 0

    def _begin(self, name: str, attributes: str) -> None:
        closed, limits = ENDS.get(name, ((), ()))
        for depth in range(len(self._open) - 1, 0, -1):
            open_name = self._open[depth][0]
            if open_name == "p" or open_name in closed:
                del self._open[depth:]
            elif open_name in limits or not closed:
                break
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        self._add(self._open[-1][1], [f"<{name}>", *(x.lower() for x in _TOKEN.findall(names))])
        if name not in EMPTY:
            self._open.append((name, len(self.parents) - 1))

    def _end(self, name: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == name:
                del self._open[depth:]
                return

    def _lift_single_texts(self) -> None:
        """A block that holds only text takes it over from its text node."""
        children = np.bincount(np.array(self.parents[1:], dtype=np.int64), minlength=len(self.parents))
        keep, place = [], {}
        for i, parent in enumerate(self.parents):
            if self.tokens[i][0] == "<text>" and parent and children[parent] == 1:
                self.texts[parent], self.links[parent] = self.texts[i], self.links[i]
            else:
                place[i] = len(keep)
                keep.append(i)
        self.parents = [place.get(self.parents[i], -1) for i in keep]
        self.tokens, self.texts, self.links = ([x[i] for i in keep] for x in (self.tokens, self.texts, self.links))


def measures(page: Page, weights: dict[str, float]) -> np.ndarray:
    """A row of features per node; ``weights`` say how much a token speaks for the main text."""
    parent = np.array(page.parents)
    n = len(parent)
    chars = np.array([len(x) for x in page.texts], dtype=np.float64)
    stops = np.array([x.count(".") + x.count("?") + x.count("!") for x in page.texts], dtype=np.float64)
    totals = np.column_stack([chars, page.links, stops, np.ones(n), chars > 0, chars * (chars > 80)])
    own = np.array([sum(weights.get(t, 0.0) for t in tokens[1:]) for tokens in page.tokens])
    tag = np.array([weights.get(tokens[0], 0.0) for tokens in page.tokens])
    lowest, highest = np.minimum(own, tag), np.maximum(own, tag)
    depth, above, order = np.zeros(n), np.zeros(n), np.zeros(n)
    children = np.zeros(n)
    for i in range(n - 1, 0, -1):
        p = parent[i]
        totals[p] += totals[i]
        lowest[p], highest[p] = min(lowest[p], lowest[i]), max(highest[p], highest[i])
    for i in range(1, n):
        p = parent[i]
        depth[i], above[i] = depth[p] + 1, min(above[p], own[p], tag[p]) if p else 0
        order[i] = children[p]
        children[p] += 1
    text, links, ends, nodes, full, long = totals.T
    up = np.maximum(parent, 0)
    return np.column_stack([
        own, tag, lowest, highest, above, depth, np.log1p(text), links / np.maximum(text, 1),
        text / nodes, ends / np.maximum(text, 1) * 100, long / np.maximum(text, 1), children, full,
        text / np.maximum(text[up], 1), order, order / np.maximum(children[up], 1), children[up],
        text[up] / np.maximum(children[up], 1), text / max(text[0], 1)]).astype(np.float32)
