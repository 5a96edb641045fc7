"""Main text of web pages by boosted trees over the nodes of their markup.

Every node gets probabilities for three states: all main text, none, or some.
Decoding takes the likeliest consistent set of states: under a node that is all
or none, nothing else is decided; under one that is some, its children decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chatpulse.llm.page_layouts import MAIN_MARK, labelled_page
from chatpulse.llm.page_tree import Page, measures
from chatpulse.llm.words import plain_text

NONE, ALL, SOME = 0, 1, 2
PAGES_AT_ONCE = 200


@dataclass
class BoostedTrees:
    """Softmax boosting with symmetric trees: all nodes of a level share one split."""

    depth: int = 4
    rounds: int = 60
    rate: float = 0.25
    trees: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def scores(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros((len(x), 3))
        for state, columns, cuts, leaves in self.trees:
            out[:, state] += leaves[(x[:, columns] > cuts) @ (1 << np.arange(len(columns)))]
        return out

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = self.scores(x)
        top = scores.max(axis=1, keepdims=True)
        return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 26)[:-1])) for c in x.T]
        bins = [np.searchsorted(c, v) for c, v in zip(cuts, x.T)]  # bin > i exactly if value > cut i
        total = np.zeros((len(x), 3))
        for _ in range(self.rounds):
            likely = np.exp(total - total.max(axis=1, keepdims=True))
            likely /= likely.sum(axis=1, keepdims=True)
            for state in range(3):
                slope = (y == state) - likely[:, state]
                bend = likely[:, state] * (1 - likely[:, state]) + 1e-6
                leaf, chosen = np.zeros(len(x), dtype=np.int64), []
                for level in range(self.depth):
                    best = (-1.0, 0, 0)
                    for column, bin_ in enumerate(bins):
                        width = len(cuts[column]) + 1
                        shape = (1 << level, width)
                        g, h = (np.bincount(leaf * width + bin_, v, shape[0] * width).reshape(shape).cumsum(axis=1)
                                for v in (slope, bend))
                        left, right = (g[:, :-1], h[:, :-1]), (g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1])
                        gain = sum((a * a / (b + 1)).sum(axis=0) for a, b in (left, right))
                        if gain.max() > best[0]:
                            best = (gain.max(), column, int(gain.argmax()))
                    chosen.append(best[1:])
                    leaf += (bins[best[1]] > best[2]).astype(np.int64) << level
                g, h = (np.bincount(leaf, v, 1 << self.depth) for v in (slope, bend))
                leaves = self.rate * g / (h + 1)
                total[:, state] += leaves[leaf]
                self.trees.append((state, np.array([c for c, _ in chosen]),
                                   np.array([cuts[c][i] for c, i in chosen], dtype=np.float32), leaves))
        return self


@dataclass
class PageModel:
    weights: dict[str, float]
    trees: BoostedTrees


@lru_cache(maxsize=2)
def train_page_model(pages: int = 1500) -> PageModel:
    """Fit the trees to ``pages`` generated pages; always the same model for the same number."""
    read, states = [], []
    main, other = Counter(), Counter()
    for seed in range(pages):
        page = Page(labelled_page(seed))
        marked = np.array([MAIN_MARK in x for x in page.texts], dtype=np.int64)
        plain = np.array([bool(x) for x in page.texts], dtype=np.int64) - marked
        for i in range(len(marked) - 1, 0, -1):
            marked[page.parents[i]] += marked[i]
            plain[page.parents[i]] += plain[i]
        page.texts = [x.replace(MAIN_MARK, "") for x in page.texts]
        state = np.where(marked == 0, NONE, np.where(plain == 0, ALL, SOME))
        for tokens, s in zip(page.tokens, state.tolist()):
            (other if s == NONE else main).update(set(tokens))
        read.append(page)
        states.append(state)
    known = {t for t in main.keys() | other.keys() if main[t] + other[t] >= 5}
    weights = {t: float(np.log((main[t] + 1) / (other[t] + 1))) for t in sorted(known)}
    x = np.concatenate([measures(page, weights) for page in read])
    return PageModel(weights, BoostedTrees().fit(x, np.concatenate(states)))


def main_text_blocks(page: Page, chances: np.ndarray) -> list[str]:
    """Texts of the blocks that the likeliest consistent states call main."""
    mixed = np.zeros(len(chances))
    best = np.zeros(len(chances))
    for i in range(len(chances) - 1, -1, -1):
        # A node's own text can't be some: it follows the likelier of all and none.
        mixed[i] += chances[i, SOME] if not page.texts[i] else -np.inf
        best[i] = max(chances[i, NONE], chances[i, ALL], mixed[i])
        if i:
            mixed[page.parents[i]] += best[i]
    states, out = np.zeros(len(chances), dtype=np.int64), []
    for i, parent in enumerate(page.parents):
        if parent >= 0 and states[parent] != SOME:
            states[i] = states[parent]
        else:
            states[i] = SOME if mixed[i] == best[i] else ALL if chances[i, ALL] == best[i] else NONE
        if states[i] == ALL and page.texts[i]:
            out.append(page.texts[i])
    return out


def _extract(pages: list[str], model: PageModel) -> Iterator[str]:
    read = [Page(x) for x in pages]
    chances = model.trees.log_probabilities(np.concatenate([measures(p, model.weights) for p in read]))
    first = 0
    for page in read:
        end = first + len(page.parents)
        yield "\n".join(main_text_blocks(page, chances[first:end]))
        first = end


def main_text(html: Column | str, model: PageModel | None = None) -> Column:
    """A page's article: blocks in page order, joined by one line feed.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts
    and markup are left out.  Character references are decoded and white space in
    a block becomes one space.  A null or empty page, and one without an article,
    gives an empty text.
    """
    model = model or train_page_model()

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        pages = plain_text(pages)
        return pa.array([text for first in range(0, len(pages), PAGES_AT_ONCE)
                         for text in _extract(pages.slice(first, PAGES_AT_ONCE).to_pylist(), model)], pa.string())

    return extract(html)
