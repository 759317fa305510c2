"""Find the main text of web pages with a graphical model over the tree of each page.

Every block and every run of text is either part of the article or not. What an
element is called and what its text looks like speak for one or the other, and so
does its parent: an article holds mostly text of its own, a menu none of it. Both
are weights of one probability model. Messages passed once up the tree and once
down give the exact probability of every node, which decides about its text. The
weights are those under which labelled pages are likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubflow.llm.dom import Page, read_page
from pubflow.llm.page_examples import labelled_pages
from pubflow.llm.text import whole

#: Steps and strength of the fit.
STEPS, RATE, PENALTY = 200, 0.1, 2e-4


@cache
def name_features(names: str) -> tuple[str, ...]:
    """The words that an element is called, and their beginnings, so that related words count too."""
    found = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    return tuple(sorted({f"name {w}" for w in found} | {f"begins {w[:5]}" for w in found if len(w) > 4}))


def features(page: Page) -> list[tuple[str, ...]]:
    """What speaks for or against each node of the page."""
    out: list[tuple[str, ...]] = []
    for parent, tag, names, text, linked in zip(page.parents, page.tags, page.names, page.texts, page.linked):
        if text is None:
            out.append(("block", f"tag {tag}", *(name_features(names) if names else ())))
        else:
            stops = sum(map(text.count, ".,;:!?"))
            out.append((
                "run", f"in {page.tags[parent]}", f"letters {min(len(text).bit_length(), 9)}", f"links {-(-3 * linked // len(text))}",
                f"stops {min(stops.bit_length(), 3)}",
            ))
    return out


@dataclass
class Forest:
    """The trees of several pages in one set of arrays."""

    parents: np.ndarray
    levels: list[np.ndarray]
    nodes: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, pages: list[Page], columns: dict[str, int]) -> Forest:
        """``columns`` numbers the features; others have no weight."""
        parents, depths, nodes, found = [], [], [], []
        for page in pages:
            first = len(parents)
            for node, own in enumerate(features(page)):
                parent = page.parents[node]
                parents.append(first + parent if parent >= 0 else -1)
                depths.append(depths[first + parent] + 1 if parent >= 0 else 0)
                for name in own:
                    if name in columns:
                        nodes.append(first + node)
                        found.append(columns[name])
        depth = np.array(depths, np.int64)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(depth) else []
        return cls(np.array(parents, np.int64), levels, np.array(nodes, np.int64), np.array(found, np.int64))


def marginals(forest: Forest, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each node is part of the article, and those of the four states of each node and its parent.

    ``weights`` are those of the features, ``ties[p, c]`` that of state ``c`` below a parent of state ``p``.
    """
    n = len(forest.parents)
    own = np.zeros((n, 2))
    own[:, 1] = np.bincount(forest.nodes, weights[forest.columns], n)
    up = np.zeros((n, 2))
    for level in reversed(forest.levels[1:]):
        # What the nodes below say about their parents' state.
        up[level] = np.logaddexp(ties[:, 0] + own[level, :1], ties[:, 1] + own[level, 1:])
        for state in (0, 1):
            np.add.at(own[:, state], forest.parents[level], up[level, state])
    down = np.zeros((n, 2))
    pairs = np.zeros((n, 2, 2))
    for level in forest.levels[1:]:
        # What the rest of the page says about the parent, without this node.
        parent = forest.parents[level]
        rest = own[parent] + down[parent] - up[level]
        both = rest[:, :, None] + ties[None] + own[level][:, None, :]
        both -= both.max((1, 2), keepdims=True)
        pairs[level] = np.exp(both) / np.exp(both).sum((1, 2), keepdims=True)
        down[level] = np.logaddexp(rest[:, :1] + ties[0], rest[:, 1:] + ties[1])
    total = own + down
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -700, 700))), pairs


@dataclass
class MainTextModel:
    """Weights of features, by name, and of the states of a node and its parent."""

    weights: dict[str, float]
    ties: np.ndarray

    def probabilities(self, pages: list[Page]) -> np.ndarray:
        """The probability that each node of the pages, one page after another, is part of the article."""
        columns = {name: k for k, name in enumerate(self.weights)}
        return marginals(Forest.of(pages, columns), np.array(list(self.weights.values())), self.ties)[0]

    def main_texts(self, pages: list[str]) -> list[str]:
        """The main text of each page: its blocks in order, with an empty line between them."""
        trees = [read_page(html) for html in pages]
        chosen = self.probabilities(trees) >= 0.5
        out, at = [], 0
        for tree in trees:
            own = chosen[at : at + len(tree.texts)]
            out.append("\n\n".join(text for text, keep in zip(tree.texts, own) if keep and text is not None))
            at += len(tree.texts)
        return out


def train(examples: list[tuple[str, set[str]]]) -> MainTextModel:
    """Fit the model to ``examples``, pages with the runs of text that belong to their articles.

    A block is part of the article if it holds any of its text. The gradient of the
    likelihood is the difference between what is seen and what the model expects.
    """
    pages = [read_page(html) for html, _ in examples]
    names = sorted({name for page in pages for own in features(page) for name in own})
    forest = Forest.of(pages, {name: k for k, name in enumerate(names)})
    truth = np.array([text in own for page, (_, own) in zip(pages, examples) for text in page.texts])
    for level in reversed(forest.levels[1:]):
        np.logical_or.at(truth, forest.parents[level], truth[level])
    below = np.concatenate(forest.levels[1:])
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parents[below]].astype(int), truth[below].astype(int)), 1)

    values = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        likely, pairs = marginals(forest, values[:-4], values[-4:].reshape(2, 2))
        gap = np.bincount(forest.columns, (truth - likely)[forest.nodes], len(names))
        gradient = np.concatenate((gap, (seen - pairs.sum(0)).ravel())) / len(pages) - PENALTY * values
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return MainTextModel(dict(zip(names, values[:-4].tolist())), values[-4:].reshape(2, 2))


@cache
def general_model() -> MainTextModel:
    """The model fitted to the pages of ``page_examples``, once per session."""
    return train(labelled_pages())


def extract(pages: DataFrame, model: MainTextModel | None = None, portion: int = 64) -> DataFrame:
    """Every row of ``pages`` with the main text of its ``html`` as ``text``.

    References are decoded, and white space within a block is one space. Pages that
    are null or empty, or have no main text, give an empty text. Other columns
    pass through, repeated rows are treated alike, a column named ``text`` is
    replaced, and an empty table gives an empty result. Without a ``model`` the
    general one is taken. ``portion`` pages share their arrays.
    """
    model = model or general_model()

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            html = batch.to_pylist()
            found = [t for at in range(0, len(html), portion) for t in model.main_texts(html[at : at + portion])]
            yield pa.array(found, pa.string())

    main_text = F.arrow_udf(texts, "string")
    return pages.withColumn("text", main_text(whole(F.col("html"))))
