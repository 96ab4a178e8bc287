"""Extract the main text of web pages with boosted trees over page elements.

The trees rate each element of a page on its own. The final choice respects the
page's tree: main text is whole subtrees, parts of which may be taken out again,
but nothing inside such a part or inside any other rejected element comes back.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.boosted_trees import BoostedTrees, fit
from skyfold.llm.page_layouts import training_pages
from skyfold.llm.page_tree import PageTree
from skyfold.session import ship_package

#: Training pages; the model is the same for the same number.
PAGES = 1000

#: Log-odds that a part must bring to be taken out of main text.
SWITCH = 1.0

#: Pages whose elements are rated together.
TOGETHER = 200


def marked(tree: PageTree) -> np.ndarray:
    """Whether each element of a training page lies in main text."""
    out = np.zeros(len(tree.tag), bool)
    for k in range(1, len(out)):
        out[k] = tree.mark[k] == "main" or (out[tree.parent[k]] and tree.mark[k] != "rest")
    return out


@lru_cache(maxsize=1)
def main_text_model(pages: int = PAGES) -> BoostedTrees:
    trees = [PageTree(page) for page in training_pages(pages)]
    return fit(np.concatenate([t.measures() for t in trees]), np.concatenate([marked(t) for t in trees]))


def decode(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The most likely flags for all elements, where main text can end below an element but not start again."""
    n = len(parent)
    inside, outside = log_odds.copy(), np.zeros(n)  # best sums of a subtree whose root is, or isn't, main text
    for k in range(n - 1, 0, -1):
        inside[parent[k]] += max(inside[k], -SWITCH)
        outside[parent[k]] += max(inside[k], outside[k])
    main, ended = np.zeros(n, bool), np.zeros(n, bool)
    main[0] = inside[0] > outside[0]
    for k in range(1, n):
        up = parent[k]
        main[k] = not ended[up] and inside[k] > (-SWITCH if main[up] else outside[k])
        ended[k] = ended[up] or (main[up] and not main[k])
    return main


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page; empty if there is none."""
    trees = [PageTree(page or "") for page in pages]
    if not trees:
        return []
    rated = model.log_odds(np.concatenate([t.measures() for t in trees]))
    ends = np.cumsum([len(t.tag) for t in trees])[:-1]
    return [t.blocks(decode(t.parent, odds)) for t, odds in zip(trees, np.split(rated, ends), strict=True)]


def main_text(pages: DataFrame, html: str | Column = "html") -> Column:
    """Column with the main text of a column of whole pages.

    Headings, paragraphs, items and other blocks are lines of their own, with
    character references decoded and white space turned into single spaces. A null
    or empty page, or one without main text, gives an empty text.
    """
    ship_package(pages.sparkSession)
    model = main_text_model()

    def of(column: pa.Array) -> pa.Array:
        return pa.array([t for k in range(0, len(column), TOGETHER) for t in extract(column[k : k + TOGETHER].to_pylist(), model)], pa.string())

    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "string")(html)
