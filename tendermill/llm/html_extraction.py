"""Extract the main text of web pages using gradient-boosted trees over block-level nodes.

The model predicts the log odds that each node contains main text. Decoding then selects the most
likely set of nodes in which every selected node's parent is also selected. This prevents, for
example, keeping one long user comment from a comment section that is dropped.
"""

from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import lengths_to_offsets
from tendermill.llm.boosting import BoostedTrees, fit_trees
from tendermill.llm.html_examples import generate_example_pages
from tendermill.llm.html_nodes import node_features, parse_pages
from tendermill.llm.texts import iter_text_chunks

EXAMPLE_PAGES = 1500


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees | None = None,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with each page's main text: one article block per line, in document order.

    Character references are decoded, and whitespace and line breaks within a block collapse to one
    space. The whole page is parsed, even if it is long or malformed. Null pages and pages with no
    main text produce an empty string. Rows are processed independently, so duplicate rows and empty
    input need no special handling. An existing ``text_column`` is replaced.
    """
    extractor = model or default_extractor()

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        chunks = (
            main_texts(column[rows].to_pylist(), extractor)
            for rows in iter_text_chunks(column)
        )
        return pa.array([text for chunk in chunks for text in chunk], pa.string())

    html = F.make_valid_utf8(F.col(html_column).cast("string"))
    return pages.withColumn(text_column, extract(html))


def train_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> BoostedTrees:
    """Train on a hash-based sample of up to ``max_pages`` rows of ``html`` and main ``text``."""
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    return fit_extractor(sample.collect())


@cache
def default_extractor() -> BoostedTrees:
    """Return the default model for unknown page layouts, trained on synthetic pages."""
    return fit_extractor(generate_example_pages(EXAMPLE_PAGES))


def fit_extractor(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    """Fit a model, labelling a node positive if its subtree has a line of the page's main text."""
    examples = list(examples)
    if not examples:
        raise ValueError("Training needs at least one labelled page")
    nodes = parse_pages(html for html, _ in examples)
    is_main = []
    for root, (_, text) in zip(nodes.pages, examples):
        lines = set(text.split("\n")) - {""}
        is_main += [
            node_text in lines for node_text in nodes.texts[root : nodes.end[root]]
        ]
    prefix_sums = lengths_to_offsets(is_main)
    return fit_trees(node_features(nodes), prefix_sums[nodes.end] > prefix_sums[:-1])


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    nodes = parse_pages(pages)
    keep_mask = decode_tree(nodes.parent, model.logits(node_features(nodes)))
    texts = [text * keep for text, keep in zip(nodes.texts, keep_mask)]
    return [
        "\n".join(filter(None, texts[a:b]))
        for a, b in pairwise([*nodes.pages, len(texts)])
    ]


def decode_tree(parent_ids: np.ndarray, logits: np.ndarray) -> list[bool]:
    """Return the node mask that maximizes the logit sum while including every kept node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    parents = parent_ids.tolist()
    gains = logits.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask
