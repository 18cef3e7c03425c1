"""Main-text extraction from web pages using a graphical model over their DOM trees.

Each node is classified as article, clutter (boilerplate), or frame (a container of both). Message passing
up and down the tree takes context into account: a one-word paragraph inside an article is kept, while a
long comment is dropped because of the section it is in.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from tillstar.llm.batches import make_text_udf
from tillstar.llm.page_layouts import generate_synthetic_pages
from tillstar.llm.page_tree import TEXT_NODE_TAG, Node, node_features, parse_page
from tillstar.llm.tree_model import Tree, TreeModel, fit_tree_model

STATES = CLUTTER, FRAME, ARTICLE = range(3)

NUM_SYNTHETIC_PAGES = 1_200
_SLICE_BYTES = 1 << 20


def _build_tree(nodes: list[Node]) -> Tree:
    return Tree(
        [node.parent for node in nodes],
        [node.depth for node in nodes],
        node_features(nodes),
    )


def _align_main_text(nodes: list[Node], main_text: str) -> tuple[int, ...]:
    """Return the indices of the text nodes that form the longest prefix of `main_text`. Ties prefer later nodes."""
    target = " ".join([*main_text.split(), ""])
    paths: dict[int, tuple[int, ...]] = {0: ()}
    for index, node in enumerate(nodes):
        if node.tag == TEXT_NODE_TAG and len(target) not in paths:
            text = f"{node.text} "
            paths |= {
                pos + len(text): (*path, index)
                for pos, path in paths.items()
                if target.startswith(text, pos)
            }
    return paths[max(paths)]


def _label_states(nodes: list[Node], main_text: str) -> list[int]:
    """Label each node. The deepest block containing all the main text is the article; its ancestors are the frame."""
    match_counts = [0] * len(nodes)
    for index in _align_main_text(nodes, main_text):
        match_counts[index] = 1
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    states = [ARTICLE if count else CLUTTER for count in match_counts]
    states[0] = ARTICLE if match_counts[0] else FRAME
    for node, count in zip(nodes[1:], match_counts[1:]):
        if count == match_counts[0] > 0 and node.tag != TEXT_NODE_TAG:
            states[node.parent] = FRAME
    return states


def fit_extractor(
    labelled: DataFrame | None = None,
    max_pages: int = 1_000,
    max_page_bytes: int = 200_000,
) -> TreeModel:
    """Train the extractor on the built-in layouts and, optionally, `labelled` pages with `html` and main `text`.

    At most `max_pages` labelled pages of up to `max_page_bytes` each are sampled by hash. Rows with
    a null in either column are dropped.
    """
    pages: Iterable[tuple[str, str]] = generate_synthetic_pages(NUM_SYNTHETIC_PAGES)
    if labelled is not None:
        eligible = (
            labelled.select("html", "text")
            .dropna()
            .filter(octet_length("html") <= max_page_bytes)
        )
        pages = chain(pages, eligible.orderBy(xxhash64("html", "text")).take(max_pages))
    trees, states = [], []
    for html, main_text in pages:
        nodes = parse_page(html)
        trees.append(_build_tree(nodes))
        states.append(_label_states(nodes, main_text))
    return fit_tree_model(trees, states, len(STATES))


def predict_main_texts(pages: Iterable[str], model: TreeModel) -> list[str]:
    """Return each page's main text by joining the text nodes whose article probability exceeds 0.5."""
    parsed = list(map(parse_page, pages))
    in_article = iter(
        model.marginals(list(map(_build_tree, parsed)))[:, ARTICLE] > 0.5
        if parsed
        else ()
    )
    return [
        " ".join(
            node.text for node, keep in zip(nodes, in_article) if keep and node.text
        )
        for nodes in parsed
    ]


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add `text`: the article in each page's `html`, without menus, ads, comments, scripts or other boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Malformed markup is parsed on a best-effort basis. A null or empty page, or one without
    an article, yields an empty string. Each row is processed independently.
    """
    extract_udf = make_text_udf(
        lambda html: predict_main_texts(html.to_pylist(), model),
        pa.string(),
        _SLICE_BYTES,
    )
    return pages.withColumn("text", extract_udf("html"))
