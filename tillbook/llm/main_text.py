"""Extract the main text of web pages by minimum-cut labelling.

A logistic classifier scores each block of a page with its log-odds of being content, which set the
capacity of its edge to the source or the sink. Adjacent blocks, and similar siblings in the DOM
tree, are joined by smoothness edges that penalise giving them different labels. The minimum cut
therefore keeps a short line inside an article and drops a long one inside a menu.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import sigmoid
from tillbook.llm.block_features import (
    PRIOR_WEIGHTS,
    extract_block_features,
    labels_from_markup,
)
from tillbook.llm.html_blocks import Page, parse_page
from tillbook.llm.min_cut import solve_min_cut
from tillbook.llm.selection import bounded_sample
from tillbook.llm.tasks import (
    Batches,
    Columns,
    add_text_columns,
    map_partitions,
    sanitize_text,
)

_PRIOR_MEAN = np.array(list(PRIOR_WEIGHTS.values()))
_PRIOR_PRECISION = 0.2
_CAPACITY_PER_LOG_ODDS = 10
_ADJACENCY_CAPACITY = 18
_SIBLING_CAPACITY = 9


def fit_block_classifier(
    pages: DataFrame, *, max_pages: int = 500, max_blocks_per_page: int = 100
) -> np.ndarray:
    """Fit the classifier's weights on a bounded sample of the pages.

    Labels are derived from the markup of pages with an ``article`` element. Features are computed
    with that markup masked, so the model generalises to pages without it. The weights are
    regularised towards their priors, and equal the priors if no page has labels.
    """

    def extract_examples(batches: Batches) -> Iterator[Columns]:
        for page in (
            parse_page(html) for batch in batches for html in batch["html"].to_pylist()
        ):
            labels = labels_from_markup(page)
            labelled_indices = np.random.default_rng(0).permutation(
                np.flatnonzero(~np.isnan(labels))
            )
            sampled_indices = labelled_indices[:max_blocks_per_page]
            features = extract_block_features(page, trust_markup=False)[sampled_indices]
            yield {
                "features": features.tolist(),
                "label": labels[sampled_indices].astype(float),
            }

    sample = bounded_sample(
        pages.select(sanitize_text("html")), F.col("html"), max_pages
    )
    examples = map_partitions(
        sample, extract_examples, "features array<double>, label double"
    ).toArrow()
    labels = examples["label"].to_numpy()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_MEAN))
    )

    # Newton-style steps with an upper bound on the Hessian of the mean log loss cannot overshoot.
    n_examples = max(len(labels), 1)
    hessian_bound = features.T @ features / (
        4 * n_examples
    ) + _PRIOR_PRECISION * np.eye(len(_PRIOR_MEAN))
    weights = _PRIOR_MEAN.copy()
    for _ in range(50):
        gradient = features.T @ (sigmoid(features @ weights) - labels) / n_examples
        weights -= np.linalg.solve(
            hessian_bound, gradient + _PRIOR_PRECISION * (weights - _PRIOR_MEAN)
        )
    return weights


def extract_main_text(pages: DataFrame, weights: np.ndarray = _PRIOR_MEAN) -> DataFrame:
    """Add a ``text`` column with the main content of the ``html`` column, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order by a blank line. Null, empty and boilerplate-only pages produce
    an empty string. A block equally likely to be content or boilerplate is dropped. The output is
    deterministic. Other columns are preserved, but an existing ``text`` column is overwritten.
    """

    def extract_batch(html_column: pa.Array) -> Columns:
        return {
            "text": [
                extract_page_text(html, weights) for html in html_column.to_pylist()
            ]
        }

    return add_text_columns(pages, extract_batch, "text string", sanitize_text("html"))


def extract_page_text(html: str, weights: np.ndarray = _PRIOR_MEAN) -> str:
    """Extract the main text of a single HTML page."""
    page = parse_page(html)
    terminal_capacities = np.rint(
        _CAPACITY_PER_LOG_ODDS * extract_block_features(page) @ weights
    ).astype(int)
    content_mask = solve_min_cut(terminal_capacities.tolist(), _smoothness_edges(page))
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    last_sibling_index = {}
    for i, block in enumerate(page.blocks):
        if i:
            yield i - 1, i, _ADJACENCY_CAPACITY // max(block.distance, 2)
        element = block.element.block
        sibling_key = element.parent, element.tag, element.attributes.get("class")
        if sibling_key in last_sibling_index:
            yield last_sibling_index[sibling_key], i, _SIBLING_CAPACITY
        last_sibling_index[sibling_key] = i
