"""Extract the main text of web pages by labeling their blocks with a minimum cut.

A logistic classifier and the page's markup give each block its log-odds of being content, which
become its source or sink capacity. Adjacent and sibling blocks are connected by edges whose
capacity decreases with tree distance. Maximum flow then finds the minimum-cost labeling, so an
isolated link within an article is kept and an isolated sentence among menus is dropped.

The classifier is weakly supervised and needs no manual labels: it trains on blocks labeled by their
markup and generalizes to unlabeled blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkfold.llm.chunks import apply_in_chunks, text_chunks
from linkfold.llm.corpus import (
    bounded_sample,
    sample_by_hash,
    text_or_empty,
    with_struct_fields,
)
from linkfold.llm.html_blocks import BOILERPLATE, CONTENT, Block, Element, Page
from linkfold.llm.min_cut import source_side
from linkfold.plans.scratch import materialize, temporary_tables

# Classifier features and their default weights before training.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_words": 0.6,
    "link_share": -3.0,
    "ends_sentence": 0.3,
    "is_paragraph": 0.7,
    "is_heading": 1.5,
    "parent_share": 1.0,
    "in_densest_part": 3.0,
}

# Log-odds contributed by markup, and the cap on the classifier's contribution.
_ARTICLE_ODDS = 6.0
_CONTAINER_ODDS = 2.0
_BOILERPLATE_ODDS = -20.0
_OUTSIDE_ODDS = -5.0
_MAX_LEARNED_LOG_ODDS = 4.0
# Cut costs between consecutive blocks of one element, and between consecutive siblings.
_ADJACENCY_COST, _SIBLING_COST = 3.0, 0.5
_MAX_TREE_DISTANCE = 8
_CAPACITY_SCALE = 100

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Add ``text`` (the content blocks of the full ``html``, one per line) and ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    pages, and pages with no content, produce an empty string. Malformed HTML never raises an error.
    Pages are processed independently, so IDs are ignored. ``weights`` defaults to the values of
    ``PRIOR_WEIGHTS``.
    """
    weights = np.array(list(PRIOR_WEIGHTS.values()) if weights is None else weights)
    extract = partial(_extract_chunk, weights)
    return with_struct_fields(
        pages,
        apply_in_chunks(extract, "text string, n_chars long", text_or_empty("html")),
    )


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 1_000,
    max_blocks: int = 20_000,
    prior_strength: float = 20.0,
) -> np.ndarray:
    """Fit logistic regression weights on blocks labeled by their markup.

    Uses at most ``max_blocks`` blocks from about ``sample_pages`` pages. The weights are
    regularized toward ``PRIOR_WEIGHTS``, and equal them if there are no labeled blocks.
    """
    sample_df = sample_by_hash(
        pages.select(text_or_empty("html").alias("text")), sample_pages
    )
    with temporary_tables():
        labeled_df = materialize(
            sample_df.mapInArrow(
                _extract_labeled_blocks, "features array<double>, label double"
            )
        )
        examples = bounded_sample(labeled_df, max_blocks).collect()
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    features = np.array([row.features for row in examples]).reshape(-1, len(prior))
    labels = np.array([row.label for row in examples])

    # A fixed upper bound on the Hessian guarantees that every step improves the fit.
    hessian_bound = features.T @ features / 4 + prior_strength * np.eye(len(prior))
    weights, step = prior.copy(), np.inf
    while np.abs(step).max() > 1e-3:
        errors = labels - (1 + np.tanh(features @ weights / 2)) / 2
        step = np.linalg.solve(
            hessian_bound, errors @ features - prior_strength * (weights - prior)
        )
        weights += step
    return weights


def extract_page_text(source: str, weights: np.ndarray) -> str:
    """Extract the main text of a single page."""
    page = Page(source)
    markup_odds, features = _compute_block_evidence(page)
    log_odds = markup_odds + np.clip(
        features @ weights, -_MAX_LEARNED_LOG_ODDS, _MAX_LEARNED_LOG_ODDS
    )
    is_content = source_side(
        (log_odds * _CAPACITY_SCALE).astype(int).tolist(),
        _adjacent_block_edges(page.blocks),
    )
    return "\n".join(block.text for block in compress(page.blocks, is_content))


def _decode_pages(pages: pa.Array) -> Iterator[str]:
    return (page.decode(errors="replace") for page in pages.cast("binary").to_pylist())


def _extract_chunk(weights: np.ndarray, pages: pa.Array) -> dict:
    texts = [extract_page_text(source, weights) for source in _decode_pages(pages)]
    return {"text": texts, "n_chars": list(map(len, texts))}


def _extract_labeled_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield training examples from pages whose markup labels both an article and boilerplate."""
    for chunk in text_chunks(batches):
        for source in _decode_pages(chunk["text"]):
            markup_odds, features = _compute_block_evidence(Page(source))
            is_content = markup_odds > _CONTAINER_ODDS
            is_boilerplate = markup_odds == _BOILERPLATE_ODDS
            if is_content.any() and is_boilerplate.any():
                is_labeled = is_content | is_boilerplate
                labels = is_content[is_labeled].astype(float)
                yield pa.record_batch(
                    {"features": features[is_labeled].tolist(), "label": labels}
                )


def _compute_block_evidence(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return the markup log-odds and the classifier features for each block."""
    h1_ancestors = set()
    main_ancestors = set()
    child_chars = dict.fromkeys(page.elements, 0)
    for element in page.elements[1:]:
        child_chars[element.parent.box] += element.plain
    for element in reversed(page.elements[1:]):
        element.parent.plain += element.plain
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        if element.tag == "main" or element in main_ancestors:
            main_ancestors.add(element.parent)

    root = page.elements[0]
    densest = max(child_chars, key=child_chars.get)
    page_chars = max(1, root.plain)
    log_odds = {root: 0.0}
    densest_subtree = {densest}
    for element in page.elements[1:]:
        parent_odds = log_odds[element] = log_odds[element.parent]
        if element.parent in densest_subtree:
            densest_subtree.add(element)
        if element.mark == CONTENT and parent_odds >= 0:
            element_odds = (
                _ARTICLE_ODDS if element.tag == "article" else _CONTAINER_ODDS
            )
            log_odds[element] = max(parent_odds, element_odds)
        elif element.mark == BOILERPLATE:
            # Do not treat page-level wrappers or article headers as boilerplate.
            has_title = element in h1_ancestors and (
                parent_odds > 0 or 2 * element.plain > page_chars
            )
            if not has_title and element not in main_ancestors:
                log_odds[element] = _BOILERPLATE_ODDS

    markup_odds = np.array([log_odds[block.box] for block in page.blocks])
    features = [
        _block_features(block, page_chars, block.box in densest_subtree)
        for block in page.blocks
    ]
    return _reweight_markup_odds(markup_odds, page.blocks), np.array(features).reshape(
        -1, len(PRIOR_WEIGHTS)
    )


def _reweight_markup_odds(markup_odds: np.ndarray, blocks: list[Block]) -> np.ndarray:
    """Penalize unlabeled or weakly labeled blocks if labeled content has more non-link text.

    Positive log-odds are then discounted by link density.
    """
    link_density = np.array([block.link_share for block in blocks])
    non_link_chars = np.array([len(block.text) for block in blocks]) * (
        1 - link_density
    )
    for threshold in (_ARTICLE_ODDS, _CONTAINER_ODDS):
        outside_content = (markup_odds >= 0) & (markup_odds < threshold)
        if (
            non_link_chars[markup_odds >= threshold].sum()
            > non_link_chars[outside_content].sum()
        ):
            markup_odds[outside_content] += _OUTSIDE_ODDS
    return np.where(markup_odds > 0, markup_odds * (1 - link_density / 2), markup_odds)


def _block_features(
    block: Block, page_chars: int, in_densest_subtree: bool
) -> tuple[float, ...]:
    container = block.box
    return (
        1.0,
        math.log(block.text.count(" ") + 1),
        block.link_share,
        block.text[-1] in ".!?…。",
        container.tag == "p",
        container.tag in _HEADING_TAGS,
        (container.parent or container).box.plain / page_chars,
        in_densest_subtree,
    )


def _adjacent_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].box, block.box)
            yield index - 1, index, int(
                _CAPACITY_SCALE * _ADJACENCY_COST / (1 + distance)
            )
        if (sibling := last_child.get(block.box.parent)) is not None:
            yield sibling, index, int(_CAPACITY_SCALE * _SIBLING_COST)
        last_child[block.box.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
