"""Main-text extraction for web pages: boosted trees score each DOM node, and a decoder enforces tree consistency."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm import dom
from tapehouse.llm.batches import find_run_starts, iter_text_slices
from tapehouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tapehouse.llm.corpus import to_utf8_bytes
from tapehouse.llm.dom import DomForest
from tapehouse.llm.layouts import MAIN_LETTER, draw_layout

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 128 * 2**10
SYNTHETIC_LAYOUT_COUNT = 500
TREES, DEPTH, LEARNING_RATE = 40, 5, 0.4

# A boilerplate element counts as a wrapper only if its text exceeds this length and this multiple of the
# non-boilerplate text.
_WRAPPER_CHARS, _WRAPPER_LEAD = 400, 4


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> BoostedTrees:
    """Train a main-text node classifier without manual labels.

    Samples, by hash, up to `sample_pages` complete pages of at most `sample_page_bytes` each. Labels are derived from
    semantic markup on the pages that have it. Synthetic layouts cover designs without such markup, so even an empty
    input produces a usable model.
    """
    eligible = pages.select(to_utf8_bytes("html").alias("html")).filter(
        F.length("html").between(1, sample_page_bytes)
    )
    sampled = (
        eligible.orderBy(F.xxhash64("html"))
        .limit(sample_pages)
        .toArrow()["html"]
        .unique()
    )
    crawled = _parse_html(sampled)
    synthetic = DomForest(map(draw_layout, range(SYNTHETIC_LAYOUT_COUNT)))

    crawled_labels = crawled.below(_find_semantic_main_text(crawled)) > 0
    is_labelled = crawled.page_max(crawled_labels)
    synthetic_labels = (
        synthetic.below(np.array([MAIN_LETTER in text for text in synthetic.texts])) > 0
    )
    features = np.concatenate(
        [build_node_features(crawled)[is_labelled], build_node_features(synthetic)]
    )
    return fit_boosted_trees(
        features,
        np.append(crawled_labels[is_labelled], synthetic_labels),
        TREES,
        DEPTH,
        LEARNING_RATE,
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text` and `n_chars` (code points).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are trimmed and
    joined with newlines in document order. A `<br>` ends a block. A subtree that is equally likely to be main text or
    boilerplate is dropped.

    Null or empty HTML, or a page without main text, yields an empty string. Malformed, deeply nested and long pages
    are parsed in full. IDs and URLs may be null or non-unique, duplicate rows are preserved, other columns are
    ignored, and an empty input returns an empty result.
    """

    @F.arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        forests = (
            _parse_html(html[batch_slice]) for batch_slice in iter_text_slices(html)
        )
        return pa.array(
            [text for forest in forests for text in predict_main_texts(forest, model)],
            pa.string(),
        )

    extracted = pages.select(
        "page_id", "url", extract_text(to_utf8_bytes("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def predict_main_texts(forest: DomForest, model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each page in the forest."""
    text_nodes = np.flatnonzero(
        decode(forest, model.log_odds(build_node_features(forest)))
        & forest.is_a(dom.TEXT)
    )
    page_lines: list[list[str]] = [[] for _ in forest.roots]
    text_runs = zip(
        forest.pages[text_nodes].tolist(),
        forest.blocks[text_nodes].tolist(),
        text_nodes.tolist(),
    )
    for (page, _), block in groupby(text_runs, lambda run: run[:2]):
        page_lines[page].append(
            " ".join("".join([forest.texts[node] for _, _, node in block]).split())
        )
    return list(map("\n".join, page_lines))


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node set in which every selected node's parent is also selected.

    A bottom-up pass computes the maximum gain of each subtree given that its root is selected. A top-down pass then
    selects each node whose gain is positive and whose parent is selected.
    """
    depth_order = np.argsort(forest.depths, kind="stable")
    levels = np.split(depth_order, find_run_starts(forest.depths[depth_order])[1:])[1:]
    gains = log_odds.copy()
    for level in reversed(levels):
        np.add.at(gains, forest.parents[level], np.maximum(gains[level], 0))
    is_selected = gains > 0
    for level in levels:
        is_selected[level] &= is_selected[forest.parents[level]]
    return is_selected


def build_node_features(forest: DomForest) -> np.ndarray:
    """Build one feature row per node from its tag and attribute tokens, markup context, subtree, depth and siblings."""
    parents = forest.parents
    ones = np.ones(len(forest.parents))
    tokens = [forest.kinds >> bit & 1 for bit in range(dom.KIND_BITS + dom.TOKEN_BITS)]

    boilerplate_depth = _boilerplate_depth(forest)
    content_chars = (forest.chars - forest.link_chars) * (boilerplate_depth <= 0)
    subtree_chars = forest.below(forest.chars)
    subtree_content_chars = forest.below(content_chars)
    is_densest = _find_densest_elements(forest, content_chars)
    context = [boilerplate_depth, subtree_content_chars > 0]
    # Classes such as "entry-header" or "post-title" match content tokens, but cover only part of the article.
    is_container = (subtree_content_chars > 0) & ~forest.is_a(dom.HEADER | dom.HEADING)
    hints = [
        forest.is_a(kind) & is_container
        for kind in (dom.ARTICLE, dom.MAIN, dom.CONTENT_TOKEN)
    ]
    has_hint = np.logical_or.reduce(hints)
    is_deepest_hint = has_hint & (forest.below(has_hint) == 1)
    has_title = (
        forest.over_children(
            forest.is_a(dom.TITLE | dom.HEADER) & (subtree_content_chars > 0)
        )
        > 0
    )
    for mask in (
        *hints,
        _find_innermost_nodes(forest, has_hint),
        is_deepest_hint,
        has_title,
        is_densest,
    ):
        context += [forest.above(mask), forest.below(mask), forest.page_max(mask)]

    link_density = forest.below(forest.link_chars) / np.maximum(subtree_chars, 1)
    page_share = subtree_content_chars / np.maximum(
        forest.page_max(subtree_content_chars), 1
    )
    subtree = [
        subtree_chars,
        subtree_chars / forest.below(ones),
        link_density,
        page_share,
    ]
    ancestors = [
        values[idx]
        for values in (link_density, page_share)
        for idx in (parents, parents[parents])
    ]
    ancestors += [
        forest.above(forest.is_a(kind))
        for kind in (dom.PARAGRAPH, dom.HEADING, dom.LIST, dom.TABLE)
    ]
    dense_path = forest.below(is_densest) > 0
    depths = [
        forest.depths,
        forest.page_max(forest.above(dense_path)) - forest.above(dense_path),
        forest.above(~dense_path),
    ]

    sibling_count = np.maximum(forest.over_children(ones)[parents], 1)
    char_offsets = np.cumsum(forest.chars) - forest.chars
    siblings = [
        sibling_count,
        subtree_chars[parents] / sibling_count,
        forest.over_children(forest.is_a(dom.PARAGRAPH))[parents] / sibling_count,
        subtree_chars / np.maximum(subtree_chars[parents], 1),
        (char_offsets - char_offsets[parents]) / np.maximum(subtree_chars[parents], 1),
    ]
    return np.stack(
        [*context, *subtree, *ancestors, *depths, *siblings, *tokens],
        axis=1,
        dtype=np.float32,
    )


def _parse_html(html: Iterable[pa.Scalar]) -> DomForest:
    return DomForest(page.as_py().decode(errors="replace") for page in html)


def _boilerplate_depth(forest: DomForest) -> np.ndarray:
    """Count the boilerplate elements enclosing each node, excluding page and article wrappers."""
    in_content = (
        forest.above(
            forest.is_a(dom.ARTICLE | dom.MAIN | dom.CONTENT_TOKEN)
            & ~forest.is_a(dom.HEADER)
        )
        > 0
    )
    depth = forest.above(
        forest.is_a(dom.FURNITURE) | forest.is_a(dom.HEADER) & ~in_content
    )
    has_all_text = forest.below(forest.chars) == forest.page_max(
        forest.below(forest.chars)
    )
    has_sections = (
        forest.below(
            forest.is_a(
                dom.FURNITURE | dom.ARTICLE | dom.MAIN | dom.CONTENT_TOKEN | dom.HEADING
            )
        )
        > 1
    )
    has_main = forest.below(forest.is_a(dom.MAIN)) > 0
    is_page_wrapper = forest.is_a(dom.FURNITURE) & (
        has_all_text & has_sections | has_main
    )
    is_article_wrapper = _find_article_wrappers(
        forest, depth <= forest.above(is_page_wrapper)
    )
    return depth - forest.above(is_page_wrapper | is_article_wrapper)


def _find_article_wrappers(forest: DomForest, content_mask: np.ndarray) -> np.ndarray:
    """Flag ambiguous boilerplate elements that contain an article and most of the page's text.

    Applies only to pages with no article among the nodes in `content_mask`.
    """
    non_link_chars = forest.chars - forest.link_chars
    has_hint = forest.is_a(dom.ARTICLE | dom.MAIN | dom.CONTENT_TOKEN)
    is_candidate = (
        forest.above(forest.is_a(dom.FURNITURE) & ~forest.is_a(dom.AMBIGUOUS)) == 0
    )
    content_chars = forest.below(non_link_chars * content_mask)
    candidate_chars = forest.below(non_link_chars * is_candidate)
    has_article = forest.page_max(
        has_hint & (content_chars > 0) | forest.is_a(dom.ARTICLE) & content_mask
    )
    threshold = np.maximum(
        forest.page_max(candidate_chars) / 2,
        _WRAPPER_LEAD * forest.page_max(content_chars),
    )
    is_content = (forest.below(has_hint & is_candidate) > 0) | (
        forest.above(forest.is_a(dom.MAIN)) > 0
    )
    return (
        forest.is_a(dom.AMBIGUOUS)
        & ~has_article
        & is_content
        & (candidate_chars > np.maximum(threshold, _WRAPPER_CHARS))
    )


def _find_densest_elements(forest: DomForest, content_chars: np.ndarray) -> np.ndarray:
    """Flag the element on each page whose paragraphs contain the most non-link, non-boilerplate text.

    Paragraphs one level deeper get half weight. An element with more than two child text nodes is treated as a
    container of paragraphs, and any other element as a single paragraph.
    """
    direct_chars = forest.over_children(content_chars)
    is_container = forest.over_children(forest.is_a(dom.TEXT)) > 2
    paragraph_chars = direct_chars * is_container + forest.over_children(
        direct_chars * ~is_container
    )
    scores = paragraph_chars + forest.over_children(paragraph_chars) / 2
    return (scores == forest.page_max(scores)) & (scores > 0)


def _find_innermost_nodes(forest: DomForest, mask: np.ndarray) -> np.ndarray:
    """Filter `mask` to the nodes whose text is not mostly inside descendants that are also in `mask`."""
    levels = forest.above(mask)
    chars = forest.chars * (_boilerplate_depth(forest) <= 0)
    return mask & (
        2 * (forest.below(chars * levels) - levels * forest.below(chars))
        <= forest.below(chars)
    )


def _find_semantic_main_text(forest: DomForest) -> np.ndarray:
    """Flag the non-boilerplate text nodes in each page's longest article element, falling back to a main element."""
    is_candidate = forest.is_a(dom.TEXT) & (_boilerplate_depth(forest) <= 0)
    article_chars = forest.below(forest.chars * is_candidate) * forest.is_a(dom.ARTICLE)
    is_longest = (article_chars == forest.page_max(article_chars)) & (article_chars > 0)
    in_article, in_main = (
        is_candidate & (forest.above(mask) > 0)
        for mask in (is_longest, forest.is_a(dom.MAIN))
    )
    return np.where(forest.page_max(in_article), in_article, in_main)
