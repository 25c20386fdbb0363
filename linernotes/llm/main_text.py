"""Extract the main article text from web pages with a graphical model over their DOM trees.

Each block element and text node has features describing its tag and name, position and text density.
``tree_model`` converts these into parent-child potentials and runs upward and downward message passing.
As a result, a short paragraph inside an article is kept, while a long advert is dropped because of its
container. Element names are only features, never hard rules.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, sha2, xxhash64

from linernotes.llm import dom
from linernotes.llm.arrays import lengths_to_offsets, segment_ids
from linernotes.llm.batches import with_kernel_columns
from linernotes.llm.crf import Forest
from linernotes.llm.fitting import bounded_sample
from linernotes.llm.tree_model import (
    compute_content_marginals,
    fit_location_weights,
    fit_retention_weights,
    expected_content_sums,
    compute_location_marginals,
    compute_potentials,
)
from linernotes.llm.typesetting import SyntheticPageBuilder

BLOCK_SEPARATOR = "\n\n"

# Prior weights of each feature for the ``stays``, ``passes`` and ``opens`` potentials. Training starts from these.
PRIOR_FEATURE_WEIGHTS = {
    "constant": (4, 0, 0),
    "is_box": (-1, 0, 0),
    "is_page": (0, 0, 0),
    "furniture_tag": (-5, -2, -2),
    "furniture_name": (-2, -1, -1),
    "furniture_name_leads": (-2, -1, -1),
    "header": (-2, -1, -1),
    "article": (0, 1, 2),
    "main": (0, 2, 1),
    "has_class": (0, 0, 0),
    "has_id": (0, 0, 0),
    "link_share": (-1, 0, -2),
    "is_link_list": (-5, 0, -2),
    "holds_headline": (2, 1, 2),
    "starts_with_headline": (0, 0, 0),
    "starts_with_heading": (0, 0, 0),
    "is_only_headings": (0, 0, 0),
    "is_headline": (0, 0, 0),
    "is_exhibit": (0, 0, 0),
    "is_cell": (0, 0, 0),
    "is_plain_twin": (0, 0, 0),
    "has_paragraphs": (0, 0, 0),
    "has_heading": (0, 0, 0),
    "has_bare_text": (0, 0, 0),
    "holds_thread": (0, 0, 0),
    "has_twins": (0, 0, 0),
    "is_chapter": (0, 0, 0),
    "is_named_chapter": (0, 0, 0),
    "is_named_heading": (0, 0, 0),
    "is_named_thread": (0, 0, 0),
    "is_named_paragraph": (0, 0, 0),
    "is_own_header": (2, 0, 0),
    "is_site_header": (-10, 0, 0),
    "is_titled_landmark": (0, 0, 0),
    "holds_titled_landmark": (0, 0, 0),
    "interrupts": (0, 0, 0),
    "follows_heading": (0, 0, 0),
    "precedes_headline": (0, 0, 0),
    "is_first": (0, 0, 0),
    "is_last": (0, 0, 0),
    "is_wrapper": (0, 0, 0),
    "block_length": (0, 0, 0),
    "share_of_parent": (0, 0, 0),
}
# Features from the upward pass: the text a node would retain if it were content. Only ``passes`` and ``opens`` can use them.
PRIOR_KEPT_FEATURE_WEIGHTS = {
    "kept_length": (0, 0, 1),
    "kept_share": (0, 0, 2),
    "kept_purity": (0, 0, 2),
}
PRIOR_PRECISION = 0.3
_FEATURE_NAMES = [*PRIOR_FEATURE_WEIGHTS, *PRIOR_KEPT_FEATURE_WEIGHTS]
_MARKUP_HINT_FEATURES = [
    "furniture_tag",
    "furniture_name",
    "furniture_name_leads",
    "header",
    "article",
    "main",
]


class PageModel(NamedTuple):
    """Weights of the three potentials, ordered by ``PRIOR_FEATURE_WEIGHTS`` and then ``PRIOR_KEPT_FEATURE_WEIGHTS``."""

    stays: tuple[float, ...]
    passes: tuple[float, ...]
    opens: tuple[float, ...]


_STAYS, _PASSES, _OPENS = zip(
    *(PRIOR_FEATURE_WEIGHTS | PRIOR_KEPT_FEATURE_WEIGHTS).values()
)
PRIOR = PageModel(_STAYS[: len(PRIOR_FEATURE_WEIGHTS)], _PASSES, _OPENS)


class PageBatch:
    """The DOM trees of a batch of pages, stored as one forest with per-node attribute arrays."""

    def __init__(self, html_docs: list[bytes]):
        pages = [dom.Page(html.decode("utf-8-sig", "replace")) for html in html_docs]
        self.bounds = lengths_to_offsets([len(page.nodes) for page in pages])
        self.texts = [
            page.texts.get(node_id)
            for page in pages
            for node_id in range(len(page.nodes))
        ]
        self.page = segment_ids(self.bounds)
        self.root = self.bounds[self.page]
        node_table = np.array(
            [node for page in pages for node in page.nodes], np.int64
        ).reshape(-1, len(dom.Node._fields))
        self.nodes = dom.Node(*node_table.T)
        self.forest = Forest(
            np.where(self.nodes.depth > 0, self.nodes.parent + self.root, -1),
            self.nodes.depth,
        )
        self.characters = self.forest.subtree_sums(self.nodes.characters)
        self.parent = np.maximum(self.forest.parent, self.root)
        self.is_box = ~self._marked(dom.TEXT | dom.IS_PROSE) & (
            (self.characters > 0) | (self.nodes.depth == 0)
        )
        self.plain = self.nodes.characters - self.nodes.link_characters

    def _marked(self, flags: int) -> np.ndarray:
        return self.nodes.marks & flags > 0

    def _children(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's children that are in ``mask`` and contain text."""
        return np.bincount(
            self.parent,
            mask & (self.characters > 0) & (self.nodes.depth > 0),
            len(mask),
        )

    def _twins(self, mask: np.ndarray) -> np.ndarray:
        """Flag the nodes in ``mask`` that have a sibling in ``mask`` with the same ``look`` value."""
        _, group_ids = np.unique(
            self.parent << 32 | self.nodes.look, return_inverse=True
        )
        return mask & (np.bincount(group_ids, mask)[group_ids] > 1)

    def features(self) -> np.ndarray:
        """Build the feature matrix, one row per node. Name features are not inherited by descendants."""
        forest = self.forest
        has_flag = self._marked
        is_container = self.is_box
        parent = self.parent
        n_chars = np.maximum(self.characters, 1)
        leaves = np.flatnonzero(has_flag(dom.TEXT))
        first_leaf = lengths_to_offsets(has_flag(dom.TEXT))[:-1]
        end_leaf = first_leaf + forest.subtree_sums(has_flag(dom.TEXT)).astype(np.int64)

        def count_preceding_leaves(mask: np.ndarray) -> np.ndarray:
            return lengths_to_offsets(mask[leaves] & (self.plain[leaves] > 0))

        headings, headlines, exhibits = (
            count_preceding_leaves(forest.within(has_flag(flag)))
            for flag in (dom.HEADING, dom.HEADLINE, dom.EXHIBIT)
        )
        second_leaf = np.minimum(first_leaf + 1, end_leaf)
        previous_leaf = np.maximum(first_leaf - 1, first_leaf[parent])
        starts_with_heading = is_container & (
            headings[second_leaf] > headings[first_leaf]
        )
        link_density = forest.subtree_sums(self.nodes.link_characters) / n_chars
        is_paragraph = ~is_container & ~has_flag(dom.HEADING) & (link_density < 0.5)
        has_similar_sibling = self._twins(is_container)
        is_section = self._twins(starts_with_heading) | self._twins(
            has_flag(dom.SECTION)
        )
        has_paragraphs = self._children(is_paragraph) > 0
        has_thread = self._children(has_similar_sibling & ~is_section) > 0
        has_boilerplate_name = has_flag(dom.FURNITURE_NAME)
        is_landmark = has_flag(dom.ARTICLE | dom.MAIN)
        is_titled_landmark = is_landmark & starts_with_heading
        contains_titled_landmark = (
            forest.subtree_sums(is_titled_landmark) > is_titled_landmark
        )
        features = {
            "constant": np.ones(len(is_container)),
            "is_box": is_container,
            "is_page": self.nodes.depth == 0,
            "furniture_tag": has_flag(dom.FURNITURE_TAG),
            "furniture_name": has_boilerplate_name,
            "furniture_name_leads": has_flag(dom.LEADING_FURNITURE_NAME),
            "header": has_flag(dom.HEADER),
            "article": has_flag(dom.ARTICLE),
            "main": has_flag(dom.MAIN),
            "has_class": is_container & has_flag(dom.HAS_CLASS),
            "has_id": is_container & has_flag(dom.HAS_ID),
            "link_share": link_density * is_container,
            "is_link_list": (link_density > 0.7)
            & (forest.subtree_sums(self.nodes.links) > 1),
            "holds_headline": is_container
            & (headlines[end_leaf] > headlines[first_leaf]),
            "starts_with_headline": is_container
            & (headlines[second_leaf] > headlines[first_leaf]),
            "starts_with_heading": starts_with_heading,
            "is_only_headings": is_container
            & (headings[end_leaf] - headings[first_leaf] == end_leaf - first_leaf),
            "is_headline": has_flag(dom.HEADLINE),
            "is_exhibit": is_container
            & (exhibits[end_leaf] - exhibits[first_leaf] == end_leaf - first_leaf),
            "is_cell": has_flag(dom.CELL),
            "is_plain_twin": has_similar_sibling
            & ~has_flag(dom.CELL | dom.HAS_ID | dom.ARTICLE)
            & ~has_boilerplate_name,
            "has_paragraphs": is_container & has_paragraphs,
            "has_heading": is_container & (self._children(has_flag(dom.HEADING)) > 0),
            "has_bare_text": is_container & (self._children(has_flag(dom.TEXT)) > 0),
            "holds_thread": has_thread,
            "has_twins": has_similar_sibling,
            "is_chapter": is_section,
            "is_named_chapter": is_section & has_boilerplate_name,
            "is_named_heading": has_flag(dom.HEADING) & has_boilerplate_name,
            "is_named_thread": has_thread & has_boilerplate_name,
            "is_named_paragraph": is_paragraph & has_boilerplate_name,
            "is_own_header": has_flag(dom.HEADER) & is_landmark[parent],
            "is_site_header": has_flag(dom.HEADER)
            & (~is_landmark & contains_titled_landmark)[parent],
            "is_titled_landmark": is_titled_landmark,
            "holds_titled_landmark": contains_titled_landmark,
            "interrupts": is_container
            & has_paragraphs[parent]
            & has_flag(dom.HAS_CLASS | dom.HAS_ID)
            & ~is_section,
            "follows_heading": is_container
            & (headings[first_leaf] > headings[previous_leaf]),
            "precedes_headline": is_container
            & (headlines[end_leaf[parent]] > headlines[end_leaf]),
            "is_first": is_container & (first_leaf == first_leaf[parent]),
            "is_last": is_container & (end_leaf == end_leaf[parent]),
            "is_wrapper": is_container
            & (self._children(is_container) == 1)
            & (self._children(~is_container) == 0),
            "block_length": is_container
            * np.log(n_chars / np.maximum(end_leaf - first_leaf, 1)).clip(max=6)
            / 3,
            "share_of_parent": is_container * self.characters / n_chars[parent],
        }
        return np.column_stack([features[name] for name in PRIOR_FEATURE_WEIGHTS])

    def boxes(
        self, features: np.ndarray, stays: np.ndarray
    ) -> tuple[np.ndarray, Forest, np.ndarray]:
        """Return the ids of containers and their ancestors, their forest, and their ``passes`` and ``opens`` features."""
        node_ids = np.flatnonzero(self.forest.subtree_sums(self.is_box) > 0)
        parent = np.where(
            self.nodes.depth[node_ids] > 0,
            np.searchsorted(node_ids, self.parent[node_ids]),
            -1,
        )
        kept_chars = expected_content_sums(self.forest, stays, self.plain)
        max_kept_chars = np.maximum.reduceat(kept_chars, self.bounds[:-1])[self.page]
        kept_features = {
            "kept_length": np.log1p(kept_chars).clip(max=8) / 3,
            "kept_share": kept_chars / np.maximum(max_kept_chars, 1),
            "kept_purity": kept_chars / np.maximum(self.characters, 1),
        }
        all_features = np.column_stack(
            [features, *(kept_features[name] for name in PRIOR_KEPT_FEATURE_WEIGHTS)]
        )[node_ids]
        # Wrappers contribute only their markup hints to ``passes``, so nesting them does not bias the path to the article.
        is_masked = all_features[:, [_FEATURE_NAMES.index("is_wrapper")]] * ~np.isin(
            _FEATURE_NAMES, _MARKUP_HINT_FEATURES
        )
        return (
            node_ids,
            Forest(parent, self.nodes.depth[node_ids]),
            np.stack([all_features * (1 - is_masked), all_features]),
        )

    def content(self, model: PageModel) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        features = self.features()
        stays = compute_potentials(features, model.stays)
        article_root_probs = np.zeros(len(features))
        node_ids, forest, location_features = self.boxes(features, stays)
        article_root_probs[node_ids] = compute_location_marginals(
            forest, *compute_potentials(location_features, model[1:])
        ).opened
        return compute_content_marginals(self.forest, article_root_probs, stays)

    def joined(self, mask: np.ndarray) -> list[str]:
        """Concatenate each page's text nodes selected by ``mask``, in document order."""
        leaves = np.flatnonzero(mask & self._marked(dom.TEXT))
        leaves_by_page = np.split(leaves, np.searchsorted(leaves, self.bounds[1:-1]))
        return [
            BLOCK_SEPARATOR.join([self.texts[leaf] for leaf in page_leaves.tolist()])
            for page_leaves in leaves_by_page
        ]


def train(html_docs: list[bytes], main_texts: list[str]) -> PageModel:
    """Fit the potentials. An article is rooted at the innermost container of its blocks and extends down to them."""
    batch = PageBatch(html_docs)
    blocks = [set(text.split(BLOCK_SEPARATOR)) for text in main_texts]
    n_matched = batch.forest.subtree_sums(
        np.array([text in blocks[page] for text, page in zip(batch.texts, batch.page)])
    )
    contains_all = (n_matched > 0) & (n_matched == n_matched[batch.root]) & batch.is_box
    n_enclosing = batch.forest.subtree_sums(contains_all)
    is_article_root = contains_all & (n_enclosing == 1)
    is_article_ancestor = n_enclosing > contains_all
    is_content = batch.forest.within(is_article_root) & (n_matched > 0)

    features = batch.features()
    has_content_parent = is_content[batch.parent] & (batch.nodes.depth > 0)
    retention_weights = fit_retention_weights(
        features[has_content_parent],
        is_content[has_content_parent],
        np.array(PRIOR.stays),
        PRIOR_PRECISION,
    )
    node_ids, forest, location_features = batch.boxes(
        features, compute_potentials(features, retention_weights)
    )
    location_weights = fit_location_weights(
        forest,
        location_features,
        is_article_ancestor[node_ids],
        is_article_root[node_ids],
        np.array(PRIOR[1:]),
        PRIOR_PRECISION,
    )
    return PageModel(
        *(tuple(weights.tolist()) for weights in (retention_weights, *location_weights))
    )


def generate_synthetic_pages(
    pages: DataFrame, count: int = 2500, max_sources: int = 100
) -> DataFrame:
    """Generate about ``count`` automatically labelled training pages, as ``html`` and ``main_text`` columns.

    Words are taken from the ``html`` of at most ``max_sources`` pages of any size, and layouts come from
    ``typesetting``. The result is empty if the source pages contain no words.
    """
    sample = bounded_sample(pages.selectExpr("binary(html)").dropna(), max_sources)
    pages_per_source = -(-count // max(sample.count(), 1))

    def build_pages(html_docs: list[bytes], seeds: pa.Array) -> list[list]:
        generated = []
        for html, seed in zip(html_docs, seeds.to_pylist()):
            words = " ".join(
                dom.Page(html.decode("utf-8-sig", "replace")).texts.values()
            ).split()
            synthetic_pages = [
                SyntheticPageBuilder(words, seed + i)
                for i in range(pages_per_source if words else 0)
            ]
            generated.append(
                [
                    (page.html, BLOCK_SEPARATOR.join(page.blocks))
                    for page in synthetic_pages
                ]
            )
        return [generated]

    schema = "made array<struct<html: string, main_text: string>>"
    return with_kernel_columns(
        sample, build_pages, ["html", xxhash64("html")], schema
    ).select(inline("made"))


def fit_page_model(
    labelled: DataFrame, max_pages: int = 3000, max_bytes: int = 16 << 20
) -> PageModel:
    """Train on a random sample of ``html`` and ``main_text`` rows, with blocks separated by blank lines.

    The sample is capped at ``max_pages`` rows and ``max_bytes`` of HTML. The row that crosses the byte limit is
    included, so a page of any size can be sampled. Rows with nulls are ignored and duplicates count once.
    Returns ``PRIOR`` if no training data remains.
    """
    sample = bounded_sample(
        labelled.selectExpr("binary(html)", "main_text").dropna(), max_pages
    )
    cumulative_bytes = F.sum(length("html")).over(
        Window.orderBy(sha2("html", 256), "main_text")
    )
    rows = (
        sample.withColumn("before", cumulative_bytes - length("html"))
        .filter(col("before") < max_bytes)
        .collect()
    )
    return (
        train([bytes(row.html) for row in rows], [row.main_text for row in rows])
        if rows
        else PRIOR
    )


def extract_main_text(
    pages: DataFrame, model: PageModel = PRIOR, min_probability: float = 0.5
) -> DataFrame:
    """Add the article ``text`` extracted from ``html``, and its length ``n_chars``, to each row without a shuffle.

    The text consists of the blocks whose marginal probability is at least ``min_probability``, in document
    order and separated by blank lines. Character references are decoded, and whitespace within a block is
    collapsed to single spaces. Adjacent articles of equal text density are treated as one article.

    Null or empty HTML, or a page without an article, gives an empty text. Pages are parsed in full regardless
    of length or depth, and malformed markup is repaired. Rows are processed independently, so duplicate rows
    get identical results and empty input gives empty output. Other columns pass through unchanged, including
    nulls, unless a new column of the same name overwrites them.
    """

    def extract(html_docs: list[bytes]) -> list[list]:
        batch = PageBatch(html_docs)
        texts = batch.joined(batch.content(model) >= min_probability)
        return [texts, [len(text) for text in texts]]

    return with_kernel_columns(pages, extract, ["html"], "text string, n_chars long")
