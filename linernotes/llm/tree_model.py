"""Tree-structured graphical model that labels each DOM node as outside the article, an ancestor of it, or content.

A page has at most one article. Three potentials link a node to its parent, each linear in the node's own
features: *path* (the node is an ancestor of the article root), *start* (the node is the article root) and
*retention* (the node is content, given that its parent is). An element's name therefore affects the text inside
it only through message passing, and a page's article candidates are mutually exclusive. Exact marginals are
computed with the sum-product algorithm.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linernotes.llm.crf import Forest
from linernotes.llm.fitting import fit_map_weights, sigmoid


class Marginals(NamedTuple):
    """Per-node probabilities of being an article ancestor (``passed``) or root (``opened``), and the log normaliser."""

    passed: np.ndarray
    opened: np.ndarray
    log_normaliser: float


def compute_potentials(features: np.ndarray, weights) -> np.ndarray:
    """Return the weighted sum of each node's features, for one or more potentials."""
    return np.einsum("...nf,...f->...n", features, np.asarray(weights, float))


def _weighted_feature_sums(
    features: np.ndarray, node_weights: np.ndarray
) -> np.ndarray:
    return np.einsum("...nf,...n->...f", features, node_weights.astype(float))


def expected_content_sums(
    forest: Forest, retention_scores: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the expected sum of ``values`` over the content in each node's subtree, given that the node is content."""
    sums = values.astype(float)
    retention_probs = sigmoid(retention_scores)
    for level in reversed(forest.levels):
        np.add.at(sums, forest.parent[level], retention_probs[level] * sums[level])
    return sums


def compute_location_marginals(
    forest: Forest, path_scores: np.ndarray, start_scores: np.ndarray
) -> Marginals:
    """Compute article location marginals: sum candidate weights per subtree bottom-up, then normalise top-down."""
    log_children = np.full(len(start_scores), -np.inf)
    log_inside = start_scores.copy()
    for level in reversed(forest.levels):
        log_inside[level] = np.logaddexp(
            start_scores[level], path_scores[level] + log_children[level]
        )
        np.logaddexp.at(log_children, forest.parent[level], log_inside[level])
    roots = forest.roots
    log_outside = np.zeros(len(start_scores))
    log_outside[roots] = -np.logaddexp(
        0, np.logaddexp(start_scores[roots], path_scores[roots] + log_children[roots])
    )
    for level in forest.levels:
        log_outside[level] = (
            log_outside[forest.parent[level]] + path_scores[forest.parent[level]]
        )
    return Marginals(
        np.exp(log_outside + path_scores + log_children),
        np.exp(log_outside + start_scores),
        -log_outside[roots].sum(),
    )


def compute_content_marginals(
    forest: Forest, start_probs: np.ndarray, retention_scores: np.ndarray
) -> np.ndarray:
    """Return the probability that each node is content: the article root, or a retained child of a content node."""
    content_probs = start_probs.copy()
    retention_probs = sigmoid(retention_scores)
    for level in forest.levels:
        content_probs[level] += (
            content_probs[forest.parent[level]] * retention_probs[level]
        )
    return content_probs


def fit_retention_weights(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Fit MAP weights for the retention potential on the children of content nodes."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = compute_potentials(features, weights)
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ), _weighted_feature_sums(features, sigmoid(logits) - labels)

    return fit_map_weights(loss, prior, prior_strength)


def fit_location_weights(
    forest: Forest,
    features: np.ndarray,
    path_labels: np.ndarray,
    start_labels: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit MAP weights for the path and start potentials, stacked in that order in ``features`` and ``prior``."""
    observed = _weighted_feature_sums(features, np.stack([path_labels, start_labels]))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        *expected, log_normaliser = compute_location_marginals(
            forest, *compute_potentials(features, weights.reshape(prior.shape))
        )
        return (
            log_normaliser - observed.ravel() @ weights,
            (_weighted_feature_sums(features, np.stack(expected)) - observed).ravel(),
        )

    return fit_map_weights(loss, prior.ravel(), prior_strength).reshape(prior.shape)
