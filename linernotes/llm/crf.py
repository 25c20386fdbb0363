"""A binary conditional random field (CRF) over a forest, with labels boilerplate (0) and content (1).

The score of a labelling is the sum of the weighted features of all content nodes, plus a transition weight for
each child whose label differs from its parent's. A linear chain is the special case of one child per node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linernotes.llm.fitting import fit_map_weights, sigmoid


class Weights(NamedTuple):
    """Feature weights, and transition weights from content to boilerplate (``leave``) and back (``enter``)."""

    features: tuple[float, ...]
    leave: float
    enter: float


class Forest:
    """A forest stored as ``parent`` indices (-1 for roots). ``levels`` groups the non-root nodes by depth."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.roots, *self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all of their descendants."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parent[level]]
        return mask


class Posterior(NamedTuple):
    """Per-node content probabilities, expected transition counts, and the log partition function."""

    content: np.ndarray
    leaves: float
    enters: float
    log_normaliser: float


def sum_product(
    forest: Forest, unary_scores: np.ndarray, leave_weight: float, enter_weight: float
) -> Posterior:
    """Compute exact marginals with an upward and a downward pass of belief propagation. Messages are log odds."""
    subtree_scores = unary_scores.astype(float)
    messages = np.zeros(len(unary_scores))
    log_normaliser = 0.0
    for level in reversed(forest.levels):
        boilerplate_message = np.logaddexp(0, subtree_scores[level] + enter_weight)
        messages[level] = (
            np.logaddexp(leave_weight, subtree_scores[level]) - boilerplate_message
        )
        np.add.at(subtree_scores, forest.parent[level], messages[level])
        log_normaliser += boilerplate_message.sum()
    log_normaliser += np.logaddexp(0, subtree_scores[forest.roots]).sum()

    belief = subtree_scores.copy()
    expected_leaves = 0.0
    expected_enters = 0.0
    for level in forest.levels:
        parent_score = belief[forest.parent[level]] - messages[level]
        log_boilerplate = np.logaddexp(0, parent_score + leave_weight)
        log_content = subtree_scores[level] + np.logaddexp(enter_weight, parent_score)
        belief[level] = log_content - log_boilerplate
        log_total = np.logaddexp(log_boilerplate, log_content)
        expected_leaves += np.exp(parent_score + leave_weight - log_total).sum()
        expected_enters += np.exp(
            subtree_scores[level] + enter_weight - log_total
        ).sum()
    return Posterior(sigmoid(belief), expected_leaves, expected_enters, log_normaliser)


def viterbi(
    unary_scores: np.ndarray,
    offsets: np.ndarray,
    leave_weight: float,
    enter_weight: float,
) -> np.ndarray:
    """Return the highest-scoring labelling of each chain delimited by ``offsets``. Ties resolve to content.

    With two labels it is enough to track ``margin``: the score of the best path ending in content minus that
    of the best path ending in boilerplate. Backtracking uses the same values, so no backpointers are needed.
    """
    margin = unary_scores.tolist()
    is_content = [False] * len(unary_scores)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        for i in range(start + 1, end):
            margin[i] += max(margin[i - 1], enter_weight) - max(
                margin[i - 1] + leave_weight, 0
            )
        threshold = 0.0
        for i in reversed(range(start, end)):
            is_content[i] = margin[i] >= threshold
            threshold = enter_weight if is_content[i] else -leave_weight
    return np.array(is_content, bool)


def fit(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    prior: Weights,
    pull: float,
) -> Weights:
    """Maximise the conditional likelihood of ``labels`` under a Gaussian with mean ``prior`` and precision ``pull``."""
    children = np.flatnonzero(forest.parent >= 0)
    child_labels = labels[children]
    parent_labels = labels[forest.parent[children]]
    observed = np.r_[
        labels @ features,
        np.sum(parent_labels & ~child_labels),
        np.sum(child_labels & ~parent_labels),
    ]

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = sum_product(forest, features @ weights[:-2], *weights[-2:])
        expected = np.r_[
            posterior.content @ features, posterior.leaves, posterior.enters
        ]
        return posterior.log_normaliser - observed @ weights, expected - observed

    *weights, leave_weight, enter_weight = fit_map_weights(
        loss, np.r_[prior.features, prior.leave, prior.enter], pull
    ).tolist()
    return Weights(tuple(weights), leave_weight, enter_weight)
