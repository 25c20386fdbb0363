"""Tests for conditional random field training and inference, using brute-force enumeration as the reference."""

from itertools import product

import numpy as np
import pytest

from linernotes.llm import crf

LEAVE, ENTER = -0.7, -1.9


def score_all_labellings(parent, unary_scores):
    for labels in map(np.array, product([False, True], repeat=len(parent))):
        parent_labels = labels[parent[parent >= 0]]
        child_labels = labels[parent >= 0]
        n_leave = np.sum(parent_labels & ~child_labels)
        n_enter = np.sum(child_labels & ~parent_labels)
        yield labels, n_leave, n_enter, unary_scores @ labels + LEAVE * n_leave + ENTER * n_enter


@pytest.mark.parametrize("seed", range(5))
def test_sum_product_computes_exact_marginals(seed):
    parent = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    unary_scores = np.random.default_rng(seed).normal(0, 2, len(parent))
    labels, n_leave, n_enter, scores = map(
        np.array, zip(*score_all_labellings(parent, unary_scores))
    )
    probs = np.exp(scores) / np.exp(scores).sum()
    marginals = crf.sum_product(crf.Forest(parent, depth), unary_scores, LEAVE, ENTER)
    assert marginals.content == pytest.approx(probs @ labels)
    assert marginals[1:] == pytest.approx(
        (probs @ n_leave, probs @ n_enter, np.log(np.exp(scores).sum()))
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_best_labelling_per_chain(seed):
    parent = np.array([-1, 0, 1, 2, 3, 4, -1, -1, 7])
    unary_scores = np.random.default_rng(seed).normal(0, 2, len(parent))
    best_labels = max(
        score_all_labellings(parent, unary_scores), key=lambda labelling: labelling[-1]
    )[0]
    assert (
        crf.viterbi(unary_scores, np.array([0, 6, 6, 7, 9]), LEAVE, ENTER).tolist()
        == best_labels.tolist()
    )


def test_fit_overrides_wrong_prior_and_learns_transition_penalties():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.random(200) < 0.5, 10)
    depth = np.arange(len(labels)) % 40
    chains = crf.Forest(np.where(depth > 0, np.arange(len(labels)) - 1, -1), depth)
    features = np.column_stack(
        [np.ones(len(labels)), labels + rng.normal(0, 0.7, len(labels))]
    )
    fitted = crf.fit(
        chains, features, labels, crf.Weights((0.0, -3.0), 0.0, 0.0), pull=1.0
    )
    assert fitted.features[1] > 1 and fitted.leave + fitted.enter < -3
    decoded = crf.viterbi(
        features @ fitted.features, np.arange(0, 2001, 40), fitted.leave, fitted.enter
    )
    assert np.mean(decoded == labels) > np.mean((features[:, 1] > 0.5) == labels) + 0.08
