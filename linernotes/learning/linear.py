"""Ridge and logistic regression on sparse features, fitted by L-BFGS with one Spark pass per step.

Spark's built-in solvers standardise every feature to unit variance. With a full vocabulary as features,
that magnifies the penalty on rare terms so much that convergence becomes very slow.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    exp,
    lit,
    sequence,
    size,
    unwrap_udt,
)

from linernotes.errors import LinerNotesError
from linernotes.learning import kernels

MAX_STEPS = 1000
TOLERANCE = 1e-4
"""Fitting stops when the expected decrease per step falls below this fraction of the loss."""

LBFGS_HISTORY_SIZE = 30


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction by the two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` that returns its value and gradient, starting from ``weights``."""
    loss, gradient = objective(weights)
    history: deque = deque(maxlen=LBFGS_HISTORY_SIZE)
    expected_decreases: deque = deque([np.inf], maxlen=3)
    for _ in range(MAX_STEPS):
        step = _lbfgs_direction(gradient, history)
        expected_decreases.append(-gradient @ step)
        if (
            max(expected_decreases) <= TOLERANCE * loss
            or expected_decreases[-1] <= 1e-12 * loss
        ):
            return weights
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    raise LinerNotesError(f"the model did not converge in {MAX_STEPS} steps")


def _sparse_vector_columns() -> list[Column]:
    vector = unwrap_udt("features")
    indices = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    return [indices.alias("indices"), vector["values"].alias("values")]


def fit_linear(
    train_df: DataFrame, mean_label: float, penalty: float, logistic: bool
) -> Column:
    """Fit a linear model of ``label`` on ``features`` and return a prediction column for any rows with ``features``.

    The objective is the summed loss plus ``penalty / 2`` times the squared weights. The intercept is not regularised.
    """
    examples = train_df.select("label", *_sparse_vector_columns())

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        partial_sums = examples.mapInArrow(
            kernels.loss_and_gradient(weights, logistic), "slot bigint, part double"
        )
        indices, sums = (
            column.to_numpy()
            for column in partial_sums.groupBy("slot").sum("part").toArrow().columns
        )
        totals = np.bincount(indices, sums, len(weights) + 1)
        penalised_weights = np.append(weights[:-1], 0)
        return (
            totals[-1] + penalty / 2 * penalised_weights @ penalised_weights,
            totals[:-1] + penalty * penalised_weights,
        )

    intercept = np.log(mean_label / (1 - mean_label)) if logistic else mean_label
    weights = minimise(
        objective,
        np.append(np.zeros(train_df.select("features").first()[0].size), intercept),
    )
    margin = arrow_udf(kernels.margins(weights), "double")(*_sparse_vector_columns())
    return 1 / (1 + exp(-margin)) if logistic else margin
