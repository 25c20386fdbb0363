"""Size-limited sampling of training data, and an optimiser for fitting small models on those samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from linernotes.errors import LinerNotesError

MAX_STEPS = 2000
_HASH_RANGE = 1 << 48


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows with the lowest hashes, so the result does not depend on partitioning.

    The input is pre-filtered to a small multiple of the limit, so that each task does not emit ``limit`` rows.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    fraction = min(1.0, 4 * limit / max(df.count(), 1))
    return (
        df.filter(row_hash < fraction * _HASH_RANGE)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for up to ``limit`` documents with a non-null ``label_col``.

    Identical texts are deduplicated. Conflicting labels for a document or text resolve to the positive label.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    sampled_docs = docs.selectExpr("doc_id", "string(text)").join(
        broadcast(bounded_sample(valid_labels, limit)), "doc_id"
    )
    max_label = F.max("label").alias("label")
    return (
        sampled_docs.dropna()
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), max_label)
        .groupBy("text")
        .agg(max_label)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_map_weights(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Return the weights that minimise a convex loss plus the L2 penalty ``pull / 2 * ||weights - prior||^2``.

    ``loss`` must return its value and gradient. Uses BFGS with a backtracking line search.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        return value + pull / 2 * np.sum((weights - prior) ** 2), gradient + pull * (
            weights - prior
        )

    weights = prior.astype(float)
    value, gradient = objective(weights)
    identity = np.eye(len(weights))
    inverse_hessian = identity / pull
    for _ in range(MAX_STEPS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= 1e-9 * (1 + abs(value)):
            return weights
        while (candidate := objective(weights + step))[
            0
        ] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = candidate[1] - gradient
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        weights, (value, gradient) = weights + step, candidate
    raise LinerNotesError(f"the weights did not settle in {MAX_STEPS} steps")
