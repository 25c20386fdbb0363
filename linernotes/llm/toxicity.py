"""Score documents for abusive language by the density of terms from a weighted lexicon.

The lexicon is learned from labelled documents in any language, and is human-readable and editable.
The ``lexicon`` module handles term matching and the normalisation of obfuscated spellings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from linernotes.llm.batches import with_kernel_columns
from linernotes.llm.fitting import labelled_texts, fit_map_weights, sigmoid
from linernotes.llm.lexicon import STEM_WILDCARD, LexiconMatcher, fold_texts
from linernotes.llm.staging import workspace

# Allowlist of common phrases in which a potentially insulting word is harmless.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)
NUM_FOLDS = 5
STEM_LENGTHS = range(3, 8)
MIN_TERM_COUNT = 3
MIN_WEIGHT = 0.05
PRIOR_LOG_ODDS = -8.0
"""Prior log-odds that a term is abusive. Low because, among so many terms, some occur in toxic texts by chance."""

SMOOTHING_WORDS = 100
"""Added to every text's word count, so that one ambiguous word does not give a short text a high score."""


class ToxicityModel(NamedTuple):
    """Term weights from 0 to 1, exception phrases, and the logistic curve that maps density to score."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -6.0
    slope: float = 14.0


def _normalize_texts(texts: list[bytes]) -> list[str]:
    return fold_texts(text.decode(errors="replace") for text in texts)


def _compute_hits_and_density(
    matcher: LexiconMatcher, normalized_text: str
) -> tuple[int, float]:
    """Return the number of lexicon hits in a normalised text and their total weight per hundred words."""
    hits, weight = matcher.weigh(normalized_text)
    return hits, 100 * weight / (normalized_text.count(" ") - 1 + SMOOTHING_WORDS)


def _scale_density(density: np.ndarray) -> np.ndarray:
    """Scale density to the range 0 to 1, so that an outlier that repeats one term many times cannot distort the fit."""
    return density / (1 + density)


def _count_terms(sample_df: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the candidate terms, their counts by fold and label, and the corresponding totals over all words.

    A word counts at most once per text. A stem must be supported by several rare toxic words and be
    their longest common prefix.
    """
    words_df = sample_df.selectExpr(
        "2 * fold + int(label) AS cell",
        "array_distinct(split(trim(text), ' ')) AS words",
    )
    totals = np.zeros(2 * NUM_FOLDS)
    for cell, word_count in (
        words_df.groupBy("cell").agg(F.sum(F.size("words"))).collect()
    ):
        totals[cell] = word_count
    word_count = (
        words_df.select("cell", explode("words").alias("word"))
        .filter("word != ''")
        .groupBy("word")
    )
    count_cols = [f"uses_{cell}" for cell in range(2 * NUM_FOLDS)]
    word_counts_df = word_count.agg(
        *(
            expr(f"count_if(cell = {cell}) AS {name}")
            for cell, name in enumerate(count_cols)
        )
    )
    toxic_count, clean_count = (" + ".join(count_cols[label::2]) for label in (1, 0))

    stem_exprs = [
        f"if(length(word) >= {size}, left(word, {size}) || '{STEM_WILDCARD}', NULL)"
        for size in STEM_LENGTHS
    ]
    terms_df = word_counts_df.selectExpr(
        "*", f"explode(array(word, {', '.join(stem_exprs)})) AS term"
    ).dropna()
    # A word frequent enough to be a term itself does not also add to the toxic counts of its stems.
    counts_as_toxic = f"term = word OR {toxic_count} < {MIN_TERM_COUNT}"
    terms_df = terms_df.withColumns(
        {name: expr(f"if({counts_as_toxic}, {name}, 0)") for name in count_cols[1::2]}
    )
    next_char = f"if({toxic_count} > 0, substr(word, length(term), 1), NULL)"
    is_longest = expr(
        f"min({next_char}) != max({next_char}) OR length(term) > {STEM_LENGTHS[-1]} AS is_longest"
    )
    term_counts_df = terms_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols), is_longest
    )
    is_candidate = f"{toxic_count} >= {MIN_TERM_COUNT} AND 2 * ({toxic_count}) >= {clean_count} AND (is_longest OR NOT endswith(term, '{STEM_WILDCARD}'))"
    rows = sorted(
        term_counts_df.filter(is_candidate)
        .select("term", array(*count_cols).alias("uses"))
        .collect()
    )
    return (
        [row.term for row in rows],
        np.reshape([row.uses for row in rows], (-1, NUM_FOLDS, 2)),
        totals.reshape(NUM_FOLDS, 2),
    )


def _compute_term_weights(
    terms: list[str], counts: np.ndarray, totals: np.ndarray
) -> dict[str, float]:
    """Return the terms that are significantly more frequent in toxic texts, weighted by confidence and precision."""
    expected = counts.sum(axis=1, keepdims=True) * (totals + 1) / (totals + 1).sum()
    log_likelihood_ratio = np.sum(
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9)), axis=1
    )
    precision = (counts[:, 1] - expected[:, 1]) / (expected[:, 0] + 1)
    weights = sigmoid(PRIOR_LOG_ODDS + log_likelihood_ratio) * precision**2
    return {
        terms[i]: float(weights[i])
        for i in np.flatnonzero((weights >= MIN_WEIGHT) & (precision >= 0.5))
    }


def _fit_logistic_curve(
    density: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> list[float]:
    features = np.column_stack([np.ones(len(density)), _scale_density(density)])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds),
            (sigmoid(log_odds) - labels) @ features,
        )

    return fit_map_weights(loss_and_gradient, prior, pull=0.2).tolist()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel({}),
    max_documents: int = 20_000,
) -> ToxicityModel:
    """Extend ``base_model`` with the words and stems learned from at most ``max_documents`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). The curve is fitted on out-of-fold densities: each text
    is scored with the lexicon learned from the other folds. Null ids, labels and texts are ignored, and
    duplicates count once. Returns ``base_model`` if no training data remains.
    """
    labelled_df = labelled_texts(docs, labels, "toxic", max_documents)
    with workspace(docs.sparkSession) as stage:
        normalized_df = with_kernel_columns(
            labelled_df,
            lambda texts: [_normalize_texts(texts)],
            ["text"],
            "text string",
        )
        # Assign folds by text prefix, so that most near-duplicates share a fold and do not leak across folds.
        sample_df = stage(
            normalized_df.withColumn(
                "fold", expr(f"pmod(xxhash64(left(text, 200)), {NUM_FOLDS})")
            )
        )
        terms, counts, totals = _count_terms(sample_df)

        def build_lexicon(folds: np.ndarray) -> dict[str, float]:
            return _compute_term_weights(
                terms, counts[:, folds].sum(axis=1), totals[folds].sum(axis=0)
            ) | dict(base_model.terms)

        matchers = [
            LexiconMatcher(
                build_lexicon(np.arange(NUM_FOLDS) != held_out), base_model.exceptions
            )
            for held_out in range(NUM_FOLDS)
        ]

        def compute_densities(texts: list[bytes], folds: pa.Array) -> list[list[float]]:
            return [
                [
                    _compute_hits_and_density(matchers[fold], text.decode())[1]
                    for text, fold in zip(texts, folds.to_pylist())
                ]
            ]

        out_of_fold_rows = (
            with_kernel_columns(
                sample_df, compute_densities, ["text", "fold"], "density double"
            )
            .select("density", "label")
            .collect()
        )
    density, is_toxic = np.array(sorted(out_of_fold_rows), float).reshape(-1, 2).T
    coefficients = _fit_logistic_curve(
        density, is_toxic, np.array([base_model.intercept, base_model.slope])
    )
    return ToxicityModel(
        build_lexicon(np.arange(NUM_FOLDS)), base_model.exceptions, *coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to each row, computed from ``text`` alone and without a shuffle.

    Also adds ``n_hits``, the number of terms matched outside exception phrases, and ``density``, their
    total weight per hundred words.

    A null or empty text has no hits and gets the lowest score. Texts are never truncated.
    Terms that match at the same position count once, with the highest weight, so ties do not affect the
    result. Duplicate rows get identical results, and empty input gives empty output. Other columns pass
    through, including nulls, unless an output column replaces them.
    """
    matcher = LexiconMatcher(model.terms, model.exceptions)
    intercept = model.intercept
    slope = model.slope

    def score_batch(texts: list[bytes]) -> list:
        hits, density = zip(
            *(
                _compute_hits_and_density(matcher, normalized_text)
                for normalized_text in _normalize_texts(texts)
            )
        )
        return [
            hits,
            density,
            sigmoid(intercept + slope * _scale_density(np.array(density))),
        ]

    return with_kernel_columns(
        docs, score_batch, ["text"], "n_hits long, density double, score double"
    )
