"""Predict scores, awards, genres and reissues with linear models. Held-out reviews are never used for training."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
)

from linernotes.analytics.facts import genre_sets, releases, scored_reviews
from linernotes.learning.features import (
    is_held_out,
    tokenise_reviews,
    with_l2_normalised_features,
    with_word_counts,
)
from linernotes.learning.linear import fit_linear
from linernotes.operators.partitioning import skew_join
from linernotes.operators.rules import HIGHEST_SCORE, LOWEST_SCORE
from linernotes.schemas import Tables
from linernotes.sources.scratch import Stage, stage, temporary_stage

# L2 regularisation strengths. The loss is summed, not averaged, so their effect shrinks as the data grows.
SCORE_PENALTY = 0.5
REISSUE_PENALTY = 0.2
AWARD_PENALTY = 1.0
SMOOTHING_PRIOR_COUNT = 10
"""Additive smoothing for word counts, so that rare words provide little evidence for a genre."""


def _dated_texts(reviews: DataFrame) -> DataFrame:
    return tokenise_reviews(reviews.filter("pub_date IS NOT NULL")).withColumn(
        "is_held_out", is_held_out()
    )


def _training_label_stats(examples: DataFrame) -> tuple[float | None, float | None]:
    """Return the mean and standard deviation of the training labels."""
    return tuple(
        examples.filter("NOT is_held_out")
        .selectExpr("avg(label)", "stddev_pop(label)")
        .first()
    )


def _with_text_features(examples: DataFrame, binary: bool) -> DataFrame:
    return with_l2_normalised_features(
        with_word_counts(examples, binary), "counts"
    ).drop("words", "counts")


def _with_probability(examples: DataFrame, penalty: float) -> DataFrame:
    """Add the ``probability`` of label 1 from logistic regression, or a constant if the training labels do not vary."""
    positive_rate, stddev = _training_label_stats(examples)
    if not stddev:
        return examples.withColumn(
            "probability", lit(0.5 if positive_rate is None else positive_rate)
        )
    train_df = examples.filter("NOT is_held_out")
    return examples.withColumn(
        "probability", fit_linear(train_df, positive_rate, penalty, logistic=True)
    )


def predict_score(tables: Tables) -> DataFrame:
    """Return each held-out review's actual score and the score predicted from its text by ridge regression."""
    scores = scored_reviews(tables).selectExpr("review_url", "score AS label")
    with temporary_stage(scores.sparkSession) as temp_stage:
        texts = _dated_texts(tables["reviews"]).join(scores, "review_url")
        examples = temp_stage(_with_text_features(texts, binary=False))
        mean, stddev = _training_label_stats(examples)
        if stddev:
            prediction = fit_linear(
                examples.filter("NOT is_held_out"), mean, SCORE_PENALTY, logistic=False
            )
        else:
            prediction = lit(HIGHEST_SCORE / 2 if mean is None else mean)
        predictions = examples.withColumn("prediction", prediction)
        clipped_score = f"least(greatest(prediction, {LOWEST_SCORE}), {HIGHEST_SCORE}) AS predicted_score"
        return stage(
            predictions.filter("is_held_out").selectExpr(
                "review_url", "label AS score", clipped_score
            )
        )


def detect_hidden_reissues(reviews: DataFrame) -> DataFrame:
    """Predict, from the text alone, the probability that each review is not a standard review.

    Standard reviews with a high probability are likely reissues that the page markup did not identify.
    """
    texts = _dated_texts(reviews.filter("is_standard_review IS NOT NULL"))
    labelled = texts.withColumn("label", F.expr("double(NOT is_standard_review)"))
    with temporary_stage(reviews.sparkSession) as temp_stage:
        predictions = _with_probability(
            temp_stage(_with_text_features(labelled, binary=True)), REISSUE_PENALTY
        )
        reissue_probability = col("probability").alias("reissue_probability")
        return stage(
            predictions.select(
                "review_url", "is_standard_review", "is_held_out", reissue_probability
            )
        )


def predict_best_new_music(tables: Tables) -> DataFrame:
    """Predict each held-out release's probability of Best New Music from its score, year, review type and genres."""
    eligible = releases(tables).filter("best_new_music IS NOT NULL")
    # Hinge features at 8 and 9 let the odds rise steeply in the score range where the award is decided.
    feature_exprs = {
        "points": "score - 8",
        "above_8": "greatest(score - 8, 0)",
        "above_9": "greatest(score - 9, 0)",
        "decades": "(pub_year - 2010) / 10",
        "standard": "coalesce(double(is_standard_review), 0.5)",
    }
    examples = (
        skew_join(eligible, genre_sets(tables), "review_url", "left")
        .withColumn("is_held_out", is_held_out())
        .selectExpr(
            "review_tombstone_id",
            "best_new_music",
            "is_held_out",
            "double(best_new_music) AS label",
            "coalesce(genres, array()) AS genres",
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        )
    )
    hashed = HashingTF(
        inputCol="genres", outputCol="genre_flags", numFeatures=256
    ).transform(examples)
    assembled = VectorAssembler(
        inputCols=[*feature_exprs, "genre_flags"], outputCol="features"
    ).transform(hashed)
    with temporary_stage(examples.sparkSession) as temp_stage:
        predictions = _with_probability(temp_stage(assembled), AWARD_PENALTY)
        return stage(
            predictions.filter("is_held_out").select(
                "review_tombstone_id", "best_new_music", "probability"
            )
        )


def _complement_nb_weights(train_df: DataFrame, temp_stage: Stage) -> DataFrame:
    """Return, per ``word`` and ``genre``, the log ratio of the word's expected to observed count in all other genres."""
    tagged = train_df.select("words", explode("genres").alias("genre"))
    word_genre_counts = temp_stage(
        tagged.select("genre", explode("words").alias("word"))
        .groupBy("word", "genre")
        .count()
    )
    genre_sizes = word_genre_counts.groupBy("genre").agg(F.sum("count").alias("size"))
    genre_shares = genre_sizes.agg(
        F.expr(
            "transform(collect_list(struct(genre, size)), g -> (g.genre, g.size / sum(size)))"
        )
    )
    word_counts = word_genre_counts.groupBy("word").agg(
        F.sum("count").alias("total"),
        map_from_entries(collect_list(struct("genre", "count"))).alias("counts"),
    )
    expected = "total * (1 - share)"
    observed = "total - coalesce(counts[genre], 0)"
    return (
        word_counts.withColumn("shares", genre_shares.scalar())
        .selectExpr("word", "total", "counts", "inline(shares) AS (genre, share)")
        .selectExpr(
            "word",
            "genre",
            f"ln(({expected} + {SMOOTHING_PRIOR_COUNT}) / ({observed} + {SMOOTHING_PRIOR_COUNT})) AS evidence",
        )
    )


def fill_missing_genres(tables: Tables) -> DataFrame:
    """Predict a genre from the text for ``untagged`` reviews and, for evaluation, ``held_out`` ones.

    Complement naive Bayes trains in one pass and, unlike standard naive Bayes, does not favour large genres.
    The model is a table covering the full training vocabulary.
    """
    role = F.expr(
        "CASE WHEN genres IS NULL THEN 'untagged' WHEN is_held_out THEN 'held_out' END"
    )
    texts = _dated_texts(tables["reviews"]).join(
        genre_sets(tables), "review_url", "left"
    )
    with temporary_stage(texts.sparkSession) as temp_stage:
        examples = temp_stage(
            texts.withColumns({"role": role, "words": array_distinct("words")})
        )
        weights = temp_stage(
            _complement_nb_weights(examples.filter("role IS NULL"), temp_stage)
        )
        query_words = examples.filter("role IS NOT NULL").select(
            "review_url", "role", explode("words").alias("word")
        )
        grouped_weights = skew_join(query_words, weights, "word", "left").groupBy(
            "review_url", "role", "genre"
        )
        genre_scores = grouped_weights.agg(
            F.round(F.sum("evidence"), 9).alias("fit")
        ).groupBy("review_url", "role")
        return stage(
            genre_scores.agg(
                F.max(struct("fit", "genre"))["genre"].alias("predicted_genre")
            )
        )
