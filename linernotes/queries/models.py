"""Train a model on the warehouse and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linernotes.learning import assignments, predictions, semantics
from linernotes.sources.scratch import new_scratch_path
from linernotes.sources.versions import RUN_COLUMN
from linernotes.sources.warehouse import open_warehouse


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out review's score from its text, to find scores that are inconsistent with the text."""
    return predictions.predict_score(open_warehouse(spark, data_dir))


def predict_best_new_music(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out release's Best New Music probability, to find unexpected awards and omissions."""
    return predictions.predict_best_new_music(open_warehouse(spark, data_dir))


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each review that was published without one."""
    return predictions.fill_missing_genres(open_warehouse(spark, data_dir))


def detect_hidden_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each review's text resembles a reissue review."""
    return predictions.detect_hidden_reissues(
        open_warehouse(spark, data_dir)["reviews"]
    )


def recommend_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely authors of each held-out review."""
    return assignments.recommend_authors(open_warehouse(spark, data_dir))


def related_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five related reviews per review, published alongside a table of how often they share a genre."""
    version = semantics.publish_related_reviews(
        open_warehouse(spark, data_dir), new_scratch_path(spark, "related-reviews")
    )
    return version.read(semantics.RELATED_REVIEWS).drop(RUN_COLUMN)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics in the review texts and each topic's share of coverage per year."""
    return semantics.review_topics(open_warehouse(spark, data_dir)["reviews"])
