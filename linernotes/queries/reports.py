"""Reports on scores, genres, authors, artists, labels, texts and collaborations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linernotes.analytics import (
    artists,
    authors,
    genres,
    labels,
    network,
    scores,
    sketches,
    texts,
)
from linernotes.sources.scratch import new_scratch_path
from linernotes.sources.versions import publish_table
from linernotes.sources.warehouse import open_warehouse


def sql_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the warehouse to Spark SQL and summarise the standard reviews by year."""
    return scores.yearly_summary(spark, open_warehouse(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score distribution, showing over- and under-represented values."""
    return scores.score_histogram(open_warehouse(spark, data_dir))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's score percentile within its year and across all years."""
    return scores.score_percentiles(open_warehouse(spark, data_dir))


def badge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award's yearly rate and the score needed to receive it."""
    return scores.badge_rates(open_warehouse(spark, data_dir))


def year_end_top_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten new releases for each year and genre."""
    return scores.year_end_top_releases(open_warehouse(spark, data_dir))


def score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by year and genre, with subtotals that count each release once."""
    return scores.score_cube(open_warehouse(spark, data_dir))


def release_age_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores of new, older and reissued releases."""
    return scores.release_age_scores(open_warehouse(spark, data_dir))


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's coverage and mean score over a trailing twelve-month window."""
    return genres.monthly_genre_trend(open_warehouse(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the co-occurrence of genre pairs with what would be expected by chance."""
    return genres.genre_pairs(open_warehouse(spark, data_dir))


def author_score_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's scores with those of other authors in the same years."""
    return authors.author_score_bias(open_warehouse(spark, data_dir))


def author_score_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how an author's scores correlate with their preceding scores."""
    return authors.author_score_autocorrelation(open_warehouse(spark, data_dir))


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author retention, with cohorts defined by the year of the first review."""
    return authors.author_cohort_retention(open_warehouse(spark, data_dir))


def artist_career_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's reviews in chronological order, for analysing debuts, slumps and comebacks."""
    return artists.artist_career_steps(open_warehouse(spark, data_dir))


def reissues_by_earlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reissues that are classified as standard reviews despite having an earlier review."""
    return artists.reissues_by_earlier_review(open_warehouse(spark, data_dir))


def author_adjusted_artist_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist scores adjusted for each author's scoring bias."""
    return artists.author_adjusted_artist_scores(open_warehouse(spark, data_dir))


def label_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labels by mean score, with roster size, awards and active years."""
    return labels.label_rankings(open_warehouse(spark, data_dir))


def artist_label_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists' label transitions between consecutive releases."""
    return labels.artist_label_moves(open_warehouse(spark, data_dir))


def approx_similar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label pairs with largely the same artists, such as sister imprints. There are no false negatives."""
    return labels.similar_labels(open_warehouse(spark, data_dir))


def artist_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists mentioned in reviews of other artists."""
    return texts.artist_mentions(open_warehouse(spark, data_dir))


def genre_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most distinctive words for each genre."""
    return texts.genre_signature_words(open_warehouse(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph of artists linked by shared reviews."""
    return network.collaboration_components(open_warehouse(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's shortest-path distance from the most connected artist."""
    return network.collaboration_distance(open_warehouse(spark, data_dir))


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's centrality in the graph of shared reviews."""
    return network.artist_influence_rank(open_warehouse(spark, data_dir))


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists who mostly collaborate with each other."""
    return network.artist_scenes(open_warehouse(spark, data_dir))


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per genre and year, and use the sketches to estimate cumulative distinct artist counts."""
    sketches_df = sketches.artist_sketches(open_warehouse(spark, data_dir))
    return sketches.distinct_artists(
        publish_table(
            new_scratch_path(spark, "sketches"), sketches.ARTIST_SKETCHES, sketches_df
        )
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of review length for each year."""
    return sketches.length_quantiles(open_warehouse(spark, data_dir)["reviews"])


def approx_stock_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent four-word phrases, which also reveal page boilerplate leaking into review bodies."""
    return sketches.stock_phrases(open_warehouse(spark, data_dir)["reviews"])


def search_reviews(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("luminous", "saxophone", "winter"),
) -> DataFrame:
    """Return the fifty reviews that best match the search terms in ``words``."""
    return texts.search_reviews(open_warehouse(spark, data_dir)["reviews"], words)
