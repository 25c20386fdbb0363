"""Queries that run directly on fetched pages, without a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linernotes.analytics import artists, genres
from linernotes.operators import audits, extract, history, normalize, records
from linernotes.plans import load
from linernotes.schemas import REVIEW_PAGES, WEB_PAGES
from linernotes.sources.scratch import new_scratch_path, temporary_stage
from linernotes.sources.tables import read_table
from linernotes.sources.versions import publish_table


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, nested record for each URL whose latest page is valid."""
    return records.parse_reviews(read_table(spark, data_dir, REVIEW_PAGES))


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the pages that cannot be loaded, and return each page's rule violations."""
    rejected_pages = load.validate_pages(
        read_table(spark, data_dir, REVIEW_PAGES), new_scratch_path(spark, "validation")
    )
    return records.explode_rule_violations(rejected_pages)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable date, score and year formats, with the number of pages rejected for each."""
    return audits.find_unparseable_values(read_table(spark, data_dir, REVIEW_PAGES))


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reviews as standard, retrospective, multi-album or reissue, with the reason."""
    return records.classify_reviews(read_table(spark, data_dir, REVIEW_PAGES))


def genre_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean score of standard reviews by genre and year."""
    return genres.genre_year_scores(parse_reviews(spark, data_dir))


def artist_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist IDs that map to more than one link or name."""
    return audits.find_artist_id_collisions(
        normalize.extract_artist_credits(parse_reviews(spark, data_dir))
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names and links that appear to refer to the same artist."""
    return artists.artist_identity_clusters(
        normalize.extract_artist_credits(parse_reviews(spark, data_dir))
    )


def review_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a timestamped review revision for each change detected between fetches."""
    with temporary_stage(spark) as stage:
        revisions = history.build_revision_history(
            read_table(spark, data_dir, REVIEW_PAGES), stage=stage
        )
        return publish_table(
            new_scratch_path(spark, "history"), history.REVISIONS, revisions
        )


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML elements and class names used by review pages in each month."""
    return history.compute_markup_drift(read_table(spark, data_dir, REVIEW_PAGES))


def extract_other_layout(
    spark: SparkSession,
    data_dir: str,
    layout: extract.ArticleLayout = extract.ArticleLayout(),
) -> DataFrame:
    """Extract links and body text from another site's pages, using the selectors in ``layout``."""
    return extract.extract_articles(
        read_table(spark, data_dir, WEB_PAGES), ["page_id"], layout
    )
