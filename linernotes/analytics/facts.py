"""Filtered, deduplicated base datasets shared by the reports: dated reviews, scored releases and credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, expr, sort_array, year

from linernotes.operators.partitioning import skew_join
from linernotes.operators.rules import is_valid_score
from linernotes.operators.stacking import union_by_name
from linernotes.schemas import Tables


def dated_reviews(tables: Tables) -> DataFrame:
    """Return one row per review with a non-null ``pub_date``, adding ``pub_year`` and omitting the body."""
    reviews = (
        tables["reviews"]
        .filter("pub_date IS NOT NULL")
        .select("review_url", "is_standard_review", "pub_date")
    )
    return reviews.dropDuplicates(["review_url"]).withColumn(
        "pub_year", year("pub_date")
    )


def review_texts(reviews: DataFrame) -> DataFrame:
    """Return one row per review with a non-null body."""
    return reviews.filter("body IS NOT NULL").dropDuplicates(["review_url"])


def scored_tombstones(tables: Tables) -> DataFrame:
    """Return one row per tombstone with a valid score (0 to 10)."""
    scored = tables["tombstones"].filter(is_valid_score(col("score")))
    # With review_url in the key no string column is aggregated, so Spark uses a hash aggregate instead of a sort.
    return scored.dropDuplicates(["review_tombstone_id", "review_url"])


def releases(tables: Tables) -> DataFrame:
    """Inner join scored tombstones to their dated reviews."""
    return skew_join(scored_tombstones(tables), dated_reviews(tables), "review_url")


def scored_reviews(tables: Tables) -> DataFrame:
    """Return one row per dated review that has scored releases, with their mean score as ``score``."""
    combined = union_by_name(
        scored_tombstones(tables).select("review_url", "score"),
        tables["reviews"].drop("body"),
    )
    reviews = combined.groupBy("review_url").agg(
        F.max("is_standard_review").alias("is_standard_review"),
        F.max("pub_date").alias("pub_date"),
        avg("score").alias("score"),
    )
    return reviews.dropna(subset=["pub_date", "score"]).withColumn(
        "pub_year", year("pub_date")
    )


def score_in_tenths() -> Column:
    """Scale the score to an integer from 0 to 100, rounding half up."""
    return expr("int(round(score * 10))")


def review_author_pairs(tables: Tables) -> DataFrame:
    """Return the distinct (review, author) pairs, excluding null authors."""
    return tables["author_review_map"].filter("author IS NOT NULL").distinct()


def review_genre_pairs(tables: Tables) -> DataFrame:
    """Return the distinct (review, genre) pairs, excluding null genres."""
    return tables["genre_review_map"].filter("genre IS NOT NULL").distinct()


def genre_sets(tables: Tables) -> DataFrame:
    """Collect each review's distinct non-empty genres into a sorted ``genres`` array, omitting reviews with none."""
    review_genres = tables["genre_review_map"].filter("genre != ''")
    return review_genres.groupBy("review_url").agg(
        sort_array(collect_set("genre")).alias("genres")
    )


def linked_artists(tables: Tables) -> DataFrame:
    """Return the id and name of artists with an ``artist_url``, which excludes entries like 'Various Artists'."""
    linked = tables["artists"].filter("artist_url IS NOT NULL")
    return linked.select("artist_id", "name").dropDuplicates(["artist_id"])


def linked_credits(tables: Tables) -> DataFrame:
    """Return the distinct (review, artist) pairs for linked artists."""
    return skew_join(
        tables["artist_review_map"], linked_artists(tables), "artist_id", "left_semi"
    ).distinct()
