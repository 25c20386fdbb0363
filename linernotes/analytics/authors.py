"""Author reports: score bias, score autocorrelation and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, median

from linernotes.analytics.facts import (
    review_author_pairs,
    dated_reviews,
    scored_reviews,
)
from linernotes.operators.partitioning import skew_join
from linernotes.operators.sequences import add_running_aggregates, previous_values
from linernotes.schemas import Tables
from linernotes.sources.scratch import stage


def author_score_bias(tables: Tables) -> DataFrame:
    """Compare each author's scores in standard reviews with the mean score of their peers in the same years.

    The peer mean is derived by subtracting the author's totals from the yearly totals, avoiding a self-join.
    """
    standard_reviews = stage(scored_reviews(tables).filter("is_standard_review"))
    author_reviews = skew_join(
        review_author_pairs(tables), standard_reviews, "review_url"
    )
    author_stats = author_reviews.groupBy("author").agg(
        count("*").alias("review_count"),
        avg("score").alias("mean_score"),
        median("score").alias("median_score"),
        F.min("pub_date").alias("first_pub_date"),
        F.max("pub_date").alias("last_pub_date"),
    )
    year_totals = standard_reviews.groupBy("pub_year").agg(
        count("*").alias("all_reviews"), F.sum("score").alias("all_points")
    )
    author_totals = author_reviews.groupBy("author", "pub_year").agg(
        count("*").alias("reviews"), F.sum("score").alias("points")
    )
    peer_scores = (
        skew_join(author_totals, year_totals, "pub_year")
        .filter("reviews < all_reviews")
        .groupBy("author")
        .agg(
            expr(
                "sum(reviews * (all_points - points) / (all_reviews - reviews)) / sum(reviews) AS peer_score"
            )
        )
    )
    return author_stats.join(peer_scores, "author", "left")


def author_score_autocorrelation(tables: Tables, max_lag: int = 10) -> DataFrame:
    """Compute the autocorrelation of authors' scores at lags of 1 to ``max_lag`` reviews, pooled across authors."""
    standard_reviews = (
        scored_reviews(tables)
        .filter("is_standard_review")
        .select("review_url", "pub_date", "score")
    )
    author_reviews = skew_join(
        review_author_pairs(tables), standard_reviews, "review_url"
    )
    lagged = add_running_aggregates(
        author_reviews,
        ["author"],
        ["pub_date", "review_url"],
        before=previous_values("score", max_lag),
    )
    pairs = lagged.selectExpr("posexplode(before) AS (skipped, earlier)", "score")
    all_lags = pairs.sparkSession.range(max_lag, numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    correlation = """if(min(earlier) < max(earlier) AND min(score) < max(score),
                        try_divide(covar_pop(earlier, score), stddev_pop(earlier) * stddev_pop(score)), NULL)"""
    return (
        pairs.union(all_lags)
        .groupBy(expr("skipped + 1 AS reviews_apart"))
        .agg(count("score").alias("pair_count"), expr(correlation).alias("correlation"))
    )


def author_cohort_retention(tables: Tables) -> DataFrame:
    """Compute author retention by cohort (year of first review) and number of years since that year."""
    author_reviews = stage(
        skew_join(
            review_author_pairs(tables),
            dated_reviews(tables).select("review_url", "pub_year"),
            "review_url",
        )
    )
    cohorts = author_reviews.groupBy("author").agg(
        F.min("pub_year").alias("cohort_year")
    )
    activity = (
        skew_join(author_reviews, cohorts, "author")
        .groupBy("cohort_year", expr("pub_year - cohort_year AS years_since"))
        .agg(
            count_distinct("author").alias("active_authors"),
            count_distinct("review_url").alias("review_count"),
        )
    )
    with_cohort_size = activity.withColumn(
        "cohort_size", F.max("active_authors").over(Window.partitionBy("cohort_year"))
    )
    return with_cohort_size.selectExpr(
        "cohort_year",
        "years_since",
        "cohort_size",
        "active_authors",
        "active_authors / cohort_size AS retention",
        "review_count",
    )
