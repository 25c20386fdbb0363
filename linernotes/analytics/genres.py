"""Genre reports: yearly scores, monthly trends and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    collect_set,
    count,
    expr,
    lead,
    try_divide,
)

from linernotes.analytics.facts import genre_sets, releases
from linernotes.operators.partitioning import skew_join
from linernotes.schemas import Tables
from linernotes.sources.scratch import stage


def genre_year_scores(records: DataFrame) -> DataFrame:
    """Compute the count and mean score of standard reviews by genre and year, directly from parsed records."""
    genre_scores = records.filter("is_standard_review").selectExpr(
        "explode(genres) AS genre",
        "year(pub_date) AS pub_year",
        "get(tombstones, 0).score AS score",
    )
    return genre_scores.groupBy("genre", "pub_year").agg(
        count("*").alias("review_count"), avg("score").alias("mean_score")
    )


def monthly_genre_trend(tables: Tables, window_months: int = 12) -> DataFrame:
    """Compute gap-filled monthly release counts per genre, with the trailing count, mean score and share.

    The windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    review_genres = (
        tables["genre_review_map"]
        .groupBy("review_url")
        .agg(collect_set("genre").alias("tags"))
    )
    # Also count every release under a null genre, which provides the total across all releases.
    genre_releases = skew_join(
        releases(tables), review_genres, "review_url", "left"
    ).selectExpr(
        "explode(array_append(coalesce(tags, array()), NULL)) AS genre",
        "trunc(pub_date, 'month') AS month",
        "score",
    )
    monthly = genre_releases.groupBy("genre", "month").agg(
        count("*").alias("releases"), F.sum("score").alias("points")
    )
    next_month = lead("month").over(Window.partitionBy("genre").orderBy("month"))
    date_spine = monthly.withColumn(
        "until", coalesce(add_months(next_month, -1), "month")
    ).selectExpr("*", "explode(sequence(0, int(months_between(until, month)))) AS idle")
    gap_filled = date_spine.selectExpr(
        "genre",
        "add_months(month, idle) AS pub_month",
        "if(idle = 0, releases, 0) AS release_count",
        "if(idle = 0, points, 0) AS points",
    )
    trailing_window = (
        Window.partitionBy("genre")
        .orderBy("pub_month")
        .rowsBetween(1 - window_months, 0)
    )
    trailing_count = F.sum("release_count").over(trailing_window)
    series = stage(
        gap_filled.select(
            "genre",
            "pub_month",
            "release_count",
            trailing_count.alias("trailing_count"),
            try_divide(F.sum("points").over(trailing_window), trailing_count).alias(
                "trailing_mean_score"
            ),
        )
    )
    totals = series.filter("genre IS NULL").selectExpr(
        "pub_month", "trailing_count AS all_releases"
    )
    with_totals = series.filter("genre IS NOT NULL").join(totals, "pub_month")
    return with_totals.selectExpr(
        *series.columns, "try_divide(trailing_count, all_releases) AS trailing_share"
    )


def genre_pairs(tables: Tables) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of genres that share a review.

    Reviews are pre-aggregated by genre set, so pairs are generated once per distinct set.
    """
    review_genres = genre_sets(tables).join(
        tables["reviews"].select("review_url").distinct(), "review_url"
    )
    set_counts = stage(review_genres.groupBy("genres").count())
    exploded = set_counts.selectExpr("*", "posexplode(genres) AS (position, genre)")
    genre_counts = exploded.groupBy("genre").sum("count")
    pairs = (
        exploded.selectExpr(
            "genre AS genre_a",
            "explode(slice(genres, position + 2, size(genres))) AS genre_b",
            "count",
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("review_count"))
        .join(genre_counts.toDF("genre_a", "count_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "count_b"), "genre_b")
    )
    lift = (
        expr("review_count / count_a / count_b")
        * set_counts.agg(F.sum("count")).scalar()
    )
    return pairs.select(
        "genre_a", "genre_b", "review_count", "count_a", "count_b", lift.alias("lift")
    )
