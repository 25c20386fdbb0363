"""Release score reports: distributions, awards, year-end lists and subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    first,
    lag,
    lead,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from linernotes.analytics.facts import (
    review_genre_pairs,
    releases,
    score_in_tenths,
    scored_tombstones,
)
from linernotes.operators.partitioning import skew_join, top_n_per_group
from linernotes.operators.sequences import add_running_aggregates, total
from linernotes.operators.views import artist_group, run_sql
from linernotes.schemas import Tables
from linernotes.sources.scratch import stage

YEARLY_SUMMARY = """
SELECT year(pub_date) AS pub_year,
       count(*) AS review_count,
       avg(score) FILTER (WHERE score BETWEEN 0 AND 10) AS mean_score,
       median(if(score BETWEEN 0 AND 10, score, NULL)) AS median_score,
       count_if(best_new_music) AS best_new_music_count,
       avg(length(body)) AS mean_body_chars
FROM standard_reviews_flat
WHERE pub_date IS NOT NULL
GROUP BY pub_year
"""


def yearly_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise standard reviews by year with a SQL query on the user-facing typed view."""
    return run_sql(spark, tables, YEARLY_SUMMARY)


def score_histogram(tables: Tables) -> DataFrame:
    """Count releases per 0.1 score bin for standard and other reviews, with each bin's ratio to its neighbours."""
    review_types = (
        tables["reviews"].select("review_url", "is_standard_review").dropna().distinct()
    )
    scored = skew_join(scored_tombstones(tables), review_types, "review_url")
    binned = scored.select(
        "is_standard_review",
        score_in_tenths().alias("score_tenths"),
        lit(1).alias("releases"),
    )
    empty_bins = scored.sparkSession.range(202, numPartitions=1).selectExpr(
        "id > 100", "int(id % 101)", "0"
    )
    grouped = binned.union(empty_bins).groupBy("is_standard_review", "score_tenths")
    counts = grouped.agg(F.sum("releases").alias("release_count"))

    type_window = Window.partitionBy("is_standard_review")
    score_window = type_window.orderBy("score_tenths")
    count = col("release_count")
    prev_count = lag(count).over(score_window)
    next_count = lead(count).over(score_window)
    return counts.withColumns(
        {
            "cumulative_share": try_divide(
                F.sum(count).over(score_window), F.sum(count).over(type_window)
            ),
            "neighbour_ratio": try_divide(
                count, coalesce((prev_count + next_count) / 2, prev_count, next_count)
            ),
        }
    )


def score_percentiles(tables: Tables) -> DataFrame:
    """Compute each release's mid-rank score percentile, both within its year and overall.

    Percentiles are derived from a score histogram to avoid sorting the releases.
    """
    scored = stage(releases(tables).select("review_tombstone_id", "pub_year", "score"))
    # A null era holds the counts across all years.
    histogram = (
        scored.selectExpr("explode(array(pub_year, NULL)) AS era", "score")
        .groupBy("era", "score")
        .count()
    )
    cumulative = add_running_aggregates(
        histogram, ["era"], ["score"], lower=total(col("count"))
    ).withColumn("key", struct("era"))
    era_sizes = cumulative.groupBy("key").agg(F.sum("count").alias("size"))
    ranks = skew_join(cumulative, era_sizes, "key").withColumn(
        "rank", expr("(coalesce(lower, 0) + count / 2) / size")
    )
    yearly = ranks.selectExpr("era AS pub_year", "score", "rank AS year_percentile")
    overall = ranks.filter("era IS NULL").selectExpr(
        "score", "rank AS overall_percentile"
    )
    with_percentiles = skew_join(
        skew_join(scored, yearly, ["pub_year", "score"]), overall, "score"
    )
    return with_percentiles.select(
        *scored.columns, "year_percentile", "overall_percentile"
    )


def badge_rates(tables: Tables) -> DataFrame:
    """Compute the award rate, lowest awarded score and number of higher-scoring non-winners per year and badge."""
    badges = releases(tables).unpivot(
        ["pub_year", "score"], ["best_new_music", "best_new_reissue"], "badge", "won"
    )
    histogram = stage(
        badges.filter("won IS NOT NULL")
        .groupBy("pub_year", "badge", "won", "score")
        .count()
    )
    group_keys = ["pub_year", "badge"]
    min_awarded_scores = (
        histogram.filter("won").groupBy(*group_keys).agg(F.min("score").alias("lowest"))
    )
    return (
        skew_join(histogram, min_awarded_scores, group_keys, "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("eligible_count"),
            expr("sum(if(won, count, 0)) AS awarded_count"),
            expr("sum(if(won, count, 0)) / sum(count) AS award_rate"),
            F.min("lowest").alias("lowest_awarded_score"),
            expr("sum(if(NOT won AND score > lowest, count, 0)) AS passed_over_count"),
        )
    )


def year_end_top_releases(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the top-scoring releases in standard reviews per year and genre, breaking ties by award, then date."""
    candidates = skew_join(
        releases(tables).filter("is_standard_review"),
        review_genre_pairs(tables),
        "review_url",
    )
    order_by = [
        desc("score"),
        col("best_new_music").eqNullSafe(True).desc(),
        "pub_date",
        "review_tombstone_id",
    ]
    top_releases = stage(
        top_n_per_group(candidates, ["pub_year", "genre"], order_by, top_n)
    )
    top_credits = tables["artist_review_map"].join(
        top_releases, "review_url", "left_semi"
    )
    artist_names = artist_group(
        {"artists": tables["artists"], "artist_review_map": top_credits}
    )
    return top_releases.join(artist_names, "review_url", "left").select(
        "pub_year", "genre", "place", "review_tombstone_id", "title", "score", "artists"
    )


def score_cube(tables: Tables) -> DataFrame:
    """Aggregate scores by year and genre, with all subtotals and a grand total.

    A plain cube would double-count a release with two genres in the year and grand totals. Instead,
    scores are pre-aggregated per review, and each review contributes once to each of its groups.
    """
    per_review = (
        releases(tables)
        .groupBy("review_url")
        .agg(
            first("pub_year").alias("year"),
            F.count("*").alias("releases"),
            F.sum("score").alias("points"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
    )
    review_genres = (
        tables["genre_review_map"]
        .groupBy("review_url")
        .agg(collect_set("genre").alias("tags"))
    )
    exploded = per_review.join(review_genres, "review_url", "left").select(
        "*", posexplode_outer("tags").alias("nth", "tag")
    )
    grouping_set_rows = exploded.selectExpr(
        "*",
        """stack(4, 'year_genre', year, tag, 'genre', NULL, tag, 'year', year, NULL, 'all', NULL, NULL)
           AS (level, pub_year, genre)""",
    ).filter("level IN ('year_genre', 'genre') OR coalesce(nth, 0) = 0")
    return grouping_set_rows.groupBy("level", "pub_year", "genre").agg(
        F.sum("releases").alias("release_count"),
        F.count("*").alias("review_count"),
        expr("sum(points) / sum(releases) AS mean_score"),
        F.min("lowest").alias("min_score"),
        F.max("highest").alias("max_score"),
    )


def release_age_scores(tables: Tables) -> DataFrame:
    """Aggregate scores by release age at review time, separately for single-album and multi-album reviews."""
    release_years = (
        tables["tombstone_release_year_map"]
        .groupBy("review_tombstone_id")
        .agg(
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )
    is_multi_album = expr(
        "min(review_tombstone_id) != max(review_tombstone_id) AS is_multi_album"
    )
    multi_album_flags = tables["tombstones"].groupBy("review_url").agg(is_multi_album)
    enriched = skew_join(releases(tables), multi_album_flags, "review_url").join(
        release_years, "review_tombstone_id", "left"
    )
    age = col("pub_year").cast("bigint") - col("first_year")
    age_band = (
        when(age < 0, "upcoming")
        .when(age <= 1, "current")
        .when(age <= 9, "recent")
        .when(age >= 10, "archive")
    )
    return enriched.groupBy(
        age_band.otherwise("unknown").alias("age_band"), "is_multi_album"
    ).agg(
        F.count("*").alias("release_count"),
        expr("count_if(first_year != last_year) AS several_years_count"),
        avg("score").alias("mean_score"),
        expr("count_if(score >= 8) / count(*) AS high_score_share"),
    )
