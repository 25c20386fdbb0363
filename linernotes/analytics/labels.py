"""Record label reports: rankings, artist moves between labels and roster similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr, lit

from linernotes.analytics.facts import (
    dated_reviews,
    linked_credits,
    releases,
    score_in_tenths,
)
from linernotes.operators.partitioning import skew_join
from linernotes.operators.sequences import add_running_aggregates, previous, total
from linernotes.operators.similar_sets import find_similar_sets
from linernotes.operators.views import join_review_labels
from linernotes.schemas import Tables
from linernotes.sources.scratch import stage

# tenths / release_count to 30 decimal places, by long division. Double precision could tie unequal means.
_EXACT_MEAN = """struct(
    tenths * 1e15BD DIV release_count AS leading,
    CAST(tenths * 1e15BD % release_count AS bigint) * 1e15BD DIV release_count AS trailing)"""


def _labelled_reviews(tables: Tables) -> DataFrame:
    return (
        join_review_labels(tables).filter("label != ''").select("review_url", "label")
    )


def label_rankings(tables: Tables, min_releases: int = 5) -> DataFrame:
    """Rank labels by the mean score of their releases. Labels with exactly equal means share a rank."""
    tombstone_labels = tables["tombstone_label_map"].filter("label != ''").distinct()
    label_releases = stage(
        skew_join(tombstone_labels, releases(tables), "review_tombstone_id").select(
            "label",
            "review_url",
            "pub_year",
            "best_new_music",
            score_in_tenths().alias("tenths"),
        )
    )
    rosters = skew_join(
        label_releases.select("label", "review_url").distinct(),
        tables["artist_review_map"],
        "review_url",
    )
    label_stats = (
        label_releases.groupBy("label")
        .agg(
            count("*").alias("release_count"),
            F.sum("tenths").alias("tenths"),
            count_if("best_new_music").alias("best_new_music_count"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
        )
        .filter(col("release_count") >= min_releases)
        .withColumn("mean", expr(_EXACT_MEAN))
    )
    numbered = add_running_aggregates(
        label_stats, [], [desc("mean"), "label"], ahead=total(lit(1))
    )
    ranks = numbered.groupBy("mean").agg(
        expr("min(coalesce(ahead, 0)) + 1 AS score_rank")
    )
    return (
        skew_join(numbered, ranks, "mean")
        .join(
            rosters.groupBy("label").agg(count_distinct("artist_id").alias("artists")),
            "label",
            "left",
        )
        .selectExpr(
            "label",
            "release_count",
            "coalesce(artists, 0) AS artist_count",
            "tenths / release_count / 10 AS mean_score",
            "best_new_music_count",
            "first_year",
            "last_year",
            "score_rank",
        )
    )


def artist_label_moves(tables: Tables) -> DataFrame:
    """Count how often linked artists moved from one label to another between consecutive standard reviews."""
    review_labels = stage(_labelled_reviews(tables).distinct())
    standard_reviews = (
        dated_reviews(tables)
        .filter("is_standard_review")
        .select("review_url", "pub_date")
    )
    labelled_reviews = standard_reviews.join(
        review_labels.select("review_url").distinct(), "review_url"
    )
    artist_reviews = skew_join(linked_credits(tables), labelled_reviews, "review_url")
    transitions = add_running_aggregates(
        artist_reviews,
        ["artist_id"],
        ["pub_date", "review_url"],
        before=previous("review_url"),
    )
    transitions = transitions.selectExpr(
        "artist_id", "pub_date", "before.review_url AS from_url", "review_url AS to_url"
    ).dropna()
    review_pairs = transitions.select("from_url", "to_url").distinct()

    def get_exclusive_labels(side: str, other_side: str) -> DataFrame:
        label_col = f"{side}_label"
        side_labels = skew_join(
            review_pairs, review_labels.toDF(f"{side}_url", label_col), f"{side}_url"
        )
        return side_labels.join(
            review_labels.toDF(f"{other_side}_url", label_col),
            [f"{other_side}_url", label_col],
            "left_anti",
        )

    moves = skew_join(
        get_exclusive_labels("from", "to"),
        get_exclusive_labels("to", "from"),
        review_pairs.columns,
    )
    return (
        skew_join(transitions, moves, review_pairs.columns)
        .groupBy("from_label", "to_label")
        .agg(
            count("*").alias("move_count"),
            count_distinct("artist_id").alias("artist_count"),
            F.max("pub_date").alias("last_move_date"),
        )
    )


def similar_labels(
    tables: Tables, threshold: float = 0.5, min_roster_size: int = 3
) -> DataFrame:
    """Find all label pairs whose rosters of linked artists have a Jaccard similarity of at least ``threshold``."""
    rosters = skew_join(
        _labelled_reviews(tables).distinct(), linked_credits(tables), "review_url"
    )
    pairs = find_similar_sets(
        rosters.selectExpr("label AS name", "artist_id AS member"),
        threshold,
        min_roster_size,
    )
    return pairs.toDF("label_a", "label_b", "shared_artists", "similarity")
