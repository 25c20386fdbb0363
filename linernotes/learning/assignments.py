"""Recommend authors for a review based on who covered its artists and genres in nearby years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, map_from_arrays

from linernotes.analytics.facts import (
    review_author_pairs,
    dated_reviews,
    review_genre_pairs,
)
from linernotes.learning.features import is_held_out
from linernotes.operators.partitioning import shuffled_join, skew_join, top_n_per_group
from linernotes.operators.stacking import union_by_position
from linernotes.schemas import Tables
from linernotes.sources import scratch

# Weight of each feature type. "site" is shared by all reviews and is only a fallback for unfilled ranks.
FEATURE_WEIGHTS = {"genre": 2.0, "artist": 1.0, "year": 0.3, "site": 0.001}
MAX_YEAR_GAP = 5
PRIOR_REVIEWS = 2

# These two settings only tune search performance and do not affect the result.
INITIAL_SEARCH_DEPTH = 16
DEPTH_GROWTH_FACTOR = 4

_FEATURE_KEY = ["kind", "value", "year"]


def _extract_review_features(tables: Tables) -> DataFrame:
    """Return one row per review and feature, keyed by year, for reviews that have an author and a date."""
    authored_reviews = dated_reviews(tables).join(
        review_author_pairs(tables).select("review_url").distinct(), "review_url"
    )
    features = (
        tables["artist_review_map"]
        .distinct()
        .selectExpr("review_url", "'artist' AS kind", "artist_id AS value")
        .union(review_genre_pairs(tables).selectExpr("review_url", "'genre'", "genre"))
        .union(
            authored_reviews.selectExpr(
                "review_url", "explode(array('year', 'site'))", "''"
            )
        )
    )
    return skew_join(
        features,
        authored_reviews.withColumn("is_held_out", is_held_out()),
        "review_url",
    ).selectExpr(
        "review_url",
        "is_held_out",
        "kind",
        "value",
        "if(kind = 'site', 0, pub_year) AS year",
    )


def _compute_author_votes(
    train_features: DataFrame,
    authors: DataFrame,
    query_features: DataFrame,
    stage: scratch.Stage,
) -> DataFrame:
    """Fit the model: for each queried feature, return its author count (``headcount``) and each author's ``vote``."""
    review_counts = (
        skew_join(train_features, authors, "review_url")
        .groupBy(*_FEATURE_KEY, "author")
        .count()
    )
    year_weighted = review_counts.selectExpr(
        "*", f"explode(sequence(-{MAX_YEAR_GAP}, {MAX_YEAR_GAP})) AS apart"
    ).withColumns(
        {
            "year": expr("year + apart"),
            "points": expr(f"count * ({MAX_YEAR_GAP + 1} - abs(apart))"),
        }
    )
    matched = skew_join(
        year_weighted,
        query_features.select(*_FEATURE_KEY).distinct(),
        _FEATURE_KEY,
        "left_semi",
    )
    points = stage(
        matched.groupBy(*_FEATURE_KEY, "author").agg(F.sum("points").alias("points"))
    )
    smoothed_total = F.sum("points") + PRIOR_REVIEWS * (MAX_YEAR_GAP + 1)
    totals = points.groupBy(*_FEATURE_KEY).agg(
        smoothed_total.alias("total"), count("*").alias("headcount")
    )
    weight = map_from_arrays(
        lit(list(FEATURE_WEIGHTS)), lit(list(FEATURE_WEIGHTS.values()))
    )[col("kind")]
    vote = (weight * col("points") / col("total")).alias("vote")
    return skew_join(points, totals, _FEATURE_KEY).select(
        *_FEATURE_KEY, "headcount", "author", vote
    )


def _with_votes(
    candidates: DataFrame, group_features: DataFrame, author_votes: DataFrame
) -> DataFrame:
    """Add ``votes``, the ``author``'s total over all features of the ``review_kind``. Candidates must be distinct."""
    joined = shuffled_join(
        shuffled_join(candidates, group_features, "review_kind"),
        author_votes,
        [*_FEATURE_KEY, "author"],
    )
    return joined.groupBy(*candidates.columns).agg(F.sum("vote").alias("votes"))


def _top_candidates(candidates: DataFrame, key: str, k: int) -> DataFrame:
    return top_n_per_group(
        candidates, [key], [F.round("votes", 12).desc(), "author"], k
    )


def _find_top_authors(
    group_features: DataFrame, author_votes: DataFrame, k: int, stage: scratch.Stage
) -> DataFrame:
    """Return the exact top-k authors per ``review_kind``, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

    Only the top ``depth`` authors of each feature are scored. The sum of the votes at that depth is an upper bound for
    any other author, so a group is resolved once its k-th score exceeds the bound. Other groups are searched deeper.
    """
    results: list[DataFrame] = []
    depth = k
    while not results or not group_features.isEmpty():
        depth *= DEPTH_GROWTH_FACTOR
        author_votes = stage(
            shuffled_join(
                author_votes,
                group_features.select(*_FEATURE_KEY).distinct(),
                _FEATURE_KEY,
                "left_semi",
            )
        )
        top_votes = stage(
            top_n_per_group(author_votes, _FEATURE_KEY, [desc("vote"), "author"], depth)
        )
        candidates = (
            shuffled_join(group_features, top_votes, _FEATURE_KEY)
            .select("review_kind", "author")
            .distinct()
        )
        top_k = stage(
            _top_candidates(
                _with_votes(candidates, group_features, author_votes), "review_kind", k
            )
        )
        cutoff_votes = shuffled_join(
            group_features, top_votes.filter(col("place") == depth), _FEATURE_KEY
        )
        # The epsilon allows for rounding, which could create a tie that is then broken by author name.
        upper_bounds = cutoff_votes.groupBy("review_kind").agg(
            expr("sum(vote) + 2e-12 AS ceiling")
        )
        kth_candidates = shuffled_join(
            top_k.filter(col("place") == k), upper_bounds, "review_kind"
        )
        unresolved = kth_candidates.filter("votes <= ceiling").select("review_kind")
        group_features = stage(
            shuffled_join(group_features, unresolved, "review_kind", "left_semi")
        )
        results.append(shuffled_join(top_k, group_features, "review_kind", "left_anti"))
    return union_by_position(results).select("review_kind", "author")


def recommend_authors(tables: Tables, k: int = 3) -> DataFrame:
    """Return the ``k`` most likely authors of each held-out review, using only its artists, genres and date.

    Each feature, such as jazz in 2011, votes for authors in proportion to their share of its training
    reviews, with closer years weighted higher. Smoothing weakens the votes of features with few reviews.

    Artists with few authors are narrow features; all others are broad. Reviews with the same broad features form a
    group (``review_kind``) and share those votes. Narrow features only add votes, so a review's top authors are among
    its group's top authors and those of its narrow features. This avoids joining a review to every author of a
    frequently reviewed artist.
    """
    with scratch.temporary_stage(tables["reviews"].sparkSession) as stage:
        features = stage(_extract_review_features(tables))
        query_features = features.filter("is_held_out").drop("is_held_out")
        author_votes = stage(
            _compute_author_votes(
                features.filter("NOT is_held_out"),
                review_author_pairs(tables),
                query_features,
                stage,
            )
        )
        is_narrow = expr(f"kind = 'artist' AND headcount <= {INITIAL_SEARCH_DEPTH}")
        broad_votes = author_votes.filter(~is_narrow).drop("headcount")

        broad_features = stage(
            skew_join(
                query_features,
                broad_votes.select(*_FEATURE_KEY).distinct(),
                _FEATURE_KEY,
                "left_semi",
            )
        )
        digest = expr(
            "struct(bit_xor(xxhash64(1, kind, value, year)), bit_xor(xxhash64(2, kind, value, year)))"
        )
        review_groups = stage(
            broad_features.groupBy("review_url").agg(digest.alias("review_kind"))
        )
        group_features = stage(
            skew_join(broad_features, review_groups, "review_url")
            .drop("review_url")
            .distinct()
        )

        top_authors = skew_join(
            review_groups,
            _find_top_authors(group_features, broad_votes, k, stage),
            "review_kind",
        )
        narrow_votes = skew_join(
            skew_join(
                query_features.filter("kind = 'artist'"), review_groups, "review_url"
            ),
            author_votes.filter(is_narrow),
            _FEATURE_KEY,
        )
        candidate_votes = narrow_votes.select(*top_authors.columns, "vote").union(
            top_authors.withColumn("vote", lit(0.0))
        )
        candidates = candidate_votes.groupBy(*top_authors.columns).agg(
            F.sum("vote").alias("own")
        )
        scored = _with_votes(candidates, group_features, broad_votes).withColumn(
            "votes", expr("votes + own")
        )
        return scratch.stage(
            _top_candidates(scored, "review_url", k).select(
                "review_url", "place", "author"
            )
        )
