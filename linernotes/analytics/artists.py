"""Artist reports: review history, reissue detection, entity resolution and adjusted scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_extract,
    struct,
    trim,
)

from linernotes.analytics.facts import (
    review_author_pairs,
    dated_reviews,
    linked_credits,
    scored_reviews,
)
from linernotes.operators.effects import fit_two_way_effects
from linernotes.operators.graph import connected_components, filter_shared_groups
from linernotes.operators.partitioning import skew_join
from linernotes.operators.sequences import (
    running_max,
    add_running_aggregates,
    previous,
    total,
)
from linernotes.schemas import Tables
from linernotes.sources.scratch import stage


def artist_career_steps(tables: Tables) -> DataFrame:
    """Number each artist's reviews chronologically and add the previous score and the highest prior score."""
    reviews = scored_reviews(tables).select("review_url", "pub_date", "score")
    artist_reviews = skew_join(
        tables["artist_review_map"].distinct(), reviews, "review_url"
    )
    history = add_running_aggregates(
        artist_reviews,
        ["artist_id"],
        ["pub_date", "review_url"],
        last="is_latest",
        earlier=total(lit(1)),
        before=previous("pub_date", "score"),
        best_earlier_score=running_max(col("score")),
    )
    return history.selectExpr(
        "artist_id",
        "review_url",
        "coalesce(earlier, 0) + 1 AS review_number",
        "pub_date",
        "score",
        "before.score AS previous_score",
        "best_earlier_score",
        "datediff(pub_date, before.pub_date) AS days_since_previous",
        "is_latest",
    )


def _candidate_reissue_credits(releases: DataFrame, credits: DataFrame) -> DataFrame:
    """Join releases to the credited artists that could have the same ``base_title`` in another review.

    For each title, the review with the most artists is only probed for artists from the other reviews.
    This avoids a full release-by-artist cross product for a review with very many of both.
    """
    with_counts = stage(
        skew_join(releases, credits.groupBy("review_url").count(), "review_url")
    )
    largest_reviews = with_counts.groupBy("base_title").agg(
        expr("max_by(review_url, struct(count, review_url)) AS largest")
    )
    other_releases = skew_join(with_counts, largest_reviews, "base_title").filter(
        "review_url != largest"
    )
    other_credits = stage(skew_join(other_releases, credits, "review_url"))
    probe_keys = other_credits.selectExpr(
        "base_title", "artist_id", "largest AS review_url"
    ).distinct()
    matched_keys = skew_join(
        probe_keys, credits, ["review_url", "artist_id"], "left_semi"
    )
    return other_credits.drop("largest").unionByName(
        skew_join(with_counts, matched_keys, ["base_title", "review_url"])
    )


def reissues_by_earlier_review(tables: Tables) -> DataFrame:
    """Find releases in standard reviews whose artist and title (ignoring bracketed suffixes) were reviewed earlier.

    Each release is compared only with the earliest one for its artist and title, avoiding pairwise comparison.
    """
    base_title = trim(lower(regexp_extract("title", r"\A[^(\[]*", 0))).alias(
        "base_title"
    )
    titles = tables["tombstones"].select(
        "review_tombstone_id", "review_url", "title", base_title
    )
    dated_titles = skew_join(
        titles.filter("base_title != ''").distinct(),
        dated_reviews(tables),
        "review_url",
    )
    candidates = stage(
        _candidate_reissue_credits(dated_titles, stage(linked_credits(tables)))
    )
    join_keys = ["artist_id", "base_title"]
    originals = candidates.groupBy(*join_keys).agg(
        F.min(struct("pub_date", "review_tombstone_id")).alias("original"),
        F.max("pub_date").alias("last_reviewed"),
    )
    matches = skew_join(
        candidates.filter("is_standard_review"),
        originals.filter("original.pub_date < last_reviewed"),
        join_keys,
    )
    return (
        matches.filter("original.pub_date < pub_date")
        .groupBy("review_tombstone_id", "title", "pub_date")
        .agg(F.min("original").alias("original"))
        .selectExpr(
            "review_tombstone_id",
            "title",
            "original.review_tombstone_id AS original_tombstone_id",
            "original.pub_date AS original_pub_date",
            "datediff(pub_date, original.pub_date) AS days_between",
        )
    )


def artist_identity_clusters(credits: DataFrame) -> DataFrame:
    """Cluster the name variants from ``extract_artist_credits`` that are transitively linked by id or name.

    Different artists with the same name are grouped intentionally: clusters are candidates for manual review.
    """
    name_variants = stage(credits.select("artist_id", "name").distinct())
    name_groups = name_variants.selectExpr(
        "artist_id AS node", "lower(name) AS group"
    ).distinct()
    components = connected_components(filter_shared_groups(name_groups))
    clustered = skew_join(
        name_variants, components.toDF("artist_id", "cluster_id"), "artist_id", "left"
    ).withColumn("cluster_id", coalesce("cluster_id", "artist_id"))
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count_distinct("artist_id").alias("cluster_ids"),
        count("*").alias("cluster_spellings"),
    )
    return skew_join(clustered, cluster_sizes, "cluster_id").select(
        "artist_id", "name", *cluster_sizes.columns
    )


def author_adjusted_artist_scores(tables: Tables, shrinkage: float = 5.0) -> DataFrame:
    """Estimate artist scores adjusted for author bias by jointly fitting artist and author effects."""
    artist_reviews = skew_join(
        tables["artist_review_map"].distinct(), scored_reviews(tables), "review_url"
    )
    ratings = skew_join(artist_reviews, review_author_pairs(tables), "review_url")
    effects = fit_two_way_effects(
        ratings.selectExpr("artist_id AS item", "author AS rater", "score"), shrinkage
    )
    return effects.withColumnRenamed("item", "artist_id")
