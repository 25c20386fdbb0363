"""Track changes to reviews and to the site's markup across fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, lit, trunc

from linernotes.operators.extract import extract_class_selectors
from linernotes.operators.partitioning import skew_join
from linernotes.operators.records import parse_pages, select_valid_pages
from linernotes.operators.sequences import add_running_aggregates, previous, total
from linernotes.schemas import REVIEW_PAGES, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources import scratch

REVISIONS = Table(
    "review_revisions",
    {
        "url": "string",
        "version": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "fetch_count": "bigint",
        "first_score": "double",
        "tombstone_count": "int",
        "body_chars": "int",
    },
    key=("url", "version"),
    optional=("valid_to",),
)


def build_revision_history(
    fetches: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    stage: scratch.Stage = scratch.stage,
) -> DataFrame:
    """Build an SCD Type 2 history with one version per URL and run of consecutive valid fetches with equal content.

    Content means titles, scores, genres and body. Only its SHA-256 digest is shuffled.
    """
    snapshots = stage(
        select_valid_pages(
            parse_pages(fetches, profile),
            "url",
            "review_scrape_ts_utc AS seen",
            "unhex(sha2(to_json(struct(tombstones.title, tombstones.score, genres, body)), 256)) AS content",
            "get(tombstones, 0).score AS first_score",
            "array_size(tombstones) AS tombstone_count",
            "length(body) AS body_chars",
        ).distinct()
    )
    # Append a sentinel row (null timestamp and content) per URL, so its last version is emitted like the others.
    with_sentinels = snapshots.unionByName(
        snapshots.select("url").distinct(), allowMissingColumns=True
    )
    time_order = [asc_nulls_last("seen")]
    numbered = add_running_aggregates(
        with_sentinels,
        ["url"],
        time_order,
        stage,
        before=previous("content"),
        position=total(lit(1)),
    )
    changes = numbered.filter("content IS DISTINCT FROM before.content").drop(
        "before", "content"
    )
    version_start = previous(
        "seen", "position", "first_score", "tombstone_count", "body_chars"
    )
    versions = add_running_aggregates(
        changes,
        ["url"],
        time_order,
        stage,
        opening=version_start,
        version=total(lit(1)),
    )
    return versions.filter("opening IS NOT NULL").selectExpr(
        "url",
        "int(version) AS version",
        "opening.seen AS valid_from",
        "seen AS valid_to",
        "position - coalesce(opening.position, 0) AS fetch_count",
        "opening.first_score",
        "opening.tombstone_count",
        "opening.body_chars",
    )


def extract_observed_scores(pages: DataFrame) -> DataFrame:
    """Return one row per valid parsed fetch and release, with the score shown at fetch time."""
    scores = select_valid_pages(pages, *REVIEW_PAGES.key, "tombstones.score AS scores")
    return scores.selectExpr(
        *REVIEW_PAGES.key, "posexplode(scores) AS (picker_index, score)"
    )


def detect_score_changes(
    observations: DataFrame, stage: scratch.Stage = scratch.stage
) -> DataFrame:
    """Return the scores that differ from the release's previous one, given distinct ``extract_observed_scores`` rows."""
    previous_score = previous("review_scrape_ts_utc", "score")
    lagged = add_running_aggregates(
        observations,
        ["url", "picker_index"],
        ["review_scrape_ts_utc"],
        stage,
        before=previous_score,
    )
    return lagged.filter("score != before.score").selectExpr(
        "url",
        "picker_index",
        "review_scrape_ts_utc AS changed_ts",
        "before.review_scrape_ts_utc AS previous_ts",
        "before.score AS old_score",
        "score AS new_score",
    )


def compute_markup_drift(
    fetches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Count each ``tag.class`` selector in the content per fetch month, with the share of fetches containing it."""
    monthly_counts = scratch.stage(
        extract_class_selectors(fetches, profile)
        .groupBy(*REVIEW_PAGES.key, "selector")
        .count()
        .groupBy(
            trunc("review_scrape_ts_utc", "month").alias("fetch_month"), "selector"
        )
        .agg(F.sum("count").alias("element_count"), count("*").alias("fetch_count"))
    )
    totals = monthly_counts.filter("selector IS NULL").selectExpr(
        "fetch_month", "fetch_count AS all_fetches"
    )
    with_totals = skew_join(
        monthly_counts.filter("selector IS NOT NULL"), totals, "fetch_month"
    )
    return with_totals.withColumn(
        "fetch_share", expr("fetch_count / all_fetches")
    ).drop("all_fetches")
