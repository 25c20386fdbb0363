"""Streaming jobs that parse review pages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linernotes.concurrency import run_concurrently
from linernotes.operators.history import extract_observed_scores
from linernotes.operators.records import parse_pages
from linernotes.plans.load import LOADED_COLUMNS, PAGE_QUARANTINE
from linernotes.schemas import PARSED_FETCHES, REVIEW_PAGES, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.scratch import Stage
from linernotes.sources.versions import Draft, Version
from linernotes.streaming.batches import publish_batches
from linernotes.streaming.ledgers import read_latest_by_key, upsert
from linernotes.streaming.timelines import track_value_changes

SCORE_CHANGES = Table(
    "score_changes",
    {
        "url": "string",
        "picker_index": "int",
        "span": "string",
        "changed_ts": "timestamp_ntz",
        "previous_ts": "timestamp_ntz",
        "old_score": "double",
        "new_score": "double",
    },
    key=("url", "picker_index", "span", "changed_ts"),
)

_FETCH_KEY_COLUMNS = list(REVIEW_PAGES.key)


def start_parsing(
    fetches: DataFrame,
    out: str,
    *,
    every: str | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> StreamingQuery:
    """Parse and deduplicate fetches, appending valid records to ``parsed_fetches`` and quarantining invalid pages."""

    def write_batch(
        batch: DataFrame, stored: Version, draft: Draft, stage: Stage
    ) -> None:
        pages = stage(batch)
        run_concurrently(
            draft.spark,
            lambda: draft.write(PARSED_FETCHES, pages.filter("is_sound")),
            lambda: draft.write(PAGE_QUARANTINE, pages.filter("NOT is_sound")),
        )

    parsed = parse_pages(fetches, profile, keep_rejects=True).select(*LOADED_COLUMNS)
    return publish_batches(
        parsed.dropDuplicates(_FETCH_KEY_COLUMNS), out, write_batch, every=every
    )


def parsing_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Return one row per fetch processed by ``start_parsing``, with summary columns for valid records."""
    version = Version.latest(spark, out, must_exist=True)
    parsed = version.read(PARSED_FETCHES).selectExpr(
        *_FETCH_KEY_COLUMNS,
        "true AS is_sound",
        "pub_date",
        "is_standard_review",
        "get(artists, 0).name AS first_artist",
        "get(tombstones, 0).title AS first_title",
        "get(tombstones, 0).score AS first_score",
        "array_size(tombstones) AS tombstone_count",
        "length(body) AS body_chars",
    )
    rejected = version.read(PAGE_QUARANTINE).selectExpr(
        *_FETCH_KEY_COLUMNS, "false AS is_sound"
    )
    return parsed.unionByName(rejected, allowMissingColumns=True)


def start_score_watch(
    fetches: DataFrame,
    out: str,
    *,
    every: str | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> StreamingQuery:
    """Maintain a table of changes to published scores.

    A late fetch can insert, update or retract adjacent changes. Each batch writes only those corrections.
    """
    observations = extract_observed_scores(parse_pages(fetches, profile))
    changes = track_value_changes(
        observations, ["url", "picker_index"], "review_scrape_ts_utc", "score"
    )

    def write_batch(
        batch: DataFrame, stored: Version, draft: Draft, stage: Stage
    ) -> None:
        upsert(
            draft,
            SCORE_CHANGES,
            batch.withColumnsRenamed(
                {"old_value": "old_score", "new_value": "new_score"}
            ),
        )

    return publish_batches(changes, out, write_batch, every=every)


def watched_score_changes(spark: SparkSession, out: str) -> DataFrame:
    """Read the table maintained by ``start_score_watch``, excluding retracted changes."""
    changes = read_latest_by_key(
        Version.latest(spark, out, must_exist=True), SCORE_CHANGES
    )
    return changes.filter("new_score IS NOT NULL").drop("span")
