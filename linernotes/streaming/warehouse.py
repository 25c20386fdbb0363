"""Incrementally update a warehouse from a stream of fetched pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from linernotes.concurrency import run_concurrently
from linernotes.operators.normalize import extract_artist_credits, normalize
from linernotes.operators.partitioning import skew_join
from linernotes.operators.records import parse_pages, select_valid_records
from linernotes.operators.stacking import count_rows_per_key
from linernotes.plans.load import LOADED_COLUMNS, PAGE_QUARANTINE
from linernotes.schemas import REVIEW_OWNED_TABLES, REVIEWS, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.scratch import Stage
from linernotes.sources.versions import Draft, Version, superseded_keys_table
from linernotes.sources.warehouse import (
    CREDITS,
    REVIEW_SUPERSEDE_SCOPE,
    Warehouse,
    add_rows,
    compact_runs,
    in_force,
    plan_table_writes,
)
from linernotes.streaming.batches import publish_batches
from linernotes.streaming.ledgers import (
    get_completed_tier_size,
    read_latest_by_key,
    compact_tier,
    upsert,
)
from linernotes.streaming.state import stream_latest_per_key

LOADED_FETCHES = Table(
    "loaded_fetches",
    {"review_url": "string", "review_scrape_ts_utc": "timestamp_ntz"},
    key=("review_url",),
)


def _filter_new_fetches(fetches: DataFrame, profile: SiteProfile) -> DataFrame:
    """Return valid pages newer than any previous valid page for their URL, plus deduplicated invalid fetches."""
    pages = parse_pages(fetches, profile, keep_rejects=True).select(*LOADED_COLUMNS)
    # Cast to binary so that pages with invalid UTF-8 reach the quarantine unchanged.
    keyed = pages.withColumns(
        {
            "html": expr("binary(html)"),
            "rejected_ts": expr("if(is_sound, NULL, review_scrape_ts_utc)"),
        }
    )
    return stream_latest_per_key(keyed, ["url", "rejected_ts"], "review_scrape_ts_utc")


def _compact_tables(draft: Draft) -> None:
    """Compact the tier this run completes. A full compaction also resizes the buckets and clears the delete markers."""
    if 1 < draft.number == get_completed_tier_size(draft):
        compact_runs(draft)
        return
    write_bucketed = partial(add_rows, buckets=Warehouse(draft).buckets)
    # Compact the data tables first, because compacting the delete markers reassigns them all to this run.
    for table in (*REVIEW_OWNED_TABLES, CREDITS):
        compact_tier(draft, table, partial(in_force, draft, table), write_bucketed)
    compact_tier(draft, superseded_keys_table(REVIEW_SUPERSEDE_SCOPE))


def _apply_batch(
    batch: DataFrame, stored: Version, draft: Draft, stage: Stage, profile: SiteProfile
) -> None:
    pages = stage(batch)
    updates = select_valid_records(pages)
    tables = {
        **normalize(updates, profile),
        CREDITS.name: extract_artist_credits(updates, profile),
    }
    del tables["artists"]
    is_initial_load = not stored.has(REVIEWS)
    writes = plan_table_writes(draft, tables, is_initial_load, updates.count())
    if not is_initial_load:
        writes.append(
            partial(
                draft.supersede, REVIEW_SUPERSEDE_SCOPE, updates.select("review_url")
            )
        )
    run_concurrently(
        draft.spark,
        *writes,
        lambda: draft.write(PAGE_QUARANTINE, pages.filter("NOT is_sound")),
        lambda: upsert(draft, LOADED_FETCHES, updates),
    )
    _compact_tables(draft)
    compact_tier(draft, PAGE_QUARANTINE)


def start_warehouse_upsert(
    fetches: DataFrame,
    out: str,
    *,
    every: str | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> StreamingQuery:
    """Upsert each URL's latest valid fetch into a warehouse. Each batch updates all eight tables atomically.

    Regardless of arrival order, the tables match a full build from the same fetches. A late-arriving
    older fetch overwrites nothing, and artists are renamed or removed when their credits change.
    The state holds one timestamp per URL, so batches need no warehouse lookups. The tables are
    bucketed from the first batch onward, as in a full build.
    """
    return publish_batches(
        _filter_new_fetches(fetches, profile),
        out,
        partial(_apply_batch, profile=profile),
        every=every,
    )


def upserted_releases(spark: SparkSession, out: str) -> DataFrame:
    """Return one row per release in a streamed warehouse, with its source fetch and row count in each mapping table."""
    version = Version.latest(spark, out, must_exist=True)
    tables = Warehouse(version)
    release_maps = {
        "label_count": "tombstone_label_map",
        "year_count": "tombstone_release_year_map",
    }
    review_maps = {
        f"{entity}_count": f"{entity}_review_map"
        for entity in ("artist", "author", "genre")
    }
    reviews = (
        tables["reviews"]
        .join(read_latest_by_key(version, LOADED_FETCHES), "review_url", "left")
        .join(
            count_rows_per_key(tables, "review_url", **review_maps),
            "review_url",
            "left",
        )
    )
    release_counts = count_rows_per_key(tables, "review_tombstone_id", **release_maps)
    releases = tables["tombstones"].join(release_counts, "review_tombstone_id", "left")
    return skew_join(releases, reviews, "review_url").selectExpr(
        "review_tombstone_id",
        "review_url",
        "review_scrape_ts_utc",
        "is_standard_review",
        "title",
        "score",
        "best_new_music",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in (*release_maps, *review_maps)
        ),
    )
