"""Stage 3: load review pages into a warehouse by full rebuild, append or merge.

Every job parses the pages once, stages the records, and writes all tables from them concurrently.
Appends and merges write only their own rows, and small loads use key lookups instead of scanning all existing keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from linernotes.concurrency import run_concurrently
from linernotes.errors import KeyConflictError
from linernotes.functions.keys import parent_review_url
from linernotes.operators.dedupe import latest_per_key
from linernotes.operators.lookups import make_key_filter
from linernotes.operators.normalize import normalize, reviews_table, count_table_rows
from linernotes.operators.partitioning import skew_join, exclude_existing_keys
from linernotes.operators.quality import key_column_exprs
from linernotes.operators.records import (
    RECORD_COLUMNS,
    enforce_valid,
    parse_latest_pages,
    parse_pages,
    select_valid_records,
)
from linernotes.operators.stacking import union_by_position
from linernotes.plans.checks import publish_if_valid, publish_if_load_is_valid
from linernotes.schemas import (
    ARTISTS,
    REVIEW_OWNED_TABLES,
    REVIEW_PAGES,
    REVIEWS,
    TOMBSTONES,
    Table,
    Tables,
)
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.scratch import Stage, temporary_stage
from linernotes.sources.versions import Version
from linernotes.sources.warehouse import (
    REVIEW_SUPERSEDE_SCOPE,
    Warehouse,
    read_current_rows,
    publish_warehouse,
    plan_table_writes,
)

PAGE_QUARANTINE = Table(
    "quarantine",
    {**REVIEW_PAGES.columns, "broken_rules": "array<string>", "file_path": "string"},
    REVIEW_PAGES.key,
)
INCOMING_KEY_COUNTS = Table(
    "offered_keys", {"table_name": "string", "offered_keys": "bigint"}
)

LOADED_COLUMNS = (*PAGE_QUARANTINE.columns, "is_sound", *RECORD_COLUMNS[1:])


def _find_outdated_fetches(pages: DataFrame) -> DataFrame:
    """Return the ``row`` ID of each parsed fetch that is not the latest for its URL.

    Both sides of the join share one scan and one shuffle. Parsing has already reduced hot URLs to one fetch per batch.
    """
    url_key = ["url_hash", "url"]
    order_by = ["review_scrape_ts_utc", "row"]
    # The hash makes the sort cheaper and distinguishes a null URL from an empty one.
    keys = pages.selectExpr(
        "xxhash64(url) AS url_hash", "ifnull(url, '') AS url", *order_by
    ).repartition(*url_key)
    latest = latest_per_key(keys, url_key, order_by).toDF(
        *url_key, "latest_ts", "latest_row"
    )
    return (
        keys.join(latest, url_key)
        .filter("(review_scrape_ts_utc, row) < (latest_ts, latest_row)")
        .select("row")
    )


def _stage_latest_pages(
    fetches: DataFrame, stage: Stage, strict: bool, profile: SiteProfile
) -> tuple[DataFrame, int]:
    """Return the latest parsed page per URL, and the page count. Deduplication uses only URLs and timestamps."""
    parsed = parse_pages(fetches, profile, keep_rejects=True, skip_outdated=True)
    with_row_ids = parsed.select(
        *LOADED_COLUMNS, monotonically_increasing_id().alias("row")
    )
    parsed_metrics = Observation()
    outdated_metrics = Observation()
    pages = stage(with_row_ids.observe(parsed_metrics, count("*").alias("rows")))
    outdated = stage(
        _find_outdated_fetches(pages).observe(
            outdated_metrics, count("*").alias("rows")
        )
    )
    if outdated_metrics.get["rows"]:
        pages = stage(pages.join(outdated, "row", "left_anti"))
    if strict:
        enforce_valid(pages)
    return pages, parsed_metrics.get["rows"] - outdated_metrics.get["rows"]


def validate_pages(
    fetches: DataFrame,
    out: str,
    *,
    strict: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Validate the latest page per URL without loading it. Write and return the quarantine of invalid pages."""
    draft = Version.latest(fetches.sparkSession, out).draft()
    rejected = parse_latest_pages(fetches, profile, keep_rejects=True).filter(
        "NOT is_sound"
    )
    draft.write(PAGE_QUARANTINE, rejected, replace=True)
    if strict:
        enforce_valid(draft.read(PAGE_QUARANTINE).withColumn("is_sound", lit(False)))
    return draft.publish().read(PAGE_QUARANTINE)


def build_warehouse(
    fetches: DataFrame,
    out: str,
    *,
    strict: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> Warehouse:
    """Rebuild all eight tables from the latest page per URL, validate them, and register the views.

    Invalid pages are quarantined, or fail the job if ``strict``. Readers continue to see the
    previous tables until the new ones pass their checks.
    """
    spark = fetches.sparkSession
    draft = Version.latest(spark, out).draft()
    with temporary_stage(spark) as stage:
        pages, page_count = _stage_latest_pages(fetches, stage, strict, profile)
        run_concurrently(
            spark,
            *plan_table_writes(
                draft, normalize(select_valid_records(pages), profile), True, page_count
            ),
            lambda: draft.write(
                PAGE_QUARANTINE, pages.filter("NOT is_sound"), replace=True
            ),
        )
    return publish_if_valid(draft)


def build_insert_rows(
    records: DataFrame, current_version: Version, profile: SiteProfile, artists: int = 0
) -> Tables:
    """Normalize staged records into table rows, excluding artists that already exist.

    ``artists`` is the approximate number of artists in the records, if known.
    """
    tables = normalize(records, profile)
    existing_artists = read_current_rows(current_version, ARTISTS).transform(
        make_key_filter(tables["artist_review_map"], "artist_id", artists)
    )
    return {
        **tables,
        "artists": exclude_existing_keys(
            tables["artists"], existing_artists, ARTISTS.key
        ),
    }


def find_key_conflicts(
    incoming: Tables, existing: Tables, row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each incoming URL with a key that already exists, listing the conflicting tables in ``broken_rules``.

    ``row_counts`` gives the number of rows in each incoming table, where known.
    """
    row_counts = row_counts or {}

    def select_keys(tables: Tables, column: str) -> DataFrame:
        return union_by_position(
            tables[table.name].select(
                column,
                expr(f"struct({', '.join(key_column_exprs(table))})"),
                parent_review_url(table),
            )
            for table in REVIEW_OWNED_TABLES
            if table.key[0] == column
        ).toDF(column, "key", "url")

    # Each use of a filter may scan the incoming rows, so tables with the same leading key column share one.
    parent_tables = {table.key[0]: table.name for table in (REVIEWS, TOMBSTONES)}
    key_filters = {
        column: make_key_filter(incoming[name], column, row_counts.get(name, 0))
        for column, name in parent_tables.items()
    }
    candidate_keys = union_by_position(
        select_keys(existing, column).transform(key_filter).select("key")
        for column, key_filter in key_filters.items()
    )
    conflicts = skew_join(
        candidate_keys,
        union_by_position(
            select_keys(incoming, column).select("key", "url") for column in key_filters
        ),
        "key",
    )
    return conflicts.groupBy("url").agg(
        expr("sort_array(collect_set('stored_in_' || key.table_name)) AS broken_rules")
    )


def _get_rejected_pages(pages: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the invalid and conflicting pages of an append. Key conflicts are reported in ``broken_rules``."""
    flagged = pages.join(
        conflicts.withColumnRenamed("broken_rules", "stored_in"), "url", "left"
    )
    rejected = flagged.filter("NOT is_sound OR stored_in IS NOT NULL")
    return rejected.withColumn("broken_rules", coalesce("stored_in", "broken_rules"))


def append_warehouse(
    fetches: DataFrame,
    folder: str,
    *,
    strict: bool = False,
    tested: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> Warehouse:
    """Append new reviews to a warehouse without modifying existing rows.

    An entire page is rejected if any of its keys, other than an artist key, already exists. Conflicting
    and invalid pages are quarantined, or fail the job before any write if ``strict``.
    If ``tested``, nothing is published unless the rows affected by the load pass all data tests.
    """
    spark = fetches.sparkSession
    current_version = Version.latest(spark, folder, must_exist=True)
    draft = current_version.draft()
    with temporary_stage(spark) as stage:
        pages, page_count = _stage_latest_pages(fetches, stage, strict, profile)
        incoming = select_valid_records(pages)
        row_counts_df = stage(
            count_table_rows(incoming, profile).toDF(*INCOMING_KEY_COUNTS.columns)
        )
        row_counts = dict(row_counts_df.collect())
        conflicts = stage(
            find_key_conflicts(
                normalize(incoming, profile), Warehouse(current_version), row_counts
            )
        )
        if strict and (page := conflicts.first()):
            raise KeyConflictError(
                f"page {page.url} is already {', '.join(page.broken_rules)}"
            )

        accepted = select_valid_records(
            pages.join(conflicts, "url", "left_anti")
        ).select(*RECORD_COLUMNS)
        # Seven tables reuse this staged join. Only ``reviews`` recomputes it, to avoid staging the bodies again.
        without_bodies = stage(accepted.withColumn("body", expr("string(NULL)")))
        tables = build_insert_rows(
            without_bodies, current_version, profile, row_counts.get(ARTISTS.name, 0)
        )
        run_concurrently(
            spark,
            *plan_table_writes(
                draft, {**tables, "reviews": reviews_table(accepted)}, False, page_count
            ),
            lambda: draft.write_new(
                PAGE_QUARANTINE, _get_rejected_pages(pages, conflicts)
            ),
            lambda: draft.write(INCOMING_KEY_COUNTS, row_counts_df, replace=True),
        )
    return (
        publish_if_load_is_valid(draft)
        if tested
        else Warehouse(publish_warehouse(draft))
    )


def merge_warehouse(
    fetches: DataFrame,
    folder: str,
    *,
    strict: bool = False,
    tested: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> Warehouse:
    """Upsert pages into a warehouse, replacing each matching review and all its child rows.

    As in ``append_warehouse``, ``strict`` fails the job on invalid pages and ``tested`` on a failing data test.
    """
    spark = fetches.sparkSession
    current_version = Version.latest(spark, folder, must_exist=True)
    draft = current_version.draft()
    with temporary_stage(spark) as stage:
        pages, page_count = _stage_latest_pages(fetches, stage, strict, profile)
        # Every valid page has an artist and few have many, so the page count is close enough to size the key filter.
        tables = build_insert_rows(
            select_valid_records(pages), current_version, profile, artists=page_count
        )
        run_concurrently(
            spark,
            *plan_table_writes(draft, tables, False, page_count),
            lambda: draft.supersede(
                REVIEW_SUPERSEDE_SCOPE, select_valid_records(pages).select("review_url")
            ),
            lambda: draft.write_new(PAGE_QUARANTINE, pages.filter("NOT is_sound")),
        )
    return (
        publish_if_load_is_valid(draft)
        if tested
        else Warehouse(publish_warehouse(draft))
    )
