"""Streaming jobs that schedule fetches and monitor a running crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    floor,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from linernotes.concurrency import run_concurrently
from linernotes.functions.keys import archive_key
from linernotes.functions.times import seconds_between
from linernotes.operators.dedupe import deduplicate_stream
from linernotes.operators.frontier import explode_manifest_urls
from linernotes.operators.records import parse_pages
from linernotes.operators.stacking import union_by_name
from linernotes.schemas import PAGE_MANIFESTS, REVIEW_PAGES, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.files import Location
from linernotes.sources.scratch import Stage
from linernotes.sources.tables import read_parquet
from linernotes.sources.versions import RUN_COLUMN, Draft, Version
from linernotes.streaming.batches import BatchWriter, publish_batches, read_stream
from linernotes.streaming.ledgers import read_latest_by_key, compact_tier, upsert
from linernotes.streaming.timelines import select_best_matches, match_first_responses

SESSION_GAP_MINUTES = 30
FETCH_DEADLINE_HOURS = 168

_LINK_COLUMNS = {"archive_key": "string", "url": "string"}
REVIEWED_KEYS = Table("reviewed", {"archive_key": "string"}, key=("archive_key",))
FETCH_QUEUE = Table(
    "fetch_queue", {**_LINK_COLUMNS, "queued_in": "int"}, key=("archive_key",)
)
FRONTIER = Table(
    "frontier",
    {
        **_LINK_COLUMNS,
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "manifest_count": "bigint",
    },
    key=("archive_key",),
)
HOURLY_HEALTH = Table(
    "hourly_health",
    {
        "hour_start": "timestamp_ntz",
        "fetch_count": "bigint",
        "incomplete_count": "bigint",
        "unsound_count": "bigint",
        "html_bytes": "bigint",
        "alert": "boolean",
    },
    key=("hour_start",),
)
ACTIVITY = Table(
    "activity",
    {
        "kind": "string",
        "slot": "timestamp_ntz",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "fetches": "bigint",
    },
    key=("kind", "slot"),
)
WAIT_CANDIDATES = Table(
    "wait_offers",
    {"url": "string", "requested_ts": "timestamp_ntz", "answered_ts": "timestamp_ntz"},
)


def _make_upsert_writer(table: Table) -> BatchWriter:
    return lambda batch, stored, draft, stage: upsert(draft, table, batch)


def _read_current_table(spark: SparkSession, out: str, table: Table) -> DataFrame:
    return read_latest_by_key(Version.latest(spark, out, must_exist=True), table)


def _extract_listed_keys(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest and archive key, keeping the lexicographically smallest URL."""
    links = transform(
        array_compact("urls"),
        lambda url: struct(archive_key(url).alias("archive_key"), url.alias("url")),
    )
    return manifests.select(
        col("page_scrape_ts_utc").alias("seen"), sort_array(links).alias("links")
    ).selectExpr(
        "seen",
        "inline(filter(links, (link, i) -> link.archive_key IS DISTINCT FROM get(links, i - 1).archive_key))",
    )


def _stream_reviewed_keys(reviews: DataFrame, out: str) -> DataFrame:
    """Stream the keys of ``reviews``, deduplicated across restarts, to seed the state store as ordinary input rows."""
    spark = reviews.sparkSession
    path = f"{out}/{REVIEWED_KEYS.name}"
    keys = reviews.select(archive_key("review_url").alias("archive_key")).distinct()
    if Location(spark, path).exists():
        keys = keys.join(
            read_parquet(spark, path, REVIEWED_KEYS), "archive_key", "left_anti"
        )
    keys.write.parquet(path, mode="append")
    return read_stream(spark, path, REVIEWED_KEYS)


def start_frontier(
    manifests: DataFrame, reviews: DataFrame, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Append each newly listed review to ``fetch_queue`` exactly once, unless it is already in ``reviews``.

    The ``frontier`` table tracks when, and in how many manifests, each queued review was listed.
    ``reviews`` is read once at query start. After that, each batch only looks up the state for its own keys.
    """

    def write_batch(
        batch: DataFrame, stored: Version, draft: Draft, stage: Stage
    ) -> None:
        updates = stage(batch)
        queued = updates.filter("is_new").withColumn("queued_in", lit(draft.number))
        run_concurrently(
            draft.spark,
            lambda: upsert(draft, FETCH_QUEUE, queued),
            lambda: upsert(draft, FRONTIER, updates),
        )

    # In a stream, current_timestamp() is the batch timestamp, checkpointed for replay. It is only used as a batch ID.
    listed = _extract_listed_keys(
        deduplicate_stream(manifests, PAGE_MANIFESTS.key)
    ).withColumn("batch", current_timestamp())
    key_stats = (
        union_by_name(listed, _stream_reviewed_keys(reviews, out))
        .groupBy("archive_key")
        .agg(
            F.min("url").alias("url"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
            count("url").alias("manifest_count"),
            expr("bool_or(url IS NULL) AS is_reviewed"),
            expr("min(batch) = max(batch) AS is_new"),
        )
    )
    return publish_batches(
        key_stats.filter("NOT is_reviewed"), out, write_batch, "update", every
    )


def read_frontier(spark: SparkSession, out: str) -> DataFrame:
    """Read the reviews queued by ``start_frontier``, with when and how often they were listed."""
    return _read_current_table(spark, out, FRONTIER)


def read_fetch_queue(spark: SparkSession, out: str) -> DataFrame:
    """Read the fetch queue. Consumers select rows whose ``queued_in`` exceeds the last value they processed."""
    return (
        Version.latest(spark, out, must_exist=True).read(FETCH_QUEUE).drop(RUN_COLUMN)
    )


def start_health_monitor(
    fetches: DataFrame,
    out: str,
    *,
    every: str | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> StreamingQuery:
    """Maintain hourly review fetch counts, alerting when more than 10% are incomplete or invalid."""
    with_size = fetches.withColumn("bytes", expr("coalesce(octet_length(html), 0)"))
    outcomes = parse_pages(with_size, profile, ["bytes"]).select(
        *REVIEW_PAGES.key, "bytes", "is_complete", "is_sound"
    )
    hourly = (
        outcomes.dropDuplicates(list(REVIEW_PAGES.key))
        .groupBy(window("review_scrape_ts_utc", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("fetch_count"),
            expr("count_if(NOT is_complete) AS incomplete_count"),
            expr("count_if(is_complete AND NOT is_sound) AS unsound_count"),
            F.sum("bytes").alias("html_bytes"),
        )
        .withColumn(
            "alert", expr("10 * (incomplete_count + unsound_count) > fetch_count")
        )
    )
    return publish_batches(
        hourly, out, _make_upsert_writer(HOURLY_HEALTH), "update", every
    )


def hourly_health(spark: SparkSession, out: str) -> DataFrame:
    """Read the table maintained by ``start_health_monitor``."""
    return _read_current_table(spark, out, HOURLY_HEALTH)


def start_session_tracker(
    listings: DataFrame, fetches: DataFrame, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the first timestamp, last timestamp and fetch count per fetch kind and 30-minute tumbling window.

    The window length equals the session gap, so a window never spans two sessions. Tumbling windows are
    distributed across all tasks, whereas a session window would shuffle every fetch to one of only two.
    """
    events = listings.selectExpr(
        "'listing' AS kind", "string(page) AS target", "page_scrape_ts_utc AS ts"
    ).union(fetches.selectExpr("'review'", "url", "review_scrape_ts_utc"))
    activity = (
        deduplicate_stream(events, events.columns)
        .groupBy(
            "kind", window("ts", f"{SESSION_GAP_MINUTES} minutes").start.alias("slot")
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("fetches"),
        )
    )
    return publish_batches(
        activity, out, _make_upsert_writer(ACTIVITY), "update", every
    )


def read_crawl_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Merge the tracked windows (at most 48 a day per kind) into sessions with their time range and fetch interval."""
    slot_window = Window.partitionBy("kind").orderBy("slot")
    gap = seconds_between(lag("last_ts").over(slot_window), col("first_ts"))
    slots = _read_current_table(spark, out, ACTIVITY).withColumn(
        "follows_pause", gap > 60 * SESSION_GAP_MINUTES
    )
    sessions = (
        slots.withColumn("session", count_if("follows_pause").over(slot_window))
        .groupBy("kind", "session")
        .agg(
            F.min("first_ts").alias("first_fetch_ts"),
            F.max("last_ts").alias("last_fetch_ts"),
            F.sum("fetches").alias("fetch_count"),
        )
    )
    duration = seconds_between(col("first_fetch_ts"), col("last_fetch_ts")).cast(
        "double"
    )
    return sessions.drop("session").withColumn(
        "seconds_per_fetch", try_divide(duration, col("fetch_count") - 1)
    )


def start_wait_tracker(
    manifests: DataFrame, fetches: DataFrame, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Match each URL's first listing with its first non-empty fetch within the following week.

    A late manifest can move that window earlier, so the state also retains earlier fetch timestamps. A
    stream-stream join would pair every listing of a URL with every fetch.
    """

    def write_batch(
        batch: DataFrame, stored: Version, draft: Draft, stage: Stage
    ) -> None:
        draft.write(WAIT_CANDIDATES, select_best_matches(batch, ["url"]))
        compact_tier(
            draft,
            WAIT_CANDIDATES,
            lambda candidates: select_best_matches(candidates, ["url"]),
        )

    links = explode_manifest_urls(manifests).selectExpr(
        "url", "page_scrape_ts_utc AS ts", "true AS is_listing"
    )
    pages = fetches.filter("html != ''").selectExpr(
        "url", "review_scrape_ts_utc", "false"
    )
    return publish_batches(
        match_first_responses(links.union(pages), ["url"], "ts", "is_listing"),
        out,
        write_batch,
        every=every,
    )


def read_fetch_waits(spark: SparkSession, out: str) -> DataFrame:
    """Return the listing-to-fetch latency of each listed URL, flagging those not fetched within the deadline."""
    matches = select_best_matches(
        Version.latest(spark, out, must_exist=True).read(WAIT_CANDIDATES), ["url"]
    )
    within_deadline = (
        f"answered_ts <= requested_ts + INTERVAL {FETCH_DEADLINE_HOURS} HOURS"
    )
    waits = matches.selectExpr(
        "url",
        "requested_ts AS listed_ts",
        f"if({within_deadline}, answered_ts, NULL) AS fetched_ts",
    )
    wait_seconds = floor(seconds_between(col("listed_ts"), col("fetched_ts"))).cast(
        "bigint"
    )
    return waits.withColumns(
        {"wait_seconds": wait_seconds, "is_missed": isnull("fetched_ts")}
    )
