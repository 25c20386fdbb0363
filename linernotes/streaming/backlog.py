"""Incrementally maintain the backlog of reviews to fetch as manifests and fetches arrive.

This is the streaming equivalent of ``find_pending_urls`` over ``get_latest_manifests``. Unlike the frontier,
which only enqueues, the backlog also shrinks: a review leaves it when a complete fetch arrives, or when every
page that listed it has been saved again without it. This requires two kinds of keyed state, and so two streams:

1. The latest manifest per listing page. A newer manifest retracts the links of the one it replaces.
2. The sum of those link changes and a few timestamps per review. This is a plain aggregation with fixed-size
   state, so map-side partial aggregation prevents skew from a link that is pinned to every page.

The first stream feeds the second through Spark's file sink, which delivers each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from linernotes.functions.keys import archive_key, review_fetch_url
from linernotes.operators.dedupe import deduplicate_stream
from linernotes.operators.extract import flag_complete
from linernotes.operators.stacking import union_by_name
from linernotes.schemas import REVIEW_PAGES, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.versions import Version
from linernotes.streaming.batches import publish_batches, read_stream, with_trigger
from linernotes.streaming.ledgers import read_latest_by_key, upsert
from linernotes.streaming.state import stream_changelog_per_key

LINK_CHANGES = Table(
    "link_changes", {"url": "string", "listed_ts": "timestamp_ntz", "change": "int"}
)
BACKLOG = Table(
    "backlog",
    {
        "archive_key": "string",
        "url": "string",
        "first_listed_ts": "timestamp_ntz",
        "link_count": "bigint",
        "failed_attempts": "bigint",
        "last_attempt_ts": "timestamp_ntz",
        "fetched_ts": "timestamp_ntz",
    },
    key=("archive_key",),
)


def _links(manifests: DataFrame, change_expr: str) -> DataFrame:
    url_expr = "explode(array_compact(urls)) AS url"
    return manifests.selectExpr(
        url_expr, "page_scrape_ts_utc AS listed_ts", f"{change_expr} AS change"
    )


def _start_link_changes(
    manifests: DataFrame, output_dir: str, every: str | None
) -> StreamingQuery:
    changes_df = _links(
        stream_changelog_per_key(manifests, ["page"], "page_scrape_ts_utc"), "change"
    )
    writer = changes_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/_link_checkpoint"
    )
    return with_trigger(writer, every).start(
        f"{output_dir}/{LINK_CHANGES.name}", "parquet"
    )


def _start_backlog_totals(
    manifests: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    every: str | None,
    profile: SiteProfile,
) -> StreamingQuery:
    changes_df = read_stream(
        fetches.sparkSession, f"{output_dir}/{LINK_CHANGES.name}", LINK_CHANGES
    )
    attempts_df = deduplicate_stream(flag_complete(fetches, profile), REVIEW_PAGES.key)
    # A stale, late-arriving manifest does not affect link counts, but may still be a review's first listing.
    events_df = union_by_name(changes_df, _links(manifests, "0"), attempts_df)
    totals_df = events_df.groupBy(archive_key("url").alias("archive_key")).agg(
        expr("min(if(listed_ts IS NULL, NULL, url)) AS url"),
        F.min("listed_ts").alias("first_listed_ts"),
        F.sum("change").alias("link_count"),
        expr("count_if(NOT is_complete) AS failed_attempts"),
        F.max("review_scrape_ts_utc").alias("last_attempt_ts"),
        expr("min(if(is_complete, review_scrape_ts_utc, NULL)) AS fetched_ts"),
    )
    listed_df = totals_df.filter("url IS NOT NULL")
    return publish_batches(
        listed_df,
        output_dir,
        lambda batch_df, _, draft, stage: upsert(draft, BACKLOG, batch_df),
        "update",
        every,
    )


def run_backlog(
    manifests: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> None:
    """Process all available manifests and fetches, or, if ``every`` is set, run until either stream stops.

    Once both streams have caught up, the result does not depend on arrival order, duplicate rows or restarts.
    """
    queries = [_start_link_changes(manifests, output_dir, every)]
    try:
        if not every:
            queries.pop().awaitTermination()
        queries.append(
            _start_backlog_totals(manifests, fetches, output_dir, every, profile)
        )
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def read_fetch_backlog(
    spark: SparkSession,
    output_dir: str,
    max_attempts: int = 50,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Return every review that was ever listed, with its ``status`` and ``fetch_url``.

    A review is ``fetched`` once any of its URL variants has a complete fetch, and otherwise ``delisted`` if none
    of the latest manifests links to it. The rest are pending: ``new``, ``retry``, or ``given_up`` after
    ``max_attempts`` failed fetches. ``url`` is the lexicographically smallest listed variant, and ``link_count``
    is the number of links to the review in the latest manifests.
    """
    status = (
        when(isnotnull("fetched_ts"), "fetched")
        .when(col("link_count") == 0, "delisted")
        .when(col("failed_attempts") == 0, "new")
        .when(col("failed_attempts") < max_attempts, "retry")
        .otherwise("given_up")
    )
    backlog_df = read_latest_by_key(
        Version.latest(spark, output_dir, must_exist=True), BACKLOG
    )
    return backlog_df.withColumns(
        {"status": status, "fetch_url": review_fetch_url("url", profile)}
    )
