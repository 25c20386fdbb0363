"""Streaming queries that process all available input and return the resulting output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linernotes.schemas import LISTING_PAGES, PAGE_MANIFESTS, REVIEW_PAGES, Table
from linernotes.sources.scratch import new_scratch_path
from linernotes.sources.tables import table_path
from linernotes.sources.warehouse import open_warehouse
from linernotes.streaming import backlog, crawl, markup, pages, warehouse
from linernotes.streaming.batches import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def stream_parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming pages, writing parsed records and rejected pages to separate tables."""
    output_dir = new_scratch_path(spark, "parsing")
    pages.start_parsing(
        _read_table_stream(spark, data_dir, REVIEW_PAGES), output_dir
    ).awaitTermination()
    return pages.parsing_outcomes(spark, output_dir)


def stream_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid page for each URL into a warehouse and return its releases."""
    output_dir = new_scratch_path(spark, "warehouse")
    warehouse.start_warehouse_upsert(
        _read_table_stream(spark, data_dir, REVIEW_PAGES), output_dir
    ).awaitTermination()
    return warehouse.upserted_releases(spark, output_dir)


def stream_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to published scores."""
    output_dir = new_scratch_path(spark, "score-watch")
    pages.start_score_watch(
        _read_table_stream(spark, data_dir, REVIEW_PAGES), output_dir
    ).awaitTermination()
    return pages.watched_score_changes(spark, output_dir)


def stream_markup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily share of pages containing each required element, and alert when it drops."""
    output_dir = new_scratch_path(spark, "markup-watch")
    markup.start_markup_watch(
        _read_table_stream(spark, data_dir, REVIEW_PAGES), output_dir
    ).awaitTermination()
    return markup.markup_shares(spark, output_dir)


def stream_url_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each newly listed review once, skipping reviews already in the warehouse."""
    output_dir = new_scratch_path(spark, "frontier")
    reviews = open_warehouse(spark, data_dir)["reviews"]
    crawl.start_frontier(
        _read_table_stream(spark, data_dir, PAGE_MANIFESTS), reviews, output_dir
    ).awaitTermination()
    return crawl.read_frontier(spark, output_dir)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, failed and unloadable fetches per hour."""
    output_dir = new_scratch_path(spark, "health")
    crawl.start_health_monitor(
        _read_table_stream(spark, data_dir, REVIEW_PAGES), output_dir
    ).awaitTermination()
    return crawl.hourly_health(spark, output_dir)


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize listing and review fetches, and return each crawl session's duration and fetch rate."""
    output_dir = new_scratch_path(spark, "sessions")
    listings = _read_table_stream(spark, data_dir, LISTING_PAGES)
    fetches = _read_table_stream(spark, data_dir, REVIEW_PAGES)
    crawl.start_session_tracker(listings, fetches, output_dir).awaitTermination()
    return crawl.read_crawl_sessions(spark, output_dir)


def stream_listing_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reviews were fetched within a week of being listed."""
    output_dir = new_scratch_path(spark, "waits")
    manifests = _read_table_stream(spark, data_dir, PAGE_MANIFESTS)
    fetches = _read_table_stream(spark, data_dir, REVIEW_PAGES)
    crawl.start_wait_tracker(manifests, fetches, output_dir).awaitTermination()
    return crawl.read_fetch_waits(spark, output_dir)


def stream_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listed review until it is fetched, abandoned or delisted."""
    output_dir = new_scratch_path(spark, "backlog")
    backlog.run_backlog(
        _read_table_stream(spark, data_dir, PAGE_MANIFESTS),
        _read_table_stream(spark, data_dir, REVIEW_PAGES),
        output_dir,
    )
    return backlog.read_fetch_backlog(spark, output_dir)
