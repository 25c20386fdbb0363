"""Crawl pipeline queries, covering listing pages, manifests, fetch lists, archiving and the warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from linernotes.functions.keys import archive_key
from linernotes.functions.times import timestamp_ntz_literal
from linernotes.operators import extract, frontier, listings
from linernotes.plans import archiving, collect, crawl
from linernotes.schemas import LISTING_PAGES, PAGE_MANIFESTS, REVIEW_PAGES, REVIEWS
from linernotes.sources.archive import read_archives
from linernotes.sources.manifests import (
    read_manifest_outcomes,
    read_manifests,
    write_manifests,
)
from linernotes.sources.scratch import new_scratch_path, stage
from linernotes.sources.tables import read_table


def _read_latest_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return frontier.get_latest_manifests(read_table(spark, data_dir, PAGE_MANIFESTS))


def _write_manifest_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the manifests table to the JSON directory that the crawl jobs expect, and return its path."""
    manifest_dir = new_scratch_path(spark, "manifests")
    write_manifests(read_table(spark, data_dir, PAGE_MANIFESTS), manifest_dir)
    return manifest_dir


def collect_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest for each listing page up to the last page, and return their links."""
    manifest_dir = new_scratch_path(spark, "manifests")
    collect.collect_manifests(read_table(spark, data_dir, LISTING_PAGES), manifest_dir)
    return frontier.explode_manifest_urls(read_manifests(spark, manifest_dir))


def resume_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the listing crawl to the saved manifests, and return the outcome for each page."""
    manifest_dir = _write_manifest_folder(spark, data_dir)
    collect.collect_manifests(
        read_table(spark, data_dir, LISTING_PAGES), manifest_dir, append=True
    )
    return read_manifest_outcomes(spark, manifest_dir)


def listing_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetched listing page loaded, has links, and is the last page."""
    return listings.flag_listing_pages(read_table(spark, data_dir, LISTING_PAGES))


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of listing pages that a follow-up crawl should fetch."""
    return frontier.find_listing_gaps(read_table(spark, data_dir, PAGE_MANIFESTS))


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that were added, removed or moved between the saved manifests and the listing crawl."""
    crawled_links = listings.extract_links(read_table(spark, data_dir, LISTING_PAGES))
    return frontier.compute_listing_drift(
        _read_latest_manifests(spark, data_dir), crawled_links
    )


def manifest_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed review with its URL, for a full recrawl."""
    return frontier.build_fetch_list(
        read_manifests(spark, _write_manifest_folder(spark, data_dir))
    )


def plan_review_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fetch list of the listed reviews that have no complete fetch yet."""
    manifests = read_manifests(spark, _write_manifest_folder(spark, data_dir))
    complete_fetches = extract.flag_complete(
        read_table(spark, data_dir, REVIEW_PAGES)
    ).filter("is_complete")
    return collect.plan_review_fetches(
        manifests, complete_fetches, new_scratch_path(spark, "fetch-list")
    )


def fetch_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose latest fetch failed, with the attempt count and whether to retry."""
    return frontier.build_retry_plan(
        stage(extract.flag_complete(read_table(spark, data_dir, REVIEW_PAGES)))
    )


def archive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest complete fetch of every listed review, and return the archive."""
    manifests = read_manifests(spark, _write_manifest_folder(spark, data_dir))
    archive_dir = new_scratch_path(spark, "archive")
    archiving.archive_reviews(
        manifests, read_table(spark, data_dir, REVIEW_PAGES), archive_dir
    )
    return read_archives(spark, archive_dir).select(
        archive_key("url").alias("archive_key"), *REVIEW_PAGES.columns
    )


def resume_archive(
    spark: SparkSession, data_dir: str, stopped_at: str = "2024-03-01"
) -> DataFrame:
    """Archive pages fetched before ``stopped_at``, resume in new-only mode, and report which run wrote each page."""
    manifests = _read_latest_manifests(spark, data_dir)
    archive_dir = new_scratch_path(spark, "archive")
    fetches = read_table(spark, data_dir, REVIEW_PAGES)
    for batch in (
        fetches.filter(col("review_scrape_ts_utc") < timestamp_ntz_literal(stopped_at)),
        fetches,
    ):
        archiving.archive_reviews(
            manifests, batch, archive_dir, append=True, new_only=True
        )
    return read_archives(spark, archive_dir).select(
        archive_key("url").alias("archive_key"),
        *REVIEW_PAGES.key,
        "run",
        length("html").alias("html_chars"),
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each review's progress through the pipeline: listed, fetched, valid, stored."""
    fetches = read_table(spark, data_dir, REVIEW_PAGES)
    reviews = read_table(spark, data_dir, REVIEWS)
    return frontier.compute_crawl_coverage(
        _read_latest_manifests(spark, data_dir), fetches, reviews
    )


def crawl_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from listings to a validated warehouse, and return each loaded review's lineage."""
    output_dir = new_scratch_path(spark, "crawl")
    crawl.crawl_to_warehouse(
        read_table(spark, data_dir, LISTING_PAGES),
        read_table(spark, data_dir, REVIEW_PAGES),
        output_dir,
    )
    return crawl.build_review_lineage(spark, output_dir)
