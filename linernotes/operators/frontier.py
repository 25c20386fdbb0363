"""Track the crawl frontier: which URLs are listed, fetched and still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, posexplode, when

from linernotes.functions.keys import archive_key, review_fetch_url
from linernotes.operators.dedupe import first_per_key, latest_per_key
from linernotes.operators.partitioning import skew_join
from linernotes.operators.records import parse_pages
from linernotes.operators.sequences import add_running_aggregates, previous
from linernotes.operators.stacking import union_by_name
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile


def get_latest_manifests(manifests: DataFrame) -> DataFrame:
    """Return the latest manifest per page, even if it is empty. The other operators here expect this as input."""
    return latest_per_key(manifests, ["page"], ["page_scrape_ts_utc"])


def explode_manifest_urls(manifests: DataFrame) -> DataFrame:
    """Return one row per link with its zero-based ``pos``. Null entries are dropped without shifting positions."""
    links = manifests.select(
        "page", "page_scrape_ts_utc", posexplode("urls").alias("pos", "url")
    )
    return links.filter("url IS NOT NULL").select(
        "page", "pos", "page_scrape_ts_utc", "url"
    )


def build_fetch_list(
    manifests: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return every listed link, including duplicates, with its absolute URL and archive key."""
    return explode_manifest_urls(manifests).select(
        "page",
        "pos",
        "url",
        review_fetch_url("url", profile).alias("fetch_url"),
        archive_key("url").alias("archive_key"),
    )


def find_pending_urls(
    manifests: DataFrame, archived: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the first listing of each review whose archive key matches no ``url`` in ``archived``."""
    listed = first_per_key(
        build_fetch_list(manifests, profile), ["archive_key"], ["page", "pos"]
    )
    archived_keys = archived.select(archive_key("url").alias("archive_key")).distinct()
    return listed.join(archived_keys, "archive_key", "left_anti").select(
        "archive_key", "url", "page", "pos", "fetch_url"
    )


def build_retry_plan(
    flagged: DataFrame, max_attempts: int = 50, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the URLs whose latest fetch failed and whether to retry them, given ``flag_complete`` output.

    ``failed_attempts`` counts the fetches since the last complete one, or all fetches if none was complete.
    """
    successes = (
        flagged.filter("is_complete")
        .groupBy("url")
        .agg(F.max("review_scrape_ts_utc").alias("last_complete_ts"))
    )
    failures = skew_join(
        flagged.filter("NOT is_complete").distinct(), successes, "url", "left"
    )
    consecutive_failures = (
        failures.filter(
            "last_complete_ts IS NULL OR last_complete_ts < review_scrape_ts_utc"
        )
        .groupBy("url", "last_complete_ts")
        .agg(
            F.max("review_scrape_ts_utc").alias("last_attempt_ts"),
            count("*").alias("failed_attempts"),
        )
    )
    return consecutive_failures.withColumns(
        {
            "should_retry": col("failed_attempts") < max_attempts,
            "fetch_url": review_fetch_url("url", profile),
        }
    )


def find_listing_gaps(manifests: DataFrame) -> DataFrame:
    """Return the maximal ranges of pages, up to the highest known page, whose latest manifest is missing or empty.

    Gaps are derived from consecutive boundary pages, so even a gap of a billion pages costs only one row.
    """
    flagged = manifests.filter("page >= 1").selectExpr(
        "* EXCEPT (urls)", "array_max(urls) IS NOT NULL AS is_covered"
    )
    pages = get_latest_manifests(flagged)
    boundaries = pages.filter(
        col("is_covered") | (col("page") == pages.agg(F.max("page")).scalar())
    )
    gaps = add_running_aggregates(
        boundaries, [], ["page"], before=previous("page")
    ).selectExpr(
        "coalesce(before.page, 0) + 1 AS start_page",
        "if(is_covered, page - 1, page) AS end_page",
    )
    return gaps.filter("start_page <= end_page").withColumn(
        "page_count", expr("end_page - start_page + 1")
    )


def compute_listing_drift(saved: DataFrame, crawled: DataFrame) -> DataFrame:
    """Compare two sets of manifests, returning each URL's page in both and whether it appeared, vanished or moved."""

    def explode_url_pages(manifests: DataFrame, page_alias: str) -> DataFrame:
        return manifests.selectExpr(
            "explode(array_distinct(array_compact(urls))) AS url",
            f"page AS {page_alias}",
        )

    url_pages = union_by_name(
        explode_url_pages(saved, "saved"), explode_url_pages(crawled, "crawled")
    )
    url_stats = url_pages.groupBy("url").agg(
        F.min("saved").alias("saved_page"),
        F.min("crawled").alias("crawled_page"),
        count("saved").alias("saved_pages"),
        count("crawled").alias("crawled_pages"),
    )
    movement = """CASE WHEN saved_pages = 0 THEN 'appeared' WHEN crawled_pages = 0 THEN 'vanished'
                       WHEN saved_page != crawled_page THEN 'moved' ELSE 'same' END"""
    return url_stats.withColumn("movement", expr(movement))


def compute_crawl_coverage(
    manifests: DataFrame,
    fetches: DataFrame,
    reviews: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Return the listing, fetch and storage status of every URL seen at any pipeline stage."""
    fetched = (
        parse_pages(fetches, profile)
        .select("url", "review_scrape_ts_utc", "is_sound")
        .distinct()
    )
    listed = explode_manifest_urls(manifests).selectExpr("url", "true AS listed")
    stored = reviews.selectExpr("review_url AS url", "true AS stored")
    combined = union_by_name(fetched, listed, stored)
    latest_is_valid = max_by("is_sound", "review_scrape_ts_utc")
    return combined.groupBy("url").agg(
        (count("listed") > 0).alias("is_listed"),
        (count("stored") > 0).alias("is_stored"),
        count("review_scrape_ts_utc").alias("fetch_count"),
        F.max("review_scrape_ts_utc").alias("last_fetch_ts"),
        when(latest_is_valid, "sound")
        .when(~latest_is_valid, "unsound")
        .otherwise("never")
        .alias("fetch_state"),
    )
