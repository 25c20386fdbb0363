"""Stage 1: parse fetched listing pages into manifests of review links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linernotes.concurrency import run_concurrently
from linernotes.errors import BadInputError
from linernotes.operators.frontier import find_pending_urls
from linernotes.operators.listings import (
    get_latest_usable_fetches,
    filter_pages_between,
    scan_listings,
    select_page_range,
    truncate_at_last_page,
)
from linernotes.schemas import LISTING_PAGES, Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.manifests import add_manifests
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import Version, publish_table

LISTING_QUARANTINE = Table(
    "quarantine", {**LISTING_PAGES.columns, "status": "string"}, LISTING_PAGES.key
)
FETCH_LIST = Table(
    "fetch_list",
    {
        "archive_key": "string",
        "url": "string",
        "page": "bigint",
        "pos": "int",
        "fetch_url": "string",
    },
)


def collect_manifests(
    listings: DataFrame,
    out: str,
    *,
    start: int = 1,
    end: int | None = None,
    append: bool = False,
    strict: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> Version:
    """Write a manifest for each page from ``start`` through ``end`` or the listing's last page.

    The latest usable fetch of each page is used. Unusable fetches in the range are quarantined, or fail the
    job if ``strict``. With ``append``, existing pages are replaced only by a fetch with the same or a later timestamp.
    """
    spark = listings.sparkSession
    in_range = filter_pages_between(listings, start, end)
    draft = Version.latest(spark, out).draft()
    with temporary_stage(spark) as stage:
        scanned = stage(
            scan_listings(in_range, profile, keep=["html"]).selectExpr(
                *LISTING_PAGES.key,
                "urls",
                "is_last",
                "status",
                "if(status = 'ok', NULL, html) AS html",
            )
        )
        latest_fetches = get_latest_usable_fetches(scanned)
        unusable = truncate_at_last_page(
            scanned.filter("status != 'ok'"), latest_fetches
        )
        if strict and (fetch := unusable.drop("html").first()):
            raise BadInputError(
                f"listing page {fetch.page}, fetched {fetch.page_scrape_ts_utc}: {fetch.status}"
            )
        run_concurrently(
            spark,
            lambda: add_manifests(
                draft, select_page_range(latest_fetches, start, end), append
            ),
            lambda: draft.write_new(LISTING_QUARANTINE, unusable, replace=not append),
        )
    return draft.publish()


def plan_review_fetches(
    manifests: DataFrame,
    archived: DataFrame,
    out: str,
    *,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Write and return the list of reviews that still need to be downloaded."""
    return publish_table(
        out, FETCH_LIST, find_pending_urls(manifests, archived, profile)
    )
