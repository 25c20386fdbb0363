"""Parse fetched review listing pages and select the usable ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, expr

from linernotes.functions.keys import listing_fetch_url
from linernotes.functions.markup import attribute, each, has
from linernotes.operators.dedupe import latest_per_key
from linernotes.operators.extract import scan_html
from linernotes.schemas import LISTING_PAGES
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile


def scan_listings(
    listings: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each fetch into its review ``urls`` in page order, ``is_loaded``, ``is_last`` and a ``status``.

    A fetch is usable if its status is ``ok``, rather than ``not_loaded`` or ``no_links``.
    """
    flagged = listings.withColumn(
        "is_loaded", col("html").contains(profile.loaded_marker).eqNullSafe(True)
    )
    scanned = scan_html(
        flagged,
        [*LISTING_PAGES.key, "is_loaded", *keep],
        is_last=has(profile.selectors.last_page),
        urls=each(profile.selectors.review_link, attribute("href")),
    )
    status = expr(
        "CASE WHEN NOT is_loaded THEN 'not_loaded' WHEN array_size(urls) = 0 THEN 'no_links' ELSE 'ok' END"
    )
    return scanned.withColumn("urls", array_compact("urls")).withColumn(
        "status", status
    )


def flag_listing_pages(
    listings: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the status flags of each distinct fetch, with the URL for refetching the page."""
    scanned = scan_listings(listings, profile)
    flags = scanned.selectExpr(
        *LISTING_PAGES.key,
        "is_loaded",
        "is_last",
        "array_size(urls) AS link_count",
        "status",
    )
    return flags.distinct().withColumn("fetch_url", listing_fetch_url("page", profile))


def get_latest_usable_fetches(scanned: DataFrame) -> DataFrame:
    """Return the latest usable fetch per page from ``scan_listings`` output."""
    usable = scanned.filter("status = 'ok'").select(
        *LISTING_PAGES.key, "urls", "is_last"
    )
    return latest_per_key(usable, ["page"], ["page_scrape_ts_utc"])


def extract_links(
    listings: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Build a manifest for every page that has a usable fetch."""
    return get_latest_usable_fetches(scan_listings(listings, profile)).drop("is_last")


def filter_pages_between(listings: DataFrame, start: int, end: int | None) -> DataFrame:
    """Keep pages from ``start`` through ``end``, if given. The predicate is pushed down to the scan."""
    if start < 1:
        raise ValueError(
            f"listing pages are numbered from 1, so {start} cannot be the start"
        )
    page = col("page")
    return listings.filter(page >= start if end is None else page.between(start, end))


def truncate_at_last_page(df: DataFrame, latest_fetches: DataFrame) -> DataFrame:
    """Keep rows up to and including the first page flagged ``is_last`` in ``latest_fetches``, if any."""
    last_page = latest_fetches.filter("is_last").agg(F.min("page")).scalar()
    return df.filter(col("page") <= coalesce(last_page, "page"))


def select_page_range(
    latest_fetches: DataFrame, start: int = 1, end: int | None = None
) -> DataFrame:
    """Return the fetches from ``start`` through ``end`` or the listing's last page, whichever is lower."""
    in_range = filter_pages_between(latest_fetches, start, end)
    return truncate_at_last_page(in_range, in_range)
