"""Column functions that derive identifiers and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    substr,
    when,
)

from linernotes.schemas import Table
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile

UNLINKED_ARTIST_PREFIX = "various-"


def artist_id(
    name: Column | str, url: Column | str, profile: SiteProfile = DEFAULT_PROFILE
) -> Column:
    """Derive an artist's ID from their URL, falling back to their name if the URL is null."""
    if profile.artist_id_style == "prefix":
        url_suffix = substr(url, lit(len(profile.artist_path) + 1))
    else:
        url_suffix = ltrim(url, lit(profile.artist_path))
    fallback_id = concat(
        lit(UNLINKED_ARTIST_PREFIX), lower(replace(name, lit(" "), lit("-")))
    )
    return coalesce(rtrim(url_suffix, lit("/")), fallback_id)


def tombstone_id(review_url: Column | str, picker_index: Column | str) -> Column:
    """Build a release's ID by joining its review URL and zero-based index with a hyphen."""
    return concat_ws("-", review_url, picker_index)


def tombstone_owner(review_tombstone_id: Column | str) -> Column:
    """Extract the review URL from a tombstone ID, or return null if the ID is malformed."""
    index_pattern = r"-[0-9]+\z"
    return when(
        rlike(review_tombstone_id, lit(index_pattern)),
        regexp_replace(review_tombstone_id, index_pattern, ""),
    )


def parent_review_url(table: Table) -> Column:
    """Return the parent review's URL for each row of a review-owned table."""
    return (
        col("review_url")
        if "review_url" in table.columns
        else tombstone_owner("review_tombstone_id")
    )


def archive_key(url: Column | str) -> Column:
    """Derive a review's archive key. URLs that differ only by a trailing slash map to the same key."""
    return btrim(replace(url, lit("/"), lit("__")), lit("_"))


def review_fetch_url(
    url: Column | str, profile: SiteProfile = DEFAULT_PROFILE
) -> Column:
    """Build the absolute URL of a review."""
    return concat(lit(profile.base_url), url)


def listing_fetch_url(
    page: Column | str, profile: SiteProfile = DEFAULT_PROFILE
) -> Column:
    """Build the absolute URL of a review listing page."""
    return concat(lit(profile.base_url + profile.listing_path), page)
