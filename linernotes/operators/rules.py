"""Editorial and validation rules for parsed pages, written as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    transform,
    weekday,
    when,
    year,
)

from linernotes.functions.keys import artist_id
from linernotes.functions.times import timestamp_ntz_literal
from linernotes.site_profile import SiteProfile

STANDARD_REVIEW_KINDS = ("no_year", "current")
LOWEST_SCORE, HIGHEST_SCORE = 0, 10
SUNDAY = 6


def is_valid_score(score: Column) -> Column:
    """Check whether a score is within the allowed range, inclusive. NaN is invalid."""
    return score.between(LOWEST_SCORE, HIGHEST_SCORE)


def is_old_release(release_year: Column, pub_date: Column) -> Column:
    """Check whether a release came out before the calendar year preceding its review."""
    return release_year < year(pub_date) - 1


def is_sunday_review(profile: SiteProfile) -> Column:
    """Check whether a page belongs to the weekly series of retrospectives."""
    return (weekday("pub_date") == SUNDAY) & col("abstract").startswith(
        profile.sunday_preamble
    )


def review_kind() -> Column:
    """Return the reason a review is, or is not, a standard review of one new album. The first match applies.

    The reissue badge is used as shown on the page, even in years for which it is stored as null.
    """
    first_release = get("tombstones", 0)
    years = first_release.release_years
    return (
        when(col("is_sunday_review"), "sunday")
        .when(array_size("tombstones") > 1, "multi_album")
        .when(first_release.best_new_reissue, "reissue_badge")
        .when(years.isNull(), "no_year")
        .when(array_size(years) > 1, "several_years")
        .when(is_old_release(get(years, 0), col("pub_date")), "old_release")
        .otherwise("current")
    )


def body_override(profile: SiteProfile) -> Column:
    """Return the configured body if the page's first title and artist match a picture review, else null."""
    title = get("tombstones", 0).title
    artist = get("artists", 0)["name"]
    overrides = [
        when((title == review.title) & (artist == review.artist), review.body)
        for review in profile.picture_reviews
    ]
    return coalesce(*overrides, expr("string(NULL)"))


def mask_badge(badge: Column, pub_date: Column, awarded_since: str) -> Column:
    """Return the badge, or null for a review published before the award existed."""
    return when(pub_date >= timestamp_ntz_literal(awarded_since), badge)


def _artists_are_valid(profile: SiteProfile) -> Column:
    def is_valid(artist: Column) -> Column:
        is_artist_url = artist.url.startswith(
            profile.artist_path
        ) & artist.url.endswith("/")
        return (artist["name"] != "") & (artist.url.isNull() | is_artist_url)

    return (
        (array_size("artists") > 0)
        & forall("artists", is_valid)
        & ~col("has_bare_link")
    )


def _artist_ids_are_unique(profile: SiteProfile) -> Column:
    ids = transform(
        "artists", lambda artist: artist_id(artist["name"], artist.url, profile)
    )
    return array_size(array_distinct(ids)) == array_size("artists")


def build_validation_rules(profile: SiteProfile) -> dict[str, Column]:
    """Build the conditions that a page with content must satisfy, by rule name. Null counts as a violation."""
    artists_are_valid = _artists_are_valid(profile).eqNullSafe(True)
    releases = coalesce("tombstones", array())
    return {
        "artists": artists_are_valid,
        "artist_key": _artist_ids_are_unique(profile) | ~artists_are_valid,
        "authors": array_size("authors") > 0,
        "pub_date": col("pub_date") >= timestamp_ntz_literal(profile.first_review_date),
        "abstract": col("abstract").isNotNull(),
        "body": col("has_text")
        | (col("has_text").isNotNull() & body_override(profile).isNotNull()),
        "tombstones": array_size(releases) > 0,
        "title": forall(releases, lambda release: release.title != ""),
        "score": forall(releases, lambda release: is_valid_score(release.score)),
        "release_years": forall(
            releases,
            lambda release: forall(coalesce(release.release_years, array()), isnotnull),
        ),
        "labels": forall(releases, lambda release: release.labels.isNotNull()),
    }


def broken_rules(profile: SiteProfile) -> Column:
    """Return the names of the rules that a page violates. A page without content violates only ``content``."""
    violations = [
        when(~condition.eqNullSafe(True), name)
        for name, condition in build_validation_rules(profile).items()
    ]
    return when(col("has_content"), array_compact(array(*violations))).otherwise(
        array(lit("content"))
    )
