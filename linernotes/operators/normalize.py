"""Normalize nested review records into the eight warehouse tables. Only ``artists`` needs a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, inline, posexplode

from linernotes.functions.keys import artist_id, tombstone_id
from linernotes.operators.dedupe import first_per_key
from linernotes.operators.rules import mask_badge
from linernotes.schemas import ARTISTS, REVIEWS, TOMBSTONES
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile


def extract_artist_credits(
    records: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per review and credited artist, with the name and link shown on that page."""
    credits = records.select(
        "review_url", inline("artists").alias("name", "artist_url")
    )
    return credits.withColumn("artist_id", artist_id("name", "artist_url", profile))


def _explode_releases(records: DataFrame) -> DataFrame:
    exploded = records.select(
        "review_url",
        "pub_date",
        posexplode("tombstones").alias("picker_index", "release"),
    )
    return exploded.select(
        tombstone_id("review_url", "picker_index").alias("review_tombstone_id"),
        "review_url",
        "pub_date",
        "picker_index",
        "release.*",
    )


def reviews_table(records: DataFrame) -> DataFrame:
    """Return one row per review."""
    return records.select(*REVIEWS.columns)


def artists_table(
    records: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per artist ID, taking the name from the review whose URL sorts first."""
    return first_per_key(
        extract_artist_credits(records, profile), ["artist_id"], ["review_url"]
    ).select(*ARTISTS.columns)


def tombstones_table(
    records: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per reviewed release. A badge is null if the review predates the award."""
    start_dates = {
        "best_new_music": profile.best_new_music_since,
        "best_new_reissue": profile.best_new_reissue_since,
    }
    masked_badges = {
        badge: mask_badge(col(badge), col("pub_date"), since)
        for badge, since in start_dates.items()
    }
    return (
        _explode_releases(records)
        .withColumns(masked_badges)
        .select(*TOMBSTONES.columns)
    )


def artist_review_map(
    records: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per review and artist ID."""
    return extract_artist_credits(records, profile).select("review_url", "artist_id")


def author_review_map(records: DataFrame) -> DataFrame:
    """Return one row per review and author."""
    return records.select("review_url", explode("authors").alias("author"))


def genre_review_map(records: DataFrame) -> DataFrame:
    """Return one row per review and genre."""
    return records.select("review_url", explode("genres").alias("genre"))


def tombstone_label_map(records: DataFrame) -> DataFrame:
    """Return one row per release and record label."""
    return _explode_releases(records).select(
        "review_tombstone_id", explode("labels").alias("label")
    )


def tombstone_release_year_map(records: DataFrame) -> DataFrame:
    """Return one row per release and year of release or reissue."""
    return _explode_releases(records).select(
        "review_tombstone_id", explode("release_years").alias("release_year")
    )


def normalize(
    records: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> dict[str, DataFrame]:
    """Build all eight tables. Stage ``records`` first, or each table will parse the pages again."""
    return {
        "reviews": reviews_table(records),
        "artists": artists_table(records, profile),
        "tombstones": tombstones_table(records, profile),
        "artist_review_map": artist_review_map(records, profile),
        "author_review_map": author_review_map(records),
        "genre_review_map": genre_review_map(records),
        "tombstone_label_map": tombstone_label_map(records),
        "tombstone_release_year_map": tombstone_release_year_map(records),
    }


def count_table_rows(
    records: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each non-empty table that ``normalize`` would produce.

    One pass sums the sizes of the records' arrays, and another counts the distinct artists.
    """
    array_exprs = {
        "tombstones": "tombstones",
        "artist_review_map": "artists",
        "author_review_map": "authors",
        "genre_review_map": "genres",
        "tombstone_label_map": "flatten(array_compact(tombstones.labels))",
        "tombstone_release_year_map": "flatten(array_compact(tombstones.release_years))",
    }
    map_entries = ", ".join(
        f"'{name}', sum(array_size({expr}))" for name, expr in array_exprs.items()
    )
    totals = records.selectExpr(f"map('reviews', count(*), {map_entries}) AS sizes")
    artist_count = artists_table(records, profile).selectExpr("'artists'", "count(*)")
    return (
        totals.selectExpr("explode(sizes) AS (table_name, row_count)")
        .union(artist_count)
        .filter("row_count > 0")
    )
