"""Descriptions of the warehouse's tables, views and columns, as shown by SQL ``DESCRIBE``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linernotes.site_profile import DEFAULT_PROFILE

TABLE_DESCRIPTIONS = {
    "reviews": "One row per published review.",
    "artists": "One row per artist that a review credits.",
    "tombstones": "One row per reviewed release, from its info box. A review may cover several.",
    "artist_review_map": "One row per review and credited artist.",
    "author_review_map": "One row per review and person who wrote it.",
    "genre_review_map": "One row per review and genre. Some reviews have none.",
    "tombstone_label_map": "One row per release and record label.",
    "tombstone_release_year_map": "One row per release and year in which it came out. Reissues often have two.",
    "reviews_flat": "One row per review that has a release, with all that belongs to it as joined lists.",
    "standard_reviews_flat": "One row per standard review, with a typed score, badge and year. Start analyses here.",
}

_COLUMN_DESCRIPTIONS = {
    "review_url": "The review's path on the site, which identifies it.",
    "is_standard_review": "Whether it is an ordinary review of one new album, not a reissue, box or retrospective.",
    "pub_date": "When the review was published, as the page gives it, without a time zone.",
    "body": "The review's text, with an empty line between paragraphs.",
    "artist_id": "Identifies the artist. Cut from their link, or made from their name if they have none.",
    "name": "The artist's name, as first credited.",
    "artist_url": "The path of the artist's page. Null for credits without one, such as compilations.",
    "review_tombstone_id": "Identifies the release: the review's url, a hyphen and the picker_index.",
    "picker_index": "The release's position in its review, from 0.",
    "title": "The title of the release.",
    "score": "The release's score, from 0 to 10.",
    "best_new_music": f"Whether it was named best new music. Null before {DEFAULT_PROFILE.best_new_music_since}.",
    "best_new_reissue": f"Whether it was named best new reissue. Null before {DEFAULT_PROFILE.best_new_reissue_since}.",
    "author": "The name in the byline.",
    "genre": "A genre that the review is filed under.",
    "label": "The name of a record label that put the release out.",
    "release_year": "A year in which the release came out.",
    "artist_count": "The number of credited artists. Null if none is known.",
    "artists": "The credited artists' names as a comma-joined list, sorted.",
    "authors": "The authors' names as a comma-joined list, sorted.",
    "genres": "The genres as a comma-joined list, sorted. Null if there is none.",
    "labels": "The record labels as a comma-joined list, release by release. Null if there is none.",
}

_JOINED_TITLES_DESCRIPTION = "The titles as a comma-joined list, release by release."
_VIEW_COLUMN_DESCRIPTIONS = {
    "reviews_flat": {
        "title": _JOINED_TITLES_DESCRIPTION,
        "score": "The scores, each from 0 to 10, as a comma-joined list, release by release.",
        "best_new_music": "1 or 0 per release as a comma-joined list. Null before the award existed.",
        "best_new_reissue": "1 or 0 per release as a comma-joined list. Null before the award existed.",
        "release_year": "The years of release as a comma-joined list, release by release. Null if there is none.",
    },
    "standard_reviews_flat": {"title": _JOINED_TITLES_DESCRIPTION},
}


def column_description(table: str, column: str) -> str:
    return _VIEW_COLUMN_DESCRIPTIONS.get(table, {}).get(
        column
    ) or _COLUMN_DESCRIPTIONS.get(column, "")


def with_column_comments(table: str, df: DataFrame) -> DataFrame:
    """Attach each column's description to the DataFrame as ``comment`` metadata."""
    column_metadata = {
        name: {"comment": column_description(table, name)} for name in df.columns
    }
    return df.select(
        *(
            df[name].alias(name, metadata=metadata)
            for name, metadata in column_metadata.items()
        )
    )
