"""Site-specific configuration: URLs, markup selectors and editorial history."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class Selectors:
    """CSS selectors for page elements, each of the form ``tag``, ``tag.class``, ``.class`` or ``tag#id``."""

    review_link: str = "a.review__link"
    last_page: str = "div.end-infinite"

    content: str = "div#site-content"
    fully_loaded: str = ".review-body"
    artist_list: str = "ul.artist-list"
    author_list: str = "ul.authors-detail"
    author: str = "a.authors-detail__display-name"
    genre_list: str = "ul.genre-list"
    pub_date: str = "time.pub-date"
    abstract: str = "div.review-detail__abstract"
    body_section: str = "div.review-detail__text"
    body: str = "div.contents"

    multi_album_widget: str = "div.multi-tombstone-widget"
    tombstone_list: str = "ul.review-tombstones"
    tombstone: str = "div.single-album-tombstone"
    title: str = "h1.single-album-tombstone__review-title"
    score: str = "span.score"
    release_years: str = "span.single-album-tombstone__meta-year"
    label_list: str = "ul.labels-list"
    badge: str = "p.bnm-txt"


class PictureReview(NamedTuple):
    """A review published as a picture or video, with placeholder text for its body."""

    title: str
    artist: str
    body: str


@dataclass(frozen=True)
class SiteProfile:
    """Site settings passed to every job. Dates are ISO strings, interpreted as midnight with no time zone.

    ``artist_id_style`` controls how an ID is extracted from an artist URL. ``"character_set"`` strips all
    leading characters that occur in ``artist_path``; this can cause ID collisions, but it matches the
    IDs in existing warehouses. ``"prefix"`` strips only the path and is preferred for new warehouses.
    """

    base_url: str = "https://reviews.example"
    listing_path: str = "/reviews/albums/?page="
    loaded_marker: str = "#site-content"
    artist_path: str = "/artists/"
    artist_id_style: str = "character_set"
    sunday_preamble: str = "Each Sunday, the magazine takes an in-depth look"
    first_review_date: str = "1999-01-01"
    best_new_music_since: str = "2003-01-15"
    best_new_reissue_since: str = "2009-01-08"
    picture_reviews: tuple[PictureReview, ...] = (
        PictureReview("Mute Parade", "Vorlish", "(video)"),
        PictureReview("Fog Supper", "Quenbix", "(picture)"),
    )
    selectors: Selectors = Selectors()

    def __post_init__(self) -> None:
        if self.artist_id_style not in ("character_set", "prefix"):
            raise ValueError(f"unknown artist_id_style {self.artist_id_style!r}")

    @classmethod
    def from_json(cls, text: str) -> SiteProfile:
        """Build a profile from a JSON object of overrides to the default settings."""
        settings = json.loads(text)
        settings["selectors"] = Selectors(**settings.get("selectors", {}))
        if "picture_reviews" in settings:
            settings["picture_reviews"] = tuple(
                PictureReview(**entry) for entry in settings["picture_reviews"]
            )
        return cls(**settings)


DEFAULT_PROFILE = SiteProfile()
