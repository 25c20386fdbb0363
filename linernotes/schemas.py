"""Schemas, primary keys and foreign keys for the raw inputs and the eight warehouse tables.

Readers, writers, constraint checks and repairs all use these definitions, so no schema is
ever inferred from data. A *tombstone* is the info box of one reviewed release.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
"""Warehouse tables by name: an opened warehouse, or a plain dict of the tables an operator reads."""


@dataclass(frozen=True)
class Table:
    """A table definition: column types, primary key, nullable columns and the parent table of each foreign key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


LISTING_PAGES = Table(
    "listing_pages",
    {"page": "bigint", "page_scrape_ts_utc": "timestamp_ntz", "html": "string"},
    key=("page", "page_scrape_ts_utc"),
    optional=("html",),
)
PAGE_MANIFESTS = Table(
    "page_manifests",
    {"page_scrape_ts_utc": "timestamp_ntz", "page": "bigint", "urls": "array<string>"},
    key=("page", "page_scrape_ts_utc"),
    optional=("urls",),
)
REVIEW_PAGES = Table(
    "review_pages",
    {"url": "string", "review_scrape_ts_utc": "timestamp_ntz", "html": "string"},
    key=("url", "review_scrape_ts_utc"),
    optional=("html",),
)
SPOT_CHECKS = Table(
    "spot_checks",
    {"url": "string", "paragraphs": "int", "snippets": "array<string>"},
    optional=("paragraphs", "snippets"),
)
WEB_PAGES = Table(
    "pages",
    {"page_id": "bigint", "url": "string", "html": "string"},
    key=("page_id",),
    optional=("url", "html"),
)

PARSED_FETCHES = Table(
    "parsed_fetches",
    {
        "url": "string",
        "review_scrape_ts_utc": "timestamp_ntz",
        "pub_date": "timestamp_ntz",
        "body": "string",
        "is_sunday_review": "boolean",
        "is_standard_review": "boolean",
        "artists": "array<struct<name: string, url: string>>",
        "authors": "array<string>",
        "genres": "array<string>",
        "tombstones": (
            "array<struct<title: string, release_years: array<int>, score: double, labels: array<string>,"
            " best_new_music: boolean, best_new_reissue: boolean>>"
        ),
    },
    key=REVIEW_PAGES.key,
)

REVIEWS = Table(
    "reviews",
    {
        "review_url": "string",
        "is_standard_review": "boolean",
        "pub_date": "timestamp_ntz",
        "body": "string",
    },
    key=("review_url",),
)
ARTISTS = Table(
    "artists",
    {"artist_id": "string", "name": "string", "artist_url": "string"},
    key=("artist_id",),
    optional=("artist_url",),
)
TOMBSTONES = Table(
    "tombstones",
    {
        "review_tombstone_id": "string",
        "review_url": "string",
        "picker_index": "int",
        "title": "string",
        "score": "double",
        "best_new_music": "boolean",
        "best_new_reissue": "boolean",
    },
    key=("review_tombstone_id",),
    optional=("best_new_music", "best_new_reissue"),
    parents={"review_url": "reviews"},
)
ARTIST_REVIEW_MAP = Table(
    "artist_review_map",
    {"review_url": "string", "artist_id": "string"},
    key=("review_url", "artist_id"),
    parents={"review_url": "reviews", "artist_id": "artists"},
)
AUTHOR_REVIEW_MAP = Table(
    "author_review_map",
    {"review_url": "string", "author": "string"},
    key=("review_url", "author"),
    parents={"review_url": "reviews"},
)
GENRE_REVIEW_MAP = Table(
    "genre_review_map",
    {"review_url": "string", "genre": "string"},
    key=("review_url", "genre"),
    parents={"review_url": "reviews"},
)
TOMBSTONE_LABEL_MAP = Table(
    "tombstone_label_map",
    {"review_tombstone_id": "string", "label": "string"},
    key=("review_tombstone_id", "label"),
    parents={"review_tombstone_id": "tombstones"},
)
TOMBSTONE_RELEASE_YEAR_MAP = Table(
    "tombstone_release_year_map",
    {"review_tombstone_id": "string", "release_year": "int"},
    key=("review_tombstone_id", "release_year"),
    parents={"review_tombstone_id": "tombstones"},
)

WAREHOUSE_TABLES = (
    REVIEWS,
    ARTISTS,
    TOMBSTONES,
    ARTIST_REVIEW_MAP,
    AUTHOR_REVIEW_MAP,
    GENRE_REVIEW_MAP,
    TOMBSTONE_LABEL_MAP,
    TOMBSTONE_RELEASE_YEAR_MAP,
)
"""Ordered with parents before children. Each foreign key column is named after its parent's primary key."""

REVIEW_OWNED_TABLES = tuple(table for table in WAREHOUSE_TABLES if table is not ARTISTS)
"""Tables in which each row belongs to one review and is deleted when that review is replaced."""


def get_warehouse_table(name: str) -> Table:
    """Return the definition of the named warehouse table, or raise ``ValueError`` if it is unknown."""
    tables_by_name = {table.name: table for table in WAREHOUSE_TABLES}
    if name not in tables_by_name:
        raise ValueError(
            f"there is no table {name!r}; there are {', '.join(tables_by_name)}"
        )
    return tables_by_name[name]
