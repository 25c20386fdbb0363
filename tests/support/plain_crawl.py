"""Row-by-row, pure-Python reference implementation of the crawl and load, used to verify the Spark jobs."""

import re
from collections import defaultdict, namedtuple
from datetime import datetime

from linernotes import schemas
from tests.support.plain_html import Document, artist_id, parse_review
from tests.support.rows import read_rows

Fetch = namedtuple("Fetch", "ts url html page record broken")
Listing = namedtuple("Listing", "ts page is_loaded is_last urls")


def archive_key(url):
    return "__".join(url.split("/")).strip("_")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_review_url(table_name, row):
    """Return the URL of the review that a table row belongs to."""
    return (
        row[1]
        if table_name == "tombstones"
        else re.sub(r"-\d+$", "", row[0]) if "tombstone" in table_name else row[0]
    )


def page_rows(url, record):
    """Yield (table name, row) pairs for one valid page."""
    yield "reviews", (url, record.is_standard, record.pub_date, record.body)
    for name, link in record.artists:
        yield "artists", (artist_id(name, link), name, link)
        yield "artist_review_map", (url, artist_id(name, link))
    yield from (("author_review_map", (url, author)) for author in record.authors)
    yield from (("genre_review_map", (url, genre)) for genre in record.genres)
    for index, release in enumerate(record.releases):
        tombstone_id = f"{url}-{index}"
        best_new_music = (
            None if record.pub_date < datetime(2003, 1, 15) else release.best_new_music
        )
        best_new_reissue = (
            None if record.pub_date < datetime(2009, 1, 8) else release.best_new_reissue
        )
        yield "tombstones", (
            tombstone_id,
            url,
            index,
            release.title,
            release.score,
            best_new_music,
            best_new_reissue,
        )
        yield from (
            ("tombstone_label_map", (tombstone_id, label)) for label in release.labels
        )
        yield from (
            ("tombstone_release_year_map", (tombstone_id, year))
            for year in release.years or []
        )


def build_tables(records_by_url):
    """Build the eight warehouse tables from records keyed by URL."""
    tables = {table.name: [] for table in schemas.WAREHOUSE_TABLES}
    for url in sorted(records_by_url):
        for table_name, row in page_rows(url, records_by_url[url]):
            tables[table_name].append(row)
    tables["artists"] = [
        rows[0] for rows in group_by(tables["artists"], lambda row: row[0]).values()
    ]
    return tables


class ReferenceCrawl:
    def __init__(self, data_dir):
        self.fetches = []
        for url, ts, html in sorted(
            set(read_rows(data_dir, schemas.REVIEW_PAGES)),
            key=lambda row: (row[1], row[0]),
        ):
            page = Document(html)
            self.fetches.append(Fetch(ts, url, html, page, *parse_review(page.content)))
        self.sound = [fetch for fetch in self.fetches if fetch.record]
        self.latest = {fetch.url: fetch for fetch in self.fetches}
        self.records = {
            url: fetch.record for url, fetch in self.latest.items() if fetch.record
        }
        self.tables = build_tables(self.records)
        self.stored = {
            table.name: set(read_rows(data_dir, table))
            for table in schemas.WAREHOUSE_TABLES
        }

        manifest_rows = sorted(
            read_rows(data_dir, schemas.PAGE_MANIFESTS), key=lambda row: row[0]
        )
        self.manifests = {page: (ts, urls) for ts, page, urls in manifest_rows}
        self.links = sorted(
            (page, pos, url)
            for page, (_, urls) in self.manifests.items()
            for pos, url in enumerate(urls or [])
            if url is not None
        )
        self.listed = {url for _, _, url in self.links}

        self.listings = []
        for page, ts, html in sorted(
            set(read_rows(data_dir, schemas.LISTING_PAGES)), key=lambda row: row[1]
        ):
            root = Document(html).root
            is_loaded, is_last = "#site-content" in (html or ""), bool(
                root.first("div", "end-infinite")
            )
            self.listings.append(
                Listing(ts, page, is_loaded, is_last, root.links("review__link"))
            )
        self.usable = {
            fetch.page: fetch
            for fetch in self.listings
            if fetch.is_loaded and fetch.urls
        }
        last_page = min(
            (
                page
                for page, fetch in self.usable.items()
                if page >= 1 and fetch.is_last
            ),
            default=float("inf"),
        )
        self.taken = {
            page: fetch for page, fetch in self.usable.items() if 1 <= page <= last_page
        }

    def complete_by_key(self, urls):
        """Group the complete fetches of the given URLs by archive key, oldest first."""
        complete_fetches = [
            fetch
            for fetch in self.fetches
            if fetch.url in urls and fetch.page.is_complete
        ]
        return group_by(complete_fetches, lambda fetch: archive_key(fetch.url))
