"""Check that a parsing task uses little more memory than its input Arrow batch."""

import tracemalloc
import weakref
from datetime import datetime

import pyarrow as pa
import pytest

from linernotes.functions import markup
from linernotes.queries import crawl, loading, pages
from linernotes.schemas import PAGE_MANIFESTS, REVIEW_PAGES, WAREHOUSE_TABLES
from tests.support.pages import release, review_page
from tests.support.rows import assert_same_rows, to_tuples, write_rows

SCRAPE_TS = datetime(2024, 1, 1, 12)
URLS = [f"/reviews/albums/{n}/" for n in range(200)]
# Synthetic filler text.
BODY = "la " * 30_000 + "la"


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    """Write an empty warehouse and one batch of fetches: large valid pages, a duplicate, and an invalid score."""
    data_dir = tmp_path_factory.mktemp("long-pages")
    fetches = [
        (url, SCRAPE_TS, review_page(body=f"<p>{BODY}</p>")) for url in [*URLS, URLS[0]]
    ]
    fetches.insert(100, ("/bad/", SCRAPE_TS, review_page([release(score="7 of 10")])))
    rows_by_table = {
        REVIEW_PAGES.name: fetches,
        PAGE_MANIFESTS.name: [(SCRAPE_TS, 1, URLS)],
    }
    for table in (REVIEW_PAGES, PAGE_MANIFESTS, *WAREHOUSE_TABLES):
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def tight_memory(monkeypatch):
    """Fail any task whose traced memory exceeds 1.5x the total size of all pages when it reads a page."""
    original_reader = markup.page_reader
    max_bytes = 1.5 * len(URLS) * len(BODY)

    def make_memory_checked_reader(layout):
        read_page = original_reader(layout)

        def read_with_memory_check(html):
            if (used_bytes := tracemalloc.get_traced_memory()[0]) > max_bytes:
                raise MemoryError(f"the task holds {used_bytes} bytes")
            return read_page(html)

        # Trigger Arrow's lazy imports before tracing so they don't count toward the limit.
        pa.table({"key": [0]}).group_by("key").aggregate([])
        tracemalloc.start()
        weakref.finalize(read_with_memory_check, tracemalloc.stop)
        return read_with_memory_check

    monkeypatch.setattr(markup, "page_reader", make_memory_checked_reader)


def test_unreadable_values_within_memory_limit(spark, long_pages):
    assert to_tuples(pages.unreadable_values(spark, long_pages)) == [
        ("score", "9 of 99", 1, "/bad/", "7 of 10")
    ]


def test_resume_archive_within_memory_limit(spark, long_pages):
    archived_df = crawl.resume_archive(spark, long_pages).select(
        "url", "run", "html_chars"
    )
    assert_same_rows(
        archived_df, [(url, 1, len(review_page(body=f"<p>{BODY}</p>"))) for url in URLS]
    )


def test_refresh_flat_views_within_memory_limit(spark, long_pages):
    flat_df = loading.refresh_flat_views(spark, long_pages).selectExpr(
        "review_url", "length(body)"
    )
    assert_same_rows(flat_df, [(url, len(BODY)) for url in URLS])


def test_load_quality_report_within_memory_limit(spark, long_pages):
    assert [
        row[3:5] for row in to_tuples(loading.load_quality_report(spark, long_pages))
    ] == [(0, True)] * 28


def test_genre_year_scores_within_memory_limit(spark, long_pages):
    assert_same_rows(
        pages.genre_year_scores(spark, long_pages), [("Rock", 2015, len(URLS), 8.4)]
    )


def test_revision_history_within_memory_limit(spark, long_pages):
    history_df = pages.review_revision_history(spark, long_pages)
    assert_same_rows(
        history_df, [(url, 1, SCRAPE_TS, None, 1, 8.4, 1, len(BODY)) for url in URLS]
    )


def test_publish_catalog_within_memory_limit(spark, long_pages):
    reviews_df = loading.publish_catalog(spark, long_pages).filter(
        "table_name = 'reviews'"
    )
    assert_same_rows(
        reviews_df.select("stage", "row_count"),
        [("published", 0), ("appended", len(URLS))],
    )
