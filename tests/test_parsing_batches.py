"""Check that parsing tasks receive Arrow batches of at most a few megabytes, regardless of page count."""

from datetime import datetime

import pytest

from linernotes.functions.markup import TEXT
from linernotes.operators import extract
from linernotes.operators.dedupe import make_batch_deduplicator
from linernotes.queries import crawl, loading, pages
from linernotes.schemas import PAGE_MANIFESTS, REVIEW_PAGES, WAREHOUSE_TABLES
from tests.support.pages import release, review_page
from tests.support.rows import assert_same_rows, create_dataframe, to_tuples, write_rows

FIRST = datetime(2024, 1, 1)
SECOND = datetime(2024, 4, 1)
URLS = [f"/reviews/albums/{n}/" for n in range(50)]
# Synthetic filler text. Each letter takes two bytes in UTF-8.
BODY = "ля " * 18_000 + "ля"
MAX_BYTES = 3_000_000
MIXED_SIZE_ROWS = [
    ("/long/", FIRST, BODY[:2000]),
    (None, None, None),
    ("/empty/", FIRST, ""),
    ("/last/", FIRST, BODY[:1001]),
]


@pytest.fixture(scope="module")
def refetched(tmp_path_factory):
    """Write an empty warehouse and two fetches of each large page, with different scores and in separate batches."""
    data_dir = tmp_path_factory.mktemp("refetched")
    fetches = [
        (url, scrape_ts, review_page([release(score=score)], body=f"<p>{BODY}</p>"))
        for scrape_ts, score in ((FIRST, "8.0"), (SECOND, "6.0"))
        for url in URLS
    ]
    rows_by_table = {
        REVIEW_PAGES.name: [*fetches, fetches[0]],
        PAGE_MANIFESTS.name: [(FIRST, 1, URLS)],
    }
    for table in (REVIEW_PAGES, PAGE_MANIFESTS, *WAREHOUSE_TABLES):
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    """Fail any task that receives a batch larger than MAX_BYTES."""
    original_reader = extract._piece_reader

    def check_batch_size(batch):
        if batch.nbytes > MAX_BYTES:
            raise MemoryError(f"the task was sent {batch.nbytes} bytes at once")
        return batch

    def make_size_checked_reader(*args):
        read_chunks = original_reader(*args)
        return lambda batches: read_chunks(map(check_batch_size, batches))

    monkeypatch.setattr(extract, "_piece_reader", make_size_checked_reader)


def test_resume_archive_keeps_earliest_fetch(spark, refetched):
    archived_df = crawl.resume_archive(spark, refetched).select(
        *REVIEW_PAGES.key, "run"
    )
    assert_same_rows(archived_df, [(url, FIRST, 1) for url in URLS])


def test_scan_html_preserves_null_rows_and_pages_larger_than_batch(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    scanned_df = extract.scan_html(
        create_dataframe(spark, REVIEW_PAGES, MIXED_SIZE_ROWS).coalesce(1),
        REVIEW_PAGES.columns,
        text=TEXT,
    )
    assert_same_rows(
        scanned_df,
        [
            (url, scrape_ts, html, html or "")
            for url, scrape_ts, html in MIXED_SIZE_ROWS
        ],
    )


def test_refresh_flat_views_uses_latest_fetch(spark, refetched):
    flat_df = loading.refresh_flat_views(spark, refetched).selectExpr(
        "review_url", "double(score)", "length(body)"
    )
    assert_same_rows(flat_df, [(url, 6.0, len(BODY)) for url in URLS])


def test_annotate_html_preserves_null_rows_and_pages_larger_than_batch(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    fetches_df = create_dataframe(spark, REVIEW_PAGES, MIXED_SIZE_ROWS).coalesce(1)
    annotated_df = extract.annotate_html(
        fetches_df, ["url"], make_batch_deduplicator(["url"]), text=TEXT
    )
    assert_same_rows(
        annotated_df,
        [
            (url, scrape_ts, html, html or "")
            for url, scrape_ts, html in MIXED_SIZE_ROWS
        ],
    )


def test_merging_fetches_across_batches_passes_quality_checks(spark, refetched):
    assert [
        row[3:5] for row in to_tuples(loading.load_quality_report(spark, refetched))
    ] == [(0, True)] * 28


def test_genre_year_scores_use_latest_fetch(spark, refetched):
    assert_same_rows(
        pages.genre_year_scores(spark, refetched), [("Rock", 2015, len(URLS), 6.0)]
    )


def test_revision_history_includes_both_fetches(spark, refetched):
    versions = [(1, FIRST, SECOND, 1, 8.0), (2, SECOND, None, 1, 6.0)]
    expected = [(url, *version, 1, len(BODY)) for url in URLS for version in versions]
    assert_same_rows(pages.review_revision_history(spark, refetched), expected)


def test_publish_catalog_appends_each_review_once(spark, refetched):
    reviews_df = loading.publish_catalog(spark, refetched).filter(
        "table_name = 'reviews'"
    )
    assert_same_rows(
        reviews_df.select("stage", "row_count"),
        [("published", 0), ("appended", len(URLS))],
    )
