"""Test the options, strict modes and restart behavior of the crawl jobs."""

from datetime import datetime

import pytest

from linernotes.errors import BadInputError
from linernotes.operators.frontier import find_listing_gaps
from linernotes.plans import crawl
from linernotes.plans.archiving import FETCH_QUARANTINE, archive_reviews
from linernotes.plans.collect import LISTING_QUARANTINE, collect_manifests
from linernotes.schemas import LISTING_PAGES, PAGE_MANIFESTS, REVIEW_PAGES
from linernotes.sources.archive import read_archives
from linernotes.sources.manifests import read_manifests
from linernotes.sources.versions import Draft, Version
from tests.support.pages import listing_page, review_page, wrap_in_page
from tests.support.rows import assert_same_rows, create_dataframe, to_tuples

MONDAY, TUESDAY, FRIDAY = (datetime(2024, 1, day) for day in (1, 2, 5))


def stop(*args, **kwargs):
    raise InterruptedError


@pytest.fixture
def listings(spark):
    pages = [
        (page, MONDAY, listing_page([f"/{page}/"], is_last=page in (1, 4)))
        for page in range(1, 7)
    ]
    return create_dataframe(
        spark,
        LISTING_PAGES,
        [*pages, (3, TUESDAY, "<h1>Busy</h1>"), (6, TUESDAY, None)],
    )


def read_saved_page_numbers(spark, manifests_dir):
    return sorted(row.page for row in read_manifests(spark, manifests_dir).collect())


def test_collect_respects_page_range_and_overwrites_unless_appending(
    spark, listings, tmp_path
):
    version = collect_manifests(listings, tmp_path, start=2)
    assert read_saved_page_numbers(spark, tmp_path) == [2, 3, 4]
    assert to_tuples(version.read(LISTING_QUARANTINE)) == [
        (3, TUESDAY, "<h1>Busy</h1>", "not_loaded", 1)
    ]

    collect_manifests(listings, tmp_path, start=5, end=5, strict=True)
    collect_manifests(listings, tmp_path, append=True, strict=True)
    assert read_saved_page_numbers(spark, tmp_path) == [1, 5]


def test_collect_raises_on_invalid_start_or_unusable_fetch_in_strict_mode(
    spark, listings, tmp_path
):
    with pytest.raises(ValueError, match="numbered from 1"):
        collect_manifests(listings, tmp_path, start=0)
    with pytest.raises(BadInputError, match="page 3"):
        collect_manifests(listings, tmp_path, start=2, strict=True)
    assert Version.latest(spark, tmp_path).number == 0


def test_find_listing_gaps_returns_one_row_per_gap_of_any_length(spark):
    max_page = 2**63 - 1
    manifests_df = create_dataframe(
        spark,
        PAGE_MANIFESTS,
        [(MONDAY, 3, ["/a/"]), (MONDAY, 4, [None]), (MONDAY, max_page, ["/b/"])],
    )
    assert_same_rows(
        find_listing_gaps(manifests_df), [(1, 2, 2), (4, max_page - 1, max_page - 4)]
    )


@pytest.fixture
def archive(spark, tmp_path):
    """Return a function that archives fetches of listed URLs and returns the archive's (url, scrape time, run) rows."""
    manifests_df = create_dataframe(
        spark, PAGE_MANIFESTS, [(MONDAY, 1, ["/a/", "/a", "/b/", "/c/"])]
    )

    def run(*fetches, html=wrap_in_page(review_page()), **options):
        pages_df = create_dataframe(
            spark, REVIEW_PAGES, [(*fetch, html) for fetch in fetches]
        )
        archive_reviews(manifests_df, pages_df, tmp_path, **options)
        return sorted(
            to_tuples(
                read_archives(spark, tmp_path).select(
                    "url", "review_scrape_ts_utc", "run"
                )
            )
        )

    return run


def test_append_replaces_archived_review_only_with_newer_fetch(archive):
    archive(
        ("/a/", TUESDAY), ("/b/", TUESDAY), ("/c/", TUESDAY), ("/unlisted/", TUESDAY)
    )
    archived_rows = archive(
        ("/a", FRIDAY), ("/b/", MONDAY), ("/c/", TUESDAY), append=True
    )
    assert archived_rows == [
        ("/a", FRIDAY, 2),
        ("/b/", TUESDAY, 1),
        ("/c/", TUESDAY, 1),
    ]
    assert archive(("/a/", MONDAY)) == [("/a/", MONDAY, 3)]


def test_uncommitted_run_is_ignored_and_rerun_is_idempotent(archive, monkeypatch):
    resume_options = {"append": True, "new_only": True}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", stop)
        archive(("/a/", MONDAY), **resume_options)
    assert archive(("/a/", FRIDAY), ("/a", TUESDAY), **resume_options) == [
        ("/a", TUESDAY, 1)
    ]
    assert archive(("/a/", FRIDAY), ("/a/", MONDAY), **resume_options) == [
        ("/a", TUESDAY, 1)
    ]


def test_incomplete_fetches_are_quarantined_or_raise_in_strict_mode(
    spark, archive, tmp_path
):
    incomplete_html = '<div id="site-content">Loading</div>'
    with pytest.raises(BadInputError, match="/a/"):
        archive(("/a/", MONDAY), html=incomplete_html, strict=True)
    assert (
        archive(
            ("/a/", MONDAY),
            ("/a/", MONDAY),
            ("/unlisted/", MONDAY),
            html=incomplete_html,
        )
        == []
    )
    assert to_tuples(Version.latest(spark, tmp_path).read(FETCH_QUARANTINE)) == [
        ("/a/", MONDAY, incomplete_html, 1)
    ]


def test_restarted_crawl_skips_completed_stages(spark, listings, tmp_path, monkeypatch):
    fetches_df = create_dataframe(
        spark, REVIEW_PAGES, [(url, MONDAY, review_page()) for url in ("/1/", "/2/")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(crawl, "build_warehouse", stop)
        crawl.crawl_to_warehouse(listings, fetches_df, tmp_path)

    for completed_stage in ("collect_manifests", "archive_reviews"):
        monkeypatch.setattr(crawl, completed_stage, stop)
    crawl.crawl_to_warehouse(listings, fetches_df, tmp_path)
    monkeypatch.setattr(crawl, "build_warehouse", stop)
    crawl.crawl_to_warehouse(listings, fetches_df, tmp_path)

    assert to_tuples(crawl.build_review_lineage(spark, tmp_path)) == [
        ("/1/", 1, MONDAY, datetime(2015, 3, 4, 5), True, 1, 1)
    ]
    assert to_tuples(spark.sql("SELECT artists, score FROM standard_reviews_flat")) == [
        ("Olm", 8.4)
    ]
