"""Test the crawl queries against row-by-row reference implementations in plain Python."""

from linernotes.queries import crawl as queries
from tests.support.plain_crawl import archive_key, group_by
from tests.support.rows import assert_same_rows

BASE_URL = "https://reviews.example"


def test_collect_manifests(spark, data_dir, crawl):
    expected = [
        (page, pos, fetch.ts, url)
        for page, fetch in crawl.taken.items()
        for pos, url in enumerate(fetch.urls)
    ]
    assert_same_rows(queries.collect_manifests(spark, data_dir), expected)


def test_resume_manifests(spark, data_dir, crawl):
    expected = {
        page: (page, ts, urls, "kept") for page, (ts, urls) in crawl.manifests.items()
    }
    for page, fetch in crawl.taken.items():
        if page not in expected or expected[page][1] <= fetch.ts:
            expected[page] = (
                page,
                fetch.ts,
                fetch.urls,
                "replaced" if page in expected else "added",
            )
    assert_same_rows(queries.resume_manifests(spark, data_dir), expected.values())


def test_listing_fetch_status(spark, data_dir, crawl):
    expected = []
    for ts, page, is_loaded, is_last, urls in crawl.listings:
        status = "not_loaded" if not is_loaded else "ok" if urls else "no_links"
        expected.append(
            (
                page,
                ts,
                is_loaded,
                is_last,
                len(urls),
                status,
                f"{BASE_URL}/reviews/albums/?page={page}",
            )
        )
    assert_same_rows(queries.listing_fetch_status(spark, data_dir), expected)


def test_listing_drift(spark, data_dir, crawl):
    saved_links = group_by(
        {(url, page) for page, _, url in crawl.links}, lambda link: link[0]
    )
    crawled_links = group_by(
        {(url, page) for page, fetch in crawl.usable.items() for url in fetch.urls},
        lambda link: link[0],
    )
    expected = []
    for url in {*saved_links, *crawled_links}:
        old_page, new_page = (
            min((page for _, page in links[url]), default=None)
            for links in (saved_links, crawled_links)
        )
        movement = (
            "appeared"
            if old_page is None
            else (
                "vanished"
                if new_page is None
                else "same" if old_page == new_page else "moved"
            )
        )
        expected.append(
            (
                url,
                old_page,
                new_page,
                len(saved_links[url]),
                len(crawled_links[url]),
                movement,
            )
        )
    assert_same_rows(queries.listing_drift(spark, data_dir), expected)


def test_plan_review_fetches(spark, data_dir, crawl):
    archived = crawl.complete_by_key(crawl.latest)
    first_listings = {
        archive_key(url): (url, page, pos, BASE_URL + url)
        for page, pos, url in reversed(crawl.links)
    }
    expected = [
        (key, *listing)
        for key, listing in first_listings.items()
        if key not in archived
    ]
    assert_same_rows(queries.plan_review_fetches(spark, data_dir), expected)


def test_archive_reviews(spark, data_dir, crawl):
    latest_by_key = {
        key: fetches[-1] for key, fetches in crawl.complete_by_key(crawl.listed).items()
    }
    expected = [
        (key, fetch.url, fetch.ts, fetch.page.cut)
        for key, fetch in latest_by_key.items()
    ]
    assert_same_rows(queries.archive_reviews(spark, data_dir), expected)


def test_resume_archive(spark, data_dir, crawl):
    earliest_by_key = {
        key: fetches[0] for key, fetches in crawl.complete_by_key(crawl.listed).items()
    }
    expected = [
        (key, f.url, f.ts, 1 if f.ts.month < 3 else 2, len(f.page.cut))
        for key, f in earliest_by_key.items()
    ]
    assert_same_rows(queries.resume_archive(spark, data_dir), expected)


def test_crawl_coverage(spark, data_dir, crawl):
    fetches_by_url = group_by(crawl.fetches, lambda fetch: fetch.url)
    stored_urls = {row[0] for row in crawl.stored["reviews"]}
    expected = []
    for url in {*crawl.listed, *fetches_by_url, *stored_urls}:
        latest_fetch = crawl.latest.get(url)
        state = (
            "never"
            if latest_fetch is None
            else "sound" if latest_fetch.record else "unsound"
        )
        expected.append(
            (
                url,
                url in crawl.listed,
                url in stored_urls,
                len(fetches_by_url[url]),
                latest_fetch and latest_fetch.ts,
                state,
            )
        )
    assert_same_rows(queries.crawl_coverage(spark, data_dir), expected)


def test_crawl_to_warehouse(spark, data_dir, crawl):
    first_page_by_url = {
        url: page
        for page in sorted(crawl.taken, reverse=True)
        for url in crawl.taken[page].urls
    }
    archived = [
        fetches[-1] for fetches in crawl.complete_by_key(first_page_by_url).values()
    ]
    expected = [
        (
            url,
            first_page_by_url[url],
            ts,
            record.pub_date,
            record.is_standard,
            len(record.artists),
            len(record.releases),
        )
        for ts, url, _, _, record, _ in archived
        if record
    ]
    assert_same_rows(queries.crawl_to_warehouse(spark, data_dir), expected)


def test_fetch_retry_plan(spark, data_dir, crawl):
    expected = []
    for url, fetches in group_by(crawl.fetches, lambda fetch: fetch.url).items():
        last_success_ts = max(
            (fetch.ts for fetch in fetches if fetch.page.is_complete), default=None
        )
        if failure_times := [
            fetch.ts
            for fetch in fetches
            if last_success_ts is None or fetch.ts > last_success_ts
        ]:
            expected.append(
                (
                    url,
                    last_success_ts,
                    failure_times[-1],
                    len(failure_times),
                    len(failure_times) < 50,
                    BASE_URL + url,
                )
            )
    assert_same_rows(queries.fetch_retry_plan(spark, data_dir), expected)
