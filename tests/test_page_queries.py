"""Compare queries over fetched pages with row-by-row reference implementations in pure Python."""

import re
from collections import Counter
from itertools import groupby
from statistics import mean

from linernotes.queries import pages as queries
from linernotes.queries.warehouse import stale_reviews
from linernotes.schemas import WEB_PAGES
from tests.support import plain_graph
from tests.support.plain_crawl import group_by, get_review_url
from tests.support.plain_html import Document, artist_id
from tests.support.rows import assert_same_rows, read_rows, to_tuples


def get_artist_credits(crawl):
    return [
        (artist_id(*artist), *artist)
        for record in crawl.records.values()
        for artist in record.artists
    ]


def test_parse_reviews(spark, data_dir, crawl):
    expected = [(url, *record[:-1]) for url, record in crawl.records.items()]
    assert_same_rows(queries.parse_reviews(spark, data_dir), expected)


def test_validate_reviews(spark, data_dir, crawl):
    expected = [
        (url, rule, fetch.ts)
        for url, fetch in crawl.latest.items()
        for rule in fetch.broken
    ]
    assert len({rule for _, rule, _ in expected}) == 12
    assert_same_rows(queries.validate_reviews(spark, data_dir), expected)


def test_unreadable_values(spark, data_dir, crawl):
    rows = to_tuples(queries.unreadable_values(spark, data_dir))
    assert {row[0] for row in rows} == {"pub_date", "score", "release_years"}
    for field, pattern, page_count, url, raw_value in rows:
        assert (
            field in crawl.latest[url].broken
            and re.sub("[0-9]", "9", raw_value) == pattern
        )
        assert (
            0
            < page_count
            <= sum(field in fetch.broken for fetch in crawl.latest.values())
        )


def test_classify_reviews(spark, data_dir, crawl):
    expected = [
        (url, record.is_sunday, record.is_standard, record.reason)
        for url, record in crawl.records.items()
    ]
    assert len({row[-1] for row in expected}) == 7
    assert_same_rows(queries.classify_reviews(spark, data_dir), expected)


def test_genre_year_scores(spark, data_dir, crawl):
    standard_reviews = [
        record for record in crawl.records.values() if record.is_standard
    ]
    scores = [
        (genre, record.pub_date.year, record.releases[0].score)
        for record in standard_reviews
        for genre in record.genres
    ]
    groups = group_by(scores, lambda row: row[:2])
    expected = [
        (*key, len(rows), mean(row[2] for row in rows)) for key, rows in groups.items()
    ]
    assert_same_rows(queries.genre_year_scores(spark, data_dir), expected)


def test_artist_id_collisions(spark, data_dir, crawl):
    expected = []
    for key, credits in group_by(
        get_artist_credits(crawl), lambda credit: credit[0]
    ).items():
        names = Counter(name for _, name, _ in credits)
        links = {link for _, _, link in credits if link}
        if len(set(credits)) > 1:
            collision_type = "merged_links" if len(links) > 1 else "name_variants"
            expected.append(
                (
                    key,
                    collision_type,
                    len(links),
                    len(names),
                    len(credits),
                    max(sorted(names), key=names.get),
                )
            )
    assert_same_rows(queries.artist_id_collisions(spark, data_dir), expected)


def test_artist_identity_clusters(spark, data_dir, crawl):
    aliases = {credit[:2] for credit in get_artist_credits(crawl)}
    edges = [
        (alias, match_key)
        for alias in aliases
        for match_key in enumerate((alias[0], alias[1].lower()))
    ]
    clusters = plain_graph.connected_components(plain_graph.neighbours(edges), aliases)
    expected = [
        (*alias, min(cluster)[0], len({key for key, _ in cluster}), len(cluster))
        for alias, cluster in clusters.items()
    ]
    assert_same_rows(queries.artist_identity_clusters(spark, data_dir), expected)


def test_review_revision_history(spark, data_dir, crawl):
    def get_tracked_fields(fetch):
        return (
            [(release.title, release.score) for release in fetch.record.releases],
            fetch.record.genres,
            fetch.record.body,
        )

    expected = []
    for url, fetches in group_by(crawl.sound, lambda fetch: fetch.url).items():
        versions = [list(group) for _, group in groupby(fetches, get_tracked_fields)]
        end_times = [*(group[0].ts for group in versions[1:]), None]
        for version, (group, valid_to) in enumerate(zip(versions, end_times), 1):
            releases = group[0].record.releases
            body = group[0].record.body
            expected.append(
                (
                    url,
                    version,
                    group[0].ts,
                    valid_to,
                    len(group),
                    releases[0].score,
                    len(releases),
                    len(body),
                )
            )
    assert_same_rows(queries.review_revision_history(spark, data_dir), expected)


def test_markup_drift(spark, data_dir, crawl):
    fetches_with_content = [fetch for fetch in crawl.fetches if fetch.page.content]
    expected = []
    for month, fetches in group_by(
        fetches_with_content, lambda fetch: fetch.ts.date().replace(day=1)
    ).items():
        selectors_by_page = [
            [
                f"{n.tag}.{css_class}"
                for n in f.page.content.descendants()
                for css_class in n.classes
            ]
            for f in fetches
        ]
        page_counts = Counter(
            selector for selectors in selectors_by_page for selector in set(selectors)
        )
        element_counts = Counter(
            selector for selectors in selectors_by_page for selector in selectors
        )
        expected += [
            (month, name, element_counts[name], count, count / len(fetches))
            for name, count in page_counts.items()
        ]
    assert_same_rows(queries.markup_drift(spark, data_dir), expected)


def test_extract_other_layout(spark, data_dir):
    expected = []
    for page_id, _, html in read_rows(data_dir, WEB_PAGES):
        root = Document(html).root
        nav = root.first("nav")
        article = root.first("article")
        paragraphs = article.paragraphs() if article else []
        expected.append(
            (
                page_id,
                nav.links() if nav else [],
                len(paragraphs),
                article and "\n\n".join(paragraphs),
            )
        )
    assert_same_rows(queries.extract_other_layout(spark, data_dir), expected)


def test_stale_reviews(spark, data_dir, crawl):
    refetched_urls = {row[0] for row in crawl.stored["reviews"]} & crawl.records.keys()
    expected = []
    for name in crawl.stored.keys() - {"artists"}:
        loaded, stored = set(crawl.tables[name]), crawl.stored[name]
        added, removed = (
            Counter(get_review_url(name, row) for row in rows)
            for rows in (loaded - stored, stored - loaded)
        )
        expected += [
            (url, name, added[url], removed[url])
            for url in refetched_urls
            if added[url] or removed[url]
        ]
    assert_same_rows(stale_reviews(spark, data_dir), expected)
