"""Tests that compare the loading queries with a pure-Python reference implementation."""

from collections import Counter

import pytest

from linernotes.errors import KeyConflictWarning
from linernotes.queries import loading as queries
from linernotes.schemas import WAREHOUSE_TABLES
from tests.support.plain_crawl import group_by, get_review_url, page_rows, build_tables
from tests.support.rows import assert_same_rows

KEY_LENGTH = {table.name: len(table.key) for table in WAREHOUSE_TABLES}


@pytest.mark.parametrize("table", WAREHOUSE_TABLES, ids=lambda table: table.name)
def test_load_one_table(spark, data_dir, crawl, table):
    loaded_df = getattr(queries, f"load_{table.name}")(spark, data_dir)
    assert loaded_df.dtypes == list(table.columns.items())
    assert_same_rows(loaded_df, crawl.tables[table.name])


def test_build_warehouse(spark, data_dir, crawl):
    expected = [
        (
            name,
            len(rows),
            len({row[0] for row in rows}),
            sum(row.count(None) for row in rows),
        )
        for name, rows in crawl.tables.items()
    ]
    view_and_quarantine_counts = {
        "reviews_flat": len(crawl.records),
        "standard_reviews_flat": sum(
            record.is_standard for record in crawl.records.values()
        ),
        "quarantine": len(crawl.latest) - len(crawl.records),
    }
    expected += [
        (name, count, count, None) for name, count in view_and_quarantine_counts.items()
    ]
    assert_same_rows(queries.build_warehouse(spark, data_dir), expected)
    assert_same_rows(spark.sql("SELECT * FROM tombstones"), crawl.tables["tombstones"])


def test_append_warehouse(spark, data_dir, crawl):
    existing_keys = {
        (name, row[: KEY_LENGTH[name]])
        for name, rows in crawl.stored.items()
        for row in rows
    }

    def key_exists(name, row):
        return (name, row[: KEY_LENGTH[name]]) in existing_keys

    accepted_records = {
        url: record
        for url, record in crawl.records.items()
        if not any(
            name != "artists" and key_exists(name, row)
            for name, row in page_rows(url, record)
        )
    }
    expected = []
    for name, rows in build_tables(accepted_records).items():
        existing_count = len(crawl.stored[name])
        inserted_count = sum(not key_exists(name, row) for row in rows)
        expected.append(
            (
                name,
                existing_count,
                len(crawl.tables[name]),
                inserted_count,
                existing_count + inserted_count,
            )
        )
    assert len(accepted_records) < len(crawl.records)
    assert_same_rows(queries.append_warehouse(spark, data_dir), expected)


def test_merge_refetched_reviews(spark, data_dir, crawl):
    merged = {
        name: [row for row in rows if get_review_url(name, row) not in crawl.records]
        + crawl.tables[name]
        for name, rows in crawl.stored.items()
    }
    counts = {name: Counter(row[0] for row in rows) for name, rows in merged.items()}
    releases_by_url = group_by(merged["tombstones"], lambda row: row[1])
    existing_urls = {row[0] for row in crawl.stored["reviews"]}
    expected = [
        (
            url,
            (
                "kept"
                if url not in crawl.records
                else "replaced" if url in existing_urls else "inserted"
            ),
            is_standard,
            None if body is None else len(body),
            max(
                (row[4] for row in releases_by_url[url] if row[4] is not None),
                default=None,
            ),
            len(releases_by_url[url]),
            *(
                counts[f"{entity}_review_map"][url]
                for entity in ("artist", "author", "genre")
            ),
            *(
                sum(
                    counts[f"tombstone_{entity}_map"][row[0]]
                    for row in releases_by_url[url]
                )
                for entity in ("label", "release_year")
            ),
        )
        for url, is_standard, _, body in merged["reviews"]
    ]
    assert_same_rows(queries.merge_refetched_reviews(spark, data_dir), expected)


def test_insert_conflict_policies(spark, data_dir, crawl):
    seen_urls = {row[0] for row in crawl.stored["reviews"]}
    body_lengths = []
    existing_count = len(seen_urls)
    for fetch in crawl.sound:
        body_lengths.append(None if fetch.url in seen_urls else len(fetch.record.body))
        seen_urls.add(fetch.url)
    outcomes = [
        ("raise", [], "failed"),
        ("ignore", [length for length in body_lengths if length], "ok"),
        ("warn", body_lengths[: body_lengths.index(None)], "warned"),
    ]
    expected = [
        (
            policy,
            len(body_lengths),
            body_lengths.count(None),
            len(inserted_lengths),
            sum(inserted_lengths),
            existing_count + len(inserted_lengths),
            outcome,
        )
        for policy, inserted_lengths, outcome in outcomes
    ]
    with pytest.warns(KeyConflictWarning, match="reviews"):
        assert_same_rows(queries.insert_conflict_policies(spark, data_dir), expected)
