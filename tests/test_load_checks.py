"""Tests for incremental data quality checks, which validate only the rows affected by recent loads."""

from datetime import datetime

import pytest

from linernotes.cli import main
from linernotes.errors import DataQualityError
from linernotes.operators import lookups
from linernotes.operators.quality import DATA_TESTS
from linernotes.plans import checks, load, maintenance
from linernotes.queries.loading import load_quality_report
from linernotes.schemas import REVIEW_PAGES, get_warehouse_table
from linernotes.sources.warehouse import open_warehouse, write_warehouse
from tests.support.pages import artist_credit, review_page
from tests.support.plain_crawl import get_review_url
from tests.support.rows import (
    assert_same_rows,
    create_dataframe,
    to_tuples,
    create_warehouse,
)

SCRAPE_TS = datetime(2024, 1, 1, 12)


def create_page_df(spark, url, artist_id):
    return create_dataframe(
        spark,
        REVIEW_PAGES,
        [
            (
                url,
                SCRAPE_TS,
                review_page(artists=[artist_credit("New", f"/artists/{artist_id}/")]),
            )
        ],
    )


def make_tombstone_row(tombstone_id, url):
    return tombstone_id, url, 0, "Title", 5.0, None, None


@pytest.mark.parametrize("listed", [0, lookups.MAX_LISTED_KEYS])
def test_extract_related_rows_adds_only_rows_with_same_key_and_parent_rows(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", listed)
    selected = {
        "tombstone_label_map": [("/a/-0", "Label"), ("/lost/-0", "Orphan")],
        "genre_review_map": [(None, "Keyless")],
        "artists": [("twice", "One", None)],
    }
    related = {
        "tombstones": [
            make_tombstone_row("/a/-0", "/a/"),
            make_tombstone_row("/a/-0", "/rival/"),
        ],
        "reviews": [
            ("/a/", True, SCRAPE_TS, "Body"),
            ("/a/", True, SCRAPE_TS, "Body"),
            ("/rival/", None, None, None),
        ],
        "artist_review_map": [("/rival/", "credited"), ("/a/", "unknown")],
        "artists": [("twice", "Other", None), ("credited", None, None)],
    }
    unrelated = {
        "tombstones": [make_tombstone_row("/b/-0", "/b/")],
        "reviews": [("/b/", None, None, None)],
        "artist_review_map": [("/b/", "credited")],
        "artists": [("apart", None, None)],
    }

    def union_tables(*datasets):
        return {
            name: [row for dataset in datasets for row in dataset.get(name, [])]
            for name in {*selected, *related}
        }

    extracted = lookups.extract_related_rows(
        create_warehouse(spark, **union_tables(selected, related, unrelated)),
        create_warehouse(spark, **selected),
    )
    for name, df in extracted.items():
        assert_same_rows(df, union_tables(selected, related).get(name, []))


def test_validated_load_fails_only_on_violations_in_affected_rows(spark, tmp_path):
    invalid_tables = create_warehouse(
        spark, artists=[("1-nameless", None, None)], genre_review_map=[("/lost/", None)]
    )
    write_warehouse(spark, invalid_tables, tmp_path, 0)
    with pytest.raises(DataQualityError, match="null_name at 1-nameless"):
        load.merge_warehouse(
            create_page_df(spark, "/a/", "1-nameless"), tmp_path, tested=True
        )
    assert open_warehouse(spark, tmp_path).version.number == 1

    loaded = load.append_warehouse(
        create_page_df(spark, "/b/", "2-act"), tmp_path, tested=True
    )
    assert (
        to_tuples(loaded["reviews"].select("review_url")) == [("/b/",)]
        and not loaded.has_unique_keys
    )
    assert [
        main(["test", "--warehouse", str(tmp_path), "--last", runs]) for runs in "120"
    ] == [0, 1, 2]


def test_unique_keys_flag_is_preserved_only_by_validated_loads_and_compaction(
    spark, tmp_path
):
    load.build_warehouse(create_page_df(spark, "/a/", "1-act"), tmp_path)
    merged = load.merge_warehouse(
        create_page_df(spark, "/a/", "2-act"), tmp_path, tested=True
    )
    assert merged.has_unique_keys
    assert to_tuples(
        checks.select_recently_affected_rows(merged, runs=2)["artist_review_map"]
    ) == [("/a/", "2-act")]
    assert maintenance.compact_warehouse(spark, tmp_path).has_unique_keys
    assert not load.merge_warehouse(
        create_page_df(spark, "/b/", "2-act"), tmp_path
    ).has_unique_keys


def test_load_quality_report(spark, data_dir, crawl):
    loaded = {
        name: [row for row in rows if get_review_url(name, row) in crawl.records]
        for name, rows in crawl.tables.items()
    }
    stored_artists = {row[0]: row for row in crawl.stored["artists"]}
    loaded["artists"] = [
        stored_artists.get(row[0], row) for row in crawl.tables["artists"]
    ]
    loaded["reviews_flat"] = loaded["reviews"]
    loaded["standard_reviews_flat"] = [row for row in loaded["reviews"] if row[1]]

    def count_failures(test):
        column_index = (
            0
            if test.table.endswith("flat")
            else list(get_warehouse_table(test.table).columns).index(test.column)
        )
        values = [row[column_index] for row in loaded[test.table]]
        if test.kind == "unique":
            return sum(values.count(value) > 1 for value in set(values))
        if test.kind == "not_null":
            return values.count(None)
        parent_keys = {row[0] for row in loaded[test.parent]}
        return sum(value not in parent_keys for value in values)

    expected = [
        (
            *test[:3],
            count_failures(test),
            not count_failures(test),
            len(loaded[test.table]),
        )
        for test in DATA_TESTS
    ]
    assert_same_rows(load_quality_report(spark, data_dir), expected)
