"""Tests that the warehouse storage layout avoids shuffles in views and full scans in lookups and key checks."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linernotes.operators import lookups, spot_checks, views
from linernotes.operators.changes import find_affected_reviews
from linernotes.operators.normalize import normalize
from linernotes.operators.records import parse_reviews
from linernotes.plans import load, maintenance
from linernotes.plans.checks import select_recently_affected_rows
from linernotes.queries import get_equivalent_sql
from linernotes.schemas import REVIEW_PAGES, SPOT_CHECKS, WAREHOUSE_TABLES
from linernotes.sources import layout
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.tables import read_table
from linernotes.sources.warehouse import open_warehouse, write_warehouse
from linernotes.streaming import ledgers
from linernotes.streaming.batches import read_stream
from linernotes.streaming.warehouse import start_warehouse_upsert
from tests.support.pages import artist_credit, review_page
from tests.support.plans import count_scanned_rows, count_shuffles_per_scan
from tests.support.rows import (
    assert_same_rows,
    create_dataframe,
    to_tuples,
    create_warehouse,
)

SCRAPE_TS = datetime(2024, 1, 1, 12)
REVIEWS, ROWS_PER_GROUP = 200_000, 4_000


@pytest.fixture(autouse=True)
def plain_plans(configure):
    configure({"spark.sql.adaptive.enabled": "false"})


def fetches(spark, *review_ids):
    pages = [
        (
            f"/r/{n}/",
            SCRAPE_TS,
            review_page(artists=[artist_credit("New", f"/artists/{n}-act/")]),
        )
        for n in review_ids
    ]
    return create_dataframe(spark, REVIEW_PAGES, pages)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Write a synthetic warehouse whose tables each have 200,000 even-numbered keys in at least 50 row groups."""
    df = spark.range(0, 2 * REVIEWS, 2).selectExpr(
        "'/r/' || id || '/' AS review_url",
        "'/r/' || id || '/-0' AS review_tombstone_id",
        "id || '-act' AS artist_id",
        *(
            f"'text ' || id AS {name}"
            for name in ("body", "name", "title", "author", "genre", "label")
        ),
        *(
            f"0 AS {name}"
            for name in ("picker_index", "release_year", "score", "is_standard_review")
        ),
        *(
            f"NULL AS {name}"
            for name in ("pub_date", "artist_url", "best_new_music", "best_new_reissue")
        ),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "ROWS_PER_GROUP", ROWS_PER_GROUP)
        tables = {table.name: df for table in WAREHOUSE_TABLES}
        return write_warehouse(spark, tables, tmp_path_factory.mktemp("large"), REVIEWS)


@pytest.fixture(scope="module")
def copied(spark, data_dir, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "bucket_count", lambda spark, reviews: 3)
        return maintenance.copy_warehouse(
            spark, open_warehouse(spark, data_dir), tmp_path_factory.mktemp("a copy")
        )


def test_copy_preserves_distinct_rows_and_leaves_no_catalog_tables(
    spark, copied, crawl
):
    for name, df in copied.items():
        assert_same_rows(df, crawl.stored[name])
    assert not [table for table in spark.catalog.listTables(pattern="linernotes_*")]


def test_flat_view_does_not_shuffle_reviews_after_append_and_merge(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(layout, "REVIEWS_PER_BUCKET", 2)
    load.build_warehouse(fetches(spark, *range(5)), tmp_path)
    load.append_warehouse(fetches(spark, 4, 5, 6), tmp_path)
    flat_df = views.reviews_flat(
        load.merge_warehouse(fetches(spark, 0, 6, 7), tmp_path)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_shuffles_per_scan(flat_df, "reviews") == [0]
    assert_same_rows(
        flat_df.select("review_url", "artists"), [(f"/r/{n}/", "New") for n in range(8)]
    )


def test_bucketing_is_disabled_until_compaction_when_bucket_count_is_too_low(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "REVIEWS_PER_BUCKET", 2)
    assert write_warehouse(spark, create_warehouse(spark), tmp_path, 0).buckets == 1
    assert load.append_warehouse(fetches(spark, *range(18)), tmp_path).buckets == 0
    compacted = maintenance.compact_warehouse(spark, tmp_path)
    assert compacted.buckets == 10 and compacted["reviews"].count() == 18


def test_body_lookup_scans_one_parquet_page_across_fifty_row_groups(large):
    files = Path(large.version.root.path).glob("reviews/*/*.parquet")
    assert sum(pq.read_metadata(path).num_row_groups for path in files) >= 50
    result_df = spot_checks.lookup_body(large["reviews"], "/r/123456/")
    assert count_scanned_rows(result_df) <= layout.ROWS_PER_PAGE and to_tuples(
        result_df
    ) == [("/r/123456/", True, "text 123456")]


def test_spot_checks_scan_only_matching_parquet_pages(spark, large):
    checks_df = create_dataframe(
        spark,
        SPOT_CHECKS,
        [("/r/8/", 1, ["text 8"]), ("/r/9/", 1, []), ("/r/300000/", 1, ["other"])],
    )
    failures_df = spot_checks.find_spot_check_failures(
        lookups.prefilter_reviews(large, checks_df), checks_df
    )
    assert count_scanned_rows(failures_df) <= ROWS_PER_GROUP
    expected = [("/r/9/", "missing_review"), ("/r/300000/", "missing_snippet")]
    assert_same_rows(failures_df.select("url", "problem"), expected)


@pytest.mark.parametrize("table", WAREHOUSE_TABLES, ids=lambda table: table.name)
def test_lookup_scans_one_parquet_page_for_existing_key_and_none_for_missing_key(
    large, table
):
    format_key = {
        "review_url": "/r/{}/",
        "review_tombstone_id": "/r/{}/-0",
        "artist_id": "{}-act",
    }[table.key[0]].format
    result_df = lookups.find_rows(large, table.name, [format_key(31416)])
    assert count_scanned_rows(result_df) <= layout.ROWS_PER_PAGE and [
        row[0] for row in result_df.collect()
    ] == [format_key(31416)]
    assert (
        count_scanned_rows(lookups.find_rows(large, table.name, [format_key(31415)]))
        == 0
    )


def test_multi_key_lookup_scans_at_most_one_row_group_per_key(large):
    result_df = lookups.find_rows(
        large,
        "reviews",
        [f"/r/{review_id}/" for review_id in range(0, 2 * REVIEWS, 32_000)],
    )
    assert (
        count_scanned_rows(result_df) <= 13 * ROWS_PER_GROUP and result_df.count() == 13
    )


def test_small_append_checks_key_conflicts_without_full_scan(spark, large):
    # Only one of the 41 reviews already exists, so each table should scan at most one of its 50 row groups.
    incoming_df = fetches(spark, 5000, *range(1, 2 * REVIEWS, 10_000))
    with temporary_stage(spark) as stage:
        records_df = stage(parse_reviews(incoming_df))
        conflicts_df = load.find_key_conflicts(normalize(records_df), large)
        assert count_scanned_rows(conflicts_df) <= 7 * ROWS_PER_GROUP
        assert [row.url for row in conflicts_df.collect()] == ["/r/5000/"]
        new_artists_df = load.build_insert_rows(
            records_df, large.version, load.DEFAULT_PROFILE
        )["artists"]
        assert (
            count_scanned_rows(new_artists_df) <= ROWS_PER_GROUP
            and new_artists_df.count() == 40
        )

    appended = load.append_warehouse(incoming_df, large.version.root.path)
    result_df = lookups.find_rows(appended, "artists", ["10001-act", "5000-act"])
    assert count_scanned_rows(result_df) <= 2 * layout.ROWS_PER_PAGE
    assert_same_rows(result_df.select("name"), [("New",), ("text 5000",)])


def test_selects_rows_affected_by_small_load_without_full_scan(spark, large):
    appended = load.append_warehouse(
        fetches(spark, 7, 200_007), large.version.root.path
    )
    scanned_row_counts = []
    with temporary_stage(spark) as stage:

        def count_and_stage(df):
            scanned_row_counts.append(count_scanned_rows(df))
            return stage(df)

        affected_tables = select_recently_affected_rows(appended, stage=count_and_stage)
        assert {
            name: df.count() for name, df in affected_tables.items()
        } == dict.fromkeys(large, 2)
    assert sum(scanned_row_counts) < layout.ROWS_PER_PAGE


def test_flat_review_lookup_scans_one_parquet_page_per_table(spark, large):
    keys_df = create_dataframe(
        spark, SPOT_CHECKS, [("/r/88/", 1, []), ("/r/89/", 1, [])]
    )
    scanned_row_counts = []
    with temporary_stage(spark) as stage:
        result_df = lookups.flat_reviews(
            large,
            keys_df,
            lambda df: scanned_row_counts.append(count_scanned_rows(df)) or stage(df),
        )
        assert (
            sum(scanned_row_counts) + count_scanned_rows(result_df)
            <= len(large) * layout.ROWS_PER_PAGE
        )
        assert to_tuples(result_df.select("review_url", "artists", "labels")) == [
            ("/r/88/", "text 88", "text 88")
        ]


def test_finds_reviews_affected_by_merge_without_full_scan(spark, large):
    before = open_warehouse(spark, large.version.root.path)
    scanned_row_counts = []
    merged = load.merge_warehouse(fetches(spark, 600), large.version.root.path)
    with temporary_stage(spark) as stage:
        urls_df = find_affected_reviews(
            before,
            merged,
            lambda df: scanned_row_counts.append(count_scanned_rows(df)) or stage(df),
        )
        assert (
            to_tuples(urls_df) == [("/r/600/",)]
            and sum(scanned_row_counts) < 2 * layout.ROWS_PER_PAGE
        )


def test_key_filter_avoids_table_shuffle_above_key_list_limit(spark, large):
    keys_df = spark.range(0, 2 * REVIEWS, 100).selectExpr(
        "'/r/' || id || '/' AS review_url"
    )
    filtered_df = large["reviews"].transform(
        lookups.make_key_filter(keys_df, "review_url")
    )
    assert count_shuffles_per_scan(filtered_df, "reviews") == [0]
    assert keys_df.subtract(filtered_df.select("review_url")).isEmpty()
    assert (
        lookups.MAX_LISTED_KEYS < keys_df.count() <= filtered_df.count() < REVIEWS / 10
    )


def test_stream_writes_bucketed_tables_and_rebuckets_on_full_compaction(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(layout, "REVIEWS_PER_BUCKET", 2)
    monkeypatch.setattr(ledgers, "RUNS_PER_TIER", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dir = str(tmp_path / "arriving")
    output_dir = str(tmp_path / "out")
    for review_ids, expected_buckets in [
        (range(3), 2),
        (range(2, 7), 4),
        (range(6, 8), 4),
    ]:
        scrape_ts_expr = (
            f"timestamp_ntz '2024-02-0{review_ids.stop}' AS review_scrape_ts_utc"
        )
        fetches(spark, *review_ids).selectExpr(
            "url", scrape_ts_expr, "html"
        ).write.parquet(input_dir, mode="append")
        start_warehouse_upsert(
            read_stream(spark, input_dir, REVIEW_PAGES), output_dir
        ).awaitTermination()
        warehouse = open_warehouse(spark, output_dir)
        flat_df = views.reviews_flat(warehouse)
        assert warehouse.buckets == expected_buckets and count_shuffles_per_scan(
            flat_df, "reviews"
        ) == [0]
    assert_same_rows(
        flat_df.select("review_url", "artists"), [(f"/r/{n}/", "New") for n in range(8)]
    )


def test_lookup_treats_keys_as_literals_and_matches_exactly(spark, tmp_path):
    keys = ["' OR '1' = '1", "%", "a\\", "${spark.master}", "", "/A/", "/a", "🎸"]
    warehouse = write_warehouse(
        spark,
        create_warehouse(spark, artists=[(key, None, None) for key in keys]),
        tmp_path,
        0,
    )
    for key in keys:
        assert to_tuples(lookups.find_rows(warehouse, "artists", [key, "/a/"])) == [
            (key, None, None)
        ]
    assert lookups.find_rows(warehouse, "artists", []).isEmpty()
    with pytest.raises(ValueError, match="no table"):
        lookups.find_rows(warehouse, "albums", ["x"])


@pytest.mark.parametrize("listed", [3, lookups.MAX_LISTED_KEYS])
def test_complete_reviews_matches_sql_regardless_of_key_list_limit(
    spark, data_dir, copied, duck, monkeypatch, listed
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", listed)
    result_df = lookups.complete_reviews(
        copied, read_table(spark, data_dir, SPOT_CHECKS)
    )
    assert_same_rows(
        result_df, duck.sql(get_equivalent_sql("keyed_warehouse")).fetchall()
    )
