"""Tests for the load jobs' guarantees on invalid input, failed runs and reruns."""

from datetime import datetime

import pytest

from linernotes.errors import (
    BadInputError,
    DataQualityError,
    KeyConflictError,
    KeyConflictWarning,
)
from linernotes.operators import lookups, normalize, quality, views
from linernotes.operators.stacking import union_by_position
from linernotes.plans import checks, load, maintenance
from linernotes.plans.insert import insert_rows
from linernotes.schemas import (
    ARTISTS,
    PARSED_FETCHES,
    REVIEW_PAGES,
    REVIEWS,
    WAREHOUSE_TABLES,
)
from linernotes.sources.archive import read_archives, write_archives
from linernotes.sources.versions import Version
from linernotes.sources.warehouse import (
    WRITTEN_REVIEWS,
    open_warehouse,
    write_warehouse,
)
from tests.support.pages import artist_credit, release, review_page
from tests.support.plain_crawl import build_tables
from tests.support.plain_html import Document, parse_review
from tests.support.plans import (
    list_plan_operators,
    count_shuffles_per_scan,
    task_totals,
)
from tests.support.rows import (
    assert_same_rows,
    create_dataframe,
    to_tuples,
    create_warehouse,
    write_rows,
)

SCRAPE_TS = datetime(2024, 1, 1, 12)
DOUBLE_ALBUM_PAGE = review_page(
    [release(), release(title="Second Light", labels=["Other"])], genres=["Jazz", "Dub"]
)
RENAMED_ARTIST_PAGE = review_page(artists=[artist_credit("The Olm", "/artists/7-olm/")])


def fetches(spark, **pages):
    return create_dataframe(
        spark,
        REVIEW_PAGES,
        [(f"/{name}/", SCRAPE_TS, html) for name, html in pages.items()],
    )


def build_expected_tables(**pages):
    return build_tables(
        {
            f"/{name}/": parse_review(Document(html).content)[0]
            for name, html in pages.items()
        }
    )


def assert_warehouse_equals(spark, warehouse_dir, expected):
    def union_as_json(tables):
        return union_by_position(
            df.selectExpr(f"'{name}'", "to_json(struct(*))")
            for name, df in tables.items()
        )

    assert_same_rows(
        union_as_json(open_warehouse(spark, warehouse_dir)),
        union_as_json(create_warehouse(spark, **expected)),
    )


@pytest.fixture
def stored(tmp_path):
    """Return the path of a plain Parquet warehouse containing the double album review at ``/a/``."""
    for table in WAREHOUSE_TABLES:
        write_rows(
            tmp_path / "stored" / f"{table.name}.parquet",
            table,
            build_expected_tables(a=DOUBLE_ALBUM_PAGE)[table.name],
        )
    return tmp_path / "stored"


def test_strict_build_error_reports_url_and_source_file(spark, tmp_path):
    write_archives(
        fetches(spark, good=review_page(), bad=review_page(authors=[])),
        tmp_path / "archive",
    )
    with pytest.raises(
        BadInputError, match=r"/bad/ in .*\.json\.gz breaks the rules: authors"
    ):
        load.build_warehouse(
            read_archives(spark, tmp_path / "archive"), tmp_path / "out", strict=True
        )


def test_strict_validation_error_reports_url(spark, tmp_path):
    with pytest.raises(BadInputError, match="/bad/ breaks the rules: content"):
        load.validate_pages(fetches(spark, bad=None), tmp_path, strict=True)


def test_build_publishes_nothing_when_quality_checks_fail(spark, stored, monkeypatch):
    original_genre_review_map = normalize.genre_review_map
    monkeypatch.setattr(
        normalize,
        "genre_review_map",
        lambda records: original_genre_review_map(records).union(
            original_genre_review_map(records)
        ),
    )
    with pytest.raises(
        DataQualityError, match="genre_review_map has a duplicate_key at /b/"
    ):
        load.build_warehouse(fetches(spark, b=review_page()), stored)
    assert_warehouse_equals(spark, stored, build_expected_tables(a=DOUBLE_ALBUM_PAGE))


def test_build_with_orphan_rows_reports_failed_test(spark, tmp_path, monkeypatch):
    original_artists_table = normalize.artists_table
    monkeypatch.setattr(
        normalize,
        "artists_table",
        lambda *args: original_artists_table(*args).filter("false"),
    )
    with pytest.raises(
        DataQualityError,
        match="artist_review_map.artist_id fails its relationships test",
    ):
        load.build_warehouse(fetches(spark, b=review_page()), tmp_path)


def test_views_assume_unique_keys_only_for_validated_version(spark, tmp_path):
    load.build_warehouse(fetches(spark, a=DOUBLE_ALBUM_PAGE, b=review_page()), tmp_path)
    warehouse = open_warehouse(spark, tmp_path)
    results_df = warehouse.version.read(checks.TEST_RESULTS).select(
        "table_name", "column_name", "test"
    )
    assert_same_rows(results_df, [test[:3] for test in quality.DATA_TESTS])

    optimized_df = views.reviews_flat(warehouse)
    fallback_df = views.reviews_flat(dict(warehouse))
    assert_same_rows(optimized_df, fallback_df)
    assert warehouse.has_unique_keys and not optimized_df.sameSemantics(fallback_df)

    draft = warehouse.version.draft()
    draft.write(REVIEWS, warehouse["reviews"])
    draft.publish()
    assert_same_rows(views.reviews_flat(open_warehouse(spark, tmp_path)), fallback_df)


def test_build_from_empty_input_empties_all_tables(spark, stored):
    load.build_warehouse(fetches(spark), stored)
    assert_warehouse_equals(spark, stored, {})


def test_append_rejects_existing_reviews_keeps_existing_artists_and_is_idempotent(
    spark, stored
):
    batch_df = fetches(spark, a=review_page(), b=RENAMED_ARTIST_PAGE, c="")
    with pytest.raises(KeyConflictError, match="/a/"):
        load.append_warehouse(batch_df.filter("html != ''"), stored, strict=True)
    assert {path.suffix for path in stored.iterdir()} == {".parquet"}

    quarantine_df = load.append_warehouse(batch_df, stored).version.read(
        load.PAGE_QUARANTINE
    )
    load.append_warehouse(batch_df, stored)

    assert_warehouse_equals(
        spark, stored, build_expected_tables(a=DOUBLE_ALBUM_PAGE, b=RENAMED_ARTIST_PAGE)
    )
    reasons = dict(to_tuples(quarantine_df.select("url", "broken_rules")))
    assert reasons.keys() == {"/a/", "/c/"} and "stored_in_reviews" in reasons["/a/"]


def test_append_above_key_list_limit_shares_page_scans(spark, stored, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 0)
    pages = {
        "a": DOUBLE_ALBUM_PAGE,
        **{f"new{i}": RENAMED_ARTIST_PAGE for i in range(199)},
    }
    with task_totals(spark) as metrics:
        appended = load.append_warehouse(fetches(spark, **pages), stored)
    assert metrics["rows_read"] < 32 * len(pages)
    assert appended["reviews"].filter("body IS NOT NULL").count() == len(pages)


@pytest.mark.parametrize(
    ("job", "passes"), [(load.append_warehouse, 28), (load.merge_warehouse, 16)]
)
def test_large_load_sizes_key_filters_without_extra_scan(
    spark, stored, monkeypatch, job, passes
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 0)
    pages = {f"new{i}": RENAMED_ARTIST_PAGE for i in range(200)}
    with task_totals(spark) as metrics:
        loaded = job(fetches(spark, **pages), stored)
    assert metrics["rows_read"] < passes * len(pages)
    assert (loaded["reviews"].count(), loaded["artists"].count()) == (len(pages) + 1, 1)


def test_load_finds_superseded_fetches_in_one_pass(spark, stored, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 0)
    pages = {f"new{i}": RENAMED_ARTIST_PAGE for i in range(200)}
    with task_totals(spark) as metrics:
        merged = load.merge_warehouse(
            fetches(spark, **pages).union(fetches(spark, new0=RENAMED_ARTIST_PAGE)),
            stored,
        )
    assert metrics["rows_read"] < 14 * len(pages)
    assert (merged["reviews"].count(), merged.version.notes[WRITTEN_REVIEWS]) == (
        len(pages) + 1,
        len(pages),
    )


def test_load_keeps_latest_fetch_with_duplicates_null_urls_and_null_timestamps(
    spark, stored, configure, many_partitions
):
    # Use single-row Arrow batches so that no fetch is deduplicated during parsing.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    later_ts = datetime(2024, 1, 2)
    other_rows = [
        ("/b/", SCRAPE_TS, DOUBLE_ALBUM_PAGE),
        ("/b/", later_ts, RENAMED_ARTIST_PAGE),
        ("/b/", None, None),
        ("/c/", SCRAPE_TS, RENAMED_ARTIST_PAGE),
    ]
    quarantined_rows = [
        ("/c/", later_ts, None),
        ("/d/", None, ""),
        ("", SCRAPE_TS, ""),
        (None, later_ts, ""),
    ]

    appended = load.append_warehouse(
        create_dataframe(
            spark,
            REVIEW_PAGES,
            [*other_rows, *quarantined_rows, (None, SCRAPE_TS, None)] * 2,
        ),
        stored,
    )

    assert_warehouse_equals(
        spark, stored, build_expected_tables(a=DOUBLE_ALBUM_PAGE, b=RENAMED_ARTIST_PAGE)
    )
    assert_same_rows(
        appended.version.read(load.PAGE_QUARANTINE).select(*REVIEW_PAGES.columns),
        quarantined_rows,
    )


@pytest.mark.parametrize("wanted", ["false", "url = '/absent/'"])
def test_merge_of_empty_input_leaves_tables_unchanged(spark, stored, tmp_path, wanted):
    path = write_rows(
        tmp_path / "fetches.parquet",
        REVIEW_PAGES,
        [("/a/", SCRAPE_TS, RENAMED_ARTIST_PAGE)],
    )
    merged = load.merge_warehouse(spark.read.parquet(path).filter(wanted), stored)
    assert_warehouse_equals(spark, stored, build_expected_tables(a=DOUBLE_ALBUM_PAGE))
    assert merged.version.notes[WRITTEN_REVIEWS] == 0


@pytest.mark.parametrize("count", [0, 2, 10**9])
def test_key_filter_has_no_false_negatives_with_inaccurate_count(
    spark, monkeypatch, count
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 1)
    key_rows = [(key, None, None) for key in ("a", "a", "", "é", None)]
    artists_df = create_dataframe(spark, ARTISTS, [*key_rows, ("other", None, None)])
    filtered_df = artists_df.transform(
        lookups.make_key_filter(
            create_dataframe(spark, ARTISTS, key_rows), "artist_id", count
        )
    )
    assert_same_rows(filtered_df.filter("artist_id != 'other'"), key_rows[:-1])


def test_append_without_valid_pages_records_no_incoming_keys(spark, stored):
    appended = load.append_warehouse(fetches(spark, c=None), stored)
    assert appended.version.read(load.INCOMING_KEY_COUNTS).isEmpty()
    assert_warehouse_equals(spark, stored, build_expected_tables(a=DOUBLE_ALBUM_PAGE))


@pytest.mark.parametrize("listed", [0, lookups.MAX_LISTED_KEYS])
def test_append_detects_key_conflicts_among_orphan_duplicate_and_null_rows(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", listed)
    orphans = {
        "genre_review_map": [
            ("/a/", "Jazz"),
            ("/a/", "Jazz"),
            ("/b/", None),
            ("/b/", "Folk"),
            (None, "Rock"),
        ],
        "tombstone_label_map": [("/a/-1", "Other"), ("/b/-1", "Other"), (None, None)],
    }
    write_warehouse(spark, create_warehouse(spark, **orphans), tmp_path, 0)
    batch_df = fetches(spark, a=DOUBLE_ALBUM_PAGE, b=review_page(), c=None)

    appended = load.append_warehouse(batch_df.union(batch_df), tmp_path)

    inserted = build_expected_tables(b=review_page())
    assert_warehouse_equals(
        spark,
        tmp_path,
        {name: [*rows, *orphans.get(name, [])] for name, rows in inserted.items()},
    )
    assert_same_rows(
        appended.version.read(load.PAGE_QUARANTINE).select("url", "broken_rules"),
        [
            ("/a/", ["stored_in_genre_review_map", "stored_in_tombstone_label_map"]),
            ("/c/", ["content"]),
        ],
    )
    incoming_counts = [
        (name, len(rows))
        for name, rows in build_expected_tables(
            a=DOUBLE_ALBUM_PAGE, b=review_page()
        ).items()
    ]
    assert_same_rows(
        appended.version.read(load.INCOMING_KEY_COUNTS).select(
            *load.INCOMING_KEY_COUNTS.columns
        ),
        incoming_counts,
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_count_table_rows_matches_normalized_tables_with_null_and_empty_values(
    spark, copies
):
    releases = [
        ("A", None, 1.0, ["x", None], None, None),
        None,
        ("B", [1999, None], None, None, None, None),
    ]
    array_cases = [
        ([("Olm", None), (None, None), None], ["Ann", None], [], releases),
        ([], None, None, None),
    ]
    rows = [
        (url, SCRAPE_TS, None, None, None, None, *arrays)
        for url in ("/a/", None)
        for arrays in array_cases
    ] * copies
    records_df = spark.createDataFrame(rows, PARSED_FETCHES.ddl).withColumnRenamed(
        "url", "review_url"
    )
    row_counts = [
        (name, df.count()) for name, df in normalize.normalize(records_df).items()
    ]
    assert_same_rows(
        normalize.count_table_rows(records_df),
        [(name, row_count) for name, row_count in row_counts if row_count],
    )


def test_merge_replaces_child_rows_is_idempotent_and_survives_compaction(spark, stored):
    expected = {
        **build_expected_tables(a=RENAMED_ARTIST_PAGE, b=RENAMED_ARTIST_PAGE),
        "artists": [("7-olm", "Olm", "/artists/7-olm/")],
    }
    for _ in range(2):
        load.merge_warehouse(
            fetches(spark, a=RENAMED_ARTIST_PAGE, b=RENAMED_ARTIST_PAGE, c=None), stored
        )
    assert_warehouse_equals(spark, stored, expected)

    compacted = maintenance.compact_warehouse(spark, stored)
    assert_warehouse_equals(spark, stored, expected)
    assert compacted.version.run_count("reviews") == 1
    assert compacted.version.read(load.PAGE_QUARANTINE).count() == 1


def test_merge_matches_replaced_labels_by_url_hash_and_keeps_malformed_ids(
    spark, tmp_path, configure
):
    replaced_rows = [("/a/-0", "Old"), ("/a/-0", "Old"), ("/a/-12", None)]
    retained_rows = [
        (None, "Old"),
        ("", ""),
        ("/a/", "Old"),
        ("/a/-x", "Old"),
        ("/a/-0-1", "Old"),
        ("/b/-0", None),
    ] * 2
    write_warehouse(
        spark,
        create_warehouse(spark, tombstone_label_map=replaced_rows + retained_rows),
        tmp_path,
        800_000,
    )
    merged = load.merge_warehouse(fetches(spark, a=DOUBLE_ALBUM_PAGE), tmp_path)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    labels_df = merged["tombstone_label_map"]

    assert_same_rows(
        labels_df,
        retained_rows
        + build_expected_tables(a=DOUBLE_ALBUM_PAGE)["tombstone_label_map"],
    )
    assert count_shuffles_per_scan(merged["reviews"], "reviews") == [0]
    sort_keys = [
        node.sortOrder().head().child()
        for node, _ in list_plan_operators(labels_df)
        if node.nodeName() == "Sort"
    ]
    assert [key.prettyName() for key in sort_keys] == ["xxhash64"] * 2


def test_repair_cascades_deletes_and_records_reasons(spark, tmp_path):
    tables = build_expected_tables(a=DOUBLE_ALBUM_PAGE)
    first, second = tables["tombstones"]
    invalid_tables = create_warehouse(
        spark,
        **{**tables, "tombstones": [first, first, (*second[:3], None, *second[4:])]},
    )

    repaired = maintenance.repair_warehouse(spark, invalid_tables, tmp_path)

    assert_same_rows(
        repaired.version.read(maintenance.REMOVED_ROWS).select(
            "table_name", "fault", "copies"
        ),
        [
            ("tombstones", "repeat", 1),
            ("tombstones", "incomplete", 1),
            ("tombstone_label_map", "orphan", 1),
            ("tombstone_release_year_map", "orphan", 1),
        ],
    )


def insert(spark, warehouse_dir, policy, *artist_ids, name="New"):
    rows = [
        (artist_id, name and f"{name} {index}", None, index)
        for index, artist_id in enumerate(artist_ids)
    ]
    insert_rows(
        spark.createDataFrame(rows, f"{ARTISTS.ddl}, arrival int"),
        warehouse_dir,
        ARTISTS,
        ["arrival"],
        policy,
    )
    return sorted(
        row.name for row in Version.latest(spark, warehouse_dir).read(ARTISTS).collect()
    )


def test_raise_policy_inserts_atomically(spark, stored):
    with pytest.raises(KeyConflictError, match="1 of 3 rows for artists"):
        insert(spark, stored, "raise", "x", "y", "x")
    assert insert(spark, stored, "raise", "x", "y") == ["New 0", "New 1", "Olm"]


def test_ignore_policy_skips_conflicts_but_rejects_nulls(spark, stored):
    with pytest.raises(DataQualityError):
        insert(spark, stored, "ignore", "x", name=None)
    assert insert(spark, stored, "ignore", "x", "7-olm", "x", "y") == [
        "New 0",
        "New 3",
        "Olm",
    ]


def test_warn_policy_stops_before_first_conflict(spark, stored):
    with pytest.warns(KeyConflictWarning, match="artists"):
        assert insert(spark, stored, "warn", "x", "y", "x", "z") == [
            "New 0",
            "New 1",
            "Olm",
        ]


def test_insert_rejects_unknown_policy_and_mismatched_columns(spark, stored):
    with pytest.raises(ValueError, match="on_conflict"):
        insert(spark, stored, "replace", "x")
    with pytest.raises(ValueError, match="columns"):
        insert_rows(
            create_dataframe(spark, ARTISTS, []).drop("name"),
            stored,
            ARTISTS,
            ["artist_id"],
        )
