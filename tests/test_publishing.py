"""Tests for profiling, exporting and compacting a warehouse, and for loading one from per-review files."""

import csv
import json
from datetime import datetime

import pytest

from linernotes.errors import DataQualityError
from linernotes.operators.profiles import (
    compute_cell_counts,
    changed_rows,
    deduplicate_and_add_views,
)
from linernotes.plans import export, maintenance
from linernotes.queries import get_equivalent_sql, loading, warehouse
from linernotes.schemas import REVIEW_PAGES, WAREHOUSE_TABLES
from linernotes.sources.versions import Version
from linernotes.sources.warehouse import write_warehouse
from tests.support.pages import release, review_page, wrap_in_page
from tests.support.plain_crawl import group_by
from tests.support.plans import task_totals
from tests.support.rows import assert_same_rows, to_tuples, create_warehouse, write_rows

TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120001)
EDGE_CASE_STRINGS = [
    None,
    "",
    " a, b ",
    '"',
    '""',
    '\\"',
    "\\",
    "\\N",
    "a\r\nb\rc\n",
    "#",
    "\x00🎸",
    "\ufeff",
]
VIEWS = ("reviews_flat", "standard_reviews_flat")
# Synthetic data covering duplicate IDs, null keys and strings, orphan rows and an empty table.
EDGE_CASE_TABLES = {
    "reviews": [
        ("/a/", True, TIMESTAMP, "a\nb"),
        ("/b/", None, None, ""),
        (None, True, TIMESTAMP, None),
    ]
    * 2,
    "artists": [
        ("1", "Olm", None),
        ("1", "The Olm", ""),
        ("2", None, None),
        (None, "Nobody", None),
    ],
    "tombstones": [
        ("/a/-0", "/a/", 0, "Light", 8.5, True, None),
        ("/a/-0", "/b/", 0, None, None, None, None),
        (None, None, None, "", 1.0, False, False),
    ],
    "artist_review_map": [
        ("/a/", "1"),
        ("/a/", "1"),
        ("/b/", "2"),
        ("/b/", None),
        ("/orphan/", "3"),
    ],
    "genre_review_map": [("/a/", "Dub"), ("/a/", None), (None, "Jazz")],
    "tombstone_label_map": [("/a/-0", "Other"), (None, None)],
    "tombstone_release_year_map": [("/a/-0", 1999), ("/a/-0", None)],
}


def test_failing_rows_match_quality_report(spark, data_dir, duck):
    rows_by_check = group_by(
        to_tuples(warehouse.failing_rows(spark, data_dir)), lambda row: row[0]
    )
    report = duck.sql(get_equivalent_sql("quality_report")).fetchall()
    expected_counts = {".".join(row[:3]): row[3] for row in report if row[3]}
    assert {name: len(rows) for name, rows in rows_by_check.items()} == expected_counts
    null_name_rows = [
        json.loads(row) for _, row in rows_by_check["artists.name.not_null"]
    ]
    assert_same_rows(
        null_name_rows, duck.sql("SELECT * FROM artists WHERE name IS NULL").fetchall()
    )


def test_exported_edge_case_values_round_trip_through_standard_csv_reader(
    spark, tmp_path
):
    reviews = [
        (f"/{i:02}/", None, TIMESTAMP, body) for i, body in enumerate(EDGE_CASE_STRINGS)
    ]
    published = export.export_dataset(
        create_warehouse(spark, reviews=reviews * 2), tmp_path
    )

    summary = {row[0]: row[1:] for row in export.summarize_export(published).collect()}
    char_count = sum(len(url) + len(body or "") for url, _, _, body in reviews)
    assert (
        summary.pop("reviews") == (12, 13, 1, 1, char_count, 0)
        and list(summary.values()) == [(0,) * 6] * 9
    )
    null_marker = json.loads(next(tmp_path.glob("reviews/*/_layout.json")).read_text())[
        "null"
    ]
    records = []
    for path in tmp_path.glob("reviews/*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [tuple(record.values()) for record in csv.DictReader(file)]
    assert null_marker == "\\NN"
    assert sorted(records) == [
        (url, null_marker, TIMESTAMP.isoformat(), null_marker if body is None else body)
        for url, *_, body in reviews
    ]


def test_lossy_export_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(export.CSV_OPTIONS, "ignoreLeadingWhiteSpace", "true")
    with pytest.raises(DataQualityError, match="2 rows of artists"):
        export.export_dataset(
            create_warehouse(spark, artists=[("1", " Olm", None)]), tmp_path
        )
    assert Version.latest(spark, tmp_path).number == 0


def test_export_summary_matches_files_without_reparsing_them(spark, tmp_path):
    tables = create_warehouse(spark, **EDGE_CASE_TABLES)
    published = export.export_dataset(tables, tmp_path)

    summary_df = export.summarize_export(published)

    assert all("/comparison/" in path for path in summary_df.inputFiles())
    expected_df = compute_cell_counts(
        {name: export.read_export(published, name) for name in (*tables, *VIEWS)}
    )
    assert summary_df.dtypes == [*expected_df.dtypes, ("changed_rows", "bigint")]
    assert_same_rows(summary_df, expected_df.selectExpr("*", "0"))


def test_export_deduplicates_child_tables_once_for_both_views(spark, tmp_path):
    genres = EDGE_CASE_TABLES["genre_review_map"] + [("/a/", "Dub")] * 1000
    tables = write_warehouse(
        spark,
        create_warehouse(spark, **EDGE_CASE_TABLES | {"genre_review_map": genres}),
        tmp_path,
        0,
    )

    with task_totals(spark) as metrics:
        published = export.export_dataset(tables, tmp_path / "export")

    assert metrics["rows_read"] < 3 * len(genres)
    for name, expected_df in deduplicate_and_add_views(tables).items():
        assert_same_rows(export.read_export(published, name), expected_df)


def test_export_picks_collision_free_null_marker_without_extra_scan(spark, tmp_path):
    # Synthetic strings that match or closely resemble a null marker.
    artists = [
        ("\\N", "\\NNN", None),
        (None, "\\NNNNN\n", " \\NNNNN"),
        ("\\NNNNNo", "", "\\NN"),
    ]
    genres = [(f"/{i}/", "\\N") for i in range(200)]
    rows_by_table = EDGE_CASE_TABLES | {"artists": artists, "genre_review_map": genres}
    tables = write_warehouse(
        spark, create_warehouse(spark, **rows_by_table), tmp_path, 0
    )

    with task_totals(spark) as metrics:
        published = export.export_dataset(tables, tmp_path / "export")

    # Rows are read once each for deduplication, staging and writing, and once per side of the comparison.
    assert metrics["rows_read"] < 6 * len(genres)
    null_markers = [
        json.loads(path.read_text())["null"]
        for path in tmp_path.glob("export/*/*/_layout.json")
    ]
    assert null_markers == ["\\NNNN"] * 10
    assert_same_rows(export.read_export(published, "artists"), artists)


def test_changed_rows_counts_removed_duplicates_and_added_rows(spark):
    before, after = (
        {"t": spark.createDataFrame([(n,) for n in values], "n int")}
        for values in ([1, 1, None], [1, None, 2])
    )
    assert_same_rows(changed_rows(before, after), [("t", 3, 2)])


def test_changed_rows_computes_cell_counts_on_after_side_including_duplicates(spark):
    before, after = (
        {
            "t": spark.createDataFrame(rows, "n int, text string"),
            "empty": spark.createDataFrame([], "text string"),
        }
        for rows in (
            [(1, "lost"), (None, "a\nb")],
            [(None, "a\nb"), (None, "a\nb"), (2, ""), (None, None)],
        )
    )
    comparison_df = changed_rows(before, after, with_cells=True)
    assert_same_rows(
        comparison_df, [("t", 2, 4, 4, 4, 1, 2, 6), ("empty", 0, 0, 0, 0, 0, 0, 0)]
    )
    assert_same_rows(
        comparison_df.drop("rows_before", "changed_rows"), compute_cell_counts(after)
    )


def test_compaction_and_summary_read_new_files_once(spark, tmp_path):
    genres = [(f"/{i}/", "Dub") for i in range(96)] + [("/a/", None), (None, "")] * 2
    write_warehouse(
        spark, create_warehouse(spark, genre_review_map=genres), tmp_path, 0
    )

    with task_totals(spark) as metrics:
        rows = to_tuples(
            maintenance.compaction_summary(
                maintenance.compact_warehouse(spark, tmp_path)
            )
        )

    # The old files are read twice: once for compaction and once for the comparison.
    assert 3 * len(genres) <= metrics["rows_read"] < 4 * len(genres)
    char_count = sum(len(cell or "") for row in genres for cell in row)
    summary = {row[0]: row[1:] for row in rows}
    assert summary.pop("genre_review_map") == (100, 100, 0, 4, char_count, 0, 1)
    assert list(summary.values()) == [(0, 0, 0, 0, 0, 0, 1)] * 7


def test_compaction_after_appends_and_merges(spark, tmp_path):
    for table in WAREHOUSE_TABLES:
        write_rows(
            tmp_path / f"{table.name}.parquet",
            table,
            [("/orphan/", None)] * (table.name == "genre_review_map"),
        )
    scores = {1: "1.0", 2: "2.5", 3: "9.9"}
    fetches = [
        ("/a/", datetime(2024, month, 1), review_page([release(score=score)]))
        for month, score in scores.items()
    ]
    write_rows(
        tmp_path / "review_pages.parquet",
        REVIEW_PAGES,
        [*fetches, ("/b/", datetime(2024, 5, 1), review_page())],
    )

    summary = {
        row.table_name: row
        for row in loading.compact_warehouse(spark, str(tmp_path)).collect()
    }

    assert len(summary) == 8 and {
        (row.changed_rows, row.runs_after) for row in summary.values()
    } == {(0, 1)}
    assert summary["genre_review_map"][1:-1] == (
        3,
        3,
        0,
        1,
        len("/orphan/") + 2 * len("/a/Rock"),
        0,
    )
    assert summary["tombstones"].score_sum == pytest.approx(2.5 + 8.4)


def test_load_review_files_reports_every_file(spark, tmp_path):
    page = wrap_in_page(review_page())
    body_chars = len("It's very good.\n\nThe end.")
    loadable_fetches = [
        ("/a", TIMESTAMP, page),
        ("/a/", TIMESTAMP, page),
        ("/a/", datetime.max, None),
        ("/é [1]/?x=*+%20", TIMESTAMP, page),
    ]
    invalid_filename_fetches = [
        (url, TIMESTAMP, page) for url in ("/" + "é" * 200, "/a\x00/")
    ]
    loadable_fetches += [
        (url, TIMESTAMP, page) for url in ("/", "https://other.example/")
    ]
    fetches = [
        *loadable_fetches,
        *invalid_filename_fetches,
        ("/unsound/", TIMESTAMP, review_page(date=None)),
    ]
    write_rows(tmp_path / "review_pages.parquet", REVIEW_PAGES, fetches)
    expected = [
        ("a.json.gz", "/a/", TIMESTAMP, True, body_chars, 7),
        ("é [1]__?x=*+%20.json.gz", "/é [1]/?x=*+%20", TIMESTAMP, True, body_chars, 7),
        (".json.gz", "/", TIMESTAMP, True, body_chars, 7),
        (
            "https:____other.example.json.gz",
            "https://other.example/",
            TIMESTAMP,
            True,
            body_chars,
            7,
        ),
        ("unsound.json.gz", "/unsound/", TIMESTAMP, False, None, 0),
    ]
    assert_same_rows(loading.load_review_files(spark, str(tmp_path)), expected)
