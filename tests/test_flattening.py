"""Test that materialized flat views match the live views after each load type and report exactly what changed."""

from datetime import datetime

import duckdb
import pytest

from linernotes.cli import main
from linernotes.errors import LinerNotesError
from linernotes.operators.views import FLAT_COLUMNS, with_views
from linernotes.plans import flattening, load, maintenance
from linernotes.queries import get_equivalent_sql, loading
from linernotes.schemas import REVIEW_PAGES, WAREHOUSE_TABLES
from linernotes.sources.versions import Draft, Version
from linernotes.sources.warehouse import open_warehouse, write_warehouse
from linernotes.streaming.batches import read_stream
from linernotes.streaming.warehouse import start_warehouse_upsert
from tests.support.pages import artist_credit, release, review_page
from tests.support.plain_crawl import get_review_url
from tests.support.plans import list_plan_operators
from tests.support.rows import (
    to_arrow_table,
    assert_same_rows,
    create_dataframe,
    to_tuples,
    create_warehouse,
    write_rows,
)

SCRAPE_TS = datetime(2024, 1, 1, 12)


def make_page_row(url, artist_id="1-act", name="Act", score="8.4", time=SCRAPE_TS):
    return (
        url,
        time,
        review_page(
            [release(score=score)], [artist_credit(name, f"/artists/{artist_id}/")]
        ),
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "flat")


@pytest.fixture
def refresh(spark, folder, out):
    """Return a function that refreshes the flat views, compares them to the live views and returns (is full refresh, changes)."""

    def run():
        previous_version_number = Version.latest(spark, out).number
        version = flattening.refresh_flat_views(spark, folder, out)
        live_views = with_views(open_warehouse(spark, folder))
        for name, df in flattening.read_flat_views(spark, out).items():
            assert df.dtypes == live_views[name].dtypes
            assert_same_rows(df, live_views[name])
        changes = flattening.get_flat_view_changes(
            version, previous_version_number
        ).collect()
        return version.notes["is_whole"], {
            url: columns if change_type == "changed" else change_type
            for url, change_type, columns, _ in changes
        }

    return run


def test_refresh_after_merge_matches_reference_sql(spark, data_dir, crawl, duck):
    merged_db = duckdb.connect()
    existing_artist_ids = {row[0] for row in crawl.stored["artists"]}
    for table in WAREHOUSE_TABLES:
        name = table.name
        retained_rows = [
            row
            for row in crawl.stored[name]
            if name == "artists" or get_review_url(name, row) not in crawl.records
        ]
        upserted_rows = [
            row
            for row in crawl.tables[name]
            if name != "artists" or row[0] not in existing_artist_ids
        ]
        merged_db.register(name, to_arrow_table(table, retained_rows + upserted_rows))
    old_rows, new_rows = (
        {row[0]: row for row in db.sql(get_equivalent_sql("reviews_flat")).fetchall()}
        for db in (duck, merged_db)
    )
    changes = {
        url: "changed" if url in old_rows else "added"
        for url, row in new_rows.items()
        if old_rows.get(url) != row
    }
    expected = [(*row, changes.get(url)) for url, row in new_rows.items()]
    assert {row[-1] for row in expected} == {None, "changed", "added"}
    assert_same_rows(
        loading.refresh_flat_views(spark, data_dir).select(*FLAT_COLUMNS, "change"),
        expected,
    )


def test_incremental_refresh_updates_reviews_linked_by_artist_or_release(
    spark, folder, refresh
):
    dirty_tables = create_warehouse(
        spark,
        reviews=[
            (url, True, SCRAPE_TS, "Body")
            for url in ("/orphan/", "/borrower/", "/apart/")
        ],
        tombstones=[
            (tombstone_id, url, 0, "Title", 5.0, None, None)
            for tombstone_id, url in [
                ("/orphan/-0", "/orphan/"),
                ("/b/-0", "/borrower/"),
                ("/apart/-0", "/apart/"),
            ]
        ],
        artist_review_map=[("/orphan/", "1-act")],
    )
    write_warehouse(spark, dirty_tables, folder, 3)
    assert refresh() == (True, {})
    load.append_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/a/")]), folder
    )
    load.merge_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/b/")]), folder
    )
    indirect_changes = {
        "/orphan/": ["artist_count", "artists"],
        "/borrower/": ["labels", "release_year", "first_release_year"],
    }
    assert refresh() == (False, {"/a/": "added", "/b/": "added", **indirect_changes})
    load.merge_warehouse(
        create_dataframe(
            spark, REVIEW_PAGES, [make_page_row("/a/", score="2"), make_page_row("/b/")]
        ),
        folder,
    )
    assert refresh() == (False, {"/a/": ["score", "first_score"]})


def test_rewritten_warehouse_triggers_full_refresh(spark, folder, refresh):
    load.build_warehouse(
        create_dataframe(
            spark, REVIEW_PAGES, [make_page_row("/a/"), make_page_row("/b/")]
        ),
        folder,
    )
    refresh()
    maintenance.compact_warehouse(spark, folder)
    assert refresh() == (True, {})
    write_warehouse(spark, create_warehouse(spark), folder, 0)
    assert refresh() == (True, {"/a/": "removed", "/b/": "removed"})


def test_streamed_removal_of_canonical_credit_renames_artist_in_other_reviews(
    spark, folder, refresh, tmp_path
):
    def run_stream(name, *fetches):
        write_rows(tmp_path / "arriving" / f"{name}.parquet", REVIEW_PAGES, fetches)
        start_warehouse_upsert(
            read_stream(spark, tmp_path / "arriving", REVIEW_PAGES), folder
        ).awaitTermination()

    run_stream(
        "first", make_page_row("/a/", name="Act"), make_page_row("/b/", name="The Act")
    )
    refresh()
    run_stream(
        "second", make_page_row("/a/", "2-other", "Other", time=datetime(2024, 2, 1))
    )
    assert refresh() == (False, {"/a/": ["artists"], "/b/": ["artists"]})


def test_cli_commands_interrupted_refresh_and_materialized_view_plan(
    spark, folder, out, monkeypatch, configure, capsys
):
    load.build_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/a/")]), folder
    )
    assert main(["flatten", "--warehouse", folder, "--out", out]) == 0
    assert flattening.refresh_flat_views(spark, folder, out).number == 1
    with pytest.raises(LinerNotesError, match="folder of their own"):
        flattening.refresh_flat_views(spark, folder, folder)

    load.merge_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/a/", score="2")]), folder
    )
    monkeypatch.delattr(Draft, "publish")
    with pytest.raises(AttributeError, match="publish"):
        flattening.refresh_flat_views(spark, folder, out)
    assert (
        main(
            [
                "flat-sql",
                "--flat",
                out,
                "SELECT artists || ' ' || score FROM standard_reviews_flat",
            ]
        )
        == 0
    )
    assert "Act 8.4" in capsys.readouterr().out
    assert (
        main(["flat-review", "--warehouse", folder, "/a/"]) == 0
        and "|2.0 " in capsys.readouterr().out
    )

    configure({"spark.sql.adaptive.enabled": "false"})
    scores_df = flattening.read_flat_views(spark, out)["standard_reviews_flat"].select(
        "score"
    )
    operator_names = " ".join(
        node.nodeName() for node, _ in list_plan_operators(scores_df)
    )
    assert (
        to_tuples(scores_df) == [(8.4,)]
        and operator_names.count("Scan") == 1
        and "Exchange" not in operator_names
    )
