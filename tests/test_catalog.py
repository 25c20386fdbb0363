"""Test what a new session can query from the catalog with SQL as a warehouse is published and loaded."""

import uuid
from datetime import datetime

import pytest
from linernotes.errors import LinerNotesError
from linernotes.plans import load, maintenance
from linernotes.plans.cataloguing import publish_catalog
from linernotes.queries import get_equivalent_sql
from linernotes.schemas import REVIEW_PAGES, WAREHOUSE_TABLES
from linernotes.sources import layout
from linernotes.sources.versions import Draft
from linernotes.sources.warehouse import open_warehouse, write_warehouse
from linernotes.streaming.batches import read_stream
from linernotes.streaming.warehouse import start_warehouse_upsert
from tests.support.pages import artist_credit, release, review_page
from tests.support.plain_crawl import build_tables
from tests.support.plain_html import Document, parse_review
from tests.support.rows import create_dataframe, to_tuples, create_warehouse, write_rows

VIEWS = ("reviews_flat", "standard_reviews_flat")


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def ask(spark, namespace):
    """Return a function that runs SQL against the test namespace in a new session, as an analyst would."""
    return lambda query: sorted(
        to_tuples(spark.newSession().sql(query.replace("FROM ", f"FROM {namespace}.")))
    )


def query_distinct_rows(duck, name):
    return duck.sql(
        get_equivalent_sql(name) if name in VIEWS else f"SELECT DISTINCT * FROM {name}"
    )


def make_page_row(url, score, artist="Olm", day=1):
    return (
        url,
        datetime(2024, 1, day),
        review_page([release(score=score)], [artist_credit(artist, "/artists/7-olm/")]),
    )


@pytest.fixture
def published(spark, tmp_path, namespace):
    """Publish a warehouse containing only the review ``/a/``, in a directory whose name needs quoting."""
    rows_by_table = build_tables(
        {"/a/": parse_review(Document(make_page_row("/a/", "1.0")[2]).content)[0]}
    )
    write_warehouse(
        spark,
        create_warehouse(spark, **rows_by_table),
        warehouse_dir := tmp_path / "the editor's token",
        1,
    )
    publish_catalog(spark, warehouse_dir, namespace)
    return warehouse_dir


def test_appends_merges_and_rebuilds_are_visible_without_republishing(
    spark, published, namespace, ask, monkeypatch
):
    scores_sql = "SELECT review_url, score FROM standard_reviews_flat"
    existing_session = spark.newSession()
    assert existing_session.table(f"{namespace}.reviews").count() == 1

    load.append_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/b/", "2.0")]), published
    )
    assert (
        ask(scores_sql) == [("/a/", 1.0), ("/b/", 2.0)]
        and existing_session.table(f"{namespace}.reviews").count() == 2
    )
    merge_result = load.merge_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/b/", "2.5")]), published
    )
    assert ask(scores_sql) == [
        ("/a/", 1.0),
        ("/b/", 2.5),
    ] and merge_result.version.run_numbers("reviews") == {1, 4}
    merge_result = load.merge_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/a/", "3.0")]), published
    )
    assert (
        ask("SELECT review_url, score FROM tombstones") == [("/a/", 3.0), ("/b/", 2.5)]
        and merge_result.buckets == 1
    )
    monkeypatch.setattr(layout, "REVIEWS_PER_BUCKET", 1)
    load.build_warehouse(
        create_dataframe(
            spark,
            REVIEW_PAGES,
            [make_page_row("/c/", "4.0"), make_page_row("/d/", "5.0")],
        ),
        published,
    )
    assert ask(scores_sql) == [("/c/", 4.0), ("/d/", 5.0)] and ask(
        f"{scores_sql} WHERE review_url = '/d/'"
    ) == [("/d/", 5.0)]


def test_streaming_upserts_are_visible_without_republishing(
    spark, tmp_path, namespace, ask
):
    write_warehouse(
        spark, create_warehouse(spark), warehouse_dir := str(tmp_path / "out"), 0
    )
    publish_catalog(spark, warehouse_dir, namespace)
    for day, artist_name in enumerate(["Olm", "The Olm"], 1):
        write_rows(
            tmp_path / "in" / f"{day}.parquet",
            REVIEW_PAGES,
            [make_page_row("/a/", f"{day}.0", artist_name, day)],
        )
        start_warehouse_upsert(
            read_stream(spark, tmp_path / "in", REVIEW_PAGES), warehouse_dir
        ).awaitTermination()
        assert ask("SELECT artists, score FROM reviews_flat") == [
            (artist_name, f"{day}.0")
        ]


@pytest.mark.parametrize("moment", ["before publishing", "among the names"])
def test_interrupted_load_is_not_visible_until_rerun(
    spark, published, ask, monkeypatch, moment
):
    def interrupt(*_, **__):
        raise InterruptedError

    def fail_once_on_alter_tombstones(
        query, original_sql=spark.sql, pending_failures=[interrupt]
    ):
        return (
            pending_failures.pop()()
            if pending_failures
            and query.startswith("ALTER")
            and ".tombstones " in query
            else original_sql(query)
        )

    new_pages_df = create_dataframe(spark, REVIEW_PAGES, [make_page_row("/b/", "2.0")])
    urls_sql = "SELECT review_url FROM reviews UNION ALL SELECT review_url FROM genre_review_map"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if moment == "before publishing":
            patch.setattr(Draft, "publish", interrupt)
        patch.setattr(spark, "sql", fail_once_on_alter_tombstones)
        load.append_warehouse(new_pages_df, published)
    assert ask(urls_sql) == [("/a/",)] * 2
    load.append_warehouse(new_pages_df, published)
    assert ask(urls_sql) == [("/a/",)] * 2 + [("/b/",)] * 2


def test_publishing_another_warehouse_replaces_only_warehouse_tables_and_views(
    spark, published, tmp_path, namespace, ask
):
    spark.sql(f"CREATE VIEW {namespace}.mine AS SELECT 'untouched'")
    for table in WAREHOUSE_TABLES:
        rows = [("/x/", "Dub")] if table.name == "genre_review_map" else []
        write_rows(tmp_path / "plain" / f"{table.name}.parquet", table, rows)
    for _ in range(2):
        publish_catalog(spark, tmp_path / "plain", namespace)
    load.append_warehouse(
        create_dataframe(spark, REVIEW_PAGES, [make_page_row("/y/", "2.0")]),
        tmp_path / "plain",
    )
    maintenance.compact_warehouse(spark, published)

    assert ask("SELECT * FROM genre_review_map") == [("/x/", "Dub"), ("/y/", "Rock")]
    assert (
        ask("SELECT * FROM mine") == [("untouched",)]
        and open_warehouse(spark, published)["reviews"].count() == 1
    )


def test_publish_preserves_managed_tables_and_rejects_sql_injection_in_namespace(
    spark, published, namespace, ask
):
    spark.sql(f"DROP VIEW {namespace}.reviews_flat")
    spark.range(1).write.saveAsTable(f"{namespace}.reviews_flat")
    with pytest.raises(LinerNotesError, match="managed table"):
        publish_catalog(spark, published, namespace)
    assert ask("SELECT * FROM reviews_flat") == [(0,)]
    with pytest.raises(ValueError, match="namespace"):
        publish_catalog(spark, published, "x; DROP TABLE y")
