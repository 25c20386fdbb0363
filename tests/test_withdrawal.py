"""Test that withdrawn reviews are purged from every output file and other data is retained. All pages are synthetic."""

import gzip
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from linernotes.cli import main
from linernotes.errors import LinerNotesError
from linernotes.plans import load, withdrawal
from linernotes.schemas import REVIEW_PAGES
from linernotes.sources.archive import read_archives, write_archives
from linernotes.sources.warehouse import open_warehouse
from tests.support.pages import artist_credit, release, review_page
from tests.support.rows import (
    assert_same_rows,
    create_dataframe,
    to_tuples,
    create_warehouse,
)

SCRAPE_TS = datetime(2024, 1, 1, 12)
SHARED = artist_credit("Olm", "/artists/7-olm/")
ALONE = artist_credit("libel act", "/artists/8-libel/")
PAGES = {
    "/libel/": review_page(
        [release(title="libel one", labels=["libel tapes"])],
        [SHARED, ALONE],
        body="<p>libel",
    ),
    "/libel-draft/": "<p>libel that never loaded",
    "/fine/": review_page(artists=[SHARED]),
    "/broken/": "<p>Busy",
}


def urls(spark, *paths):
    return spark.createDataFrame([(path,) for path in paths], "url string")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return the directories of an archive and a warehouse in which every review has been replaced once by a merge."""
    archive_dir, warehouse_dir = (
        tmp_path_factory.mktemp(name) for name in ("archive", "warehouse")
    )
    write_archives(
        create_dataframe(
            spark, REVIEW_PAGES, [(url, SCRAPE_TS, html) for url, html in PAGES.items()]
        ),
        archive_dir,
    )
    load.build_warehouse(read_archives(spark, archive_dir), warehouse_dir)
    load.merge_warehouse(read_archives(spark, archive_dir), warehouse_dir)
    return archive_dir, warehouse_dir


def read_all_file_contents(directory):
    def read_file(path):
        if path.suffix == ".parquet":
            return pq.ParquetFile(path).read().to_pylist()
        return (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )

    return str([read_file(path) for path in directory.rglob("*") if path.is_file()])


def test_retried_withdrawal_purges_reviews_and_rebuild_does_not_restore_them(
    spark, folders, tmp_path, monkeypatch
):
    def fail_before_publish(
        source, draft, withdrawn, original_copy=withdrawal._copy_warehouse
    ):
        draft.publish = lambda: None
        original_copy(source, draft, withdrawn)
        raise InterruptedError

    withdrawn_df = urls(
        spark,
        "/libel/",
        "/libel/",
        "/libel-draft/",
        "/unknown/",
        "/FINE/",
        "/fine",
        None,
    )
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(withdrawal, "_copy_warehouse", fail_before_publish)
        withdrawal.withdraw_reviews(withdrawn_df, *folders, output_dir)
    with pytest.raises(FileNotFoundError, match="unfinished"):
        open_warehouse(spark, output_dir / "warehouse")
    with pytest.raises(LinerNotesError, match="folder of its own"):
        withdrawal.withdraw_reviews(urls(spark, "/fine/"), *folders, output_dir)
    summary_df = withdrawal.withdrawal_summary(
        withdrawal.withdraw_reviews(withdrawn_df, *folders, output_dir)
    )

    assert {row[0]: row[1:4] for row in to_tuples(summary_df)} == {
        **dict.fromkeys(open_warehouse(spark, folders[1]), (2, 1, 1)),
        "artist_review_map": (3, 2, 1),
        "archive": (4, 2, 2),
    }
    assert "libel" in read_all_file_contents(
        folders[1]
    ) and "libel" not in read_all_file_contents(output_dir)
    assert "Busy" in read_all_file_contents(output_dir / "warehouse")
    rebuilt_tables = load.build_warehouse(
        read_archives(spark, output_dir / "archive"), tmp_path / "rebuilt"
    )
    for name, df in open_warehouse(spark, output_dir / "warehouse").items():
        assert_same_rows(df, rebuilt_tables[name])

    (urls_file := tmp_path / "urls.txt").write_text("/libel/\n\n")
    options = {
        "urls": urls_file,
        "archive": output_dir / "archive",
        "warehouse": output_dir / "warehouse",
        "out": tmp_path / "again",
    }
    options["save"] = tmp_path / "summary"
    assert (
        main(["withdraw", *(f"--{name}={path}" for name, path in options.items())]) == 0
    )
    assert set(pq.read_table(tmp_path / "summary")["removed_rows"].to_pylist()) == {0}


def test_rejects_output_dir_containing_other_data(spark, folders):
    for output_dir in (folders[1], folders[1].parent):
        with pytest.raises(LinerNotesError, match="folder of its own"):
            withdrawal.withdraw_reviews(urls(spark, "/libel/"), *folders, output_dir)


def test_removes_orphan_rows_only_for_withdrawn_urls(spark):
    tombstone_ids = [
        "/a/-0",
        "/a/-12",
        "/a/-",
        "/a/-x",
        "/a/-1-2",
        "/a/",
        "/a/-1\n",
        "/A/-0",
    ]
    tables = create_warehouse(
        spark,
        artists=[(name, None, None) for name in ("only", "shared", "never credited")],
        artist_review_map=[
            ("/a/", "only"),
            ("/a/", "shared"),
            ("/orphan/", "shared"),
            ("/a/", "unknown"),
        ],
        tombstone_label_map=[(key, None) for key in tombstone_ids],
    )
    filtered_tables = withdrawal.exclude_reviews(
        tables, urls(spark, "/a/").toDF("withdrawn_url")
    )
    assert_same_rows(
        filtered_tables["artists"].select("artist_id"),
        [("shared",), ("never credited",)],
    )
    assert_same_rows(filtered_tables["artist_review_map"], [("/orphan/", "shared")])
    assert_same_rows(
        filtered_tables["tombstone_label_map"],
        [(key, None) for key in tombstone_ids[2:]],
    )
