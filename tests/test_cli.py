"""Test the CLI commands in the order a user would run them."""

from datetime import datetime

import pytest

from linernotes.cli import COMMANDS, main
from linernotes.schemas import LISTING_PAGES, REVIEW_PAGES, SPOT_CHECKS
from linernotes.sources.archive import write_archives
from linernotes.sources.warehouse import open_warehouse
from tests.support.pages import listing_page, review_page
from tests.support.rows import assert_same_rows, create_dataframe, to_tuples, write_rows

SCRAPE_TS = datetime(2024, 1, 1, 12)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_end_to_end_from_listings_to_sql(spark, run, tmp_path):
    listings_path = write_rows(
        tmp_path / "listings.parquet",
        LISTING_PAGES,
        [(1, SCRAPE_TS, listing_page(["/a/", "/b/"]))],
    )
    fetches_path = write_rows(
        tmp_path / "fetches.parquet", REVIEW_PAGES, [("/a/", SCRAPE_TS, review_page())]
    )
    checks_path = write_rows(
        tmp_path / "checks.parquet", SPOT_CHECKS, [("/a/", 2, ["It's very"])]
    )
    manifests_dir, archive_dir, warehouse_dir = (
        tmp_path / name for name in ("manifests", "archive", "warehouse")
    )
    site_path = tmp_path / "site.json"
    site_path.write_text('{"base_url": "https://other.example"}')

    run("collect", "--listings", listings_path, "--out", manifests_dir)
    plan_output = run(
        "plan",
        "--manifests",
        manifests_dir,
        "--archive",
        archive_dir,
        "--out",
        tmp_path / "todo",
        "--site",
        site_path,
    )
    run(
        "archive",
        "--manifests",
        manifests_dir,
        "--fetches",
        fetches_path,
        "--out",
        archive_dir,
        "--append",
        "--new-only",
    )
    run("build", "--archive", archive_dir, "--out", warehouse_dir, "--strict")
    run("spot-check", "--warehouse", warehouse_dir, "--checks", checks_path)
    run(
        "sql",
        "--warehouse",
        warehouse_dir,
        "SELECT artists, score FROM reviews_flat",
        "--save",
        tmp_path / "answer",
    )

    assert (
        "https://other.example/a/" in plan_output
        and "https://other.example/b/" in plan_output
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [("Olm", "8.4")]
    assert "The end." in run("lookup", "--warehouse", warehouse_dir, "/a/")
    assert "false" in run("lookup", "--warehouse", warehouse_dir, "' OR '1' = '1")
    assert "First Light" in run(
        "find", "--warehouse", warehouse_dir, "tombstones", "/a/-0", "/b/-0"
    )
    assert "Olm Tapes" in run("review", "--warehouse", warehouse_dir, "/a/", "/b/")
    assert "standard_reviews_flat" in run(
        "publish", "--warehouse", warehouse_dir, "--namespace", "from_the_command_line"
    )
    assert "/a/" in run("search", "--warehouse", warehouse_dir, "GOOD!")
    assert "Ana Reed" in run("query", "--data", warehouse_dir, "author_score_bias")


def test_failed_checks_exit_with_code_1(run, data_dir):
    assert "false" in run("test", "--warehouse", data_dir, exit_code=1)
    checks_path = f"{data_dir}/spot_checks.parquet"
    assert "missing_review" in run(
        "spot-check", "--warehouse", data_dir, "--checks", checks_path, exit_code=1
    )


def test_failures_command_reports_failing_rows_for_named_test(
    run, spark, data_dir, duck, tmp_path
):
    output_path = str(tmp_path / "rows")
    run(
        "failures",
        "--warehouse",
        data_dir,
        "tombstones.review_url.relationships",
        "--save",
        output_path,
        exit_code=1,
    )
    orphans = duck.sql(
        "SELECT * FROM tombstones ANTI JOIN reviews USING (review_url)"
    ).fetchall()
    assert_same_rows(spark.read.parquet(output_path), orphans)
    assert "row_count" in run(
        "failures",
        "--warehouse",
        data_dir,
        "genre_review_map.review_url+genre.unique",
        exit_code=1,
    )
    run("failures", "--warehouse", data_dir, "reviews_flat.review_url.unique")
    assert "reviews.body.not_null" in run(
        "failures", "--warehouse", data_dir, "nonsense", exit_code=2
    )


def test_invalid_input_exits_with_code_2(run, tmp_path):
    assert "does not exist" in run(
        "build", "--archive", tmp_path / "missing", "--out", tmp_path, exit_code=2
    )
    assert "no query" in run("query", "--data", tmp_path, "nonsense", exit_code=2)


def test_queries_are_listed_with_descriptions(run):
    assert "label_rankings" in (output := run("queries")) and "None" not in output


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_supports_help(command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])


def test_archive_and_quarantine_inspection_commands(spark, run, tmp_path):
    archive_dir = tmp_path / "archive"
    output_dir = tmp_path / "out"
    write_archives(
        create_dataframe(
            spark,
            REVIEW_PAGES,
            [("/a/", SCRAPE_TS, review_page()), ("/b/", SCRAPE_TS, "<h1>Busy</h1>")],
        ),
        archive_dir,
    )

    assert "content" in run(
        "validate", "--archive", archive_dir, "--out", output_dir, exit_code=1
    )
    assert "Busy" in run("quarantine", "--out", output_dir)
    assert "First Light" in run("page", "--archive", archive_dir, "/a")
    assert "ok" in run("salvage", "--archive", archive_dir, "--out", archive_dir)
    assert "run=00000001" in run("retired", "--out", archive_dir)


def test_append_merge_and_compact_on_streamed_warehouse(spark, run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    archive_dir = tmp_path / "archive"
    write_rows(
        tmp_path / "arriving" / "1.parquet",
        REVIEW_PAGES,
        [("/a/", SCRAPE_TS, review_page())],
    )
    refetched_pages = [
        (url, SCRAPE_TS, review_page(genres=["Dub"])) for url in ("/a/", "/b/")
    ]
    write_archives(create_dataframe(spark, REVIEW_PAGES, refetched_pages), archive_dir)

    assert "/a/-0" in run(
        "stream-warehouse", "--fetches", tmp_path / "arriving", "--out", warehouse_dir
    )
    for command in ("append", "merge"):
        run(command, "--archive", archive_dir, "--warehouse", warehouse_dir)
    run("compact", "--warehouse", warehouse_dir)

    assert sorted(
        to_tuples(open_warehouse(spark, warehouse_dir)["genre_review_map"])
    ) == [("/a/", "Dub"), ("/b/", "Dub")]
