"""Test output directories, manifests and archives. All corrupt files used here are synthetic."""

import gzip
import json
import tracemalloc
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from linernotes.errors import BadInputError, ConcurrentWriteError, LinerNotesError
from linernotes.plans.archiving import (
    DAMAGED_LINES,
    salvage_archive,
    build_salvage_report,
)
from linernotes.schemas import GENRE_REVIEW_MAP, PAGE_MANIFESTS, REVIEW_PAGES
from linernotes.sources import scratch
from linernotes.sources.archive import (
    add_archives,
    archived_keys,
    read_archives,
    write_archives,
)
from linernotes.sources.gzip_lines import GzipLineReader
from linernotes.sources.manifests import read_manifests, write_manifests
from linernotes.sources.review_files import extract_file_name
from linernotes.sources.versions import Version, publish_table
from linernotes.sources.warehouse import open_warehouse
from tests.support.rows import assert_same_rows, create_dataframe, to_tuples, write_rows

TABLE = GENRE_REVIEW_MAP
SCRAPE_TS = datetime(2024, 3, 10, 2, 30, 0, 120001)


def test_run_is_not_visible_until_published(spark, tmp_path):
    write_rows(tmp_path / f"{TABLE.name}.parquet", TABLE, [("loose", None)])
    draft = Version.latest(spark, tmp_path).draft()
    draft.write(TABLE, create_dataframe(spark, TABLE, [("new", None)]))

    assert_same_rows(Version.latest(spark, tmp_path).read(TABLE), [("loose", None, 0)])
    draft.publish(source="test")
    assert_same_rows(
        Version.latest(spark, tmp_path).read(TABLE),
        [("loose", None, 0), ("new", None, 1)],
    )
    assert Version.latest(spark, tmp_path).notes == {"source": "test"}


def test_overwrite_retains_old_files_for_existing_readers(spark, tmp_path):
    old_df = publish_table(
        tmp_path, TABLE, create_dataframe(spark, TABLE, [("old", None)])
    )
    new_df = publish_table(tmp_path, TABLE, create_dataframe(spark, TABLE, []))

    assert (to_tuples(old_df), to_tuples(new_df)) == ([("old", None)], [])
    (retired_dir,) = Version.latest(spark, tmp_path).retired_folders()
    assert "run=00000001" in retired_dir


def test_second_concurrent_publish_is_rejected(spark, tmp_path):
    first, second = (Version.latest(spark, tmp_path).draft() for _ in range(2))
    first.publish()
    with pytest.raises(ConcurrentWriteError):
        second.publish()


def test_temporary_stage_writes_to_checkpoint_dir_and_cleans_up(spark):
    with scratch.temporary_stage(spark) as stage:
        staged_path = Path(
            stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_path.exists() and staged_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_path.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LinerNotesError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(cluster_session)


@pytest.mark.parametrize("read", [read_manifests, read_archives, open_warehouse])
def test_missing_directory_fails_fast(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "missing")


def test_unpublished_first_run_is_not_treated_as_empty_input(spark, tmp_path):
    add_archives(
        Version.latest(spark, tmp_path).draft(),
        create_dataframe(spark, REVIEW_PAGES, [("/a/", SCRAPE_TS, "x")]),
        False,
    )
    with pytest.raises(FileNotFoundError, match="unfinished"):
        read_archives(spark, tmp_path)


def test_missing_table_is_not_treated_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="reviews"):
        open_warehouse(spark, tmp_path)["reviews"]


def make_manifest_json(page, urls, **json_options):
    return json.dumps(
        {"page_scrape_ts_utc": SCRAPE_TS.isoformat(), "page": page, "urls": urls},
        **json_options,
    )


def test_manifests_support_multiline_json_and_json_lines_and_append(spark, tmp_path):
    edge_case_urls = ["}\n{", None, '"é']
    (tmp_path / "1.json").write_text(
        "\n" + make_manifest_json(1, edge_case_urls, indent=4) + "\n"
    )
    (tmp_path / "2.json").write_text(
        f"{make_manifest_json(2, [])}\r\n{make_manifest_json(3, None)}\n\n  {make_manifest_json(4, ['/old/'])}"
    )
    (tmp_path / "notes.txt").write_text("not a manifest")
    appended_rows = [(SCRAPE_TS, 4, edge_case_urls), (datetime.min, 2, ["/x/"])]
    write_manifests(
        create_dataframe(spark, PAGE_MANIFESTS, appended_rows), tmp_path, append=True
    )

    assert_same_rows(
        read_manifests(spark, tmp_path),
        [
            (SCRAPE_TS, 1, edge_case_urls),
            (SCRAPE_TS, 2, []),
            (SCRAPE_TS, 3, None),
            (SCRAPE_TS, 4, edge_case_urls),
        ],
    )


FIRST = make_manifest_json(1, ["/a/"])
SECOND = make_manifest_json(2, [])
TRAILING_CONTENTS = ["\nrubbish", " rubbish", SECOND, SECOND[:30], "}"]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "{}",
        FIRST[:-1],
        make_manifest_json("one", []),
        *(FIRST + suffix for suffix in TRAILING_CONTENTS),
    ],
)
def test_corrupt_manifest_error_includes_file_name(spark, tmp_path, text):
    (tmp_path / "good é.json").write_text(SECOND)
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(PySparkException, match="bad.json"):
        read_manifests(spark, tmp_path).collect()


def test_archive_round_trip_is_lossless(spark, tmp_path):
    rows = [
        ("/a/", SCRAPE_TS, '<p class="x">\\\r\n\u2028\x00🎸</p>'),
        ("/b/", SCRAPE_TS, None),
        ("", SCRAPE_TS, ""),
    ]
    write_archives(
        create_dataframe(spark, REVIEW_PAGES, [("/replaced/", SCRAPE_TS, "x")]),
        tmp_path,
    )
    write_archives(create_dataframe(spark, REVIEW_PAGES, rows[:1]), tmp_path)
    write_archives(
        create_dataframe(spark, REVIEW_PAGES, rows[1:]), tmp_path, append=True
    )
    assert_same_rows(read_archives(spark, tmp_path).select(*REVIEW_PAGES.columns), rows)


@pytest.fixture
def damaged(tmp_path):
    line = json.dumps(
        {"url": "/a/", "review_scrape_ts_utc": "2024-01-01T00:00:00", "html": "é"}
    )
    files = {
        "good.json.gz": line,
        "bad.json.gz": f'{line[:60]}\n{line}\n{{"html": "x"}}',
        "other.gz": "rubbish",
    }
    (tmp_path / "archive").mkdir()
    for name, text in files.items():
        (tmp_path / "archive" / name).write_bytes(gzip.compress(text.encode()))
    return tmp_path / "archive"


def test_reads_single_archive_file(spark, damaged):
    assert to_tuples(
        read_archives(spark, damaged / "good.json.gz").select("url", "html")
    ) == [("/a/", "é")]


def test_corrupt_archive_error_includes_file_name(spark, damaged, tmp_path):
    with pytest.raises(PySparkException, match="bad.json.gz"):
        read_archives(spark, damaged).collect()
    with pytest.raises(BadInputError, match="bad.json.gz"):
        salvage_archive(spark, damaged, tmp_path / "out", strict=True)


def test_salvage_accounts_for_every_line(spark, damaged, tmp_path):
    salvaged = salvage_archive(spark, damaged, tmp_path / "out")
    valid_row = ("ok", "/a/", datetime(2024, 1, 1), 1)
    corrupt_row = ("damaged", None, None, None)
    assert_same_rows(
        build_salvage_report(salvaged), [valid_row, valid_row, corrupt_row, corrupt_row]
    )
    assert all(
        row.file_path.endswith("bad.json.gz")
        for row in salvaged.read(DAMAGED_LINES).collect()
    )


JSON_LINE = json.dumps(
    {"url": "/a/", "review_scrape_ts_utc": "2024-01-01T00:00:00", "html": "x"}
).encode()


@pytest.fixture(params=[True, False], ids=["through Arrow", "through Hadoop"])
def either_reader(request, monkeypatch):
    monkeypatch.setattr(
        "linernotes.sources.archive.can_stream", lambda location: request.param
    )


def test_both_readers_handle_encoding_and_gzip_edge_cases(
    spark, tmp_path, either_reader
):
    # Synthetic cases: a byte order mark with CRLF line endings, two gzip members, and an invalid UTF-8 byte.
    contents = {
        "marked": gzip.compress(b"\xef\xbb\xbf" + JSON_LINE + b"\r\n\r\n"),
        "joined": gzip.compress(JSON_LINE + b"\n")
        + gzip.compress(JSON_LINE.replace(b'"x"', b'"y"')),
        "garbled": gzip.compress(JSON_LINE.replace(b'"x"', b'"\xff"')),
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.json.gz").write_bytes(content)
    actual_df = read_archives(spark, tmp_path).selectExpr(
        r"regexp_extract(file_path, r'(\w+)\.json')", "html"
    )
    assert_same_rows(
        actual_df,
        [("marked", "x"), ("joined", "x"), ("joined", "y"), ("garbled", "\ufffd")],
    )


def test_salvages_large_truncated_file_in_bounded_memory_and_reports_corrupt_lines(
    spark, tmp_path, configure
):
    page = JSON_LINE.replace(b'"x"', b'"%b"' % (b"x" * 8000))
    (archive_dir := tmp_path / "archive").mkdir()
    gzip_bytes = gzip.compress(
        b"\n".join([page, b"rubbish", *[page] * 7999]), compresslevel=0
    )
    (archive_dir / "large.json.gz").write_bytes(gzip_bytes[:-100])
    (archive_dir / "empty.json.gz").touch()
    (archive_dir / "plain.json.gz").write_bytes(page)

    reader = GzipLineReader([archive_dir.as_uri()], ".json.gz", cores=1)
    tracemalloc.start()
    batch_sizes = [
        batch.nbytes
        for partition in reader.partitions()
        for batch in reader.read(partition)
    ]
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(batch_sizes) > len(gzip_bytes) > 8 * (peak_memory + max(batch_sizes))

    configure({"spark.sql.sources.binaryFile.maxLength": "1"})
    corrupt_df = salvage_archive(spark, archive_dir, tmp_path / "out").read(
        DAMAGED_LINES
    )
    assert read_archives(spark, tmp_path / "out").count() == 7999
    assert_same_rows(
        corrupt_df.select(
            extract_file_name("file_path"),
            "line_number",
            "loss",
            corrupt_df.damaged_line.substr(1, 7),
        ),
        [
            ("large.json.gz", 2, "not one whole record", "rubbish"),
            ("large.json.gz", 8001, "cut off", '{"url":'),
            ("empty.json.gz", 1, "empty file", None),
            ("plain.json.gz", 1, "corrupt or not gzip", None),
        ],
    )


def test_reads_each_unversioned_file_once_regardless_of_name_and_skips_hidden_dirs(
    spark, tmp_path
):
    names = [*map(str, range(40)), "https:__x", ".dot", "deep/er/é %20+"]
    for name in (*names, "_temporary/part"):
        (path := tmp_path / f"{name}.json.gz").parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(JSON_LINE))
    file_names_df = read_archives(spark, tmp_path).select(
        extract_file_name("file_path")
    )
    assert_same_rows(file_names_df, [(f"{Path(name).name}.json.gz",) for name in names])
    assert (
        len(GzipLineReader([tmp_path.as_uri()], ".json.gz", cores=4).partitions()) == 4
    )


@pytest.mark.parametrize(
    ("content", "saved"),
    [
        (gzip.compress(JSON_LINE + JSON_LINE + b"\n" + JSON_LINE), 1),
        (gzip.compress(JSON_LINE + JSON_LINE[:30]), 0),
        (gzip.compress(b"\n".join([JSON_LINE] * 3), compresslevel=0)[:-20], 2),
        (gzip.compress(JSON_LINE)[:-4], 1),
        (JSON_LINE, 0),
        (b"", 0),
    ],
    ids=[
        "two on a line",
        "trailing half",
        "cut in a line",
        "cut in the checksum",
        "not gzip",
        "empty",
    ],
)
def test_corrupt_file_fails_read_and_is_reported_once_by_salvage(
    spark, tmp_path, either_reader, content, saved
):
    (archive_dir := tmp_path / "archive").mkdir()
    (archive_dir / "good.json.gz").write_bytes(gzip.compress(JSON_LINE + b"\n\n"))
    (archive_dir / "bad.json.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.json.gz"):
        read_archives(spark, archive_dir).collect()
    salvaged = salvage_archive(spark, archive_dir, tmp_path / "out")
    assert read_archives(spark, tmp_path / "out").count() == 1 + saved
    assert [
        row.file_path.endswith("bad.json.gz")
        for row in salvaged.read(DAMAGED_LINES).collect()
    ] == [True]


def test_empty_spark_output_is_not_treated_as_corrupt_manifest(spark, tmp_path):
    create_dataframe(spark, PAGE_MANIFESTS, []).write.json(str(tmp_path / "plain"))
    write_manifests(create_dataframe(spark, PAGE_MANIFESTS, []), tmp_path / "published")
    assert (
        read_manifests(spark, tmp_path / "plain")
        .union(read_manifests(spark, tmp_path / "published"))
        .isEmpty()
    )


def test_archived_keys_does_not_read_published_archive_files(spark, tmp_path):
    (tmp_path / "loose.json.gz").write_bytes(gzip.compress(JSON_LINE))
    write_archives(
        create_dataframe(spark, REVIEW_PAGES, [("/b/", SCRAPE_TS, "x")]),
        tmp_path,
        append=True,
    )
    for path in tmp_path.glob("archive/*/*.json.gz"):
        path.write_bytes(b"unreadable")
    assert_same_rows(
        archived_keys(Version.latest(spark, tmp_path)),
        [("/a/", datetime(2024, 1, 1)), ("/b/", SCRAPE_TS)],
    )
