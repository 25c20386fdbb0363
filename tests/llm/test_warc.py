import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from linernotes.llm.task_files import read_index
from linernotes.llm.warc import INDEX_SCHEMA, read_warc, write_warc
from tests.llm import plain
from tests.llm.samples import prose, with_clashing_columns
from tests.support.rows import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SITE_PAGES = [
    (
        i,
        f"https://site.example/{i}",
        f"<nav>{prose(200, 'menu')}</nav><p>{prose(30, i)}",
    )
    for i in range(300)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = spark.createDataFrame(
        [*SITE_PAGES, (300, "https://copy.example/", SITE_PAGES[7][2])], PAGE_SCHEMA
    ).coalesce(2)
    write_warc(
        pages_df,
        str(path),
        datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
        file_bytes=130_000,
    )
    return path


def test_records_match_reference_with_broadcast_join_disabled(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = [(i, None, "x" * (i * i % 401)) for i in range(300)]
    first_id_by_html = {}
    expected = []
    for page_id, _, html in pages:
        is_revisit = (
            len(html) >= 100 and first_id_by_html.setdefault(html, page_id) < page_id
        )
        type_and_original_id = (
            ("revisit", first_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append((page_id, *type_and_original_id, len(html), plain.sha256(html)))
    write_warc(spark.createDataFrame(pages[::-1], PAGE_SCHEMA), str(tmp_path))
    assert_same_rows(read_warc(spark, str(tmp_path)).drop("url", "payload"), expected)


def test_revisits_and_edge_case_rows(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    huge = "WARC/1.1\r\n\r\n" + prose(300_000, 1)
    cases = [
        (5, "https://a.example/5", large, 3),
        (3, "https://a.example/3", large, None),
        (3, "https://a.example/3", large, None),
        (4, None, large, 3),
        (None, "https://a.example/none", large, None),
        (6, "", small, None),
        (7, "https://a.example/a b\r\nWARC-Type: é", small, None),
        (8, None, None, None),
        (9, None, "", None),
        (0, "https://a.example/0", huge, None),
        (10, "https://a.example/10", huge, 0),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA),
        "digest",
        "payload",
        "key",
    )
    write_warc(pages_df, str(tmp_path))
    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                len(payload),
                plain.sha256(payload),
                payload if original_id is None else None,
            )
        )
    records_df = read_warc(spark, str(tmp_path))
    assert_same_rows(records_df.drop("url"), expected)
    assert (
        records_df.filter("page_id = 7").first().url
        == "https://a.example/a%20b%0D%0AWARC-Type:%20%C3%A9"
    )


def test_each_record_is_a_zstd_frame_using_the_embedded_dictionary(spark, archive):
    index = read_index(spark, str(archive), INDEX_SCHEMA).collect()
    records = {}
    for entry in index:
        data = (archive / "data" / entry.file).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        records[entry.page_id] = decompressor.decompress(
            data[entry.offset :][: entry.length], allow_extra_data=False
        )
    assert records[7].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert (
        records[7].endswith(SITE_PAGES[7][2].encode() + b"\r\n\r\n")
        and b"WARC-Date: 2024-05-06T07:08:09Z" in records[7]
    )
    assert (
        records[7].split(b"\r\n")[2].replace(b"Record-ID", b"Refers-To") in records[300]
    )
    assert 3 * sum(entry.length for entry in index) < sum(
        len(zstandard.compress(record)) for record in records.values()
    )


def test_rolls_files_at_size_limit_and_ignores_unindexed_files(spark, tmp_path):
    write_warc(
        spark.createDataFrame(SITE_PAGES[:5], PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        file_bytes=1,
    )
    files = list((tmp_path / "data").iterdir())
    assert len(files) == 5
    (tmp_path / "data" / "from-a-lost-task.warc.zst").write_bytes(files[0].read_bytes())
    assert sorted(
        row.page_id for row in read_warc(spark, str(tmp_path)).collect()
    ) == list(range(5))


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_warc(spark.createDataFrame(SITE_PAGES[:1], PAGE_SCHEMA), str(tmp_path))
    (file,) = (tmp_path / "data").iterdir()
    file.write_bytes(file.read_bytes()[:-10])
    with pytest.raises(PythonException, match="cut off|the index lists"):
        read_warc(spark, str(tmp_path)).collect()


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException):
        write_warc(spark.createDataFrame([(1, None, None)], PAGE_SCHEMA), str(archive))


def test_empty_input(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
