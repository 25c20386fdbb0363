"""Read and write the page archive: gzipped JSON Lines with each review's URL, fetch time and HTML."""

from __future__ import annotations

import io
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, make_valid_utf8

from linernotes.concurrency import run_concurrently
from linernotes.functions.keys import archive_key
from linernotes.operators.stacking import union_by_position
from linernotes.schemas import REVIEW_PAGES, Table
from linernotes.sources.gzip_lines import (
    LINE_SCHEMA,
    can_stream,
    iter_file_lines,
    iter_line_batches,
    read_gzip_lines,
)
from linernotes.sources.manifests import JSON_OPTIONS, with_json_record
from linernotes.sources.versions import Draft, Version, extract_run_number

DATASET = "archive"
SUFFIX = ".json.gz"
ARCHIVED_KEYS = Table(
    "archived_keys", {name: REVIEW_PAGES.columns[name] for name in REVIEW_PAGES.key}
)

# Gzip files are not splittable, so cap the number of records per file.
RECORDS_PER_FILE = 20_000


def add_archives(
    draft: Draft, pages: DataFrame, append: bool, keys: DataFrame | None = None
) -> None:
    """Write pages and their key table as part of a run. Pass ``keys`` if it is cheaper to compute than ``pages``."""
    if not append:
        draft.forget_superseded(DATASET)
    writer = pages.select(*REVIEW_PAGES.columns).write.options(
        **JSON_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    run_concurrently(
        draft.spark,
        lambda: writer.json(
            draft.path_for(DATASET, replace=not append), compression="gzip"
        ),
        lambda: draft.write(
            ARCHIVED_KEYS, pages if keys is None else keys, replace=not append
        ),
    )


def write_archives(pages: DataFrame, archive_dir: str, append: bool = False) -> None:
    """Publish pages unchanged to an archive, overwriting its contents unless ``append`` is set."""
    draft = Version.latest(pages.sparkSession, archive_dir).draft()
    add_archives(draft, pages, append)
    draft.publish()


def _read_lines_via_hadoop(version: Version, paths: Sequence[str]) -> DataFrame:
    """Fallback for ``read_gzip_lines`` on Hadoop-only file systems. Each task holds one file in memory at a time."""

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files = (
            (path.as_py(), content.as_py())
            for batch in batches
            for path, content in zip(*batch.columns)
        )
        return iter_line_batches(
            line
            for path, data in files
            for line in iter_file_lines(io.BytesIO(data), len(data), path)
        )

    def read_binary_files(path: str) -> DataFrame:
        files = version.spark.read.load(
            path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
        )
        files = files.select("_metadata.file_path", "content")
        return (
            files.filter(extract_run_number("file_path") == 0)
            if path == version.root.path
            else files
        )

    files = union_by_position(map(read_binary_files, paths))
    return files.union(
        version.silent_files(DATASET, files).selectExpr("*", "X''")
    ).mapInArrow(decompress_batches, LINE_SCHEMA)


def _read_lines_permissive(version: Version, paths: Sequence[str]) -> DataFrame:
    if can_stream(version.root):
        return read_gzip_lines(version.spark, paths, SUFFIX)
    return _read_lines_via_hadoop(version, paths)


def _parse_records(
    version: Version, trusted_paths: Sequence[str], untrusted_paths: Sequence[str]
) -> DataFrame:
    """Parse the given runs and any unversioned files. Only ``trusted_paths`` use Spark's built-in text reader."""
    text_df = version.spark.read.load(
        list(trusted_paths),
        "text",
        "line string",
        pathGlobFilter=f"*{SUFFIX}",
        lineSep="\n",
    )
    lines = text_df.selectExpr(
        "line",
        "bigint(NULL) AS line_number",
        "string(NULL) AS loss",
        "_metadata.file_path",
    )
    if version.has_loose_files(DATASET) and version.root.exists():
        untrusted_paths = [*untrusted_paths, version.root.path]
    if untrusted_paths:
        lines = lines.union(
            _read_lines_permissive(version, untrusted_paths).withColumn(
                "line", expr("string(line)")
            )
        )
    lines = lines.withColumn("line", make_valid_utf8("line")).filter(
        r"loss IS NOT NULL OR line RLIKE r'\S'"
    )
    loss_reason = expr(
        "coalesce(loss, if(record IS NULL, 'not one whole record', NULL))"
    )
    parsed = with_json_record(lines, "line", REVIEW_PAGES).withColumn(
        "loss", loss_reason
    )
    damaged_line = expr("if(loss IS NULL, NULL, line) AS damaged_line")
    records = parsed.select(
        "record.*",
        "loss",
        "line_number",
        damaged_line,
        "file_path",
        extract_run_number("file_path"),
    )
    return version.without_superseded(records, DATASET, archive_key("url"))


def salvage_lines(version: Version) -> DataFrame:
    """Read the ``*.json.gz`` files permissively, returning one row per line with ``file_path`` and ``line_number``.

    If a line is not exactly one complete record, ``loss`` holds the reason and ``damaged_line`` the raw text.
    An empty, truncated or corrupt file yields its readable lines plus one such error row for the remainder.
    """
    return _parse_records(version, [], version.folders(DATASET))


def archived_pages(version: Version, except_runs: Collection[int] = ()) -> DataFrame:
    """Return the archived records. A corrupt line or file fails the job that reads it, reporting the file path.

    Files belonging to ``except_runs`` are not opened.
    """
    run_dirs = [
        run_dir
        for run_dir in version.folders(DATASET)
        if int(run_dir.rpartition("=")[2][:8]) not in except_runs
    ]
    url_or_error = expr(
        "if(loss IS NULL, url, raise_error('damaged archive record in ' || file_path || ': ' || loss))"
    )
    return (
        _parse_records(version, run_dirs, [])
        .withColumn("url", url_or_error)
        .drop("loss", "line_number", "damaged_line")
    )


def archived_keys(version: Version) -> DataFrame:
    """Return the URL and fetch time of every record. Only archive files written by other tools are scanned."""
    indexed_keys = version.without_superseded(
        version.read(ARCHIVED_KEYS), DATASET, archive_key("url")
    )
    unindexed_pages = archived_pages(
        version, except_runs=version.run_numbers(ARCHIVED_KEYS.name)
    )
    return indexed_keys.select(*ARCHIVED_KEYS.columns).union(
        unindexed_pages.select(*ARCHIVED_KEYS.columns)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``archived_pages`` for an archive directory or a single archive file. The path must exist."""
    return archived_pages(Version.latest(spark, path, must_exist=True))
