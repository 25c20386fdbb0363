"""Write the archive as one gzipped JSON file per review, the layout used by single-machine crawlers.

``read_archives`` reads this layout directly. Prefer ``write_archives`` for large datasets.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    replace,
    struct,
    substring_index,
    to_json,
    url_decode,
)

from linernotes.errors import LinerNotesError
from linernotes.functions.keys import archive_key
from linernotes.operators.dedupe import latest_per_key
from linernotes.schemas import REVIEW_PAGES, Table
from linernotes.sources.files import Location
from linernotes.sources.gzip_lines import to_arrow_uri
from linernotes.sources.manifests import JSON_OPTIONS
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import publish_table

INVALID_NAME_QUARANTINE = Table(
    "quarantine", {"file_name": "string", **REVIEW_PAGES.columns}
)
MAX_NAME_BYTES = 255


def extract_file_name(file_path: Column | str) -> Column:
    """Extract the URL-decoded file name from a file URI reported by Spark."""
    return url_decode(
        replace(substring_index(file_path, "/", -1), lit("+"), lit("%2B"))
    )


def write_review_files(pages: DataFrame, folder: str) -> None:
    """Write the latest page for each archive key to ``<key>.json.gz`` in a new folder.

    Pages whose file name is too long or contains a null byte go to the folder's quarantine table.
    Task retries are idempotent because they rewrite the same files.
    """
    location = Location(pages.sparkSession, folder)
    if location.exists():
        raise LinerNotesError(f"{folder} exists already")
    uri = to_arrow_uri(location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            for name, record in zip(batch["file_name"], batch["record"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(
                        gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                    )
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    named_df = pages.withColumn(
        "file_name", concat(archive_key("url"), lit(".json.gz"))
    )
    is_valid_name = (octet_length("file_name") <= MAX_NAME_BYTES) & ~col(
        "file_name"
    ).contains("\0")
    record = (
        to_json(struct(*REVIEW_PAGES.columns), JSON_OPTIONS)
        .cast("binary")
        .alias("record")
    )
    with temporary_stage(pages.sparkSession) as stage:
        latest_df = stage(
            latest_per_key(named_df, ["file_name"], ["review_scrape_ts_utc", "url"])
        )
        written_df = (
            latest_df.filter(is_valid_name)
            .select("file_name", record)
            .mapInArrow(write_partition, "file_name string")
        )
        written_df.write.format("noop").mode("append").save()
        publish_table(folder, INVALID_NAME_QUARANTINE, latest_df.filter(~is_valid_name))
