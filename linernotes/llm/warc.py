"""Write and read web pages as dictionary-compressed WARC files.

Each record is compressed independently, so it can be fetched by its offset in the index. Content shared
across records, such as headers and site templates, goes in a Zstandard dictionary at the start of every
file. Payloads are deduplicated, and only pages that may have a duplicate payload are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, islice
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, sha2, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linernotes.llm.batches import ROW_OVERHEAD_BYTES, SLICE_BYTES, text_slices
from linernotes.llm.fitting import bounded_sample
from linernotes.llm.lookups import split_by_bloom_filter
from linernotes.llm.staging import workspace
from linernotes.llm.task_files import (
    Batches,
    DataFolder,
    read_dataset,
    read_index,
    write_dataset,
)
from linernotes.llm.warc_format import (
    to_zstd_dictionary,
    build_record,
    build_dictionary_frame,
    read_records,
)
from linernotes.operators.partitioning import skew_join
from linernotes.operators.stacking import union_by_name

INDEX_SCHEMA = "page_id long, url string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
SAMPLE_END_BYTES = 8192
"""Length sampled from each end of a page for dictionary training, since that is where template markup appears."""

MIN_SAMPLES = 64


def _prepare_payloads(pages: DataFrame) -> DataFrame:
    payloads = pages.selectExpr(
        "bigint(page_id)",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    return payloads.withColumn("digest", sha2("payload", 256))


def train_dictionary(
    pages: DataFrame, date: str, max_bytes: int = 110 << 10, max_records: int = 2000
) -> bytes:
    """Train a Zstandard dictionary of up to ``max_bytes`` on the records of at most ``max_records`` pages.

    Returns empty bytes if there are no pages.
    """
    head_and_tail = expr(
        f"left(html, {SAMPLE_END_BYTES}) || right(substr(html, {SAMPLE_END_BYTES} + 1), {SAMPLE_END_BYTES})"
    )
    sampled_keys = broadcast(
        bounded_sample(
            pages.select(xxhash64("page_id", "url").alias("key")), max_records
        )
    )
    sample = pages.select(
        "page_id", "url", "html", xxhash64("page_id", "url").alias("key")
    ).join(sampled_keys, "key")
    sample = _prepare_payloads(
        sample.withColumn("html", head_and_tail).dropDuplicates(["key"])
    )
    records = sorted(build_record(page, date) for page in sample.toArrow().to_pylist())
    if not records:
        return b""
    # Training fails with too few samples, so repeat the records to reach MIN_SAMPLES.
    return zstandard.train_dictionary(
        max_bytes, records * -(-MIN_SAMPLES // len(records)), k=256, d=8
    ).as_bytes()


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"") + ROW_OVERHEAD_BYTES
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _iter_pages(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_slice, payloads in text_slices(batch["payload"]):
            for page, payload in zip(
                batch[row_slice].drop_columns("payload").to_pylist(), payloads
            ):
                yield page | {"payload": payload}


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new dataset at ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the others as revisits of it. All records are dated ``captured_at``, which defaults to now.
    Files roll over once they reach ``file_bytes``. The index stores each record's file, offset and length.

    Null html becomes an empty payload, and pages are never truncated. A null or empty url is written as
    ``about:blank``; characters not allowed in a url are percent-encoded. A page with a null id is always
    a response and is never the target of a revisit. Duplicate rows produce duplicate records, all of them
    responses if they tie for the smallest id. Empty input produces a dataset with no WARC files. Other
    columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = train_dictionary(pages, date)
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_files(batches: Batches, folder: DataFolder) -> Iterator[dict]:
        compressor = zstandard.ZstdCompressor(
            compression_level, to_zstd_dictionary(dictionary), write_checksum=True
        )
        remaining_pages = _iter_pages(batches)
        file_numbers = count()
        while peeked := list(islice(remaining_pages, 1)):
            with folder.create(next(file_numbers), ".warc.zst") as (file_name, file):
                offset = file.write(build_dictionary_frame(dictionary))
                for page in chain(peeked, remaining_pages):
                    length = file.write(compressor.compress(build_record(page, date)))
                    yield dict(
                        zip(
                            index_schema.names,
                            (page["page_id"], page["url"], file_name, offset, length),
                        )
                    )
                    offset += length
                    if offset >= file_bytes:
                        break

    payloads = _prepare_payloads(pages)
    eligible = payloads.where(
        col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    original_col = F.min(struct("page_id", "url")).alias("original")
    digest_groups = eligible.groupBy("digest").agg(
        original_col, F.max("page_id").alias("last")
    )
    with workspace(pages.sparkSession) as stage:
        originals = stage(digest_groups.where("original.page_id < last").drop("last"))
        duplicate_hashes = originals.select(xxhash64("digest"))
        possible_duplicates, unique_pages = split_by_bloom_filter(
            payloads, xxhash64(payloads["digest"]), duplicate_hashes
        )
        records = union_by_name(
            skew_join(possible_duplicates, originals, "digest", "left"), unique_pages
        )
        records = records.withColumn(
            "original", expr("if(original.page_id < page_id, original, NULL)")
        )
        write_dataset(
            records,
            path,
            lambda batches, folder: _to_record_batches(
                write_files(batches, folder), index_schema
            ),
            INDEX_SCHEMA,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Parse a dataset's WARC files into one ``RECORD_SCHEMA`` row per record. Revisits have a null ``payload``.

    The read fails if a payload does not match its digest or a file's record count differs from the index.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(file: BinaryIO, entry: dict) -> Batches:
        record_count = 0
        for batch in _to_record_batches(read_records(file), schema):
            record_count += len(batch)
            yield batch
        if record_count != entry["count"]:
            raise ValueError(
                f"{entry['file']} has {record_count} records, but the index lists {entry['count']}"
            )

    return read_dataset(
        read_index(spark, path, INDEX_SCHEMA).groupBy("file").count(),
        path,
        read_file,
        RECORD_SCHEMA,
    )
