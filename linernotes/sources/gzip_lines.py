"""A permissive Spark data source for gzipped text that returns every readable line plus a row per read error.

Spark's text reader either fails on a corrupt file or silently drops the remainder, and it skips empty files.
This source streams each file in chunks, so task memory is independent of file size, and it packs thousands
of small files into one partition. It reads through Arrow's file systems.
"""

from __future__ import annotations

import gzip
import json
import re
import sys
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from linernotes.sources.files import Location

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = "line binary, line_number bigint, loss string, file_path string"
BATCH_BYTES = 2 << 20
TASK_BYTES = 32 << 20
FILE_OPEN_COST_BYTES = 8 << 10
"""Estimated cost of opening a file, used when assigning files to partitions."""

_Line = tuple[bytes | None, int, str | None, str]
_ARROW_LINE_SCHEMA = pa.schema(
    dict(
        line=pa.binary(),
        line_number=pa.int64(),
        loss=pa.string(),
        file_path=pa.string(),
    )
)
_registered_sessions: WeakSet[SparkSession] = WeakSet()


def iter_file_lines(
    stream: BinaryIO, file_size: int, file_path: str
) -> Iterator[_Line]:
    """Yield one row per line. On a read error, the final row holds the reason in ``loss`` and any partial line."""
    line_parts = []
    line_number = 1
    loss = None if file_size else "empty file"
    try:
        with gzip.open(stream) as gzip_file:
            if gzip_file.peek(len(BOM_UTF8)).startswith(BOM_UTF8):
                gzip_file.read(len(BOM_UTF8))
            while chunk := gzip_file.read1():
                *terminated_parts, remainder = chunk.split(b"\n")
                for part in terminated_parts:
                    yield b"".join([*line_parts, part]), line_number, None, file_path
                    line_parts, line_number = [], line_number + 1
                line_parts.append(remainder)
    except EOFError:
        loss = "cut off"
    except (gzip.BadGzipFile, zlib.error):
        loss = "corrupt or not gzip"
    last_line = b"".join(line_parts)
    if loss and last_line.rstrip().endswith(b"}"):
        # The last line may be a complete record, so emit it separately to avoid masking the read error.
        yield last_line, line_number, None, file_path
        last_line, line_number = b"", line_number + 1
    if last_line or loss:
        yield last_line or None, line_number, loss, file_path


def iter_line_batches(lines: Iterable[_Line]) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches that exceed ``BATCH_BYTES`` by at most one line."""
    buffer, buffered_bytes = [], 0
    for line in lines:
        buffer.append(line)
        buffered_bytes += len(line[0] or b"") + len(line[-1])
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(
                list(map(list, zip(*buffer))), schema=_ARROW_LINE_SCHEMA
            )
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=_ARROW_LINE_SCHEMA)


class GzipLineReader(DataSourceReader):
    """Recursively reads files ending in ``suffix`` under ``folders``, skipping hidden and ``run=`` subdirectories."""

    def __init__(self, folders: Sequence[str], suffix: str, cores: int):
        self.folders = folders
        self.suffix = suffix
        self.cores = cores

    def _files(self, fs: FileSystem, entry: FileInfo) -> Iterator[FileInfo]:
        if entry.type == FileType.Directory:
            for child in sorted(
                fs.get_file_info(FileSelector(entry.path)), key=lambda child: child.path
            ):
                if child.is_file or not child.base_name.startswith(("_", ".", "run=")):
                    yield from self._files(fs, child)
        elif entry.path.endswith(self.suffix):
            yield entry

    def partitions(self) -> list[InputPartition]:
        files = []
        for folder in self.folders:
            fs, root = FileSystem.from_uri(folder)
            for entry in self._files(fs, fs.get_file_info(root)):
                files.append(
                    (
                        entry.path,
                        entry.size,
                        folder + quote(entry.path.removeprefix(root), safe="/="),
                    )
                )
        target_bytes = min(
            TASK_BYTES,
            sum(size + FILE_OPEN_COST_BYTES for _, size, _ in files) // self.cores + 1,
        )
        files_by_partition, assigned_bytes = {}, 0
        for file in files:
            files_by_partition.setdefault(assigned_bytes // target_bytes, []).append(
                file
            )
            assigned_bytes += file[1] + FILE_OPEN_COST_BYTES
        return [
            InputPartition(partition_files)
            for partition_files in files_by_partition.values() or [[]]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        def iter_partition_lines() -> Iterator[_Line]:
            fs, _ = FileSystem.from_uri(self.folders[0])
            for path, size, uri in partition.value:
                with fs.open_input_stream(path, compression=None) as stream:
                    yield from iter_file_lines(stream, size, uri)

        return iter_line_batches(iter_partition_lines())


class GzipLinesDataSource(DataSource):
    """The ``gzip_lines`` format. Takes the ``GzipLineReader`` arguments as options and returns ``LINE_SCHEMA`` rows."""

    @classmethod
    def name(cls) -> str:
        return "gzip_lines"

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema: object) -> GzipLineReader:
        return GzipLineReader(
            json.loads(self.options["folders"]),
            self.options["suffix"],
            int(self.options["cores"]),
        )


def to_arrow_uri(location: Location) -> str:
    """Return the Arrow-compatible URI of a file or directory."""
    return re.sub("^s3[an]:", "s3:", location.uri())


def can_stream(location: Location) -> bool:
    """Return whether Arrow can access a path. Some file systems and credentials are only available to Hadoop."""
    try:
        fs, path = FileSystem.from_uri(to_arrow_uri(location))
        return fs.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def read_gzip_lines(
    spark: SparkSession, paths: Sequence[str], suffix: str
) -> DataFrame:
    """Return lines and read errors for files ending in ``suffix``, given one or more directories or a single file."""
    if spark not in _registered_sessions:
        spark.dataSource.register(GzipLinesDataSource)
        _registered_sessions.add(spark)
    folders = json.dumps([to_arrow_uri(Location(spark, path)) for path in paths])
    cores = spark.sparkContext.defaultParallelism
    return spark.read.load(
        format=GzipLinesDataSource.name(), folders=folders, suffix=suffix, cores=cores
    )
