"""Read and write datasets in formats that Spark has no writer for: tasks write the files, and Spark writes an index.

A dataset is a folder with the files in ``data`` and a Parquet table in ``index``. Each task attempt writes
to unique file names and returns them as rows. Spark commits the rows of one attempt per task, and readers
open only the files in the index, so failed or retried tasks do not affect the result.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from linernotes.sources.files import Location

BUFFER_BYTES = 1 << 20
Batches = Iterator[pa.RecordBatch]


class DataFolder:
    """Task-side access to the ``data`` folder, on any file system that both Spark and Arrow support."""

    def __init__(self, uri: str):
        self.uri = re.sub("^s3[an]:", "s3:", uri)

    @contextmanager
    def create(self, file_index: int, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
        """Yield a unique file name and its output stream.

        Names sort by partition id and ``file_index``. The file stays hidden until it is fully written.
        """
        fs, folder = FileSystem.from_uri(self.uri)
        name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}{suffix}"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/.{name}", compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            yield name, stream
        fs.move(f"{folder}/.{name}", f"{folder}/{name}")

    def open(self, name: str) -> BinaryIO:
        fs, folder = FileSystem.from_uri(self.uri)
        return io.BufferedReader(fs.open_input_file(f"{folder}/{name}"), BUFFER_BYTES)


def _resolve_data_folder(spark: SparkSession, path: str) -> DataFolder:
    return DataFolder((Location(spark, path) / "data").uri())


def write_dataset(
    df: DataFrame,
    path: str,
    write_partition: Callable[[Batches, DataFolder], Batches],
    index_schema: str,
) -> None:
    """Write each partition with ``write_partition``, which yields ``index_schema`` rows. Never overwrites a dataset."""
    folder = _resolve_data_folder(df.sparkSession, path)
    df.mapInArrow(
        lambda batches: write_partition(batches, folder), index_schema
    ).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str, index_schema: str) -> DataFrame:
    return spark.read.schema(index_schema).parquet(f"{path}/index")


def read_dataset(
    index_df: DataFrame,
    path: str,
    read_file: Callable[[BinaryIO, dict], Batches],
    schema: str,
) -> DataFrame:
    """Call ``read_file`` on each ``file`` and its ``index_df`` row to produce ``schema`` rows, about one file per task."""
    folder = _resolve_data_folder(index_df.sparkSession, path)

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                with folder.open(entry["file"]) as stream:
                    yield from read_file(stream, entry)

    return index_df.repartitionByRange(max(index_df.count(), 1), "file").mapInArrow(
        read_files, schema
    )
