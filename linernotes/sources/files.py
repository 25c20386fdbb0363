"""File utilities that work on any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` in a single JVM round trip instead of one per file."""
    return (
        df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
        .mkString(" ")
        .split()
    )


class Location:
    """A file or directory path, resolved the same way as in Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, resolved against Spark's default file system and working directory."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the unescaped form of ``uri``, as expected by SQL and by reader and writer options."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus((self / pattern)._path)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last entry, in sort order, that matches a glob pattern, or None."""
        statuses = self._fs.globStatus((self / pattern)._path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Atomically create a file in this directory. Return False if it already exists."""
        temp_file = self / f".{uuid.uuid4().hex}.pending"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not target.exists() and self._fs.rename(temp_file._path, target._path)


class ScratchFolder(Location):
    """A new, uniquely named temporary directory. This is the only type of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
