"""Versioned output folders with atomic commits.

A job writes each dataset to a new subfolder and then commits by publishing a small version file
that lists the active subfolders::

    <root>/<dataset>/run=00000002-1f3a9c0b/part-*.parquet
    <root>/_versions/00000002.json

Readers use the latest version file, so they never see a partial run. An append lists the new
subfolder alongside the existing ones, and a replace lists only the new one. Data files are never
rewritten or deleted. Unversioned files that another tool wrote directly to the root are read as
run 0 until a job replaces them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, xxhash64

from linernotes.errors import ConcurrentWriteError
from linernotes.operators.partitioning import exclude_existing_keys
from linernotes.schemas import Table
from linernotes.sources.files import Location, list_input_files

RUN_COLUMN = "run"
_UNVERSIONED_RUN = "00000000"


def superseded_keys_table(scope: str) -> Table:
    """Return the table that stores the tombstones written by ``Draft.supersede`` for a scope."""
    return Table(f"superseded_{scope}", {"superseded_key": "string"})


def _has_only_uncommitted_runs(root: Location) -> bool:
    try:
        return not root.last_name("?*.*") and bool(root.last_name(f"*/{RUN_COLUMN}=*"))
    except IllegalArgumentException:
        # Hadoop cannot glob names containing a colon, and only unversioned files have such names.
        return False


def extract_run_number(path_col: str) -> Column:
    """Extract the ``run`` number from a file path column. Unversioned files are run 0."""
    return expr(
        rf"int('0' || regexp_extract({path_col}, r'/{RUN_COLUMN}=(\d+)-[^/]*/[^/]*$', 1)) AS {RUN_COLUMN}"
    )


class Version:
    """A snapshot of an output folder's datasets as of one run. Version 0 precedes the first run."""

    def __init__(
        self,
        root: Location,
        number: int,
        runs: dict[str, list[str]],
        notes: dict[str, Any],
    ):
        self.spark = root.spark
        self.root = root
        self.number = number
        self.runs = runs
        self.notes = notes

    @staticmethod
    def latest(spark: SparkSession, path: str, must_exist: bool = False) -> Version:
        """Return the latest published version.

        Set ``must_exist`` for inputs. It raises ``FileNotFoundError`` if the folder is missing or contains
        only an uncommitted first run, which would otherwise be read as an empty input.
        """
        root = Location(spark, path)
        log_dir = root / "_versions"
        if file_name := log_dir.last_name("[0-9]*.json"):
            return Version(root, **json.loads((log_dir / file_name).read_text()))
        if must_exist and not root.exists():
            raise FileNotFoundError(f"{path} does not exist")
        if must_exist and _has_only_uncommitted_runs(root):
            raise FileNotFoundError(f"{path} holds only an unfinished run")
        return Version(root, 0, {}, {})

    def draft(self) -> Draft:
        """Start the next run from this version."""
        return Draft(self.root, self.number + 1, dict(self.runs), dict(self.notes))

    def folders(self, dataset: str) -> list[str]:
        """Return the paths of a dataset's active run subfolders."""
        return [
            f"{self.root.path}/{dataset}/{RUN_COLUMN}={run}"
            for run in self.runs.get(dataset, ())
            if run != _UNVERSIONED_RUN
        ]

    def run_count(self, dataset: str) -> int:
        return len(self.folders(dataset))

    def run_numbers(self, dataset: str) -> set[int]:
        """Return the numbers of the runs that wrote a dataset's active subfolders."""
        return {
            int(run[:8])
            for run in self.runs.get(dataset, ())
            if run != _UNVERSIONED_RUN
        }

    def retired_folders(self) -> list[str]:
        """Return the subfolders of past runs that this version does not reference, as candidates for cleanup."""
        active_runs = {run for runs in self.runs.values() for run in runs}
        run_by_path = {
            path: path.rpartition("=")[2]
            for path in self.root.matches(f"*/{RUN_COLUMN}=*")
        }
        return [
            path
            for path, run in run_by_path.items()
            if run not in active_runs and int(run[:8]) <= self.number
        ]

    def has(self, table: Table) -> bool:
        """Return whether a Parquet dataset exists, even if it is empty."""
        return table.name in self.runs or (self.root / f"{table.name}.parquet").exists()

    def read(self, table: Table) -> DataFrame:
        """Read a Parquet dataset with each row's ``run`` number. A missing dataset is read as empty."""
        load = partial(self._load, "parquet", f"{table.ddl}, {RUN_COLUMN} string")
        unversioned_df = None
        if (
            self.has_loose_files(table.name)
            and (path := self.root / f"{table.name}.parquet").exists()
        ):
            unversioned_df = load([path.path])
        return self._with_runs(table.name, load, unversioned_df, list(table.columns))

    def read_files(
        self, dataset: str, ddl: str, file_format: str, **options: str
    ) -> DataFrame:
        """Like ``read``, but for any file format and with each row's ``file_path``. The root may be a single file."""
        load = partial(self._load, file_format, ddl, **options)
        unversioned_df = None
        if self.has_loose_files(dataset) and self.root.exists():
            unversioned_df = load([self.root.path], recursiveFileLookup="true")
            if (self.root / dataset).exists():
                unversioned_df = unversioned_df.filter(
                    ~col("_metadata.file_path").contains(f"/{dataset}/{RUN_COLUMN}=")
                )
        return self._with_runs(
            dataset, load, unversioned_df, ["*", "_metadata.file_path"]
        )

    def silent_files(self, dataset: str, df: DataFrame) -> DataFrame:
        """Return the ``file_path`` of each unversioned input file that contributes no rows to ``df``.

        This detects empty files, which Spark silently skips. Spark's own part files are excluded,
        because an empty part file is how Spark writes an empty result.
        """
        spark_output_pattern = re.compile(rf"/{dataset}/{RUN_COLUMN}=|/part-\d+-[^/]*$")
        unversioned_paths = pa.array(
            [
                path
                for path in list_input_files(df)
                if not spark_output_pattern.search(path)
            ],
            pa.string(),
        )
        files_df = self.spark.createDataFrame(
            pa.table({"file_path": unversioned_paths})
        )
        normalized_path = regexp_replace("file_path", ":/+", ":/").alias("file_path")
        return (
            files_df.select(normalized_path).subtract(df.select(normalized_path))
            if unversioned_paths
            else files_df.limit(0)
        )

    def without_superseded(
        self, df: DataFrame, scope: str, key: Column, *, by_hash: bool = False
    ) -> DataFrame:
        """Filter out rows whose ``key`` has a tombstone from a later run in the given scope.

        Set ``by_hash`` for computed keys. Sorting keys with a common prefix re-evaluates them on every
        comparison, which is avoided by putting their hash first in the join key. Leave it off for rows
        bucketed by the key, where it would add a shuffle.
        """
        tombstone_table = superseded_keys_table(scope)
        if not self.run_count(tombstone_table.name):
            return df
        tombstones_df = self.read(tombstone_table).withColumnRenamed(
            RUN_COLUMN, "superseded_by"
        )
        keys_match = key == col("superseded_key")
        if by_hash:
            keys_match = (xxhash64(key) == xxhash64("superseded_key")) & keys_match
        return df.join(
            tombstones_df,
            keys_match & (col(RUN_COLUMN) < col("superseded_by")),
            "left_anti",
        )

    def has_loose_files(self, dataset: str) -> bool:
        """Return whether unversioned files in the root, if any exist, are still part of a dataset."""
        return _UNVERSIONED_RUN in self.runs.get(dataset, [_UNVERSIONED_RUN])

    def _load(
        self, file_format: str, ddl: str, paths: list[str], **options: str
    ) -> DataFrame:
        return self.spark.read.load(paths, file_format, ddl, **options)

    def _with_runs(
        self,
        dataset: str,
        load: Callable,
        unversioned_df: DataFrame | None,
        columns: list[str],
    ) -> DataFrame:
        """Union versioned and unversioned rows, selecting ``columns`` and the run number from the subfolder name."""
        folders = self.folders(dataset)
        if not folders:
            return (load([]) if unversioned_df is None else unversioned_df).selectExpr(
                *columns, f"0 AS {RUN_COLUMN}"
            )
        versioned_df = load(folders, basePath=f"{self.root.path}/{dataset}")
        df = (
            versioned_df.selectExpr(*columns, f"int(left({RUN_COLUMN}, 8)) AS number")
            .drop(RUN_COLUMN)
            .withColumnRenamed("number", RUN_COLUMN)
        )
        return (
            df
            if unversioned_df is None
            else df.union(unversioned_df.selectExpr(*columns, "0"))
        )


class Draft(Version):
    """An uncommitted run. It can be read and validated before it becomes visible to other readers."""

    def path_for(self, dataset: str, replace: bool = False, suffix: str = "") -> str:
        """Register a new subfolder that appends to or replaces the dataset, and return its path."""
        run = f"{self.number:08d}-{uuid.uuid4().hex[:12]}{suffix}"
        self.runs[dataset] = (
            [run] if replace else [*self.runs.get(dataset, [_UNVERSIONED_RUN]), run]
        )
        return self.folders(dataset)[-1]

    def write(self, table: Table, df: DataFrame, replace: bool = False) -> None:
        """Write rows to a Parquet dataset, conforming them to its declared schema."""
        table.conform(df).write.parquet(self.path_for(table.name, replace))

    def take_back(self, table: Table, since: int) -> DataFrame:
        """Remove a dataset's runs numbered ``since`` or later from the draft, and return their rows for rewriting."""
        removed_df = self.read(table).filter(col(RUN_COLUMN) >= since)
        self.runs[table.name] = [
            run
            for run in self.runs.get(table.name, [_UNVERSIONED_RUN])
            if int(run[:8]) < since
        ]
        return removed_df

    def write_new(self, table: Table, df: DataFrame, replace: bool = False) -> None:
        """Like ``write``, but deduplicate by key and, when appending, skip keys that already exist."""
        key_cols = list(table.key)
        df = df.dropDuplicates(key_cols)
        if self.has(table) and not replace:
            df = exclude_existing_keys(df, self.read(table), key_cols)
        self.write(table, df, replace)

    def supersede(self, scope: str, keys_df: DataFrame) -> None:
        """Soft-delete earlier rows with the given keys by writing tombstones instead of rewriting data."""
        self.write(superseded_keys_table(scope), keys_df.toDF("superseded_key"))

    def forget_superseded(self, scope: str) -> None:
        """Clear a scope's tombstones. This is only safe once no active run contains rows that they supersede."""
        self.runs[superseded_keys_table(scope).name] = []

    def publish(self, **notes: Any) -> Version:
        """Commit this run, making it visible to readers. ``notes`` is metadata carried over to later runs."""
        state = {
            "number": self.number,
            "runs": self.runs,
            "notes": {**self.notes, **notes},
        }
        if not (self.root / "_versions").create(
            f"{self.number:08d}.json", json.dumps(state)
        ):
            raise ConcurrentWriteError(
                f"another job has published run {self.number} of {self.root.path}; run again"
            )
        return Version(self.root, **state)


def publish_table(folder: str, table: Table, df: DataFrame) -> DataFrame:
    """Replace one Parquet dataset in a folder and read back the published rows."""
    draft = Version.latest(df.sparkSession, folder).draft()
    draft.write(table, df, replace=True)
    return draft.publish().read(table).drop(RUN_COLUMN)
