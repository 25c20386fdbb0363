"""Open, write and publish the eight warehouse tables.

A warehouse is either a versioned output folder or a plain folder of ``<table>.parquet`` datasets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linernotes.concurrency import run_concurrently
from linernotes.functions.keys import parent_review_url
from linernotes.operators.dedupe import first_per_key
from linernotes.schemas import (
    ARTISTS,
    REVIEW_OWNED_TABLES,
    REVIEWS,
    WAREHOUSE_TABLES,
    Table,
    Tables,
    get_warehouse_table,
)
from linernotes.sources import layout
from linernotes.sources.catalog import CatalogNamespace
from linernotes.sources.versions import (
    RUN_COLUMN,
    Draft,
    Version,
    extract_run_number,
    superseded_keys_table,
)

REVIEW_SUPERSEDE_SCOPE = "reviews"
CHECKED_RUN = "checked_run"
WRITTEN_REVIEWS = "written_reviews"
NAMESPACES = "namespaces"

CREDITS = Table(
    "credits",
    {**ARTISTS.columns, "review_url": "string"},
    key=("artist_id", "review_url"),
)
"""Written by streams instead of ``artists``. Superseding a review drops its credits, which can rename or remove an artist."""

_CATALOG_ARTISTS = Table("catalogued_artists", ARTISTS.columns, ARTISTS.key)


def _get_bucket_count(version: Version, table: Table) -> int:
    """Return the bucket count in the suffix of a table's subfolder names, or 0 if it is missing or inconsistent."""
    counts = {run.partition("_")[2] for run in version.runs.get(table.name, ())}
    return int(counts.pop() or 0) if len(counts) == 1 else 0


def _files(version: Version, table: Table) -> layout.TableFiles:
    paths = [
        folder.removeprefix(f"{version.root.path}/")
        for folder in version.folders(table.name)
    ]
    if version.has_loose_files(table.name):
        paths.append(f"{table.name}.parquet")
    return layout.TableFiles(
        f"{version.root.qualified()}/{{{','.join(paths)}}}",
        _get_bucket_count(version, table),
    )


def in_force(version: Version, table: Table, rows: DataFrame) -> DataFrame:
    """Filter out rows whose parent review was superseded by a later run."""
    if table is ARTISTS:
        return rows
    return version.without_superseded(
        rows,
        REVIEW_SUPERSEDE_SCOPE,
        parent_review_url(table),
        by_hash="review_url" not in table.columns,
    )


def _read_stored_rows(version: Version, table: Table) -> DataFrame:
    if _get_bucket_count(version, table):
        rows = layout.read_bucketed(version.spark, table, _files(version, table))
        rows = rows.select("*", extract_run_number("_metadata.file_path"))
    else:
        rows = version.read(table)
    return in_force(version, table, rows).drop(RUN_COLUMN)


def read_stored_tables(version: Version) -> dict[str, DataFrame]:
    """Read the active rows that a rewrite must preserve: the eight tables, plus ``credits`` if present."""
    tables = (
        (*WAREHOUSE_TABLES, CREDITS)
        if version.run_count(CREDITS.name)
        else WAREHOUSE_TABLES
    )
    return {table.name: _read_stored_rows(version, table) for table in tables}


def read_recent_rows(version: Version, num_runs: int) -> dict[str, DataFrame]:
    """Read each table's active rows from the last ``num_runs`` runs, without scanning files from earlier runs."""
    if num_runs < 1:
        raise ValueError("the number of runs must be at least 1")
    is_recent = col(RUN_COLUMN) > version.number - num_runs
    return {
        table.name: in_force(
            version, table, version.read(table).filter(is_recent)
        ).drop(RUN_COLUMN)
        for table in WAREHOUSE_TABLES
    }


def read_current_rows(version: Version, table: Table) -> DataFrame:
    """Read a table's current rows. An artist with no stored row is derived from the credit with the smallest URL."""
    rows = _read_stored_rows(version, table)
    if table is not ARTISTS or not version.run_count(CREDITS.name):
        return rows
    candidates_df = rows.withColumn("review_url", lit(None)).union(
        _read_stored_rows(version, CREDITS)
    )
    return first_per_key(candidates_df, ARTISTS.key, ["review_url"]).drop("review_url")


class Warehouse(Mapping[str, DataFrame]):
    """A lazily loaded mapping of table names to DataFrames for one version, unaffected by later runs."""

    def __init__(self, version: Version):
        self.version = version
        self._opened: dict[str, DataFrame] = {}

    @property
    def has_unique_keys(self) -> bool:
        """Whether this version is known to pass its key checks. Inherited only via ``propagate_checked_status``."""
        return self.version.notes.get(CHECKED_RUN) == self.version.number

    @property
    def is_searchable(self) -> bool:
        """Whether at least some reviews were written by versioned runs, so that key filters can skip data."""
        return self.version.run_count(REVIEWS.name) > 0

    @property
    def buckets(self) -> int:
        """The bucket count of the reviews table, or 0 if it is not bucketed."""
        return _get_bucket_count(self.version, REVIEWS)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        if name not in self._opened:
            table = get_warehouse_table(name)
            if not (
                self.version.has(table)
                or (table is ARTISTS and self.version.has(CREDITS))
            ):
                raise FileNotFoundError(f"{self.version.root.path} has no table {name}")
            self._opened[name] = read_current_rows(self.version, table)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in list(self)

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in WAREHOUSE_TABLES)

    def __len__(self) -> int:
        return len(WAREHOUSE_TABLES)


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the latest published version of the warehouse in a folder."""
    return Warehouse(Version.latest(spark, folder, must_exist=True))


def propagate_checked_status(draft: Draft) -> None:
    """Mark a draft as checked if the previous version was. The caller must ensure it adds no duplicate keys."""
    if draft.notes.get(CHECKED_RUN) == draft.number - 1:
        draft.notes[CHECKED_RUN] = draft.number


def _write_table(
    draft: Draft, table: Table, rows: DataFrame, replace: bool, buckets: int
) -> None:
    layout.write_bucketed(
        rows,
        table,
        draft.path_for(table.name, replace, f"_{buckets}" if buckets else ""),
        buckets,
    )


def add_rows(
    draft: Draft, table: Table, rows: DataFrame, buckets: int | None = None
) -> None:
    """Append rows to a table, using its existing bucket count by default."""
    _write_table(
        draft,
        table,
        rows,
        False,
        _get_bucket_count(draft, table) if buckets is None else buckets,
    )


def plan_table_writes(
    draft: Draft, tables: Tables, replace: bool, review_count: int
) -> list[Callable[[], None]]:
    """Return the write tasks that append to or replace a warehouse, for use with ``run_concurrently``.

    ``review_count`` is the approximate number of reviews being written. A replace picks a new bucket
    count. An append reuses the existing one, unless the warehouse has outgrown it and is better read
    unbucketed until the next compaction.
    """
    if replace:
        draft.forget_superseded(REVIEW_SUPERSEDE_SCOPE)
        for derived_table in (CREDITS, _CATALOG_ARTISTS):
            draft.runs.pop(derived_table.name, None)
        buckets = layout.bucket_count(draft.spark, review_count)
    else:
        review_count += draft.notes.get(WRITTEN_REVIEWS, 0)
        buckets = (
            0
            if layout.needs_more_buckets(
                _get_bucket_count(draft, REVIEWS), review_count
            )
            else _get_bucket_count(draft, REVIEWS)
        )
    draft.notes[WRITTEN_REVIEWS] = review_count
    tables_to_write = [
        table for table in (*WAREHOUSE_TABLES, CREDITS) if table.name in tables
    ]
    return [
        partial(_write_table, draft, table, tables[table.name], replace, buckets)
        for table in tables_to_write
    ]


def compact_runs(draft: Draft) -> None:
    """Compact each table into a single run, dropping superseded rows."""
    tables = read_stored_tables(draft)
    run_concurrently(
        draft.spark, *plan_table_writes(draft, tables, True, tables["reviews"].count())
    )


def _drop_replaced_rows(
    draft: Draft, table: Table, tombstones_df: DataFrame, buckets: int
) -> None:
    """Drop superseded rows, if any, by rewriting a table from the first affected run. Earlier runs are untouched."""
    is_superseded = (parent_review_url(table) == col("marked_url")) & (
        col(RUN_COLUMN) < col("marked_in")
    )
    (first_affected_run,) = (
        draft.read(table)
        .join(tombstones_df, is_superseded, "left_semi")
        .agg(F.min(RUN_COLUMN))
        .first()
    )
    if first_affected_run is not None:
        add_rows(
            draft,
            table,
            in_force(draft, table, draft.take_back(table, first_affected_run)),
            buckets,
        )


def materialize_tables(draft: Draft) -> None:
    """Apply tombstones and write out the derived artists, since a catalog can do neither at read time."""
    if draft.run_count(superseded_keys_table(REVIEW_SUPERSEDE_SCOPE).name):
        tombstones_df = draft.read(superseded_keys_table(REVIEW_SUPERSEDE_SCOPE)).toDF(
            "marked_url", "marked_in"
        )
        tables = filter(draft.has, (*REVIEW_OWNED_TABLES, CREDITS))
        buckets = _get_bucket_count(draft, REVIEWS)
        run_concurrently(
            draft.spark,
            *(
                partial(_drop_replaced_rows, draft, table, tombstones_df, buckets)
                for table in tables
            ),
        )
        draft.forget_superseded(REVIEW_SUPERSEDE_SCOPE)
    if draft.run_count(CREDITS.name):
        _write_table(
            draft,
            _CATALOG_ARTISTS,
            read_current_rows(draft, ARTISTS),
            True,
            _get_bucket_count(draft, REVIEWS),
        )


def get_materialized_files(version: Version) -> dict[str, layout.TableFiles]:
    """Return the files of each table. Assumes ``materialize_tables`` has been applied."""
    files = {table.name: _files(version, table) for table in WAREHOUSE_TABLES}
    return (
        {**files, "artists": _files(version, _CATALOG_ARTISTS)}
        if version.run_count(CREDITS.name)
        else files
    )


def get_catalog_namespaces(version: Version) -> list[CatalogNamespace]:
    """Return the namespaces in this session's catalog where the warehouse is registered."""
    recorded_namespaces = (
        CatalogNamespace(version.root, name)
        for name in version.notes.get(NAMESPACES, ())
    )
    return [namespace for namespace in recorded_namespaces if namespace.are_ours()]


def publish_warehouse(draft: Draft, **notes: Any) -> Version:
    """Publish a run, then point the registered catalog namespaces at it.

    If a namespace update is interrupted, all of that namespace's tables roll back to the previous version.
    """
    namespaces = get_catalog_namespaces(draft)
    if not namespaces:
        return draft.publish(**notes)
    materialize_tables(draft)
    previous = Version.latest(draft.spark, draft.root.path)
    published = draft.publish(**notes)
    for namespace in namespaces:
        try:
            namespace.point_at(get_materialized_files(published))
        except BaseException:
            namespace.point_at(get_materialized_files(previous))
            raise
    return published


def write_warehouse(
    spark: SparkSession, tables: Tables, folder: str, review_count: int
) -> Warehouse:
    """Atomically replace the eight warehouse tables in a folder. ``review_count`` may be approximate."""
    draft = Version.latest(spark, folder).draft()
    run_concurrently(spark, *plan_table_writes(draft, tables, True, review_count))
    return Warehouse(publish_warehouse(draft))
