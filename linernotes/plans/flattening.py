"""Materialize the flat views and refresh them incrementally, processing only the reviews that changed.

As plain views, they aggregate six child tables on every query. Materialized, each is a single scan of one table,
sorted and filtered by URL like the warehouse itself. A refresh looks up the affected reviews, writes only the rows
that differ, and records a change log, so downstream consumers such as a search index can sync without diffing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linernotes.concurrency import run_concurrently
from linernotes.errors import LinerNotesError
from linernotes.operators.changes import find_affected_reviews, diff_rows
from linernotes.operators.lookups import filter_tables_by_review, filter_tables_by_keys
from linernotes.operators.views import (
    FLAT_COLUMNS,
    build_typed_flat,
    derive_views_from_flat,
)
from linernotes.schemas import REVIEWS, Table
from linernotes.sources import layout
from linernotes.sources.files import Location
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import RUN_COLUMN, Draft, Version
from linernotes.sources.warehouse import Warehouse, open_warehouse

MAX_RUNS = 64
"""After this many refreshes the table is fully rewritten, which drops superseded rows."""

FLAT = Table(
    "flat",
    {
        **dict.fromkeys(FLAT_COLUMNS, "string"),
        **REVIEWS.columns,
        "artist_count": "bigint",
        "first_score": "double",
        "first_best_new_music": "boolean",
        "first_release_year": "int",
    },
    key=("review_url",),
)
CHANGES = Table(
    "changes", {"review_url": "string", "change": "string", "columns": "array<string>"}
)


def _read_current_rows(flat_version: Version) -> DataFrame:
    return flat_version.without_superseded(
        flat_version.read(FLAT), FLAT.name, col("review_url")
    ).drop(RUN_COLUMN)


def _diff_flat_rows(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    return diff_rows(
        old_rows,
        new_rows,
        "review_url",
        [name for name in FLAT.columns if name != "review_url"],
    )


def _find_baseline_warehouse(
    flat_version: Version, source_version: Version
) -> Warehouse | None:
    """Return the warehouse as of the last refresh, or None if a full refresh is needed.

    That includes a warehouse that has since been rewritten, or whose old files are no longer readable.
    """
    if (
        flat_version.notes.get("warehouse") != source_version.root.qualified()
        or flat_version.run_count(FLAT.name) >= MAX_RUNS
    ):
        return None
    baseline = Version(source_version.root, **flat_version.notes["version"])
    if not set(baseline.folders(REVIEWS.name)) & set(
        source_version.folders(REVIEWS.name)
    ):
        return None
    obsolete_folders = (
        folder
        for name in baseline.runs
        for folder in set(baseline.folders(name)) - set(source_version.folders(name))
    )
    return (
        Warehouse(baseline)
        if all(
            Location(source_version.spark, folder).exists()
            for folder in obsolete_folders
        )
        else None
    )


def _write_full_refresh(
    flat_version: Version, draft: Draft, warehouse: Warehouse
) -> None:
    draft.forget_superseded(FLAT.name)
    layout.write_bucketed(
        build_typed_flat(warehouse), FLAT, draft.path_for(FLAT.name, replace=True), 0
    )
    if flat_version.number:
        draft.write(
            CHANGES,
            _diff_flat_rows(
                _read_current_rows(flat_version), _read_current_rows(draft)
            ),
        )


def _write_incremental_refresh(
    flat_version: Version, draft: Draft, baseline: Warehouse, warehouse: Warehouse
) -> None:
    with temporary_stage(draft.spark) as stage:
        affected_urls = find_affected_reviews(baseline, warehouse, stage)
        new_rows = stage(
            build_typed_flat(filter_tables_by_review(warehouse, affected_urls, stage))
        )
        (old_rows,) = filter_tables_by_keys(
            {FLAT.name: _read_current_rows(flat_version)},
            affected_urls,
            "review_url",
            FLAT.name,
        )
        changes = stage(_diff_flat_rows(old_rows, new_rows))
        if changes.isEmpty():
            return
        upserts = new_rows.join(changes, "review_url", "left_semi")
        run_concurrently(
            draft.spark,
            lambda: layout.write_bucketed(upserts, FLAT, draft.path_for(FLAT.name), 0),
            lambda: draft.supersede(
                FLAT.name, changes.filter("change != 'added'").select("review_url")
            ),
            lambda: draft.write(CHANGES, changes),
        )


def refresh_flat_views(spark: SparkSession, folder: str, out: str) -> Version:
    """Refresh the flat views in ``out`` from the warehouse in ``folder``, covering all loads since the last refresh.

    The first refresh, and the first after a rebuild or compaction, rewrites all rows. Nothing is written if there
    is no new load. An interrupted refresh publishes no rows. The ``is_whole`` note is true for a full refresh.
    """
    warehouse = open_warehouse(spark, folder)
    flat_version = Version.latest(spark, out)
    source_version = warehouse.version
    draft = flat_version.draft()
    if flat_version.has(REVIEWS) or (
        flat_version.number and not flat_version.has(FLAT)
    ):
        raise LinerNotesError(
            f"{out} holds something else; the flat views need a folder of their own"
        )
    version_metadata = {
        "number": source_version.number,
        "runs": source_version.runs,
        "notes": source_version.notes,
    }
    source_metadata = {
        "warehouse": source_version.root.qualified(),
        "version": version_metadata,
    }
    if source_version.number and source_metadata.items() <= flat_version.notes.items():
        return flat_version
    if (baseline := _find_baseline_warehouse(flat_version, source_version)) is None:
        _write_full_refresh(flat_version, draft, warehouse)
    else:
        _write_incremental_refresh(flat_version, draft, baseline, warehouse)
    return draft.publish(**source_metadata, is_whole=baseline is None)


def read_flat_views(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """``reviews_flat`` and ``standard_reviews_flat`` as last refreshed, ready for ``register_views``."""
    return derive_views_from_flat(
        _read_current_rows(Version.latest(spark, out, must_exist=True))
    )


def get_flat_view_changes(flat_version: Version, since: int) -> DataFrame:
    """Return the change log for each ``run`` after ``since``. Run 1, the initial load, has no entries."""
    return flat_version.read(CHANGES).filter(col(RUN_COLUMN) > since)
