"""Purge withdrawn reviews from both an archive and its warehouse, so that a rebuild cannot restore them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, count, expr, xxhash64

from linernotes.concurrency import run_concurrently
from linernotes.errors import LinerNotesError
from linernotes.functions.keys import parent_review_url
from linernotes.operators.partitioning import skew_join
from linernotes.operators.profiles import compute_cell_counts
from linernotes.operators.stacking import union_by_position, sum_counts_per_table
from linernotes.plans.archiving import FETCH_QUARANTINE
from linernotes.plans.load import PAGE_QUARANTINE
from linernotes.schemas import REVIEW_OWNED_TABLES, REVIEW_PAGES, Table, Tables
from linernotes.sources.archive import add_archives, archived_keys, archived_pages
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import Draft, Version
from linernotes.sources.warehouse import Warehouse, plan_table_writes

ROW_COUNTS_BEFORE = Table(
    "rows_before", {"table_name": "string", "rows_before": "bigint"}
)


def _exclude_withdrawn_rows(
    df: DataFrame, url_col: Column, withdrawn_urls: DataFrame
) -> DataFrame:
    keyed_df = df.withColumn("withdrawn_url", url_col)
    return skew_join(keyed_df, withdrawn_urls, "withdrawn_url", "left_anti").drop(
        "withdrawn_url"
    )


def exclude_reviews(tables: Tables, withdrawn_urls: DataFrame) -> dict[str, DataFrame]:
    """Return the tables without the withdrawn reviews' rows and without artists credited only on those reviews.

    ``withdrawn_urls`` must hold distinct ``withdrawn_url`` values. Orphan rows that reference those URLs
    are also removed. All other rows are retained, including artists that had no credits to begin with.
    """
    filtered_tables = {
        table.name: _exclude_withdrawn_rows(
            tables[table.name], parent_review_url(table), withdrawn_urls
        )
        for table in REVIEW_OWNED_TABLES
    }
    withdrawn_flags = withdrawn_urls.selectExpr(
        "withdrawn_url AS review_url", "true AS is_withdrawn"
    )
    credits_by_artist = skew_join(
        tables["artist_review_map"], withdrawn_flags, "review_url", "left"
    ).groupBy("artist_id")
    removed_artists = credits_by_artist.agg(
        expr("count(is_withdrawn) = count(*) AS is_gone")
    ).filter("is_gone")
    return {
        **filtered_tables,
        "artists": tables["artists"].join(removed_artists, "artist_id", "left_anti"),
    }


def _copy_quarantine(
    source: Version, draft: Draft, table: Table, withdrawn_urls: DataFrame
) -> None:
    """Copy quarantined pages, excluding withdrawn URLs and null URLs, which could belong to a withdrawn review."""
    if source.has(table):
        draft.write(
            table,
            _exclude_withdrawn_rows(
                source.read(table).dropna(subset="url"), col("url"), withdrawn_urls
            ),
            replace=True,
        )


def _copy_archive(source: Version, draft: Draft, withdrawn_urls: DataFrame) -> None:
    pages, keys = (
        _exclude_withdrawn_rows(read(source), col("url"), withdrawn_urls)
        for read in (archived_pages, archived_keys)
    )
    add_archives(draft, pages, append=False, keys=keys)
    _copy_quarantine(source, draft, FETCH_QUARANTINE, withdrawn_urls)
    draft.publish()


def _copy_warehouse(source: Version, draft: Draft, withdrawn_urls: DataFrame) -> None:
    tables = Warehouse(source)
    writes = plan_table_writes(
        draft, exclude_reviews(tables, withdrawn_urls), True, tables["reviews"].count()
    )
    run_concurrently(
        draft.spark,
        *writes,
        partial(_copy_quarantine, source, draft, PAGE_QUARANTINE, withdrawn_urls),
    )
    draft.publish()


def _reserve_output_folder(
    out: Version, withdrawn_urls: DataFrame, *sources: Version
) -> Version:
    """Reserve the output folder for one request, since another request's files could hold rows this one removes."""
    url_count, digest = withdrawn_urls.agg(
        count("*"), bit_xor(xxhash64("withdrawn_url"))
    ).first()
    fingerprint = [
        url_count,
        digest,
        *(f"{source.root.qualified()} at {source.number}" for source in sources),
    ]
    if out.notes.get("request") == fingerprint:
        return out
    if out.number or (out.root.exists() and out.root.last_name("[!_]*")):
        raise LinerNotesError(
            f"{out.root.path} holds something else; a withdrawal needs a folder of its own"
        )
    return out.draft().publish(request=fingerprint)


def withdraw_reviews(
    urls: DataFrame, archive: str, warehouse: str, out: str
) -> Version:
    """Write ``<out>/archive`` and ``<out>/warehouse`` with all rows for each ``url`` in ``urls`` physically removed.

    URLs are matched exactly; duplicate or unknown ones are harmless. Delete markers would only hide the rows,
    and this package never deletes files, so the result goes to a new folder. Switch to it, publish it to the
    catalog if the old one was registered, and delete the old folders. If interrupted, repeat the call to resume.
    """
    spark = urls.sparkSession
    archive_version, warehouse_version = (
        Version.latest(spark, folder, must_exist=True)
        for folder in (archive, warehouse)
    )
    with temporary_stage(spark) as stage:
        withdrawn_urls = stage(
            urls.selectExpr("url AS withdrawn_url").dropna().distinct()
        )
        output_version = _reserve_output_folder(
            Version.latest(spark, out),
            withdrawn_urls,
            archive_version,
            warehouse_version,
        )
        for name, source, copy_fn in (
            ("archive", archive_version, _copy_archive),
            ("warehouse", warehouse_version, _copy_warehouse),
        ):
            if not (target := Version.latest(spark, f"{out}/{name}")).number:
                copy_fn(source, target.draft(), withdrawn_urls)
    if output_version.has(ROW_COUNTS_BEFORE):
        return output_version
    source_tables = {
        **Warehouse(warehouse_version),
        "archive": archived_keys(archive_version),
    }
    draft = output_version.draft()
    row_counts = union_by_position(
        df.selectExpr(f"'{name}' AS table_name", "1 AS rows_before")
        for name, df in source_tables.items()
    )
    draft.write(
        ROW_COUNTS_BEFORE, sum_counts_per_table(row_counts, source_tables), replace=True
    )
    return draft.publish()


def withdrawal_summary(withdrawal: Version) -> DataFrame:
    """Return original and removed row counts and read-back statistics for the eight tables and the archive."""
    out = withdrawal.root.path
    archive_version, warehouse_version = (
        Version.latest(withdrawal.spark, f"{out}/{name}")
        for name in ("archive", "warehouse")
    )
    counts_after = compute_cell_counts(
        {
            **Warehouse(warehouse_version),
            "archive": archived_pages(archive_version).select(*REVIEW_PAGES.columns),
        }
    )
    return counts_after.join(
        withdrawal.read(ROW_COUNTS_BEFORE), "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - row_count AS removed_rows",
        "row_count AS rows_after",
        "null_cells",
        "text_chars",
    )
