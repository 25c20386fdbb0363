"""Detect which reviews changed between two warehouse versions without a full comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    sha2,
    struct,
    unhex,
    when,
)

from linernotes.operators.lookups import filter_tables_by_keys
from linernotes.operators.stacking import union_by_position
from linernotes.schemas import ARTISTS, REVIEW_OWNED_TABLES, Table
from linernotes.sources.scratch import Stage
from linernotes.sources.versions import superseded_keys_table
from linernotes.sources.warehouse import CREDITS, REVIEW_SUPERSEDE_SCOPE, Warehouse


def _read_changed_partitions(
    before: Warehouse, after: Warehouse, tables: Sequence[Table], column: str
) -> DataFrame:
    """Read ``column`` from the partition folders listed in only one version, skipping tables that lack it."""

    def read_table(table: Table) -> DataFrame:
        folders = set(before.version.folders(table.name)) ^ set(
            after.version.folders(table.name)
        )
        return after.version.spark.read.load(
            sorted(folders), "parquet", f"{column} string", recursiveFileLookup=True
        )

    return union_by_position(
        read_table(table) for table in tables if column in table.columns
    )


def _find_changed_artists(
    before: Warehouse, after: Warehouse, urls: DataFrame, stage: Stage
) -> DataFrame:
    """Return the ids of added, removed or renamed artists. In a streamed warehouse, losing a credit can cause this."""
    candidates = [
        _read_changed_partitions(before, after, [ARTISTS, CREDITS], "artist_id")
    ]
    if before.version.run_count(CREDITS.name):
        (credits,) = filter_tables_by_keys(
            before, urls, "review_url", "artist_review_map"
        )
        candidates.append(credits.select("artist_id"))
    candidate_ids = stage(union_by_position(candidates).distinct())
    snapshots = {"old": before["artists"], "new": after["artists"]}
    old, new = (
        df.select("artist_id", "name")
        for df in filter_tables_by_keys(
            snapshots, candidate_ids, "artist_id", *snapshots
        )
    )
    return stage(old.subtract(new).union(new.subtract(old)).select("artist_id"))


def find_affected_reviews(
    before: Warehouse, after: Warehouse, stage: Stage
) -> DataFrame:
    """Return a superset of the ``review_url`` values whose flat row differs between two versions of a warehouse.

    Files are immutable, so only the partition folders that the versions do not share are read. Changes also
    propagate to other reviews: a label or year through its release, and an artist through every credit. If any
    artist has changed, this takes a two-column scan of the credits, without a shuffle.
    """
    release_ids = stage(
        _read_changed_partitions(
            before, after, REVIEW_OWNED_TABLES, "review_tombstone_id"
        ).distinct()
    )
    (tombstones,) = filter_tables_by_keys(
        after, release_ids, "review_tombstone_id", "tombstones"
    )
    written_urls = _read_changed_partitions(
        before, after, REVIEW_OWNED_TABLES, "review_url"
    )
    superseded_urls = _read_changed_partitions(
        before, after, [superseded_keys_table(REVIEW_SUPERSEDE_SCOPE)], "superseded_key"
    )
    urls = stage(
        union_by_position(
            [written_urls, superseded_urls, tombstones.select("review_url")]
        ).distinct()
    )
    changed_artists = _find_changed_artists(before, after, urls, stage)
    if changed_artists.isEmpty():
        return urls
    (credits,) = filter_tables_by_keys(
        after, changed_artists, "artist_id", "artist_review_map"
    )
    return stage(urls.union(credits.select("review_url")).distinct())


def diff_rows(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key whose row differs, with its ``change`` (added, removed or changed) and differing ``columns``.

    Keys must be unique on each side. A missing row is treated as all nulls. Compared string columns are
    hashed with SHA-256 before the shuffle.
    """

    def pack_columns(df: DataFrame, alias: str) -> DataFrame:
        digests = {
            name: unhex(sha2(name, 256)).alias(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        return df.select(
            key, struct(*(digests.get(name, name) for name in columns)).alias(alias)
        )

    changed_columns = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name) for name in columns
    ]
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
    )
    changed_rows = (
        pack_columns(old, "old")
        .join(pack_columns(new, "new"), key, "full")
        .filter("old IS DISTINCT FROM new")
    )
    return changed_rows.select(
        key, change_type, array_compact(array(*changed_columns)).alias("columns")
    )
