"""Merge-on-read Parquet tables for streaming output, to which each batch appends only its changed rows.

Batches never use these tables for lookups; streaming state lives in Spark's state store. Tiered compaction
limits the number of directories: every 8th run compacts the last 8 runs, every 64th the last 64, and so on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from linernotes.operators.dedupe import latest_per_key
from linernotes.schemas import Table
from linernotes.sources.versions import RUN_COLUMN, Draft, Version

RUNS_PER_TIER = 8


def _get_latest_rows(df: DataFrame, table: Table) -> DataFrame:
    return latest_per_key(df, table.key, [RUN_COLUMN]).select(*table.columns)


def get_completed_tier_size(draft: Draft) -> int:
    """Return the number of runs in the largest tier this run completes, or 1 if it completes none."""
    tier_size = 1
    while draft.number % (tier_size * RUNS_PER_TIER) == 0:
        tier_size *= RUNS_PER_TIER
    return tier_size


def compact_tier(
    draft: Draft,
    table: Table,
    prune: Callable[[DataFrame], DataFrame] | None = None,
    write: Callable[[Draft, Table, DataFrame], None] = Draft.write,
) -> None:
    """If this run completes a tier, compact the table's runs in that tier into one. ``prune`` drops stale rows."""
    if (tier_size := get_completed_tier_size(draft)) > 1:
        df = draft.take_back(table, since=draft.number - tier_size + 1)
        write(draft, table, prune(df) if prune else df)


def upsert(draft: Draft, table: Table, updates: DataFrame) -> None:
    """Upsert into a table by writing only the changed rows. ``updates`` must have one row per key."""
    draft.write(table, updates)
    compact_tier(draft, table, lambda df: _get_latest_rows(df, table))


def read_latest_by_key(version: Version, table: Table) -> DataFrame:
    """Read a table, returning the most recently written row for each key."""
    df = version.read(table)
    return (
        _get_latest_rows(df, table)
        if version.run_count(table.name) > 1
        else df.drop(RUN_COLUMN)
    )
