"""Insert an ordered batch into a keyed table, with a configurable policy for key conflicts."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from linernotes.errors import DataQualityError, KeyConflictError, KeyConflictWarning
from linernotes.operators.dedupe import first_per_key
from linernotes.operators.lookups import make_key_filter
from linernotes.operators.partitioning import find_existing_keys
from linernotes.schemas import Table
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import Version
from linernotes.sources.warehouse import add_rows, read_current_rows, publish_warehouse

CONFLICT_POLICIES = ("raise", "ignore", "warn")


class InsertCounts(NamedTuple):
    """The number of rows in a batch, and how many of them had a key conflict."""

    batch_rows: int
    conflict_rows: int


class InsertConflictError(KeyConflictError):
    """Raised when a batch has key conflicts under the ``raise`` policy. No rows are inserted."""

    def __init__(self, message: str, counts: InsertCounts):
        super().__init__(message)
        self.counts = counts


def insert_rows(
    batch: DataFrame,
    folder: str,
    table: Table,
    order_by: Sequence[str],
    on_conflict: str = "raise",
) -> InsertCounts:
    """Append ``batch`` to a table as if its rows were inserted one at a time, sorted by ``order_by``.

    A row conflicts if its key already exists in the table or earlier in the batch. ``raise`` is
    all-or-nothing, ``ignore`` skips conflicting rows, and ``warn`` stops before the first conflict.
    The batch must have the table's columns, plus any used only for sorting. The sort order must have no ties.
    """
    if on_conflict not in CONFLICT_POLICIES:
        raise ValueError(
            f"on_conflict must be one of {CONFLICT_POLICIES}, not {on_conflict!r}"
        )
    if sorted(batch.columns) != sorted({*table.columns, *order_by}):
        raise ValueError(
            f"the batch has columns {batch.columns}, but {table.name} has {list(table.columns)}"
        )

    spark, key = batch.sparkSession, list(table.key)
    current_version = Version.latest(spark, folder)
    with temporary_stage(spark) as stage:
        rows = stage(batch.select(*table.columns, struct(*order_by).alias("turn")))
        existing_keys = find_existing_keys(
            rows,
            read_current_rows(current_version, table).transform(
                make_key_filter(rows, key[0])
            ),
            key,
        )
        new_rows = first_per_key(rows, key, ["turn"]).join(
            existing_keys, key, "left_anti"
        )
        # Including the sort column ``turn`` in the join key spreads a hot key across all tasks, avoiding skew.
        flagged = rows.join(
            new_rows.select(*key, "turn", lit(True).alias("is_free")),
            [*key, "turn"],
            "left",
        )
        is_incomplete = " OR ".join(f"{column} IS NULL" for column in table.required)
        batch_stats = stage(
            flagged.selectExpr(
                "count(*) AS batch_rows",
                "count_if(is_free IS NULL) AS conflict_rows",
                f"count_if({is_incomplete}) AS incomplete_rows",
                "min(turn) FILTER (WHERE is_free IS NULL) AS first_conflict",
            )
        )
        batch_rows, conflict_rows, incomplete_rows, _ = batch_stats.first()
        if incomplete_rows:
            raise DataQualityError(
                f"{incomplete_rows} rows for {table.name} lack a required value"
            )

        counts = InsertCounts(batch_rows, conflict_rows)
        message = f"{conflict_rows} of {batch_rows} rows for {table.name} have a key that is taken"
        if conflict_rows and on_conflict == "raise":
            raise InsertConflictError(message, counts)
        if conflict_rows and on_conflict == "warn":
            warnings.warn(
                f"{message}; stopping before the first",
                KeyConflictWarning,
                stacklevel=2,
            )
            new_rows = new_rows.filter(
                col("turn") < batch_stats.select("first_conflict").scalar()
            )
        draft = current_version.draft()
        add_rows(draft, table, new_rows)
    publish_warehouse(draft)
    return counts
