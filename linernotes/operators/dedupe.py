"""Deduplicate rows by key.

``first_per_key`` and ``latest_per_key`` use aggregates rather than window functions. Partial aggregation
runs before the shuffle, so even a heavily skewed key shuffles only one row per task. Each column is
aggregated separately, which lets Spark prune unused columns from the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    sort_key = f"struct({', '.join(f'`{name}`' for name in order_by)})"
    aggregates = [
        expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def make_batch_deduplicator(
    keys: Sequence[str], order_by: Sequence[str] = ()
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Return a function that keeps the row with the greatest ``order_by`` values per key in an Arrow batch.

    This provides map-side deduplication where Spark has none: before expensive Python code or a
    stateful streaming operator. Removing duplicates across batches still requires a shuffle.
    """
    keys, order_by = list(keys), list(order_by)

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        indexed = pa.table(batch.select([*keys, *order_by])).append_column(
            "_row", [pa.array(range(batch.num_rows))]
        )
        ordered = indexed.sort_by([(name, "ascending") for name in [*order_by, "_row"]])
        latest_indices = ordered.group_by(keys, use_threads=False).aggregate(
            [("_row", "last")]
        )["_row_last"]
        return (
            batch
            if len(latest_indices) == batch.num_rows
            else batch.take(latest_indices.combine_chunks())
        )

    return deduplicate_batch


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key. Arrow batches are deduplicated first, so a hot key does not overload one task."""
    deduplicate_batch = make_batch_deduplicator(keys)
    return stream.mapInArrow(
        lambda batches: map(deduplicate_batch, batches), stream.schema
    ).dropDuplicates(list(keys))
