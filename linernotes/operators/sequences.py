"""Compute running aggregates over ordered rows without sending all rows of a key to a single task.

A window partitioned by key sorts each key in one task, which fails when one URL or artist holds a
third of the rows. Here the rows are instead range-partitioned evenly by (key, order). Windows run
within a partition, and the few keys that cross a boundary merge in the partial aggregates of earlier
partitions. The result is exact, and a global ordering needs no key at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from linernotes.sources import scratch


class RunningAggregate(NamedTuple):
    """An aggregate over consecutive rows that can be computed by merging partial aggregates.

    ``of_row`` is the partial aggregate of one row, ``of_earlier`` aggregates the partials before the current
    one in a window, and ``merge`` combines an earlier partial with a later one. Null represents no rows.
    """

    of_row: Column
    of_earlier: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum over all preceding rows."""
    return RunningAggregate(
        value,
        lambda partial, w: F.sum(partial).over(_preceding_rows_window(w)),
        lambda a, b: coalesce(a + b, a, b),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum over all preceding rows."""
    return RunningAggregate(
        value,
        lambda partial, w: F.max(partial).over(_preceding_rows_window(w)),
        greatest,
    )


def previous(*columns: str) -> RunningAggregate:
    """Return an aggregate for a struct of ``columns`` from the previous row, like ``lag``."""
    return RunningAggregate(
        struct(*columns),
        lambda partial, w: lag(partial).over(w),
        lambda a, b: coalesce(b, a),
    )


def previous_values(column: str, count: int) -> RunningAggregate:
    """Return an aggregate for an array of the values in up to ``count`` preceding rows, nearest first."""

    def collect_preceding(partial: Column, window: WindowSpec) -> Column:
        partials = collect_list(partial).over(window.rowsBetween(-count, -1))
        return when(
            array_size(partials) > 0, F.slice(flatten(reverse(partials)), 1, count)
        )

    return RunningAggregate(
        array(column),
        collect_preceding,
        lambda a, b: coalesce(F.slice(concat(b, a), 1, count), b, a),
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    stage: scratch.Stage = scratch.stage,
    last: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same key; null on the first row.

    ``order_by`` must be unique within a key. ``last`` names an optional column that flags each key's last row.
    """
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range partition bounds come from a sample, so stage the result to fix them before it is used twice.
    local_df = stage(
        partitioned_df.select(
            "*",
            *(
                agg.of_earlier(agg.of_row, local_window).alias(name)
                for name, agg in aggregates.items()
            ),
            lead("_slice").over(local_window).isNull().alias("_ends_slice"),
        )
    ).withColumn("_key", struct(*keys) if keys else col("_slice") >= 0)

    cross_partition_window = Window.partitionBy("_key").orderBy("_slice")
    carryover_columns = [
        agg.of_earlier(agg.merge(col(name), agg.of_row), cross_partition_window).alias(
            name
        )
        for name, agg in aggregates.items()
    ]
    # Only a partition's first and last key can span other partitions, so this has at most two rows per partition.
    carryover_df = (
        local_df.filter("_ends_slice")
        .select(
            "_key",
            "_slice",
            struct(*carryover_columns).alias("_earlier"),
            lag("_slice").over(cross_partition_window).alias("_comes_from"),
            lead("_slice").over(cross_partition_window).alias("_goes_to"),
        )
        .filter("coalesce(_comes_from, _goes_to) IS NOT NULL")
    )

    result_columns = [
        agg.merge(col("_earlier")[name], col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    if last:
        result_columns.append(expr("_ends_slice AND _goes_to IS NULL").alias(last))
    return local_df.join(broadcast(carryover_df), ["_key", "_slice"], "left").select(
        *df.columns, *result_columns
    )
