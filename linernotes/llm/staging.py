"""Limit the disk usage of multi-step jobs to that of their largest step."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from linernotes.llm.batches import unique_column_name
from linernotes.operators.partitioning import skew_join
from linernotes.operators.stacking import union_by_position
from linernotes.sources import scratch

_Part = TypeVar("_Part")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[scratch.Stage]:
    """Open a ``temporary_stage`` in which Spark deletes each step's shuffle files as soon as the step is written.

    Later steps read the staged table, so the shuffle files are never needed again. Without eager cleanup
    they would accumulate across steps until the next garbage collection.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch.temporary_stage(spark) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def apply_model_in_passes(
    df: DataFrame,
    model_parts: Sequence[_Part],
    apply_part: Callable[[DataFrame, _Part], DataFrame],
    initial_values: Mapping[str, Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply a model to ``text`` in one pass per model part, so that a task holds only one part in memory.

    ``initial_values`` maps each accumulator column to its initial value. ``apply_part`` adds a part's results to
    those columns, and ``merge`` sums two such values. The input is rescanned for every part. Only the partial
    results are staged, keyed by text digest, and they are joined back to the input once, before the last pass.
    """
    *earlier_parts, last_part = model_parts
    if not earlier_parts:
        return apply_part(df.withColumns(initial_values), last_part)
    join_key = unique_column_name(df, "digest")
    digest = unhex(sha2(col("text").cast("binary"), 256))
    has_result = reduce(
        or_, (col(name) != initial for name, initial in initial_values.items())
    )

    def compute_partial_results(part_index: int, part: _Part) -> DataFrame:
        results_df = apply_part(
            df.select("text").withColumns(initial_values), part
        ).filter(has_result)
        return results_df.select(
            digest.alias(join_key), lit(part_index).alias("part"), *initial_values
        ).dropDuplicates([join_key])

    def merge_partials(name: str) -> Column:
        return aggregate(
            sort_array(collect_list(struct("part", name)))[name],
            initial_values[name],
            merge,
        ).alias(name)

    with scratch.temporary_stage(df.sparkSession) as stage:
        partials_df = union_by_position(
            stage(compute_partial_results(*indexed_part))
            for indexed_part in enumerate(earlier_parts)
        )
        subtotals_df = scratch.stage(
            partials_df.groupBy(join_key).agg(*map(merge_partials, initial_values))
        )
    joined_df = skew_join(
        df.drop(*initial_values).withColumn(join_key, digest),
        subtotals_df,
        join_key,
        "left",
    ).drop(join_key)
    return apply_part(
        joined_df.withColumns(
            {name: coalesce(name, initial) for name, initial in initial_values.items()}
        ),
        last_part,
    )
