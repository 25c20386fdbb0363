"""Combine many tables by unioning their rows and aggregating.

Unlike a join of per-table aggregates, this needs one shuffle and no sort, and it tolerates any key skew.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linernotes.schemas import Tables


def union_by_position(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, using the column names of the first."""
    dfs = list(dfs)
    middle = len(dfs) // 2
    return (
        union_by_position(dfs[:middle]).union(union_by_position(dfs[middle:]))
        if middle
        else dfs[0]
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_per_key(tables: Tables, key: str, **table_by_column: str) -> DataFrame:
    """Count rows per value of ``key``. Each keyword argument maps an output column to the table to count."""
    unioned = union_by_position(
        tables[name].selectExpr(key, f"{i} AS source")
        for i, name in enumerate(table_by_column.values())
    )
    counts_sql = ", ".join(
        f"count_if(source = {i}) AS {column}"
        for i, column in enumerate(table_by_column)
    )
    return (
        unioned.groupBy(key)
        .agg(expr(f"struct({counts_sql}) AS counts"))
        .selectExpr(key, "counts.*")
    )


def sum_counts_per_table(counts: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Sum the columns after ``table_name`` per table, returning zeros for a table with no rows in ``counts``."""
    count_columns = counts.columns[1:]
    table_names_sql = f"explode(array({', '.join(map(repr, table_names))}))"
    zeros = counts.sparkSession.range(1, numPartitions=1).selectExpr(
        table_names_sql, *["0"] * len(count_columns)
    )
    return (
        counts.union(zeros)
        .groupBy("table_name")
        .sum(*count_columns)
        .toDF(*counts.columns)
    )
