"""Profile and compare whole tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from linernotes import descriptions
from linernotes.operators.quality import DATA_TESTS
from linernotes.operators.stacking import union_by_position, sum_counts_per_table
from linernotes.operators.views import with_views
from linernotes.schemas import WAREHOUSE_TABLES, Tables
from linernotes.sources import scratch


def deduplicate_and_add_views(
    tables: Tables, stage: scratch.Stage | None = None
) -> dict[str, DataFrame]:
    """Return each table deduplicated, along with both views."""
    return {
        name: df.distinct() if name in tables else df
        for name, df in with_views(tables, stage).items()
    }


def compute_cell_counts(
    tables: Tables, weight_column: str = "1", sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Count each table's rows, its null, empty and multi-line cells, and the code points in its string columns.

    For pre-aggregated input, ``weight_column`` holds the number of rows each row represents, and ``sum_columns``
    names additional counts to sum. These columns are excluded from profiling.
    """

    def compute_row_metrics(name: str, df: DataFrame) -> DataFrame:
        data_df = df.drop(weight_column, *sum_columns)

        def sum_over_strings(build_expr: Callable[[str], str]) -> str:
            string_columns = [
                column for column, dtype in data_df.dtypes if dtype == "string"
            ]
            return (
                " + ".join(
                    f"coalesce(bigint({build_expr(column)}), 0)"
                    for column in string_columns
                )
                or "0"
            )

        metric_exprs = {
            "row_count": "1",
            "null_cells": " + ".join(
                f"int({column} IS NULL)" for column in data_df.columns
            ),
            "empty_cells": sum_over_strings("{} = ''".format),
            "multiline_cells": sum_over_strings("contains({}, chr(10))".format),
            "text_chars": sum_over_strings("length({})".format),
        }
        weighted_exprs = (
            f"{weight_column} * ({expr}) AS {column}"
            for column, expr in metric_exprs.items()
        )
        return df.selectExpr(f"'{name}' AS table_name", *sum_columns, *weighted_exprs)

    return sum_counts_per_table(
        union_by_position(compute_row_metrics(name, df) for name, df in tables.items()),
        tables,
    )


def changed_rows(
    before: Tables, after: Tables, *, with_cells: bool = False
) -> DataFrame:
    """Return ``rows_before`` and ``changed_rows`` (removed plus added) per table. Duplicates count and nulls compare equal.

    ``with_cells`` adds the ``compute_cell_counts`` metrics for ``after`` without an extra scan.
    """

    def diff_table(name: str, before_df: DataFrame) -> DataFrame:
        combined = before_df.withColumn("_was", lit(1)).unionByName(
            after[name].withColumn("_was", lit(0))
        )
        counts = F.expr("sum(_was) AS rows_before"), F.expr(
            "abs(2 * sum(_was) - count(*)) AS changed_rows"
        )
        return combined.groupBy(before_df.columns).agg(
            *counts, F.expr("count(*) - sum(_was) AS rows_after")
        )

    diff_columns = ("rows_before", "changed_rows")
    totals = compute_cell_counts(
        {name: diff_table(name, df) for name, df in before.items()},
        "rows_after",
        diff_columns,
    )
    return totals if with_cells else totals.select("table_name", *diff_columns)


def describe_warehouse(tables: Tables) -> DataFrame:
    """Build a data dictionary with each table and view column's type, keys, description, and null and distinct counts."""
    primary_keys = {table.name: table.key for table in WAREHOUSE_TABLES}
    parent_tables = {
        (test.table, test.column): test.parent for test in DATA_TESTS if test.parent
    }

    def describe_columns(name: str, df: DataFrame) -> DataFrame:
        column_profiles = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(position).alias("position"),
                lit(dtype).alias("data_type"),
                lit(column in primary_keys.get(name, ["review_url"])).alias("is_key"),
                lit(parent_tables.get((name, column)))
                .cast("string")
                .alias("parent_table"),
                F.expr("count(*) AS row_count"),
                F.expr(f"count(*) - count({column}) AS null_count"),
                F.expr(f"count(DISTINCT {column}) AS distinct_count"),
                lit(descriptions.TABLE_DESCRIPTIONS[name]).alias("table_description"),
                lit(descriptions.column_description(name, column)).alias(
                    "column_description"
                ),
            )
            for position, (column, dtype) in enumerate(df.dtypes, 1)
        ]
        return df.agg(array(*column_profiles).alias("lines")).select(inline("lines"))

    return union_by_position(
        describe_columns(name, df)
        for name, df in deduplicate_and_add_views(tables, scratch.stage).items()
    )
