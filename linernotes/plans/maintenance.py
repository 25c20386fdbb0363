"""Copy, compact and repair a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from linernotes.concurrency import run_concurrently
from linernotes.operators.partitioning import skew_join
from linernotes.operators.rules import is_valid_score
from linernotes.operators.stacking import union_by_position, sum_counts_per_table
from linernotes.plans.checks import COMPARISON, publish_if_valid, publish_if_unchanged
from linernotes.schemas import WAREHOUSE_TABLES, Table, Tables
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import Version
from linernotes.sources.warehouse import (
    Warehouse,
    compact_runs,
    propagate_checked_status,
    open_warehouse,
    plan_table_writes,
    write_warehouse,
)

REMOVED_ROWS = Table(
    "quarantine",
    {"table_name": "string", "fault": "string", "row": "string", "copies": "bigint"},
)
VIOLATION_TYPES = ("repeat", "incomplete", "orphan")


def copy_warehouse(spark: SparkSession, tables: Tables, output_dir: str) -> Warehouse:
    """Deduplicate the tables and publish them as a separate warehouse, laid out for joins and lookups.

    Orphan rows and rows with nulls are not filtered out.
    """
    deduplicated = {name: df.distinct() for name, df in tables.items()}
    return write_warehouse(spark, deduplicated, output_dir, tables["reviews"].count())


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Rewrite each table as a single run, so readers need not process the runs and delete markers of past merges.

    The bucket count is recomputed. The result is published only if every row is unchanged.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    draft = warehouse.version.draft()
    compact_runs(draft)
    propagate_checked_status(draft)
    return Warehouse(publish_if_unchanged(draft, warehouse, Warehouse(draft)))


def compaction_summary(compacted: Warehouse) -> DataFrame:
    """Return per-table row counts before and after compaction, read-back statistics and the remaining run count."""
    run_numbers = set().union(
        *(compacted.version.run_numbers(name) for name in compacted)
    )
    valid_scores = compacted["tombstones"].filter(is_valid_score(col("score")))
    score_sums = valid_scores.groupBy(lit("tombstones").alias("table_name")).agg(
        F.sum("score").alias("score_sum")
    )
    return (
        compacted.version.read(COMPARISON)
        .join(score_sums, "table_name", "left")
        .selectExpr(
            "table_name",
            "rows_before",
            "row_count AS rows_after",
            "changed_rows",
            "null_cells",
            "text_chars",
            "coalesce(score_sum, 0) AS score_sum",
            f"{len(run_numbers)} AS runs_after",
        )
    )


def _classify_violations(table: Table, df: DataFrame, classified: Tables) -> DataFrame:
    """Return distinct rows with their occurrence count (``copies``) and violation type (``fault``, null if valid)."""
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in table.required)
    df = df.groupBy(*table.columns).agg(count("*").alias("copies"))
    df = df.withColumn("fault", expr(f"if({is_incomplete}, 'incomplete', NULL)"))
    for column, parent in table.parents.items():
        parent_keys = (
            classified[parent]
            .filter("fault IS NULL")
            .selectExpr(column, "true AS has_parent")
        )
        violation = expr("coalesce(fault, if(has_parent, NULL, 'orphan'))")
        df = (
            skew_join(df, parent_keys, column, "left")
            .withColumn("fault", violation)
            .drop("has_parent")
        )
    return df


def _get_removed_rows(table: Table, classified_df: DataFrame) -> DataFrame:
    violations = classified_df.filter("copies > 1 OR fault IS NOT NULL").selectExpr(
        f"'{table.name}' AS table_name",
        f"to_json(struct({', '.join(table.columns)})) AS row",
        "stack(2, 'repeat', copies - 1, fault, 1L) AS (fault, copies)",
    )
    return violations.filter("fault IS NOT NULL AND copies > 0")


def repair_warehouse(spark: SparkSession, tables: Tables, output_dir: str) -> Warehouse:
    """Publish a copy without duplicate, incomplete or orphan rows, once it passes all data quality checks.

    Parent tables are processed before their children, so removals cascade to child rows.
    Every removed row is quarantined as JSON with its violation type.
    """
    draft = Version.latest(spark, output_dir).draft()
    with temporary_stage(spark) as stage:
        classified: dict[str, DataFrame] = {}
        while pending := [
            table for table in WAREHOUSE_TABLES if table.name not in classified
        ]:
            ready = [
                table
                for table in pending
                if classified.keys() >= set(table.parents.values())
            ]
            tasks = [
                partial(
                    stage, _classify_violations(table, tables[table.name], classified)
                )
                for table in ready
            ]
            classified.update(
                zip((table.name for table in ready), run_concurrently(spark, *tasks))
            )

        valid_tables = {
            name: df.filter("fault IS NULL") for name, df in classified.items()
        }
        removed_df = union_by_position(
            _get_removed_rows(table, classified[table.name])
            for table in WAREHOUSE_TABLES
        )
        writes = plan_table_writes(
            draft, valid_tables, True, classified["reviews"].count()
        )
        run_concurrently(
            spark, *writes, lambda: draft.write(REMOVED_ROWS, removed_df, replace=True)
        )
    return publish_if_valid(draft)


def repair_summary(repaired: Warehouse) -> DataFrame:
    """Return per-table counts of a repair's input rows, rows removed by violation type, and retained rows."""
    retained_df = union_by_position(
        df.selectExpr(f"'{name}' AS table_name", "'kept' AS fault", "1L AS copies")
        for name, df in repaired.items()
    )
    outcomes = retained_df.unionByName(
        repaired.version.read(REMOVED_ROWS).select(*retained_df.columns)
    )
    count_exprs = [
        f"if(fault = '{outcome}', copies, 0) AS {outcome}_rows"
        for outcome in (*VIOLATION_TYPES, "kept")
    ]
    return sum_counts_per_table(
        outcomes.selectExpr("table_name", "copies AS stored_rows", *count_exprs),
        repaired,
    )
