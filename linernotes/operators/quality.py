"""Data tests and key constraints for file-based tables, which enforce neither.

The ``check_*`` operators return the failing rows of one test. The reports cover the whole
warehouse; they union the keys of many tables and count them in one aggregation, which tolerates any
skew and costs one shuffle of a few columns instead of a join per test.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linernotes.operators.partitioning import skew_join
from linernotes.operators.stacking import union_by_position
from linernotes.schemas import WAREHOUSE_TABLES, Table, Tables


class DataTest(NamedTuple):
    """A ``unique``, ``not_null`` or ``relationships`` test on a column.

    A ``relationships`` test references the column of the same name in ``parent``.
    A ``unique`` test may name two columns, separated by a comma.
    """

    table: str
    column: str
    kind: str
    parent: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column.replace(', ', '+')}.{self.kind}"


DATA_TESTS = (
    DataTest("reviews", "review_url", "unique"),
    DataTest("reviews", "is_standard_review", "not_null"),
    DataTest("reviews", "pub_date", "not_null"),
    DataTest("reviews", "body", "not_null"),
    DataTest("artists", "artist_id", "unique"),
    DataTest("artists", "artist_id", "not_null"),
    DataTest("artists", "name", "not_null"),
    DataTest("tombstones", "review_tombstone_id", "unique"),
    DataTest("tombstones", "review_tombstone_id", "not_null"),
    DataTest("tombstones", "review_url", "not_null"),
    DataTest("tombstones", "review_url", "relationships", "reviews"),
    DataTest("tombstones", "picker_index", "not_null"),
    DataTest("tombstones", "title", "not_null"),
    DataTest("tombstones", "score", "not_null"),
    DataTest("artist_review_map", "review_url", "relationships", "reviews"),
    DataTest("artist_review_map", "artist_id", "relationships", "artists"),
    DataTest("author_review_map", "review_url", "relationships", "reviews"),
    DataTest("author_review_map", "author", "not_null"),
    DataTest("genre_review_map", "review_url", "relationships", "reviews"),
    DataTest("genre_review_map", "genre", "not_null"),
    DataTest(
        "tombstone_label_map", "review_tombstone_id", "relationships", "tombstones"
    ),
    DataTest("tombstone_label_map", "label", "not_null"),
    DataTest(
        "tombstone_release_year_map",
        "review_tombstone_id",
        "relationships",
        "tombstones",
    ),
    DataTest("tombstone_release_year_map", "release_year", "not_null"),
    DataTest("reviews_flat", "review_url", "unique"),
    DataTest("reviews_flat", "review_url", "relationships", "reviews"),
    DataTest("standard_reviews_flat", "review_url", "unique"),
    DataTest("standard_reviews_flat", "review_url", "relationships", "reviews"),
)
CONSTRAINT_TESTS = (
    *(
        DataTest(table.name, ", ".join(table.key), "unique")
        for table in WAREHOUSE_TABLES
    ),
    *(
        DataTest(table.name, column, "not_null")
        for table in WAREHOUSE_TABLES
        for column in table.required
    ),
)
"""Primary key and not-null constraints as tests. They all pass if and only if ``check_constraints`` returns no rows."""


def get_test_by_name(name: str) -> DataTest:
    """Return the data test or constraint test with the given name."""
    tests_by_name = {test.name: test for test in (*DATA_TESTS, *CONSTRAINT_TESTS)}
    if name not in tests_by_name:
        raise ValueError(
            f"there is no test {name!r}; there are {', '.join(sorted(tests_by_name))}"
        )
    return tests_by_name[name]


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    counts = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows in which ``column`` is null."""
    return df.filter(col(column).isNull())


def check_relationship(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key is missing from the parent."""
    parent_keys = parent_df.select(col(parent_column).alias(column)).distinct()
    return skew_join(child_df.dropna(subset=[column]), parent_keys, column, "left_anti")


def find_failing_rows(relations: Tables, test: DataTest) -> DataFrame:
    """Return the rows that fail one ``quality_report`` test, or for ``unique`` each duplicate key with its count."""
    df = relations[test.table]
    if test.kind == "unique":
        return check_unique(df, test.column.split(", "))
    if test.kind == "not_null":
        return check_not_null(df, test.column)
    return check_relationship(df, test.column, relations[test.parent], test.column)


def _count_target(test: DataTest) -> tuple[str, bool]:
    """Return a test's column and whether it counts nulls instead of values. Tests with the same target share counts."""
    return test.column, test.kind == "not_null"


def _count_entry_sql(
    target_id: int, column: str, count_nulls: bool, df: DataFrame
) -> str:
    """Build SQL for a row's entry in a target's counts, or null if it has none.

    Null values are keyed by the row's first column.
    """
    if count_nulls:
        condition = f"{column} IS NULL"
        key_1 = df.columns[0]
        key_2 = "NULL"
    else:
        key_columns = column.split(",")
        condition, (key_1, key_2) = (
            " AND ".join(f"{name} IS NOT NULL" for name in key_columns),
            (*key_columns, "NULL")[:2],
        )
    return f"if({condition}, struct({target_id} AS subject, string({key_1}) AS key_1, string({key_2}) AS key_2), NULL)"


def _aggregate_test_counts(
    relations: Tables, tests: Sequence[DataTest]
) -> tuple[DataFrame, dict[DataTest, str]]:
    """Count each relation's rows per target and key, with one scan per relation and one shuffle in total.

    Also returns, per test, a SQL expression for the number of failing rows that each aggregated row represents.
    """
    targets = list(dict.fromkeys(map(_count_target, tests)))
    target_ids: dict[str, set[int]] = {}
    for test in tests:
        for name in filter(None, (test.table, test.parent)):
            target_ids.setdefault(name, set()).add(targets.index(_count_target(test)))

    def select_entries(source_id: int, name: str) -> DataFrame:
        entries_sql = ", ".join(
            _count_entry_sql(i, *targets[i], relations[name])
            for i in sorted(target_ids[name])
        )
        return relations[name].selectExpr(
            f"inline(array({entries_sql}))", f"{source_id} AS source"
        )

    def failing_rows_sql(test: DataTest) -> str:
        condition = {
            "not_null": "true",
            "unique": f"{test.table} > 1",
            "relationships": f"{test.parent} = 0",
        }[test.kind]
        return f"if(subject = {targets.index(_count_target(test))} AND {condition}, {test.table}, 0)"

    entries = union_by_position(
        select_entries(*item) for item in enumerate(target_ids)
    ).filter("subject IS NOT NULL")
    count_exprs = [
        F.expr(f"count_if(source = {source_id}) AS {name}")
        for source_id, name in enumerate(target_ids)
    ]
    return entries.groupBy("subject", "key_1", "key_2").agg(*count_exprs), {
        test: failing_rows_sql(test) for test in tests
    }


def _report_row_sql(test: DataTest, metric_sql: str) -> str:
    return f"struct('{test.table}' AS table_name, '{test.column}' AS column_name, '{test.kind}' AS test, {metric_sql})"


def quality_failures(
    relations: Tables, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Return each failed test's ``culprit`` values: the tested value or, if that is null, the row's first column."""
    counts, failing_row_exprs = _aggregate_test_counts(relations, tests)
    rows_sql = ", ".join(
        _report_row_sql(test, f"{expr} AS row_count")
        for test, expr in failing_row_exprs.items()
    )
    return (
        counts.filter(f"{' + '.join(failing_row_exprs.values())} > 0")
        .selectExpr(
            "coalesce(key_1 || ', ' || key_2, key_1) AS culprit",
            f"inline(array({rows_sql}))",
        )
        .filter("row_count > 0")
        .select("table_name", "column_name", "test", "culprit", "row_count")
    )


def quality_report(
    relations: Tables, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Return one row per distinct test, in order, with its ``failures``. ``relations`` holds the tables and views.

    A ``unique`` test counts each duplicated value as one failure. The other tests count rows.
    """
    counts, failing_row_exprs = _aggregate_test_counts(relations, tests)
    failures = {
        test: f"least({expr}, 1)" if test.kind == "unique" else expr
        for test, expr in failing_row_exprs.items()
    }
    rows_sql = ", ".join(
        _report_row_sql(test, f"coalesce(sum({expr}), 0) AS failures")
        for test, expr in failures.items()
    )
    report = counts.selectExpr(f"array({rows_sql}) AS lines").selectExpr(
        "inline(lines)"
    )
    return report.withColumn("passed", col("failures") == 0)


def key_column_exprs(table: Table) -> list[str]:
    """Build SQL for ``table_name``, ``key_1`` and ``key_2``, a common schema for unioning the keys of all tables."""
    key_1, key_2 = (*table.key, "NULL")[:2]
    return [
        f"'{table.name}' AS table_name",
        f"{key_1} AS key_1",
        f"string({key_2}) AS key_2",
    ]


def check_constraints(tables: Tables) -> DataFrame:
    """Count the rows with a duplicate key or a null required column, per table, rule and primary key."""

    def select_candidate_violations(table: Table) -> DataFrame:
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
        rules = [f"if({key_not_null}, 'duplicate_key', NULL)"]
        rules += [
            f"if({column} IS NULL, 'null_{column}', NULL)" for column in table.required
        ]
        return tables[table.name].selectExpr(
            *key_column_exprs(table), f"explode(array({', '.join(rules)})) AS rule"
        )

    counts = (
        union_by_position(map(select_candidate_violations, WAREHOUSE_TABLES))
        .filter("rule IS NOT NULL")
        .groupBy("table_name", "rule", "key_1", "key_2")
        .agg(count("*").alias("row_count"))
    )
    return counts.filter("rule != 'duplicate_key' OR row_count > 1")


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return the foreign key values missing from their direct parent table, with row counts per child column."""
    foreign_keys = [
        (table.name, column, parent)
        for table in WAREHOUSE_TABLES
        for column, parent in table.parents.items()
    ]
    child_keys = union_by_position(
        tables[child].selectExpr(
            f"'{child}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_value",
            f"'{parent}' AS parent_table",
        )
        for child, column, parent in foreign_keys
    )
    parent_keys = union_by_position(
        tables[parent].selectExpr(
            f"{column} AS missing_value", f"'{parent}' AS parent_table"
        )
        for column, parent in sorted({foreign_key[1:] for foreign_key in foreign_keys})
    )
    counts = (
        child_keys.filter("missing_value IS NOT NULL")
        .groupBy(*child_keys.columns)
        .agg(count("*").alias("row_count"))
    )
    return counts.join(parent_keys.distinct(), parent_keys.columns, "left_anti").select(
        *counts.columns
    )
