"""Jobs that run data quality checks on a warehouse and report whether they pass."""

from __future__ import annotations

import logging
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from linernotes.errors import DataQualityError
from linernotes.operators.lookups import extract_related_rows, prefilter_reviews
from linernotes.operators.profiles import changed_rows
from linernotes.operators.quality import (
    CONSTRAINT_TESTS,
    DATA_TESTS,
    check_constraints,
    find_failing_rows,
    get_test_by_name,
    quality_report,
)
from linernotes.operators.spot_checks import find_spot_check_failures
from linernotes.operators.stacking import union_by_position, sum_counts_per_table
from linernotes.operators.views import register_views, with_views
from linernotes.schemas import Table, Tables
from linernotes.sources.manifests import JSON_OPTIONS
from linernotes.sources.scratch import Stage, stage, temporary_stage
from linernotes.sources.versions import Draft, Version
from linernotes.sources.warehouse import (
    CHECKED_RUN,
    Warehouse,
    propagate_checked_status,
    publish_warehouse,
    read_recent_rows,
)

log = logging.getLogger(__name__)

TEST_RESULTS = Table(
    "test_results",
    {
        "table_name": "string",
        "column_name": "string",
        "test": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
)
CELL_COUNT_COLUMNS = (
    "row_count",
    "null_cells",
    "empty_cells",
    "multiline_cells",
    "text_chars",
)
COMPARISON = Table(
    "comparison",
    {
        "table_name": "string",
        **dict.fromkeys(("rows_before", "changed_rows", *CELL_COUNT_COLUMNS), "bigint"),
    },
)


class Verdict(NamedTuple):
    """The overall pass/fail status of a check, with the supporting detail rows."""

    passed: bool
    details: DataFrame


def _log_check_result(check_name: str, result: Verdict) -> Verdict:
    if result.passed:
        log.info("%s passed", check_name)
    else:
        log.warning("%s FAILED", check_name)
    return result


def run_data_tests(tables: Tables) -> Verdict:
    """Run all declared data tests on the tables and both views, without stopping at the first failure."""
    report = stage(quality_report(with_views(tables)))
    return _log_check_result(
        "data tests", Verdict(report.filter("NOT passed").isEmpty(), report)
    )


def run_one_test(tables: Tables, name: str) -> Verdict:
    """Run a data test or constraint by name, e.g. ``tombstones.score.not_null``. ``details`` has the failing rows."""
    test = get_test_by_name(name)
    failures = stage(
        find_failing_rows(tables if test.table in tables else with_views(tables), test)
    )
    return _log_check_result(name, Verdict(failures.isEmpty(), failures))


def select_recently_affected_rows(
    warehouse: Warehouse, runs: int = 1, stage: Stage = stage
) -> Tables:
    """Return the subset of the eight tables needed to run any data test on the last ``runs`` runs.

    It contains the rows those runs wrote, existing rows with the same keys, and the parent rows of both.
    These are read by key lookup, so testing a small load avoids a full scan of a large warehouse.
    """
    return extract_related_rows(
        warehouse, read_recent_rows(warehouse.version, runs), stage
    )


def load_quality_report(warehouse: Warehouse, runs: int = 1) -> DataFrame:
    """Report data test results for rows affected by the last ``runs`` runs, with ``tested_rows`` per table or view."""
    affected_tables = select_recently_affected_rows(warehouse, runs)
    relations = with_views(affected_tables)
    unit_counts = union_by_position(
        df.selectExpr(f"'{name}' AS table_name", "1 AS tested_rows")
        for name, df in relations.items()
    )
    return run_data_tests(affected_tables).details.join(
        sum_counts_per_table(unit_counts, relations), "table_name"
    )


def find_all_failing_rows(tables: Tables) -> DataFrame:
    """Return the failing rows of every data test, as ``test_name`` and the JSON-encoded ``row``.

    Failures are first counted for all tests together, so only failing tests need a separate scan.
    """
    relations = with_views(tables)
    failed_tests = [
        test
        for test, result in zip(DATA_TESTS, quality_report(relations).collect())
        if not result.passed
    ]
    row_json = to_json(struct("*"), JSON_OPTIONS)
    failures_per_test = [
        find_failing_rows(relations, test).select(lit(test.name), row_json)
        for test in failed_tests
    ]
    return union_by_position(
        [
            relations["reviews"].limit(0).selectExpr("'' AS test_name", "'' AS row"),
            *failures_per_test,
        ]
    )


def run_spot_checks(tables: Tables, checks: DataFrame) -> Verdict:
    """Run hand-written checks on the stored review bodies. ``details`` has the failures."""
    failures = stage(
        find_spot_check_failures(prefilter_reviews(tables, checks), checks)
    )
    return _log_check_result("spot checks", Verdict(failures.isEmpty(), failures))


def _require_checks_pass(relations: Tables) -> pa.Table:
    """Return the data test results, or raise ``DataQualityError`` if any test or constraint fails.

    Both are evaluated in a single pass. A second pass runs only on failure, to report a violating key.
    """
    results = quality_report(relations, [*DATA_TESTS, *CONSTRAINT_TESTS]).toArrow()
    if failed := [result for result in results.to_pylist() if not result["passed"]]:
        if violation := check_constraints(relations).first():
            raise DataQualityError(
                f"{violation.table_name} has a {violation.rule} at {violation.key_1}"
            )
        raise DataQualityError(
            "{table_name}.{column_name} fails its {test} test".format(**failed[0])
        )
    return results[: len(DATA_TESTS)]


def publish_if_valid(draft: Draft) -> Warehouse:
    """Publish newly written tables with their test results and register the SQL views, if all checks pass."""
    # Set this first so the views are tested as readers will see them. It is only published if the checks pass.
    draft.notes[CHECKED_RUN] = draft.number
    warehouse = Warehouse(draft)
    relations = with_views(warehouse)
    draft.write(
        TEST_RESULTS,
        draft.spark.createDataFrame(_require_checks_pass(relations)).coalesce(1),
        replace=True,
    )
    log.info("all constraints and data tests passed")
    publish_warehouse(draft)
    register_views(relations)
    return warehouse


def publish_if_load_is_valid(draft: Draft) -> Warehouse:
    """Publish an append or merge if all affected rows pass the data tests and constraints.

    This includes existing artists that the load references. Failures in unrelated rows do not block it.
    A checked warehouse keeps that status, so its views continue to skip deduplication.
    """
    with temporary_stage(draft.spark) as temp_stage:
        _require_checks_pass(
            with_views(
                select_recently_affected_rows(Warehouse(draft), stage=temp_stage)
            )
        )
    log.info("the loaded rows passed all constraints and data tests")
    propagate_checked_status(draft)
    return Warehouse(publish_warehouse(draft))


def publish_if_unchanged(draft: Draft, before: Tables, after: Tables) -> Version:
    """Publish rewritten tables with a row-level comparison against the originals, if no row differs.

    The comparison also profiles the data as read back, so a summary does not need to rescan the new tables.
    """
    draft.write(COMPARISON, changed_rows(before, after, with_cells=True), replace=True)
    if mismatch := draft.read(COMPARISON).filter("changed_rows > 0").first():
        raise DataQualityError(
            f"{mismatch.changed_rows} rows of {mismatch.table_name} would be lost or gained"
        )
    return publish_warehouse(draft)
