"""Helpers for inspecting physical query plans. Adaptive execution must be disabled, since it hides the operators."""

from collections import Counter
from contextlib import contextmanager


def list_plan_operators(df):
    """Return an iterator over the operators in the executed plan, each paired with its ancestors' names."""

    def walk(node, ancestors):
        yield node, ancestors
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index), [*ancestors, node.nodeName()])

    return walk(df._jdf.queryExecution().executedPlan(), [])


def count_scanned_rows(df):
    """Execute the query and count the rows output by its Parquet scans, excluding scans of staging files."""
    df.collect()
    scans = [
        node
        for node, _ in list_plan_operators(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "temporary-" not in _get_scan_paths(scan)
    )


def count_shuffles_per_scan(df, table_name):
    """Return the number of exchanges downstream of each scan of the table, in ascending order."""
    scans = [
        (node, ancestors)
        for node, ancestors in list_plan_operators(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sorted(
        ancestors.count("Exchange")
        for scan, ancestors in scans
        if f"/{table_name}/run=" in _get_scan_paths(scan)
    )


def _get_scan_paths(scan):
    return scan.relation().location().rootPaths().toString()


@contextmanager
def task_totals(spark):
    """Yield a Counter that is populated on exit with the block's task metrics: rows read, rows shuffled and result bytes."""
    spark_context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_stage_id = spark_context.dagScheduler().nextStageId()
    yield totals
    spark_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, spark_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = spark_context.statusStore().lastStageAttempt(stage_id)
            totals.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                result_bytes=stage.resultSize(),
            )
            totals.update(rows_read=stage.inputRecords())
