"""Helpers for building small test tables and comparing rows regardless of order."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linernotes.schemas import WAREHOUSE_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark, table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def create_warehouse(spark, **rows_by_table):
    """Create a DataFrame for each of the eight warehouse tables, empty unless rows are provided for it."""
    return {
        table.name: create_dataframe(spark, table, rows_by_table.get(table.name, []))
        for table in WAREHOUSE_TABLES
    }


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)
    return str(path)


def read_rows(data_dir, table):
    return to_tuples(
        pq.read_table(
            f"{data_dir}/{table.name}.parquet", columns=list(table.columns)
        ).to_pylist()
    )


def _to_nested_tuple(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_tuples(rows):
    """Convert a DataFrame or an iterable of rows to a list of nested tuples."""
    return [
        _to_nested_tuple(row)
        for row in (rows.toArrow().to_pylist() if hasattr(rows, "toArrow") else rows)
    ]


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [round(value, 5) for value in row if isinstance(value, float)]
    )


def _approx_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or repr(
            left
        ) == repr(right)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            _approx_equal(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)
