"""Helpers for running NumPy kernels on DataFrames, over size-bounded slices or batches of complete groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
"""Bytes of text per kernel call. Intermediate arrays are tens of times larger and should fit in the CPU cache."""

ROW_OVERHEAD_BYTES = 64
"""Fixed size added to each row, so that slices of empty texts are also bounded."""


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices that exceed ``max_size`` by at most one row. Rows are never split."""
    slice_ids = np.cumsum(sizes + ROW_OVERHEAD_BYTES, dtype=np.int64) // max_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row range and byte values of each slice of a string or binary column. Nulls become empty bytes."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield row_slice, [
            text or b"" for text in texts[row_slice].cast(pa.large_binary()).to_pylist()
        ]
    # Python workers are reused and would otherwise hold the memory of their largest batch while idle.
    pa.default_memory_pool().release_unused()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_kernel_columns(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    input_cols: Sequence[Column | str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns of the same name.

    ``kernel`` receives a slice of the first input as a list of bytes and slices of the rest as Arrow arrays, and
    returns one sequence per output column. Only the input and output columns are transferred to and from Python.
    """
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_type))

    def run_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch if isinstance(batch, tuple) else [batch]
            for row_slice, encoded_texts in text_slices(texts, slice_bytes):
                outputs = kernel(
                    encoded_texts, *(array[row_slice] for array in extra_arrays)
                )
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(outputs, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so the optimiser does not evaluate it once for a filter and again for the output.
    kernel_udf = arrow_udf(run_kernel, output_type).asNondeterministic()
    text_col, *extra_cols = [
        col(column) if isinstance(column, str) else column for column in input_cols
    ]
    result_col = unique_column_name(df, "found")
    result_df = df.withColumn(
        result_col, kernel_udf(text_col.cast("binary"), *extra_cols)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in output_type.names}
    ).drop(result_col)


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    kernel: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Repartition by the first of ``sort_cols``, a hash key, and apply ``kernel`` to batches of complete groups.

    Each call receives up to one Arrow batch plus the remainder of one group, so callers must keep groups small.
    """
    arrow_schema = pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))

    def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            keys = table[sort_cols[0]].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield table.slice(0, last_group_start)
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            yield pa.Table.from_batches(pending_batches)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches):
            yield from pa.table(list(kernel(table)), schema=arrow_schema).to_batches()

    return (
        df.repartition(sort_cols[0])
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(run_kernel, schema)
    )
