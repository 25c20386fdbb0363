"""Utilities for ragged arrays, stored as a flat array of values plus an array of segment offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data) -> pa.LargeBinaryArray:
    """Build an Arrow binary array with one value per segment, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of Arrow lists into their flattened values. Null lists are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def gather_bytes(
    values: pa.LargeBinaryArray, indices, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Look up ``indices`` in ``values`` and concatenate the resulting bytes within each segment."""
    _, byte_offsets, data = values.take(indices).buffers()
    return to_binary_array(
        np.frombuffer(byte_offsets, np.int64, len(indices) + 1)[offsets], data or b""
    )


def joined(values: pa.LargeBinaryArray) -> bytes:
    """Concatenate all values of a binary array."""
    return gather_bytes(values, np.arange(len(values)), np.array([0, len(values)]))[
        0
    ].as_py()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(codes: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map code points through ``func``, calling it once per distinct character."""
    lookup = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
    lookup[codes] = 1
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup.take(codes)
