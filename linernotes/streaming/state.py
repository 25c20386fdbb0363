"""Per-key state in Spark's state store, so that a batch's cost depends on its own keys rather than the full history.

The store is checkpointed with the stream, so a replayed batch sees the same state. To handle hot keys, each task
pre-aggregates its rows per key before the shuffle, and the task that owns the key aggregates incrementally as it reads.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from linernotes.sources.manifests import JSON_OPTIONS

# Pickle the fold functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Items = list[list[str | None]]
"""Rows with their values cast to strings. Timestamps in the years 1 to 9999 still sort chronologically."""

_LOSSLESS_JSON_OPTIONS = {**JSON_OPTIONS, "maxStringLen": str(2**31 - 1)}
_KEYED_ITEMS_SCHEMA = "key string, items string"
_KEYED_ITEMS_COLUMNS = pd.Index(["key", "items"], dtype=object)
_MIN_PADDING_ROWS = 8
_STATE_CHARS_PER_PADDING_ROW = 500


class StatefulFold(NamedTuple):
    """The functions that define a per-key stateful aggregation.

    ``condense`` pre-aggregates a subset of items, keeping any that could affect the result given other past or future input.
    ``advance`` takes the current state and the pre-aggregated new items, and returns the new state and the output rows.
    """

    condense: Callable[[Items], Items]
    advance: Callable[[Items, Items], tuple[Items, Items]]


def _build_padded_output(
    output_rows: list[tuple[str, str]], state: GroupState
) -> pd.DataFrame:
    """Return a state entry's output rows, padded with null rows in proportion to the state size.

    A Python worker buffers every state it has processed until it has a full Arrow batch of output to send.
    Without padding, a fold that rarely emits would hold the state of an entire partition in memory.
    """
    state_size = len(state.get[0]) if state.exists else 0
    padding = [(None, None)] * (
        _MIN_PADDING_ROWS + state_size // _STATE_CHARS_PER_PADDING_ROW
    )
    return pd.DataFrame(
        np.array(output_rows + padding, object),
        columns=_KEYED_ITEMS_COLUMNS,
        dtype=object,
    )


def fold_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    fold: StatefulFold,
    output_schema: str,
    buckets: int | None = None,
) -> DataFrame:
    """Apply a stateful fold to each key's ``values``, returning the keys and the columns in ``output_schema``.

    Serializing a state entry to and from Python costs far more than a small fold. If ``buckets`` is set, keys are
    hashed into that many entries, which bounds this cost per batch. The count must not change for a given checkpoint.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups: dict[str, Items] = {}
            for key, *item in zip(*batch.to_pydict().values()):
                groups.setdefault(key, []).append(item)
            partials = [json.dumps(fold.condense(items)) for items in groups.values()]
            yield pa.record_batch({"key": list(groups), "items": partials})

    def update_state(
        group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming: dict[str, Items] = {}
        for chunk in chunks:
            groups: dict[str, Items] = {}
            for key, items in zip(chunk["key"].tolist(), chunk["items"].tolist()):
                groups.setdefault(key, incoming.get(key, [])).extend(json.loads(items))
            incoming |= {key: fold.condense(items) for key, items in groups.items()}
        before: dict[str, Items] = {}
        if state.exists:
            stored = json.loads(state.get[0])
            before = stored if buckets else {group_key[0]: stored}
        changed, output_rows = {}, []
        for key, items in incoming.items():
            after, rows = fold.advance(before.get(key, []), items)
            if after != before.get(key, []):
                changed[key] = after
            if rows:
                output_rows.append((key, json.dumps(rows)))
        if changed:
            state.update(
                (json.dumps(before | changed if buckets else changed[group_key[0]]),)
            )
        yield _build_padded_output(output_rows, state)

    string_cols = [
        make_valid_utf8(col(name).cast("string")).alias(f"value_{i}")
        for i, name in enumerate(values)
    ]
    keyed = stream.select(
        to_json(struct(*keys), _LOSSLESS_JSON_OPTIONS).alias("key"), *string_cols
    ).mapInArrow(pre_aggregate, _KEYED_ITEMS_SCHEMA)
    if buckets:
        keyed = keyed.withColumn("bucket", pmod(xxhash64("key"), lit(buckets)))
    folded = (
        keyed.groupBy("bucket" if buckets else "key")
        .applyInPandasWithState(
            update_state,
            _KEYED_ITEMS_SCHEMA,
            "items string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .where("key IS NOT NULL")
        .select(
            from_json("key", stream.select(*keys).schema, _LOSSLESS_JSON_OPTIONS).alias(
                "key"
            ),
            from_json("items", "array<array<string>>", _LOSSLESS_JSON_OPTIONS).alias(
                "items"
            ),
        )
        .select("key", explode_outer("items").alias("item"))
    )
    fields = enumerate(StructType.fromDDL(output_schema))
    return folded.select(
        "key.*",
        *(col("item")[i].cast(field.dataType).alias(field.name) for i, field in fields),
    )


def _emit_if_newer(before: Items, incoming: Items) -> tuple[Items, Items]:
    ((ts, row),) = incoming
    return ([[ts]], [[row, "1"]]) if [[ts]] > before else (before, [])


def _replace_if_newer(before: Items, incoming: Items) -> tuple[Items, Items]:
    ((ts, row),) = incoming
    if before and ts <= before[0][0]:
        return before, []
    return incoming, [*([old_row, "-1"] for _, old_row in before), [row, "1"]]


def _fold_latest_rows(
    stream: DataFrame, keys: Sequence[str], time_col: str, advance: Callable
) -> DataFrame:
    serialized = stream.select(
        *keys, time_col, to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("_row")
    )
    fold = StatefulFold(lambda items: [max(items)], advance)
    changes = fold_by_key(
        serialized, keys, [time_col, "_row"], fold, "_row string, change int"
    )
    return changes.select(
        inline(array(from_json("_row", stream.schema, _LOSSLESS_JSON_OPTIONS))),
        "change",
    )


def stream_latest_per_key(
    stream: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Streaming ``latest_per_key``: emit each batch's latest row per key if it is newer than all earlier batches' rows.

    Only the timestamp is kept in state, and it must not be null. Rows with the same key and timestamp must be identical.
    """
    return _fold_latest_rows(stream, keys, time_col, _emit_if_newer).drop("change")


def stream_changelog_per_key(
    stream: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """``latest_per_key`` as a changelog: emit each newer row with ``change`` 1 and retract the previous row with -1.

    Any sum weighted by ``change`` therefore equals the same sum over the latest rows, regardless of arrival
    order. The full latest row is kept in state. Rows with the same key and timestamp must be identical.
    """
    return _fold_latest_rows(stream, keys, time_col, _replace_if_newer)
