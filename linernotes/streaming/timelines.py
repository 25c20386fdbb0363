"""Process each key's events in event-time order, with support for arbitrarily late data and hot keys.

A late event can fall anywhere in the history, so every timestamp must be retained, which for a hot key is too much
for a single state entry. Each key therefore has one entry per *span*: one for all time, one per day and one per
second. An entry stores only the boundary events of its *subspans* (days, seconds and microseconds respectively). Any
two consecutive events are boundaries of adjacent subspans in exactly one span, and that span's entry emits them.
As a result, no entry has more than a million subspans, and each event touches three entries regardless of history.
Most entries are tiny, so they are hashed by key and span into ``BUCKETS`` buckets.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linernotes.operators.dedupe import first_per_key
from linernotes.streaming.state import StatefulFold, Items, fold_by_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 18
"""Maximum number of state store rows per stream. Changing it invalidates existing checkpoints."""

# Timestamp string prefix lengths that identify a span or subspan: all time, day, second and microsecond.
_TIMESTAMP_PREFIX_LENGTHS = (0, 10, 19, 26)


def _fold_by_time_span(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    fold: StatefulFold,
    output_schema: str,
) -> DataFrame:
    """Apply a fold to the (subspan, timestamp, value) items of each key and span."""
    span_template = f"struct(left(string({time_col}), {{}}) AS span, left(string({time_col}), {{}}) AS part)"
    with_spans = events.selectExpr(
        "*",
        f"inline(array({', '.join(span_template.format(*lengths) for lengths in pairwise(_TIMESTAMP_PREFIX_LENGTHS))}))",
    )
    return fold_by_key(
        with_spans,
        [*keys, "span"],
        ["part", time_col, value_col],
        fold,
        output_schema,
        BUCKETS,
    )


def _group_by_subspan(items: Items) -> list[Items]:
    return [list(events) for _, events in groupby(sorted(items), itemgetter(0))]


def _get_boundary_events(items: Items) -> Items:
    return [
        event
        for group in _group_by_subspan(items)
        for event in (group[:1] if group[0] == group[-1] else (group[0], group[-1]))
    ]


def _find_boundary_changes(boundaries: Items) -> dict[str, list[str]]:
    return {
        ts: [prev_ts, prev_value, value]
        for (prev_subspan, prev_ts, prev_value), (subspan, ts, value) in pairwise(
            boundaries
        )
        if prev_subspan != subspan and float(prev_value) != float(value)
    }


def _emit_change_corrections(before: Items, incoming: Items) -> tuple[Items, Items]:
    after = _get_boundary_events(before + incoming)
    old_changes = _find_boundary_changes(before)
    new_changes = _find_boundary_changes(after)
    return after, [
        [ts, *new_changes.get(ts, [None] * 3)]
        for ts in old_changes | new_changes
        if old_changes.get(ts) != new_changes.get(ts)
    ]


def track_value_changes(
    observations: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Detect changes between consecutive numeric observations of each key, as a stream of upserts and retractions.

    Each row has ``changed_ts``, ``previous_ts``, ``old_value`` and ``new_value``. It replaces any earlier row
    with the same keys, ``span`` and ``changed_ts``, and retracts that change if its other columns are null.
    """
    output_schema = "changed_ts timestamp_ntz, previous_ts timestamp_ntz, old_value double, new_value double"
    return _fold_by_time_span(
        observations,
        keys,
        time_col,
        value_col,
        StatefulFold(_get_boundary_events, _emit_change_corrections),
        output_schema,
    )


def _get_match_candidates(items: Items) -> Items:
    """Return each subspan's first response, up to the first at or after the earliest request, then that request if any."""
    responses = [
        group[0]
        for group in _group_by_subspan([item for item in items if item[2] == "false"])
    ]
    if request := min((item for item in items if item[2] == "true"), default=None):
        return [
            *responses[: sum(response[1] < request[1] for response in responses) + 1],
            request,
        ]
    return responses


def _find_first_match(items: Items) -> Items:
    if not items or items[-1][2] == "false":
        return []
    *responses, (_, request_ts, _) = items
    return [
        [request_ts, next((ts for _, ts, _ in responses if ts >= request_ts), None)]
    ]


def _update_match(before: Items, incoming: Items) -> tuple[Items, Items]:
    after = _get_match_candidates(before + incoming)
    return after, (
        []
        if _find_first_match(after) == _find_first_match(before)
        else _find_first_match(after)
    )


def match_first_responses(
    events: DataFrame, keys: Sequence[str], time_col: str, is_request_col: str
) -> DataFrame:
    """Match each key's earliest request with the first response at or after it, emitting candidates as they improve.

    Any non-request event counts as a response. Each row has ``requested_ts`` and a nullable ``answered_ts``.
    Use ``select_best_matches`` to resolve the candidates to one match per key.
    """
    output_schema = "requested_ts timestamp_ntz, answered_ts timestamp_ntz"
    return _fold_by_time_span(
        events,
        keys,
        time_col,
        is_request_col,
        StatefulFold(_get_match_candidates, _update_match),
        output_schema,
    ).drop("span")


def select_best_matches(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select one ``match_first_responses`` candidate per key, by earliest request and then earliest response."""
    flagged = candidates.selectExpr(
        *keys, "requested_ts", "answered_ts", "answered_ts IS NULL AS is_open"
    )
    return first_per_key(
        flagged, keys, ["requested_ts", "is_open", "answered_ts"]
    ).drop("is_open")
