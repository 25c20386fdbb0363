"""Test that streaming state handles out-of-order data, stays small per key and is never fully scanned by a batch."""

import gc
import os
from datetime import datetime, timedelta
from itertools import pairwise

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linernotes.schemas import PAGE_MANIFESTS, REVIEW_PAGES, REVIEWS
from linernotes.sources.versions import Version
from linernotes.streaming import batches, crawl, pages, timelines, warehouse
from linernotes.streaming.state import StatefulFold, fold_by_key, stream_latest_per_key
from tests.support.pages import release, review_page
from tests.support.plain_crawl import group_by
from tests.support.rows import create_dataframe, write_rows

START_TS = datetime(2024, 3, 10, 2, 30)
TIMESTAMPS = st.builds(
    lambda days, seconds, micros: START_TS + timedelta(days, seconds, micros),
    *[st.integers(0, 2)] * 3,
).map(lambda ts: ts.isoformat(" ", "microseconds"))


def simulate_fold_by_key(fold, micro_batches, states=None):
    """Simulate ``fold_by_key`` in plain Python for one key's micro-batches, across all of its time buckets."""
    states = {} if states is None else states
    for batch in micro_batches:
        prefix_lengths = pairwise(timelines._TIMESTAMP_PREFIX_LENGTHS)
        bucketed = [
            (ts[:bucket_len], [ts[:child_len], ts, value])
            for bucket_len, child_len in prefix_lengths
            for ts, value in batch
        ]
        for bucket, entries in group_by(bucketed, lambda entry: entry[0]).items():
            partials = [
                fold.condense([item for _, item in entries[offset::2]])
                for offset in (0, 1)
            ]
            states[bucket], output_rows = fold.advance(
                states.get(bucket, []), fold.condense(partials[0] + partials[1])
            )
            yield from ((bucket, *row) for row in output_rows)


CHANGES_FOLD = StatefulFold(
    timelines._get_boundary_events, timelines._emit_change_corrections
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TIMESTAMPS, max_size=8), max_size=6),
    st.functions(like=lambda ts: 0, returns=st.sampled_from("12"), pure=True),
)
def test_upserted_corrections_match_changes_in_event_time_order(
    micro_batches, score_at
):
    rows = simulate_fold_by_key(
        CHANGES_FOLD, [[(ts, score_at(ts)) for ts in batch] for batch in micro_batches]
    )
    latest_by_key = {row[:2]: row[1:] for row in rows}
    timestamp_pairs = pairwise(sorted({ts for batch in micro_batches for ts in batch}))
    expected = [
        (new, old, score_at(old), score_at(new))
        for old, new in timestamp_pairs
        if score_at(old) != score_at(new)
    ]
    assert sorted(change for change in latest_by_key.values() if change[1]) == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.tuples(TIMESTAMPS, st.sampled_from(["true", "false", "false"])),
            max_size=8,
        ),
        max_size=6,
    )
)
def test_best_match_is_first_response_to_earliest_request(micro_batches):
    candidates = [
        row[1:]
        for row in simulate_fold_by_key(
            StatefulFold(timelines._get_match_candidates, timelines._update_match),
            micro_batches,
        )
    ]
    events = [event for batch in micro_batches for event in batch]
    request_ts = min(
        (ts for ts, is_request in events if is_request == "true"), default=None
    )
    response_timestamps = [
        ts
        for ts, is_request in events
        if request_ts and is_request == "false" and ts >= request_ts
    ]
    best_match = min(
        candidates,
        key=lambda candidate: (candidate[0], candidate[1] or "never"),
        default=(None, None),
    )
    assert best_match == (request_ts, min(response_timestamps, default=None))


def test_hot_key_state_is_split_into_bounded_buckets():
    states = {}
    timestamps = [
        (START_TS + timedelta(minutes=n)).isoformat(" ", "microseconds")
        for n in range(30_000)
    ]
    changes = list(
        simulate_fold_by_key(
            CHANGES_FOLD,
            [[(ts, str(i % 2)) for i, ts in enumerate(timestamps)]],
            states,
        )
    )
    assert len(changes) == len(timestamps) - 1
    assert max(map(len, states.values())) == 24 * 60


def get_state_store_metrics(query):
    """Return the number of state store reads and total state rows for the last non-empty micro-batch."""
    operators = [
        progress for progress in query.recentProgress if progress.numInputRows
    ][-1].stateOperators
    assert not any(
        operator.customMetrics["rocksdbTotalBytesReadThroughIterator"]
        for operator in operators
    )
    return sum(op.customMetrics["rocksdbGetCount"] for op in operators), sum(
        op.numRowsTotal for op in operators
    )


def test_latest_per_key_batch_reads_at_most_five_percent_of_state(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    prior_batches = [
        [(f"/{batch}/{n}/", START_TS, "first") for n in range(100)]
        for batch in range(40)
    ]
    last_batch = [
        (
            f"/{n % 40}/{n}/",
            START_TS + timedelta(microseconds=n % 3 - 1),
            'a "later"\x00🎸',
        )
        for n in range(100)
    ]
    for batch_number, rows in enumerate([*prior_batches, last_batch], 1):
        os.utime(
            write_rows(tmp_path / "in" / f"{batch_number}.parquet", REVIEW_PAGES, rows),
            (batch_number, batch_number),
        )
    stream_df = batches.read_stream(
        spark, tmp_path / "in", REVIEW_PAGES, files_per_batch=1
    )
    latest_df = stream_latest_per_key(stream_df, ["url"], "review_scrape_ts_utc")
    output_batches = []
    writer = latest_df.writeStream.foreachBatch(
        lambda batch_df, _: output_batches.append(
            sorted(map(tuple, batch_df.collect()))
        )
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()

    assert output_batches == [*map(sorted, prior_batches), sorted(last_batch[2::3])]
    assert get_state_store_metrics(query)[0] <= 0.05 * 4000


def test_fold_with_sparse_output_does_not_accumulate_state_in_worker_memory(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        }
    )
    write_rows(
        tmp_path / "in" / "1.parquet",
        REVIEW_PAGES,
        [(f"{n:04d}", START_TS, "") for n in range(2000)],
    )

    def count_live_dataframes(state, new_rows):
        is_first_or_last_key = new_rows[0][0] in ("0000", "1999")
        return new_rows, (
            [[str(sum(type(obj) is pd.DataFrame for obj in gc.get_objects()))]]
            if is_first_or_last_key
            else []
        )

    stream_df = batches.read_stream(spark, tmp_path / "in", REVIEW_PAGES)
    counts_by_url = {}
    counts_df = fold_by_key(
        stream_df,
        ["url"],
        ["url"],
        StatefulFold(list, count_live_dataframes),
        "frames int",
    )
    writer = counts_df.writeStream.foreachBatch(
        lambda batch_df, _: counts_by_url.update(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()

    assert counts_by_url.keys() == {"0000", "1999"}
    assert counts_by_url["1999"] - counts_by_url["0000"] < 500


def start_frontier(manifests, out):
    reviews_df = create_dataframe(
        manifests.sparkSession,
        REVIEWS,
        [(f"/{n}/", None, None, None) for n in range(0, 3000, 2)],
    )
    return crawl.start_frontier(manifests, reviews_df, out)


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (warehouse.start_warehouse_upsert, [REVIEW_PAGES]),
        (pages.start_score_watch, [REVIEW_PAGES]),
        (crawl.start_wait_tracker, [PAGE_MANIFESTS, REVIEW_PAGES]),
        (start_frontier, [PAGE_MANIFESTS]),
    ],
)
def test_batch_reads_only_state_for_its_keys_and_never_reads_sink(
    spark, tmp_path, monkeypatch, start, tables
):
    def run_batch(day, url_ids):
        ts = START_TS + timedelta(day)
        page = review_page([release(score=str(day))])
        urls = [f"/{url_id}/" for url_id in url_ids]
        rows_by_table = {
            "review_pages": [(url, ts, page) for url in urls],
            "page_manifests": [(ts, 1, urls)],
        }
        for table in tables:
            write_rows(
                tmp_path / table.name / f"{day}.parquet",
                table,
                rows_by_table[table.name],
            )
        stream_dfs = [
            batches.read_stream(spark, tmp_path / table.name, table) for table in tables
        ]
        query = start(*stream_dfs, str(tmp_path / "out"))
        query.awaitTermination()
        return query

    run_batch(1, range(3000))
    monkeypatch.delattr(Version, "read")
    state_reads, total_state_rows = get_state_store_metrics(
        run_batch(2, range(0, 3000, 101))
    )
    assert total_state_rows >= 3000 and 0 < state_reads < 0.05 * total_state_rows
