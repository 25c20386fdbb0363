"""Test that the streaming backlog handles out-of-order manifests and fetches and matches the batch fetch plan."""

import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from linernotes.cli import main
from linernotes.queries.crawl import plan_review_fetches
from linernotes.queries.streams import stream_fetch_backlog
from linernotes.schemas import PAGE_MANIFESTS, REVIEW_PAGES
from linernotes.sources.versions import Draft, Version
from linernotes.streaming import state
from linernotes.streaming.backlog import BACKLOG, read_fetch_backlog, run_backlog
from linernotes.streaming.batches import read_stream
from tests.support.pages import review_page
from tests.support.plain_crawl import archive_key, group_by
from tests.support.rows import assert_same_rows, read_rows, write_rows

INPUT_TABLES = PAGE_MANIFESTS, REVIEW_PAGES


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(spark, tmp_path):
    def run(batch_name, manifests, fetches, trigger_interval=None):
        for table, rows in zip(INPUT_TABLES, (manifests, fetches)):
            write_rows(tmp_path / table.name / f"{batch_name}.parquet", table, rows)
        input_streams = [
            read_stream(spark, tmp_path / table.name, table) for table in INPUT_TABLES
        ]
        run_backlog(*input_streams, str(tmp_path / "out"), every=trigger_interval)
        return str(tmp_path / "out")

    return run


def compute_expected_backlog(data_dir, crawl):
    manifests = read_rows(data_dir, PAGE_MANIFESTS)
    links = [
        (url, ts) for ts, _, urls in manifests for url in urls or [] if url is not None
    ]
    current_link_counts = Counter(archive_key(url) for _, _, url in crawl.links)
    attempts_by_key = group_by(crawl.fetches, lambda fetch: archive_key(fetch.url))
    for key, listings in group_by(links, lambda link: archive_key(link[0])).items():
        url, first_listed_ts = map(min, zip(*listings))
        failure_count = sum(
            not fetch.page.is_complete for fetch in attempts_by_key[key]
        )
        first_success_ts = min(
            (fetch.ts for fetch in attempts_by_key[key] if fetch.page.is_complete),
            default=None,
        )
        last_attempt_ts = max(
            (fetch.ts for fetch in attempts_by_key[key]), default=None
        )
        pending_status = (
            "given_up" if failure_count >= 50 else "retry" if failure_count else "new"
        )
        status = (
            "fetched"
            if first_success_ts
            else pending_status if current_link_counts[key] else "delisted"
        )
        yield key, url, first_listed_ts, current_link_counts[
            key
        ], failure_count, last_attempt_ts, first_success_ts, status, f"https://reviews.example{url}"


@given(st.lists(st.sampled_from("12345"), min_size=1))
def test_deltas_for_a_key_sum_to_its_latest_row(timestamps):
    key_state, net_counts = [], Counter()
    for ts in timestamps:
        key_state, deltas = state._replace_if_newer(key_state, [[ts, f"row {ts}"]])
        for row, delta in deltas:
            net_counts[row] += int(delta)
    assert {row: count for row, count in net_counts.items() if count} == {
        f"row {max(timestamps)}": 1
    }


def test_single_micro_batch_matches_batch_fetch_plan(spark, data_dir, crawl):
    backlog_df = stream_fetch_backlog(spark, data_dir)
    assert_same_rows(backlog_df, compute_expected_backlog(data_dir, crawl))
    pending_df = backlog_df.filter("status NOT IN ('fetched', 'delisted')").select(
        "archive_key"
    )
    assert_same_rows(
        pending_df, plan_review_fetches(spark, data_dir).select("archive_key")
    )


def test_handles_out_of_order_rows_duplicates_and_batch_replay(
    spark, data_dir, crawl, deliver, monkeypatch
):
    tables = [read_rows(data_dir, table) for table in INPUT_TABLES]
    for rows in tables:
        random.Random(5).shuffle(rows)

    def publish_then_fail(draft, publish=Draft.publish, **notes):
        publish(draft, **notes)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Draft, "publish", publish_then_fail)
        deliver(
            "first",
            *(rows[: len(rows) * 6 // 10] for rows in tables),
            trigger_interval="1 second",
        )
    assert not spark.streams.active
    output_dir = deliver("second", *(rows[len(rows) * 4 // 10 :] for rows in tables))
    assert_same_rows(
        read_fetch_backlog(spark, output_dir), compute_expected_backlog(data_dir, crawl)
    )


def test_tracks_delisted_and_relisted_reviews_and_writes_only_changed_rows(
    spark, deliver, tmp_path
):
    def day(day_of_month):
        return datetime(2024, 3, day_of_month)

    def read_statuses(output_dir):
        return {
            row.archive_key: row.status
            for row in read_fetch_backlog(spark, output_dir, max_attempts=2).collect()
        }

    assert read_statuses(deliver(0, [], [])) == {}
    first_manifests = [
        (day(2), 1, ["/a/", "/b/", "/b/", None, "/pin/"]),
        (day(2), 2, ["/c/", "/d/", "/pin/"]),
        (day(2), 3, None),
    ]
    failed_fetch = ("/c/", day(3), None)
    expected = {"a": "new", "b": "new", "c": "retry", "d": "new", "pin": "new"}
    assert (
        read_statuses(
            deliver(
                1,
                first_manifests,
                [failed_fetch, failed_fetch, ("/early/", day(1), review_page())],
            )
        )
        == expected
    )

    second_manifests = [(day(4), 1, ["/early/"]), (day(1), 2, ["/outdated/"])]
    expected |= {
        "a": "fetched",
        "b": "delisted",
        "c": "given_up",
        "early": "fetched",
        "outdated": "delisted",
    }
    assert (
        read_statuses(
            deliver(
                2,
                second_manifests,
                [failed_fetch, ("/c", day(4), ""), ("/a", day(4), review_page())],
            )
        )
        == expected
    )

    write_rows(
        tmp_path / "page_manifests" / "3.parquet",
        PAGE_MANIFESTS,
        [(day(5), 3, ["/b/"])],
    )
    dirs_by_option = {
        "manifest-table": "page_manifests",
        "fetches": "review_pages",
        "out": "out",
        "save": "todo",
    }
    options = [
        f"--{option}={tmp_path / name}" for option, name in dirs_by_option.items()
    ]
    assert main(["stream-backlog", "--max-attempts=2", *options]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "todo")).select("url"),
        [("/b/",), ("/d/",), ("/pin/",)],
    )
    latest_version = Version.latest(spark, tmp_path / "out")
    assert_same_rows(
        latest_version.read(BACKLOG)
        .filter(f"run = {latest_version.number}")
        .select("url"),
        [("/b/",)],
    )
