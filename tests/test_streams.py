"""Test that streams produce correct tables with out-of-order rows, duplicates and batch replay."""

import os
import random
from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from linernotes.plans.maintenance import compact_warehouse
from linernotes.queries import get_equivalent_sql, streams
from linernotes.schemas import LISTING_PAGES, PAGE_MANIFESTS, REVIEW_PAGES, Table
from linernotes.sources.versions import Draft, Version
from linernotes.sources.warehouse import open_warehouse
from linernotes.streaming import batches, ledgers, markup, pages, warehouse
from linernotes.streaming import crawl as monitors
from tests.support.pages import artist_credit, release, review_page
from tests.support.plain_crawl import group_by, build_tables
from tests.support.plain_html import Document, parse_review
from tests.support.rows import assert_same_rows, read_rows, to_tuples, write_rows


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def run_roughly(spark, data_dir, tmp_path, monkeypatch):
    """Run a stream on two shuffled, overlapping input slices, failing after the first publish to force a replay."""

    def run(start_stream, *tables):
        output_dir = str(tmp_path / "out")
        shuffled_tables = [read_rows(data_dir, table) for table in tables]
        for rows in shuffled_tables:
            random.Random(11).shuffle(rows)

        def ingest_slice(slice_name, start_decile, end_decile):
            for table, rows in zip(tables, shuffled_tables):
                slice_rows = rows[
                    len(rows) * start_decile // 10 : len(rows) * end_decile // 10
                ]
                write_rows(
                    tmp_path / table.name / f"{slice_name}.parquet", table, slice_rows
                )
            start_stream(
                *(batches.read_stream(spark, tmp_path / t.name, t) for t in tables),
                output_dir,
            ).awaitTermination()

        def publish_then_fail(draft, original_publish=Draft.publish, **metadata):
            original_publish(draft, **metadata)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Draft, "publish", publish_then_fail)
            ingest_slice("first", 0, 6)
        ingest_slice("second", 4, 10)
        assert Version.latest(spark, output_dir).number == 2
        return output_dir

    return run


def parsing_outcomes(crawl):
    for ts, url, _, _, record, _ in crawl.fetches:
        if record is None:
            yield url, ts, False, *[None] * 7
        else:
            first_values = (
                record.artists[0][0],
                record.releases[0].title,
                record.releases[0].score,
            )
            yield url, ts, True, record.pub_date, record.is_standard, *first_values, len(
                record.releases
            ), len(
                record.body
            )


def upserted_releases(crawl):
    latest_fetches = {fetch.url: fetch for fetch in crawl.sound}
    tables = build_tables({url: fetch.record for url, fetch in latest_fetches.items()})
    for key, url, index, title, score, best_new_music, _ in tables["tombstones"]:
        record = latest_fetches[url].record
        list_fields = (
            record.releases[index].labels,
            record.releases[index].years or [],
            *record[4:7],
        )
        yield key, url, latest_fetches[
            url
        ].ts, record.is_standard, title, score, best_new_music, *map(len, list_fields)


def score_changes(crawl):
    scores = [
        (f.url, index, f.ts, item.score)
        for f in crawl.sound
        for index, item in enumerate(f.record.releases)
    ]
    for key, observations in group_by(scores, lambda row: row[:2]).items():
        for (_, _, old_ts, old_score), (_, _, new_ts, new_score) in pairwise(
            observations
        ):
            if old_score != new_score:
                yield *key, new_ts, old_ts, old_score, new_score


def hourly_health(crawl):
    for hour, fetches in group_by(
        crawl.fetches, lambda f: f.ts.replace(minute=0, second=0, microsecond=0)
    ).items():
        counts = Counter(
            "incomplete" if not f.page.is_complete else "ok" if f.record else "unsound"
            for f in fetches
        )
        total_bytes = sum(len((fetch.html or "").encode()) for fetch in fetches)
        yield hour, len(fetches), counts["incomplete"], counts[
            "unsound"
        ], total_bytes, 10 * counts["ok"] < 9 * len(fetches)


PAGE_STREAMS = {
    "stream_parse_reviews": (
        pages.start_parsing,
        pages.parsing_outcomes,
        parsing_outcomes,
    ),
    "stream_warehouse_upsert": (
        warehouse.start_warehouse_upsert,
        warehouse.upserted_releases,
        upserted_releases,
    ),
    "stream_score_changes": (
        pages.start_score_watch,
        pages.watched_score_changes,
        score_changes,
    ),
    "stream_fetch_health": (
        monitors.start_health_monitor,
        monitors.hourly_health,
        hourly_health,
    ),
}


@pytest.mark.parametrize("name", PAGE_STREAMS)
def test_page_stream_matches_reference_in_single_batch(spark, data_dir, crawl, name):
    assert_same_rows(
        getattr(streams, name)(spark, data_dir), PAGE_STREAMS[name][2](crawl)
    )


@pytest.mark.parametrize("name", PAGE_STREAMS)
def test_page_stream_handles_out_of_order_rows_duplicates_and_replay(
    spark, crawl, run_roughly, name
):
    start_stream, read_result, build_expected = PAGE_STREAMS[name]
    assert_same_rows(
        read_result(spark, run_roughly(start_stream, REVIEW_PAGES)),
        build_expected(crawl),
    )


def test_frontier_queues_each_key_once(spark, data_dir, duck, run_roughly):
    reviews_df = open_warehouse(spark, data_dir)["reviews"]
    output_dir = run_roughly(
        lambda manifests_df, path: monitors.start_frontier(
            manifests_df, reviews_df, path
        ),
        PAGE_MANIFESTS,
    )
    expected = duck.sql(get_equivalent_sql("stream_url_frontier")).fetchall()
    assert_same_rows(monitors.read_frontier(spark, output_dir), expected)
    assert_same_rows(
        monitors.read_fetch_queue(spark, output_dir).select("archive_key"),
        [row[:1] for row in expected],
    )


def test_sessions_handle_late_fetches_and_compaction(
    spark, duck, run_roughly, monkeypatch
):
    monkeypatch.setattr(ledgers, "RUNS_PER_TIER", 2)
    output_dir = run_roughly(
        monitors.start_session_tracker, LISTING_PAGES, REVIEW_PAGES
    )
    assert_same_rows(
        monitors.read_crawl_sessions(spark, output_dir),
        duck.sql(get_equivalent_sql("stream_crawl_sessions")).fetchall(),
    )
    assert Version.latest(spark, output_dir).run_count(monitors.ACTIVITY.name) == 1


def test_late_listings_update_wait_times(spark, duck, run_roughly, monkeypatch):
    monkeypatch.setattr(ledgers, "RUNS_PER_TIER", 2)
    output_dir = run_roughly(monitors.start_wait_tracker, PAGE_MANIFESTS, REVIEW_PAGES)
    assert_same_rows(
        monitors.read_fetch_waits(spark, output_dir),
        duck.sql(get_equivalent_sql("stream_listing_to_fetch")).fetchall(),
    )


def test_score_change_retracted_by_late_fetch_stays_retracted_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledgers, "RUNS_PER_TIER", 2)
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4)]
    for file_index, (day, score) in enumerate(
        [(0, "7"), (2, "8"), (1, "8"), (1, "8"), (3, "7")]
    ):
        page = review_page([release(score=score)])
        path = write_rows(
            tmp_path / "in" / f"{file_index}.parquet",
            REVIEW_PAGES,
            [("/a/", days[day], page)],
        )
        os.utime(path, (file_index + 1, file_index + 1))
    output_dir = str(tmp_path / "out")

    stream_df = batches.read_stream(
        spark, tmp_path / "in", REVIEW_PAGES, files_per_batch=2
    )
    pages.start_score_watch(stream_df, output_dir).awaitTermination()

    assert Version.latest(spark, output_dir).number == 3
    expected = [
        ("/a/", 0, days[1], days[0], 7.0, 8.0),
        ("/a/", 0, days[3], days[2], 8.0, 7.0),
    ]
    assert_same_rows(pages.watched_score_changes(spark, output_dir), expected)


def test_bucketing_bounds_state_rows_and_preserves_per_url_wait_times(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("linernotes.streaming.timelines.BUCKETS", 5, raising=False)
    urls = [f"/{n}/" for n in range(60)]
    output_dir = str(tmp_path / "out")
    fetches = [
        (url, datetime(2024, 1, day, 0, n), "<p>")
        for n, url in enumerate(urls)
        for day in (1, 20)
    ]
    write_rows(tmp_path / REVIEW_PAGES.name / "all.parquet", REVIEW_PAGES, fetches)
    for day, listed_urls in [(20, urls), (1, urls[::2])]:
        manifest = datetime(2024, 1, day), 1, listed_urls
        write_rows(
            tmp_path / PAGE_MANIFESTS.name / f"{day}.parquet",
            PAGE_MANIFESTS,
            [manifest],
        )
        stream_dfs = [
            batches.read_stream(spark, tmp_path / table.name, table)
            for table in (PAGE_MANIFESTS, REVIEW_PAGES)
        ]
        query = monitors.start_wait_tracker(*stream_dfs, output_dir)
        query.awaitTermination()

    first_listed_days = [(n, 20 if n % 2 else 1) for n in range(60)]
    expected = [
        (urls[n], datetime(2024, 1, day), datetime(2024, 1, day, 0, n), 60 * n, False)
        for n, day in first_listed_days
    ]
    assert_same_rows(monitors.read_fetch_waits(spark, output_dir), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 5


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_upserted_tables_match_full_build_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(ledgers, "RUNS_PER_TIER", 2)

    def make_fetch(url, day, **artist_names):
        artists = [
            artist_credit(name, f"/artists/1-{key}/")
            for key, name in artist_names.items()
        ]
        return (
            url,
            datetime(2024, 1, day),
            review_page([release(labels=[f"Label {day}"])] * day, artists),
        )

    input_batches = [
        [
            make_fetch("/a/", 1, x="Old Name", y="Gone", z="First"),
            make_fetch("/b/", 1, x="Alias", z="Second"),
        ],
        [
            make_fetch("/a/", 2, x="New Name"),
            make_fetch("/c/", 1, w="Brief"),
            ("/bad/", datetime(2024, 1, 1), None),
        ],
        [make_fetch("/c/", 3, x="Third"), ("/bad/", datetime(2024, 1, 1), None)],
    ]
    output_dir = str(tmp_path / "out")
    for batch_index in order:
        write_rows(
            tmp_path / "in" / f"{batch_index}.parquet",
            REVIEW_PAGES,
            input_batches[batch_index],
        )
        warehouse.start_warehouse_upsert(
            batches.read_stream(spark, tmp_path / "in", REVIEW_PAGES), output_dir
        ).awaitTermination()
        if batch_index == 0:
            compact_warehouse(spark, output_dir)

    latest_records = {
        url: parse_review(Document(html).content)[0]
        for batch in input_batches
        for url, _, html in batch
        if html
    }
    tables = open_warehouse(spark, output_dir)
    for name, expected in build_tables(latest_records).items():
        assert_same_rows(tables[name], expected)
    assert sorted(row.name for row in tables["artists"].collect()) == [
        "New Name",
        "Second",
    ]
    assert (
        tables.version.read(warehouse.PAGE_QUARANTINE).count() == 1
        and tables.buckets == 1
    )


def test_upsert_compacts_runs_in_tiers_and_keeps_latest_row_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledgers, "RUNS_PER_TIER", 3)
    table = Table("ledger", {"name": "bigint", "batch": "int"}, ("name",))
    run_counts = []
    for batch in range(10):
        draft = Version.latest(spark, tmp_path).draft()
        ledgers.upsert(
            draft,
            table,
            spark.range(batch, batch + 2, 1, 1).selectExpr(
                "id AS name", f"{batch} AS batch"
            ),
        )
        run_counts.append(draft.publish().run_count(table.name))
    assert run_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    latest_df = ledgers.read_latest_by_key(Version.latest(spark, tmp_path), table)
    assert_same_rows(latest_df, [(n, min(n, 9)) for n in range(11)])


def test_markup_alert_fires_above_one_percent_drop_and_is_retracted_by_late_fetches(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")

    def ingest_and_get_alerts(name, rows):
        write_rows(tmp_path / "in" / f"{name}.parquet", REVIEW_PAGES, rows)
        markup.start_markup_watch(
            batches.read_stream(spark, tmp_path / "in", REVIEW_PAGES), output_dir
        ).awaitTermination()
        return to_tuples(
            Version.latest(spark, output_dir)
            .read(markup.ALERTS)
            .select("fetch_date", "selector")
        )

    alert_day_rows = [
        (
            f"/{n}/",
            datetime(2024, 1, 29, 23),
            review_page([release(score="7" if n else None)]),
        )
        for n in range(100)
    ]
    other_day_rows = [
        ("/a/", datetime(2024, 1, 1), review_page()),
        ("/a/", datetime(2024, 2, 27), alert_day_rows[0][2]),
    ]
    assert ingest_and_get_alerts(
        "first",
        [
            *other_day_rows,
            *alert_day_rows[:99],
            ("/b/", alert_day_rows[0][1], "<p>Busy"),
        ],
    ) == [(date(2024, 1, 29), "span.score")]
    assert ingest_and_get_alerts("late", alert_day_rows[-2:]) == []
    shares_df = markup.markup_shares(spark, output_dir)
    expected = [
        (1, 1, 1.0, None, False),
        (100, 99, 0.99, 1.0, False),
        (1, 0, 0.0, None, False),
    ]
    assert_same_rows(
        shares_df.filter("selector = 'span.score'").drop("fetch_date", "selector"),
        expected,
    )
    assert shares_df.count() == 3 * 12


def test_rejects_output_ahead_of_checkpoint(spark, data_dir, tmp_path):
    Version.latest(spark, tmp_path).draft().publish(batch=5)
    stream_df = batches.read_stream(
        spark, f"{data_dir}/review_pages.parquet", REVIEW_PAGES
    )
    with pytest.raises(StreamingQueryException, match="at batch 5"):
        pages.start_score_watch(stream_df, str(tmp_path)).awaitTermination()
