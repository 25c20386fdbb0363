"""Load fetched pages into a single table, a new warehouse, or incrementally into an existing warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import cycle, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from linernotes.concurrency import run_concurrently
from linernotes.functions.times import timestamp_ntz_literal
from linernotes.operators import normalize, records
from linernotes.operators.dedupe import latest_per_key
from linernotes.operators.extract import extract_content
from linernotes.operators.stacking import union_by_position
from linernotes.plans import (
    cataloguing,
    checks,
    flattening,
    insert,
    load,
    maintenance,
    summaries,
)
from linernotes.schemas import (
    ARTIST_REVIEW_MAP,
    ARTISTS,
    AUTHOR_REVIEW_MAP,
    GENRE_REVIEW_MAP,
    REVIEW_PAGES,
    REVIEWS,
    TOMBSTONE_LABEL_MAP,
    TOMBSTONE_RELEASE_YEAR_MAP,
    TOMBSTONES,
    Table,
)
from linernotes.sources.archive import read_archives, write_archives
from linernotes.sources.review_files import write_review_files
from linernotes.sources.scratch import new_scratch_path, temporary_stage
from linernotes.sources.tables import read_table
from linernotes.sources.versions import RUN_COLUMN, Version, publish_table
from linernotes.sources.warehouse import open_warehouse


def _load_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    parsed_reviews = records.parse_reviews(read_table(spark, data_dir, REVIEW_PAGES))
    return publish_table(
        new_scratch_path(spark, table.name), table, build(parsed_reviews)
    )


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews table, with cleaned body text."""
    return _load_table(spark, data_dir, REVIEWS, normalize.reviews_table)


def load_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists table, with one row per derived artist ID."""
    return _load_table(spark, data_dir, ARTISTS, normalize.artists_table)


def load_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of reviewed releases, with scores and badges."""
    return _load_table(spark, data_dir, TOMBSTONES, normalize.tombstones_table)


def load_artist_review_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table that links reviews to their artists."""
    return _load_table(spark, data_dir, ARTIST_REVIEW_MAP, normalize.artist_review_map)


def load_author_review_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table that links reviews to their authors."""
    return _load_table(spark, data_dir, AUTHOR_REVIEW_MAP, normalize.author_review_map)


def load_genre_review_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table that links reviews to their genres."""
    return _load_table(spark, data_dir, GENRE_REVIEW_MAP, normalize.genre_review_map)


def load_tombstone_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table that links releases to their labels."""
    return _load_table(
        spark, data_dir, TOMBSTONE_LABEL_MAP, normalize.tombstone_label_map
    )


def load_tombstone_release_year_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table that links releases to their release years."""
    return _load_table(
        spark,
        data_dir,
        TOMBSTONE_RELEASE_YEAR_MAP,
        normalize.tombstone_release_year_map,
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest page per URL, build a validated warehouse from the archive, and summarise its tables."""
    fetches = read_table(spark, data_dir, REVIEW_PAGES)
    archive_dir = new_scratch_path(spark, "archive")
    write_archives(
        latest_per_key(fetches, ["url"], ["review_scrape_ts_utc"]), archive_dir
    )
    return summaries.build_summary(
        load.build_warehouse(
            read_archives(spark, archive_dir), new_scratch_path(spark, "warehouse")
        )
    )


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one gzipped file per review, build a warehouse from the files, and report each file's load status."""
    review_files_dir = new_scratch_path(spark, "review-files")
    write_review_files(
        extract_content(read_table(spark, data_dir, REVIEW_PAGES)).filter(
            "is_complete"
        ),
        review_files_dir,
    )
    archive_df = read_archives(spark, review_files_dir)
    return summaries.file_summary(
        archive_df,
        load.build_warehouse(archive_df, new_scratch_path(spark, "warehouse")),
    )


def append_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fetched pages to a copy of the stored warehouse, and count the rows added to each table."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    before = maintenance.copy_warehouse(
        spark, open_warehouse(spark, data_dir), warehouse_dir
    )
    return summaries.append_summary(
        before,
        load.append_warehouse(read_table(spark, data_dir, REVIEW_PAGES), warehouse_dir),
    )


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse copy to the catalog, append to it, and report what a new session sees after each step."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    namespace = f"reviews_{uuid.uuid4().hex}"

    def summarize_in_new_session(stage_name: str) -> DataFrame:
        summary = cataloguing.summarize_catalog(spark.newSession(), namespace)
        return spark.createDataFrame(summary.toArrow()).selectExpr(
            f"'{stage_name}' AS stage", "*"
        )

    maintenance.copy_warehouse(spark, open_warehouse(spark, data_dir), warehouse_dir)
    cataloguing.publish_catalog(spark, warehouse_dir, namespace)
    published_summary = summarize_in_new_session("published")
    load.append_warehouse(read_table(spark, data_dir, REVIEW_PAGES), warehouse_dir)
    return published_summary.union(summarize_in_new_session("appended"))


def merge_refetched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched pages into a copy of the stored warehouse, and report the merge action for each review."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    before = maintenance.copy_warehouse(
        spark, open_warehouse(spark, data_dir), warehouse_dir
    )
    return summaries.merge_summary(
        before,
        load.merge_warehouse(read_table(spark, data_dir, REVIEW_PAGES), warehouse_dir),
    )


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched pages into a warehouse copy, and run data quality checks on the affected rows only."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    maintenance.copy_warehouse(spark, open_warehouse(spark, data_dir), warehouse_dir)
    return checks.load_quality_report(
        load.merge_warehouse(read_table(spark, data_dir, REVIEW_PAGES), warehouse_dir)
    )


def refresh_flat_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the flat views of a warehouse copy, refresh them after a merge, and flag each changed row."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    views_dir = new_scratch_path(spark, "flat")
    maintenance.copy_warehouse(spark, open_warehouse(spark, data_dir), warehouse_dir)
    initial_version = flattening.refresh_flat_views(spark, warehouse_dir, views_dir)
    load.merge_warehouse(read_table(spark, data_dir, REVIEW_PAGES), warehouse_dir)
    changes = flattening.get_flat_view_changes(
        flattening.refresh_flat_views(spark, warehouse_dir, views_dir),
        initial_version.number,
    )
    return flattening.read_flat_views(spark, views_dir)["reviews_flat"].join(
        changes.drop(RUN_COLUMN), "review_url", "left"
    )


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("2024-02-01", "2024-03-01", "2024-04-01"),
) -> DataFrame:
    """Load each period's fetches into a warehouse copy, alternating append and merge, then compact it to one run."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    fetches = read_table(spark, data_dir, REVIEW_PAGES)
    maintenance.copy_warehouse(spark, open_warehouse(spark, data_dir), warehouse_dir)
    cutoff_conditions = [
        lit(True),
        *(
            col("review_scrape_ts_utc") >= timestamp_ntz_literal(cutoff)
            for cutoff in cutoffs
        ),
        lit(False),
    ]
    for (reached_start, reached_end), load_fn in zip(
        pairwise(cutoff_conditions),
        cycle([load.append_warehouse, load.merge_warehouse]),
    ):
        load_fn(fetches.filter(reached_start & ~reached_end), warehouse_dir)
    return maintenance.compaction_summary(
        maintenance.compact_warehouse(spark, warehouse_dir)
    )


def _insert_into_copy(stored: DataFrame, batch: DataFrame, policy: str) -> DataFrame:
    spark = stored.sparkSession
    table_dir = new_scratch_path(spark, f"insert-{policy}")
    publish_table(table_dir, REVIEWS, stored)
    try:
        counts = insert.insert_rows(
            batch, table_dir, REVIEWS, ["review_scrape_ts_utc", "review_url"], policy
        )
        outcome = "warned" if policy == "warn" and counts.conflict_rows else "ok"
    except insert.InsertConflictError as error:
        counts, outcome = error.counts, "failed"
    is_inserted = col(RUN_COLUMN) > 1
    return (
        Version.latest(spark, table_dir)
        .read(REVIEWS)
        .agg(
            lit(policy).alias("policy"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in counts._asdict().items()
            ),
            count_if(is_inserted).alias("inserted_rows"),
            coalesce(F.sum(when(is_inserted, length("body"))), lit(0)).alias(
                "inserted_chars"
            ),
            F.count("*").alias("final_rows"),
            lit(outcome).alias("outcome"),
        )
    )


def insert_conflict_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every valid fetch into a copy of ``reviews`` under each conflict policy, and compare the results."""
    stored = open_warehouse(spark, data_dir)["reviews"].distinct()
    pages = records.parse_pages(
        read_table(spark, data_dir, REVIEW_PAGES)
    ).withColumnRenamed("url", "review_url")
    with temporary_stage(spark) as stage:
        batch = stage(
            records.select_valid_pages(
                pages, *REVIEWS.columns, "review_scrape_ts_utc"
            ).distinct()
        )
        tasks = [
            partial(_insert_into_copy, stored, batch, policy)
            for policy in insert.CONFLICT_POLICIES
        ]
        return union_by_position(run_concurrently(spark, *tasks))
