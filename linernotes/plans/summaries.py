"""Post-load summary metrics, computed from the published warehouse files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from linernotes.functions.keys import parent_review_url
from linernotes.operators.stacking import (
    count_rows_per_key,
    union_by_position,
    sum_counts_per_table,
)
from linernotes.operators.views import with_views
from linernotes.plans.load import INCOMING_KEY_COUNTS, PAGE_QUARANTINE
from linernotes.schemas import REVIEW_OWNED_TABLES, REVIEWS, WAREHOUSE_TABLES
from linernotes.sources.review_files import extract_file_name
from linernotes.sources.versions import RUN_COLUMN
from linernotes.sources.warehouse import Warehouse


def build_summary(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct first-column values for each table, view and the quarantine, and null cells per table."""
    relations = {
        **with_views(warehouse),
        "quarantine": warehouse.version.read(PAGE_QUARANTINE),
    }

    def select_row_stats(name: str, df: DataFrame) -> DataFrame:
        null_count_expr = (
            " + ".join(f"int({column} IS NULL)" for column in df.columns)
            if name in warehouse
            else "0"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{df.columns[0]} AS value",
            f"{null_count_expr} AS nulls",
        )

    value_counts = (
        union_by_position(select_row_stats(name, df) for name, df in relations.items())
        .groupBy("table_name", "value")
        .agg(
            count("*").alias("row_count"),
            expr("int(value IS NOT NULL) AS first_column_values"),
            F.sum("nulls").alias("null_cells"),
        )
    )
    totals = sum_counts_per_table(value_counts.drop("value"), relations)
    return totals.withColumn(
        "null_cells", when(col("table_name").isin(*warehouse), col("null_cells"))
    )


def file_summary(archive_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the load status and warehouse row count for each single-review file in an archive."""
    row_urls = union_by_position(
        warehouse[table.name].select(parent_review_url(table).alias("url"))
        for table in REVIEW_OWNED_TABLES
    )
    body_lengths = warehouse["reviews"].selectExpr(
        "review_url AS url", "length(body) AS body_chars"
    )
    return archive_df.join(
        body_lengths.join(row_urls.groupBy("url").count(), "url"), "url", "left"
    ).select(
        extract_file_name("file_path").alias("file_name"),
        "url",
        "review_scrape_ts_utc",
        isnotnull("count").alias("is_loaded"),
        "body_chars",
        expr("coalesce(count, 0) AS table_rows"),
    )


def append_summary(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return per-table counts of existing rows, incoming keys, added rows and final rows for an append."""
    version = after.version
    count_dfs = [
        version.read(INCOMING_KEY_COUNTS).selectExpr(
            "table_name", "0", "offered_keys", "0", "0"
        )
    ]
    for table in WAREHOUSE_TABLES:
        name_literal = f"'{table.name}'"
        count_dfs += [
            before[table.name].selectExpr(name_literal, "1", "0", "0", "0"),
            version.read(table)
            .filter(col(RUN_COLUMN) == version.number)
            .selectExpr(name_literal, "0", "0", "1", "0"),
            after[table.name].selectExpr(name_literal, "0", "0", "0", "1"),
        ]
    columns = ("table_name", "stored_rows", "offered_keys", "added_rows", "final_rows")
    return sum_counts_per_table(union_by_position(count_dfs).toDF(*columns), after)


def merge_summary(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return each review's merge action (inserted, replaced or kept) and its row count in each table."""
    version = after.version
    merged_reviews = version.read(REVIEWS).filter(col(RUN_COLUMN) == version.number)
    counts_per_review = count_rows_per_key(
        {**after, "before": before["reviews"], "merged": merged_reviews},
        "review_url",
        artist_rows="artist_review_map",
        author_rows="author_review_map",
        genre_rows="genre_review_map",
        rows_before="before",
        rows_merged="merged",
    )
    counts_per_release = count_rows_per_key(
        after,
        "review_tombstone_id",
        label_rows="tombstone_label_map",
        year_rows="tombstone_release_year_map",
    )
    release_stats = (
        after["tombstones"]
        .join(counts_per_release, "review_tombstone_id", "left")
        .groupBy("review_url")
        .agg(
            F.max("score").alias("top_score"),
            count("*").alias("tombstone_rows"),
            F.sum("label_rows").alias("label_rows"),
            F.sum("year_rows").alias("year_rows"),
        )
    )
    reviews = after["reviews"].selectExpr(
        "review_url", "is_standard_review", "length(body) AS body_chars"
    )
    count_columns = [
        "tombstone_rows",
        "artist_rows",
        "author_rows",
        "genre_rows",
        "label_rows",
        "year_rows",
    ]
    return (
        reviews.join(counts_per_review, "review_url", "left")
        .join(release_stats, "review_url", "left")
        .selectExpr(
            "review_url",
            "CASE WHEN rows_merged = 0 THEN 'kept' WHEN rows_before = 0 THEN 'inserted' ELSE 'replaced' END AS action",
            "is_standard_review",
            "body_chars",
            "top_score",
            *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
        )
    )
