"""Warehouse file layout, designed so that views never shuffle review bodies and lookups avoid full table scans.

It uses only standard Spark and Parquet features, so any Parquet reader can read the files:

- Rows are hash-bucketed by review, so joins by review need no shuffle and a lookup reads a single bucket.
- Each file is sorted by its table's first column, so row group and page statistics prune most of the data.
- Key columns have Bloom filters, which rule out missing keys without reading any data pages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linernotes.schemas import Table
from linernotes.sources.files import Location

REVIEWS_PER_BUCKET = 100_000
MIN_REVIEWS_PER_BUCKET = 2_000
MAX_BUCKETS = 100_000
ROWS_PER_GROUP = 50_000
ROWS_PER_PAGE = 1_000
BLOOM_FILTER_FPP = 1e-5


class TableFiles(NamedTuple):
    """A glob pattern for a table's directories, and their bucket count (0 if they have no common bucketing)."""

    pattern: str
    buckets: int


def bucket_column(table: Table) -> str:
    return "review_url" if "review_url" in table.columns else table.key[0]


def bucket_count(spark: SparkSession, reviews: int) -> int:
    """Choose a bucket count that fits each bucket in one task and uses all cores, unless files would be too small."""
    min_buckets = min(
        spark.sparkContext.defaultParallelism, reviews // MIN_REVIEWS_PER_BUCKET
    )
    return min(max(1 + reviews // REVIEWS_PER_BUCKET, min_buckets), MAX_BUCKETS)


def needs_more_buckets(buckets: int, reviews: int) -> bool:
    """Return whether one task per bucket gives so little parallelism that a shuffle is the better plan."""
    return 8 * buckets < min(reviews // REVIEWS_PER_BUCKET, MAX_BUCKETS)


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_storage_clause(table: Table, files: TableFiles) -> str:
    """Build the ``CREATE TABLE`` storage clause for an external table. Dropping the table keeps its files."""
    bucket_clause = f"CLUSTERED BY ({bucket_column(table)}) SORTED BY ({table.key[0]}) INTO {files.buckets} BUCKETS"
    return f"USING parquet {bucket_clause if files.buckets else ''} LOCATION {quote_sql_string(files.pattern)}"


def _parquet_options(table: Table) -> dict[str, object]:
    options = {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        # URLs share long prefixes, so the default 64-byte truncation would make page pruning ineffective.
        "parquet.columnindex.truncate.length": 256,
        # Size each Bloom filter for the actual number of keys in its row group.
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for column in {table.key[0], bucket_column(table)}:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.fpp#{column}"] = BLOOM_FILTER_FPP
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 10
        # Dictionary encoding would replace the Bloom filter, and checking a dictionary reads every key.
        options[f"parquet.enable.dictionary#{column}"] = False
    return options


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit. Spark only supports bucketing via the catalog."""
    name = f"linernotes_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(df: DataFrame, table: Table, path: str, buckets: int) -> None:
    """Write rows to a new directory, one file per non-empty bucket. With 0 buckets, write without a shuffle."""
    spark = df.sparkSession
    conformed_df = table.conform(df)
    options = _parquet_options(table)
    if not buckets:
        conformed_df.sortWithinPartitions(table.key[0]).write.options(
            **options
        ).parquet(path)
        return
    bucket_key = bucket_column(table)
    writer = (
        conformed_df.repartition(buckets, bucket_key)
        .write.bucketBy(buckets, bucket_key)
        .sortBy(table.key[0])
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=Location(spark, path).qualified(), **options
        )


def read_bucketed(spark: SparkSession, table: Table, files: TableFiles) -> DataFrame:
    """Read files through a temporary catalog table so that the planner can use their bucketing."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) {build_storage_clause(table, files)}"
        )
        return spark.table(name)
