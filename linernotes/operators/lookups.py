"""Look up rows by key, and retrieve reviews with their related rows.

A join scans the whole table, so small key sets are also pushed down as an IN filter: only the matching
buckets are opened, and only the row groups and pages that may contain the keys are read.
Larger key sets use a Bloom filter (``sieve``), which at least avoids shuffling the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, first, isnull, lit, sort_array

from linernotes.concurrency import run_concurrently
from linernotes.operators.partitioning import sieve, skew_join
from linernotes.operators.stacking import union_by_position, union_by_name
from linernotes.operators.views import reviews_flat
from linernotes.schemas import (
    ARTISTS,
    REVIEWS,
    TOMBSTONES,
    WAREHOUSE_TABLES,
    Table,
    Tables,
    get_warehouse_table,
)
from linernotes.sources import scratch

MAX_LISTED_KEYS = 1_000
"""Maximum number of keys collected for an IN filter. Larger sets use a Bloom filter, with the same lookup result."""

_RELEASE_COLUMNS = {
    name: dtype for name, dtype in TOMBSTONES.columns.items() if name != "review_url"
}
_RELEASE_DDL = ", ".join(
    [
        *map(" ".join, _RELEASE_COLUMNS.items()),
        "labels array<string>",
        "release_years array<int>",
    ]
)
COMPLETE_REVIEWS = Table(
    "complete_reviews",
    {
        "url": "string",
        "is_stored": "boolean",
        **{
            name: dtype
            for name, dtype in REVIEWS.columns.items()
            if name != "review_url"
        },
        "artists": f"array<struct<{ARTISTS.ddl}>>",
        "authors": "array<string>",
        "genres": "array<string>",
        "tombstones": f"array<struct<{_RELEASE_DDL}>>",
    },
    key=("url",),
)


def make_key_filter(
    wanted: DataFrame, column: str, count: int = 0
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows whose ``column`` value is in staged ``wanted``, allowing false positives.

    If there are too many keys for an IN filter, an approximate ``count`` saves two of three passes over ``wanted``.
    """
    if count > MAX_LISTED_KEYS:
        return partial(sieve, wanted=wanted, on=[column], count=count)
    keys = [
        key for (key,) in wanted.select(column).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    # Invalid UTF-8 bytes become U+FFFD when collected to the driver, so those keys would match nothing.
    if len(keys) > MAX_LISTED_KEYS or any("\ufffd" in str(key) for key in keys):
        return partial(sieve, wanted=wanted, on=[column])
    predicate = col(column).isin(keys)
    return lambda df: df.filter(predicate)


def find_rows(tables: Tables, name: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose first key column exactly matches one of ``keys``, which are literals and never SQL."""
    key_column = col(get_warehouse_table(name).key[0])
    return tables[name].filter(key_column.isin(list(keys)))


def prefilter_reviews(tables: Tables, wanted: DataFrame) -> DataFrame:
    """Return a superset of the reviews with a ``url`` in ``wanted``, or all reviews if the tables are not searchable."""
    if not getattr(tables, "is_searchable", False):
        return tables["reviews"]
    return tables["reviews"].transform(
        make_key_filter(wanted.selectExpr("url AS review_url"), "review_url")
    )


def filter_tables_by_keys(
    tables: Tables, wanted: DataFrame, column: str, *names: str
) -> list[DataFrame]:
    """Semi-join each named table to the staged DataFrame ``wanted`` on ``column``."""
    key_filter = make_key_filter(wanted, column)
    keys = wanted.select(column).distinct()
    return [
        skew_join(key_filter(tables[name]), keys, column, "left_semi") for name in names
    ]


def extract_related_rows(
    tables: Tables, seed_rows: Tables, stage: scratch.Stage = scratch.stage
) -> dict[str, DataFrame]:
    """Return ``seed_rows`` from the eight tables, the rows that share their keys, and every row those reference.

    A row has a duplicate key or a missing parent in the subset if and only if it does in the full tables.
    Child tables are looked up before their parents, so each table is scanned once.
    """
    spark = tables["reviews"].sparkSession
    related = dict(seed_rows)
    for parent in (TOMBSTONES, REVIEWS, ARTISTS):
        (column,) = parent.key
        keys = stage(
            union_by_position(
                df.select(column) for df in related.values() if column in df.columns
            ).distinct()
        )
        names = [table.name for table in WAREHOUSE_TABLES if table.key[0] == column]
        null_key_rows = [seed_rows[name].filter(isnull(column)) for name in names]
        subsets = map(
            DataFrame.unionByName,
            filter_tables_by_keys(tables, keys.dropna(), column, *names),
            null_key_rows,
        )
        related.update(
            zip(names, run_concurrently(spark, *(partial(stage, df) for df in subsets)))
        )
    return related


def filter_tables_by_review(
    tables: Tables, urls: DataFrame, stage: scratch.Stage = scratch.stage
) -> dict[str, DataFrame]:
    """Filter the eight tables to rows related to each staged ``review_url``. Any view or report can run on the result."""

    def filter_by_key(
        column: str, wanted: DataFrame, *names: str
    ) -> dict[str, DataFrame]:
        return dict(zip(names, filter_tables_by_keys(tables, wanted, column, *names)))

    def stage_with_related(name: str, column: str, *names: str) -> dict[str, DataFrame]:
        staged = stage(review_tables[name])
        return {name: staged, **filter_by_key(column, staged, *names)}

    review_tables = filter_by_key(
        "review_url",
        urls,
        *(table.name for table in WAREHOUSE_TABLES if "review_url" in table.columns),
    )
    artist_tables, release_tables = run_concurrently(
        urls.sparkSession,
        lambda: stage_with_related("artist_review_map", "artist_id", "artists"),
        lambda: stage_with_related(
            "tombstones",
            "review_tombstone_id",
            "tombstone_label_map",
            "tombstone_release_year_map",
        ),
    )
    return review_tables | artist_tables | release_tables


def flat_reviews(
    tables: Tables, wanted: DataFrame, stage: scratch.Stage = scratch.stage
) -> DataFrame:
    """Return the rows of ``reviews_flat`` with a ``url`` in ``wanted``.

    Filtering the view itself would still scan all artists, labels and years, which have no URL column to filter on.
    """
    return reviews_flat(
        filter_tables_by_review(
            tables, stage(wanted.selectExpr("url AS review_url").distinct()), stage
        )
    )


def _join_credited_artists(tables: Tables, credits: DataFrame) -> DataFrame:
    (artists,) = filter_tables_by_keys(tables, credits, "artist_id", "artists")
    credited_artists = skew_join(credits, artists.distinct(), "artist_id", "left")
    return credited_artists.selectExpr(
        "review_url", "struct(artist_id, name, artist_url) AS artist"
    )


def _build_complete_releases(tables: Tables, tombstones: DataFrame) -> DataFrame:
    join_key = "review_tombstone_id"
    map_tables = filter_tables_by_keys(
        tables,
        tombstones,
        join_key,
        "tombstone_label_map",
        "tombstone_release_year_map",
    )
    aggregates = collect_set("label").alias("labels"), collect_set(
        "release_year"
    ).alias("years")
    labels_and_years = union_by_name(*map_tables).groupBy(join_key).agg(*aggregates)
    fields = [
        *_RELEASE_COLUMNS,
        "sort_array(coalesce(labels, array())) AS labels",
        "sort_array(coalesce(years, array())) AS release_years",
    ]
    release_expr = (
        f"struct(picker_index, struct({', '.join(fields)}) AS box) AS release"
    )
    return tombstones.join(labels_and_years, join_key, "left").selectExpr(
        "review_url", release_expr
    )


def complete_reviews(
    tables: Tables, wanted: DataFrame, stage: scratch.Stage = scratch.stage
) -> DataFrame:
    """Return ``is_stored``, the review and sorted arrays of its related rows for each distinct ``url`` in ``wanted``.

    The arrays are populated by key even if the review itself is missing. They are never null and exclude
    null values. An artist missing from ``artists`` keeps only its ID. Duplicate rows are removed.
    """
    urls = stage(wanted.selectExpr("url AS review_url").distinct())
    table_names = (
        "reviews",
        "artist_review_map",
        "tombstones",
        "author_review_map",
        "genre_review_map",
    )
    reviews, credits, tombstones, authors, genres = filter_tables_by_keys(
        tables, urls, "review_url", *table_names
    )
    combined = union_by_name(
        urls,
        reviews.withColumn("is_stored", lit(True)),
        _join_credited_artists(tables, stage(credits.distinct())),
        _build_complete_releases(tables, stage(tombstones.distinct())),
        authors,
        genres,
    )
    nested_reviews = combined.groupBy(col("review_url").alias("url")).agg(
        (F.count("is_stored") > 0).alias("is_stored"),
        *(
            first(name, ignorenulls=True).alias(name)
            for name in REVIEWS.columns
            if name != "review_url"
        ),
        *(
            sort_array(collect_set(name)).alias(f"{name}s")
            for name in ("artist", "author", "genre")
        ),
        sort_array(collect_set("release"))["box"].alias("tombstones"),
    )
    return COMPLETE_REVIEWS.conform(nested_reviews)
