"""The two flat views, with one row per review.

Each child table is aggregated to one row per review before it is joined, so no join fans out.
The aggregations use ``collect_set``, which removes duplicate rows without an extra shuffle. All of them
end up partitioned by review, the bodies are shuffled once, and Spark prunes aggregations that a query
does not use. Deduplication is skipped for a warehouse that has passed its key checks. In a bucketed
warehouse, the bodies, releases, authors and genres are not shuffled: the other aggregations are
repartitioned to match their buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    collect_set,
    get,
    sort_array,
    struct,
    transform,
)

from linernotes.descriptions import with_column_comments
from linernotes.functions.text import comma_list, decimal_text
from linernotes.operators.partitioning import skew_join
from linernotes.operators.stacking import union_by_name
from linernotes.schemas import Tables

TOMBSTONE_ORDER = ("picker_index", "review_tombstone_id")

FLAT_COLUMNS = (
    "review_url",
    "is_standard_review",
    "artist_count",
    "artists",
    "title",
    "score",
    "best_new_music",
    "best_new_reissue",
    "authors",
    "genres",
    "labels",
    "pub_date",
    "release_year",
    "body",
)
STANDARD_FLAT_COLUMNS = (
    "review_url",
    "artist_count",
    "artists",
    "title",
    "first_score AS score",
    "first_best_new_music AS best_new_music",
    "authors",
    "genres",
    "labels",
    "pub_date",
    "first_release_year AS release_year",
    "body",
)


def _num_buckets(tables: Tables) -> int:
    return getattr(tables, "buckets", 0)


def _review_join_key(tables: Tables) -> list[str]:
    """Return the join key columns for reviews.

    All URLs share a prefix, so sorting by their hash first is far cheaper. Bucketed tables use the URL alone,
    as that is their bucket key.
    """
    return ["review_url"] if _num_buckets(tables) else ["url_hash", "review_url"]


def _with_url_hash(df: DataFrame) -> DataFrame:
    return df.selectExpr("xxhash64(review_url) AS url_hash", "*")


def _group_by_review(tables: Tables, df: DataFrame) -> GroupedData:
    return _with_url_hash(df).groupBy(_review_join_key(tables))


def _repartition_to_buckets(tables: Tables, df: DataFrame) -> DataFrame:
    """Repartition joined rows to match the tables' buckets, if any.

    Otherwise Spark would use its default number of shuffle partitions and shuffle the bodies to match.
    """
    return (
        df.repartition(_num_buckets(tables), "review_url")
        if _num_buckets(tables)
        else df
    )


def _sorted_set(*columns: str) -> Column:
    return sort_array(collect_set(struct(*columns)))


def _first_non_null(values: Column) -> Column:
    return get(array_compact(values), 0)


def _deduplicate_if_needed(
    tables: Tables, df: DataFrame, key: list[str] | None = None
) -> DataFrame:
    """Deduplicate a table's rows unless its keys are known to be unique, which only an opened warehouse can guarantee."""
    return df if getattr(tables, "has_unique_keys", False) else df.dropDuplicates(key)


def join_review_artists(tables: Tables) -> DataFrame:
    """Inner-join the artist map to ``artists`` to add each artist's stored name."""
    artist_names = _deduplicate_if_needed(
        tables, tables["artists"].select("artist_id", "name")
    )
    return skew_join(tables["artist_review_map"], artist_names, "artist_id")


def _join_maps_to_reviews(tables: Tables, *map_names: str) -> DataFrame:
    tombstone_keys = _deduplicate_if_needed(
        tables, tables["tombstones"].select("review_url", *TOMBSTONE_ORDER)
    )
    return skew_join(
        union_by_name(*(tables[name] for name in map_names)),
        tombstone_keys,
        "review_tombstone_id",
    )


def join_review_labels(tables: Tables) -> DataFrame:
    """Return the label map with the review URL and position of each release."""
    return _join_maps_to_reviews(tables, "tombstone_label_map")


def join_review_labels_and_years(tables: Tables) -> DataFrame:
    """Union the label and year maps, then add the review URL and position of each release in a single join."""
    return _join_maps_to_reviews(
        tables, "tombstone_label_map", "tombstone_release_year_map"
    )


def artist_group(tables: Tables) -> DataFrame:
    """Aggregate the count and sorted names of each review's known artists."""
    artists = _sorted_set("name", "artist_id")
    per_review = _group_by_review(
        tables, _repartition_to_buckets(tables, join_review_artists(tables))
    )
    return per_review.agg(
        array_size(artists).cast("bigint").alias("artist_count"),
        comma_list(artists["name"]).alias("artists"),
    )


def author_group(tables: Tables) -> DataFrame:
    """Aggregate each review's authors into a sorted, comma-separated list."""
    authors = comma_list(sort_array(collect_set("author")))
    return _group_by_review(tables, tables["author_review_map"]).agg(
        authors.alias("authors")
    )


def genre_group(tables: Tables) -> DataFrame:
    """Aggregate each review's genres into a sorted, comma-separated list."""
    genres = comma_list(sort_array(collect_set("genre")))
    return _group_by_review(tables, tables["genre_review_map"]).agg(
        genres.alias("genres")
    )


def label_and_year_group(tables: Tables) -> DataFrame:
    """Aggregate each review's labels and years, ordered by release position, plus the first year as a number.

    A label or year shared by several releases appears once per release.
    """
    entries = _sorted_set(*TOMBSTONE_ORDER, "label", "release_year")
    return _group_by_review(
        tables, _repartition_to_buckets(tables, join_review_labels_and_years(tables))
    ).agg(
        comma_list(entries.label).alias("labels"),
        comma_list(entries.release_year).alias("release_year"),
        _first_non_null(entries.release_year).alias("first_release_year"),
    )


def aggregate_tombstones(tables: Tables) -> DataFrame:
    """Aggregate each review's release titles, scores and badges, plus the first score and badge as typed values."""
    releases = _sorted_set(
        *TOMBSTONE_ORDER, "title", "score", "best_new_music", "best_new_reissue"
    )
    per_review = _group_by_review(tables, tables["tombstones"])
    return per_review.agg(
        comma_list(releases.title).alias("title"),
        comma_list(transform(releases.score, decimal_text)).alias("score"),
        comma_list(releases.best_new_music.cast("array<int>")).alias("best_new_music"),
        comma_list(releases.best_new_reissue.cast("array<int>")).alias(
            "best_new_reissue"
        ),
        _first_non_null(releases.score).alias("first_score"),
        _first_non_null(releases.best_new_music).alias("first_best_new_music"),
    )


def _aggregate_child_tables(tables: Tables) -> DataFrame:
    """Return one row per review URL that has a release, with the aggregates of all child tables."""
    aggregates = aggregate_tombstones(tables)
    for aggregate_fn in (artist_group, author_group, genre_group, label_and_year_group):
        aggregates = aggregates.join(
            aggregate_fn(tables), _review_join_key(tables), "left"
        )
    return aggregates


def _join_review_aggregates(
    tables: Tables, aggregates: DataFrame, wanted: str = "true"
) -> DataFrame:
    reviews = _with_url_hash(tables["reviews"].filter(wanted))
    return _deduplicate_if_needed(tables, reviews, _review_join_key(tables)).join(
        aggregates, _review_join_key(tables)
    )


def _build_full_flat(tables: Tables, aggregates: DataFrame) -> DataFrame:
    return _join_review_aggregates(tables, aggregates).select(*FLAT_COLUMNS)


def _build_standard_flat(tables: Tables, aggregates: DataFrame) -> DataFrame:
    return _join_review_aggregates(tables, aggregates, "is_standard_review").selectExpr(
        *STANDARD_FLAT_COLUMNS
    )


def reviews_flat(tables: Tables) -> DataFrame:
    """Return every review that has a release, with its lists, scores and badges as comma-separated strings."""
    return _build_full_flat(tables, _aggregate_child_tables(tables))


def standard_reviews_flat(tables: Tables) -> DataFrame:
    """Return the main table for analysis: standard reviews, with a typed score, badge and release year.

    Each typed column takes the review's first value, so a misclassified review cannot cause a cast failure.
    """
    return _build_standard_flat(tables, _aggregate_child_tables(tables))


def build_typed_flat(tables: Tables) -> DataFrame:
    """Build ``reviews_flat`` plus each review's first score, badge and year, from which both views can be derived."""
    return _join_review_aggregates(tables, _aggregate_child_tables(tables)).drop(
        "url_hash"
    )


def derive_views_from_flat(flat_df: DataFrame) -> dict[str, DataFrame]:
    """Derive both views, keyed by name, from the stored output of ``build_typed_flat``."""
    standard_df = flat_df.filter("is_standard_review").selectExpr(
        *STANDARD_FLAT_COLUMNS
    )
    return {
        "reviews_flat": flat_df.select(*FLAT_COLUMNS),
        "standard_reviews_flat": standard_df,
    }


def with_views(
    tables: Tables, stage: Callable[[DataFrame], DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Return the tables and both views by name. With ``stage``, the child tables are aggregated once for both views."""
    aggregates = (
        stage(_aggregate_child_tables(tables))
        if stage
        else _aggregate_child_tables(tables)
    )
    views = {
        "reviews_flat": _build_full_flat(tables, aggregates),
        "standard_reviews_flat": _build_standard_flat(tables, aggregates),
    }
    return {**tables, **views}


def register_views(relations: Tables) -> None:
    """Register the result of ``with_views`` as temporary views, with a comment on every column."""
    for name, df in relations.items():
        with_column_comments(name, df).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, tables: Tables, sql_text: str, **parameters: object
) -> DataFrame:
    """Run a user's SQL over the tables and views, binding ``:name`` markers to values from ``parameters``."""
    register_views(with_views(tables))
    return spark.sql(sql_text, args=parameters or None)
