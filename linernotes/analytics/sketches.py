"""Approximate reports that use fixed-size, mergeable sketches to avoid the shuffle cost of exact aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from linernotes.analytics.facts import dated_reviews, review_genre_pairs, review_texts
from linernotes.functions.text import word_count, words
from linernotes.operators.partitioning import skew_join
from linernotes.schemas import Table, Tables

ARTIST_SKETCHES = Table(
    "artist_sketches",
    {
        "genre": "string",
        "pub_year": "int",
        "review_count": "bigint",
        "sketch": "binary",
    },
    key=("genre", "pub_year"),
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
LOG2_REGISTERS = 14
QUANTILE_ACCURACY = 2000
MERGE_GROUPS = 256


def artist_sketches(tables: Tables) -> DataFrame:
    """Count reviews with artist credits and build a HyperLogLog sketch of their artists, per genre and year."""
    group_keys = ["genre", "pub_year"]
    genre_reviews = skew_join(
        review_genre_pairs(tables), dated_reviews(tables), "review_url"
    )
    credits = tables["artist_review_map"]
    credited_reviews = skew_join(
        genre_reviews,
        credits.select("review_url").distinct(),
        "review_url",
        "left_semi",
    )
    # Hash the ids first because the sketch ignores empty strings, and an id can be empty.
    sketch = hll_sketch_agg(xxhash64("artist_id"), LOG2_REGISTERS)
    sketches = (
        skew_join(credits, genre_reviews, "review_url")
        .groupBy(*group_keys)
        .agg(sketch.alias("sketch"))
    )
    return (
        credited_reviews.groupBy(*group_keys)
        .agg(count("*").alias("review_count"))
        .join(sketches, group_keys)
    )


def distinct_artists(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct artist counts per genre using only the ``artist_sketches`` output."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("genre").orderBy("pub_year")
    )
    return sketches.select(
        "genre",
        "pub_year",
        "review_count",
        hll_sketch_estimate("sketch").alias("artists_in_year"),
        hll_sketch_estimate(cumulative_sketch).alias("artists_to_date"),
    )


def length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of review word count per year, with a rank error of at most 0.05%."""
    bodies = reviews.filter("pub_date IS NOT NULL AND body IS NOT NULL")
    lengths = bodies.select(
        "review_url",
        year("pub_date").alias("pub_year"),
        word_count("body").alias("length"),
    )
    quantiles = percentile_approx(
        "length", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    yearly = (
        lengths.distinct()
        .groupBy("pub_year")
        .agg(count("*").alias("review_count"), quantiles.alias("lengths"))
    )
    length_by_percentile = map_from_arrays(lit(list(percentiles)), "lengths")
    return yearly.select(
        "*", explode(length_by_percentile).alias("pct", "words")
    ).select("pub_year", "pct", "review_count", "words")


def stock_phrases(
    reviews: DataFrame, ngram_size: int = 4, inverse_support: int = 2000
) -> DataFrame:
    """Find the word n-grams with a relative frequency of at least ``1 / inverse_support``.

    Each task adds its n-grams to a frequent-items sketch, and the sketches are merged in two stages.
    The count error is at most 10% of the threshold, so n-grams as low as 80% of it may also be returned.
    """
    max_items_tracked = 32 * inverse_support
    top_k = 2 * inverse_support
    tokenized = review_texts(reviews).select(
        words("body").alias("words"), spark_partition_id().alias("task")
    )
    slice_exprs = [
        f"slice(words, {offset + 1}, greatest(size(words) - {ngram_size - 1}, 0))"
        for offset in range(ngram_size)
    ]
    ngrams = tokenized.selectExpr(
        f"task % {MERGE_GROUPS} AS merge_group",
        f"inline(arrays_zip({', '.join(slice_exprs)}))",
    )
    phrases = ngrams.select(
        "merge_group", concat_ws(" ", *ngrams.columns[1:]).alias("phrase")
    )
    partial_sketches = phrases.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
        count("*").alias("phrases"),
    )
    # Combining zero sketches raises an error, so group by a constant to produce no rows on empty input.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("phrases").alias("phrases"),
    )
    top_phrases = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "phrases"
    )
    return top_phrases.filter(f"count >= 0.9 * phrases / {inverse_support}").selectExpr(
        "item AS phrase", "count AS estimated_count"
    )
