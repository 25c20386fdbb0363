"""An exact Jaccard similarity join by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, desc, expr, least, lit

from linernotes.operators.partitioning import skew_join
from linernotes.operators.sequences import add_running_aggregates, total
from linernotes.sources.scratch import stage

SETS_PER_BUCKET = 1000
_EPSILON = 1e-9


def _rank_members_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Return each member with its set's ``size`` and ``remain``, the suffix length from it in rarest-first order."""
    distinct_members = stage(members.distinct())
    sizes = (
        distinct_members.groupBy("name")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    frequencies = distinct_members.groupBy("member").agg(count("*").alias("frequency"))
    # A member that occurs in only one set counts toward that set's size but never toward an overlap.
    shared_members = skew_join(
        skew_join(distinct_members, sizes, "name"),
        frequencies.filter("frequency > 1"),
        "member",
    )
    ranked = add_running_aggregates(
        shared_members, ["name"], [desc("frequency"), "member"], commoner=total(lit(1))
    )
    return ranked.selectExpr(
        "name", "member", "size", "coalesce(commoner, 0) + 1 AS remain"
    )


def _find_candidate_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose rarest shared member leaves both sets enough members to reach the threshold."""
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    index_prefix = ranked.filter(col("remain") >= col("size") * 2 * min_overlap_ratio)
    probe_prefix = ranked.filter(col("remain") >= col("size") * (threshold - _EPSILON))
    bucket_counts = index_prefix.groupBy("member").agg(
        ceil(count("*") / SETS_PER_BUCKET).alias("buckets")
    )
    smaller_sets = skew_join(index_prefix, bucket_counts, "member").selectExpr(
        "member",
        "pmod(xxhash64(name), buckets) AS bucket",
        "struct(size, name) AS small",
        "remain AS small_remain",
    )
    larger_sets = skew_join(probe_prefix, bucket_counts, "member").selectExpr(
        "member",
        "explode(sequence(0L, buckets - 1)) AS bucket",
        "struct(size, name) AS large",
        "remain",
    )
    min_overlap = expr("small.size + large.size") * min_overlap_ratio
    pairs = smaller_sets.join(larger_sets, ["member", "bucket"]).filter("small < large")
    return (
        pairs.filter(least("small_remain", "remain") >= min_overlap)
        .select("small", "large")
        .distinct()
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets, given as ``name`` and ``member`` rows, with Jaccard similarity of at least ``threshold``.

    Returns ``name_a``, ``name_b``, ``shared`` and ``similarity``. Two such sets must share one of their
    rarest members, so a member that is in a third of all sets rarely generates a candidate pair.
    When it does, its sets are salted into buckets so that no single task gets them all.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    ranked = _rank_members_by_rarity(members, min_size)
    candidates = _find_candidate_pairs(ranked, threshold)
    set_members = ranked.select("name", "member")
    smaller_set_members = skew_join(
        candidates.withColumn("name", col("small.name")), set_members, "name"
    )
    intersections = skew_join(
        smaller_set_members.withColumn("name", col("large.name")),
        set_members,
        ["name", "member"],
    )
    scored_pairs = (
        intersections.groupBy("small", "large")
        .count()
        .selectExpr(
            "least(small.name, large.name) AS name_a",
            "greatest(small.name, large.name) AS name_b",
            "count AS shared",
            "count / (small.size + large.size - count) AS similarity",
        )
    )
    return scored_pairs.filter(col("similarity") >= threshold)
