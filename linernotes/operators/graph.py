"""Graph algorithms on memberships: distinct rows of ``node`` and ``group``.

Two nodes are neighbours if they share a group. A group of k nodes implies k * k edges, so the
algorithms aggregate values per group instead, and their cost scales with the number of memberships.
Iterations are staged to shared storage, so losing an executor recomputes only the last few.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_or_agg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from linernotes.operators.partitioning import shuffled_join, skew_join
from linernotes.operators.sequences import add_running_aggregates, total
from linernotes.operators.stacking import union_by_position
from linernotes.sources import scratch

MAX_SMALL_GROUP_SIZE = 64
"""Only groups of up to this many nodes are expanded into explicit edges."""

STEPS_PER_STAGE = 4


def filter_shared_groups(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of multi-node groups, adding the group's ``size`` and its minimum node as ``hub``."""
    groups = memberships.groupBy("group").agg(
        count("*").alias("size"), F.min("node").alias("hub")
    )
    return skew_join(memberships, groups.filter("size > 1"), "group")


def build_small_group_edges(memberships: DataFrame) -> DataFrame:
    """Expand the small groups from ``filter_shared_groups`` into distinct (node, other) edges in both directions."""
    groups = memberships.filter(col("size") <= MAX_SMALL_GROUP_SIZE).groupBy("group")
    members = groups.agg(collect_list("node").alias("nodes")).selectExpr(
        "nodes", "explode(nodes) AS node"
    )
    return members.selectExpr(
        "node", "explode(array_remove(nodes, node)) AS other"
    ).distinct()


def assign_cohorts(memberships: DataFrame, stage: scratch.Stage) -> DataFrame:
    """Assign each ``node`` a ``cohort``, identifying its exact set of groups, and a zero-based index, ``before``.

    Nodes are ordered by their largest group first, so a group's nodes occupy few contiguous bitmap ranges.
    """
    cohort = expr(
        "struct(max(struct(size, group)), bit_xor(xxhash64(1, group)), bit_xor(xxhash64(2, group)))"
    )
    cohorts = memberships.groupBy("node").agg(cohort.alias("cohort"))
    return add_running_aggregates(
        cohorts, [], ["cohort", "node"], stage, before=total(lit(1))
    ).fillna({"before": 0})


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return each node's exact number of distinct ``neighbours``, given staged ``filter_shared_groups`` output.

    Neighbours in large groups are counted without enumerating edges. Each large group is a bitmap over node
    indexes, in buckets of 32,768. Nodes in the same large groups form a cohort, whose neighbours are the
    union of those bitmaps. Small groups then add any neighbours missing from that union.
    """
    edges = build_small_group_edges(memberships)
    large_groups = memberships.filter(col("size") > MAX_SMALL_GROUP_SIZE)
    if large_groups.isEmpty():
        return edges.groupBy("node").agg(count("*").alias("neighbours"))

    with scratch.temporary_stage(memberships.sparkSession) as stage:
        indexed = assign_cohorts(large_groups, stage)
        position_exprs = (
            "bitmap_bucket_number(before + 1) AS bucket",
            "bitmap_bit_position(before + 1) AS bit",
        )
        positions = stage(indexed.selectExpr("node", "cohort", *position_exprs))
        bitmaps = skew_join(large_groups, positions, "node").groupBy("group", "bucket")
        bitmaps = bitmaps.agg(bitmap_construct_agg("bit").alias("bitmap"))
        cohort_groups = skew_join(
            large_groups,
            positions.groupBy("cohort").agg(F.min("node").alias("node")),
            "node",
        )
        cohort_bitmaps = skew_join(cohort_groups, bitmaps, "group").groupBy(
            "cohort", "bucket"
        )
        cohort_bitmaps = cohort_bitmaps.agg(bitmap_or_agg("bitmap").alias("bitmap"))
        degrees = cohort_bitmaps.groupBy("cohort").agg(
            expr("sum(bitmap_count(bitmap)) - 1 AS found")
        )

        edges = skew_join(edges, positions.select("node", "cohort"), "node", "left")
        edges = skew_join(
            edges,
            positions.selectExpr("node AS other", "bucket", "bit"),
            "other",
            "left",
        )
        is_counted = "getbit(int(conv(hex(substr(bitmap, int(bit DIV 8) + 1, 1)), 16, 10)), int(bit % 8)) <=> 1"
        extra_edges = skew_join(
            edges, cohort_bitmaps, ["cohort", "bucket"], "left"
        ).filter(f"NOT ({is_counted})")
        counts = [
            skew_join(positions, degrees, "cohort").select("node", "found"),
            extra_edges.selectExpr("node", "1"),
        ]
        return scratch.stage(
            union_by_position(counts)
            .groupBy("node")
            .agg(F.sum("found").alias("neighbours"))
        )


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using ``mapping``, a table of (old, new). Unmapped values are unchanged."""
    joined = shuffled_join(df, mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def relabel_by_min_node(node_labels: DataFrame) -> DataFrame:
    """Given (node, label) rows, return each ``node`` and the ``smallest`` node with the same label."""
    node_labels = scratch.stage(node_labels.toDF("node", "label"))
    min_nodes = node_labels.groupBy("label").agg(F.min("node").alias("smallest"))
    return shuffled_join(node_labels, min_nodes, "label").select("node", "smallest")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` from ``filter_shared_groups`` with the ``smallest`` node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node is relabelled to the
    lowest-hashed node among itself and its neighbours, which shrinks any graph, including a long chain,
    by a constant factor per iteration. The hashes affect only convergence speed, not the result.
    """
    spokes = memberships.filter("node != hub")
    with scratch.temporary_stage(memberships.sparkSession) as stage:
        edges = stage(
            spokes.selectExpr(
                "stack(2, node, hub, hub, node) AS (node, other)"
            ).distinct()
        )
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            candidates = edges.selectExpr(
                "node", "explode(array(node, other)) AS choice"
            )
            representative = expr(
                f"min_by(choice, struct(xxhash64({len(mappings)}, choice), choice)) AS new"
            )
            mappings.append(stage(candidates.groupBy("node").agg(representative)))
            contracted = relabel(
                relabel(edges, "node", mappings[-1]), "other", mappings[-1]
            )
            edges = stage(contracted.filter("node != other").distinct())
        return relabel_by_min_node(
            reduce(
                lambda acc, mapping: relabel(mapping, "new", acc), reversed(mappings)
            )
        )


def breadth_first_search(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its distance in ``hops`` and its smallest predecessor, ``via``.

    Each group is visited once and then dropped, so each hop processes only the remaining memberships.
    """
    spark = memberships.sparkSession
    output_path = scratch.new_scratch_path(memberships.sparkSession, "hops")
    remaining = memberships.select("node", "group")
    reached = sources.selectExpr("node", "if(false, node, NULL) AS via")
    reader = spark.read.schema(reached.schema)
    with scratch.temporary_stage(spark) as stage:
        for hops in itertools.count():
            reached.write.parquet(f"{output_path}/hops={hops}")
            frontier = reader.parquet(f"{output_path}/hops={hops}").selectExpr(
                "node", "true AS is_frontier"
            )
            if frontier.isEmpty():
                return reader.parquet(output_path).selectExpr(
                    "node", "int(hops)", "via"
                )
            flagged = stage(skew_join(remaining, frontier, "node", "left"))
            frontier_groups = (
                flagged.filter("is_frontier")
                .groupBy("group")
                .agg(F.min("node").alias("via"))
            )
            unvisited = stage(
                skew_join(
                    flagged.filter("is_frontier IS NULL").drop("is_frontier"),
                    frontier_groups,
                    "group",
                    "left",
                )
            )
            remaining = unvisited.filter("via IS NULL").drop("via")
            reached = (
                unvisited.filter("via IS NOT NULL")
                .groupBy("node")
                .agg(F.min("via").alias("via"))
            )


def page_rank(
    nodes: DataFrame, memberships: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``nodes`` with their PageRank as ``rank``, weighting each edge by the number of shared groups.

    In each iteration, every group (``pool``) sums its nodes' per-edge contributions, and every node receives
    its groups' sums minus its own contribution. Isolated nodes all have the same rank, tracked as a scalar.
    Nodes and pools get integer IDs first, so the iterations shuffle integers instead of names.
    """
    with scratch.temporary_stage(nodes.sparkSession) as stage:
        unique_id = monotonically_increasing_id()
        degrees = memberships.groupBy("node").agg(
            expr("sum(size - 1) AS degree"), count("*").alias("groups")
        )
        connected = stage(degrees.withColumn("id", unique_id))
        groups = stage(
            memberships.filter("node = hub").select("group", unique_id.alias("pool"))
        )
        members = skew_join(skew_join(memberships, connected, "node"), groups, "group")
        # Give each node a single-member pool with a negative weight to cancel out its own contribution.
        self_corrections = connected.selectExpr(
            "id", "degree", "-1 - id AS pool", "-groups AS draws"
        )
        pool_members = stage(
            self_corrections.union(members.selectExpr("id", "degree", "pool", "1"))
        )

        node_count = nodes.count() or 1
        isolated_count = node_count - connected.count()
        base_rank = 1 / node_count
        ranks = connected.select("id", lit(base_rank).alias("rank"))
        for step in range(1, steps + 1):
            base_rank = (
                1 - damping + damping * isolated_count * base_rank
            ) / node_count
            pool_sums = (
                skew_join(pool_members, ranks, "id")
                .groupBy("pool")
                .agg(expr("sum(rank / degree) AS pooled"))
            )
            contributions = skew_join(pool_members, pool_sums, "pool").groupBy("id")
            ranks = contributions.agg(
                (base_rank + damping * expr("sum(draws * pooled)")).alias("rank")
            )
            if step % STEPS_PER_STAGE == 0:
                ranks = stage(ranks)
        node_ranks = connected.join(ranks, "id").select("node", "rank")
        return scratch.stage(
            nodes.join(node_ranks, "node", "left").fillna({"rank": base_rank})
        )
