"""Modularity-based community detection, using each community's member count in each group.

Small groups are expanded into distinct edges, so a pair of nodes counts once however many groups it shares.
Large groups are never expanded: their modularity comes from the member counts, minus the duplicate edges
found by ``overlaps``. No step broadcasts a table, and only a few totals are collected to the driver.

Each iteration merges many neighbouring communities at once and then reassigns individual nodes, which corrects
early merges made on little evidence. While modularity improves quickly, a large group proposes only its
top-ranked communities as candidates. The search ends only after an iteration that evaluates every neighbour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt, xxhash64

from linernotes.operators.graph import (
    MAX_SMALL_GROUP_SIZE,
    relabel_by_min_node,
    relabel,
    build_small_group_edges,
)
from linernotes.operators.overlaps import (
    build_bitmaps,
    count_duplicate_bits,
    index_overlapping_memberships,
    count_duplicate_internal_edges,
)
from linernotes.operators.partitioning import shuffled_join, top_n_per_group
from linernotes.sources import scratch

CANDIDATES_PER_GROUP = 3
"""Number of candidate communities per group and iteration. Each candidate move is scored over all shared groups."""

_INTRA_COMMUNITY_WEIGHT = "if(other = community, weight, 0)"


def _deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Deduplicate groups with identical node sets, using a hash of the members as the group id."""
    member_hash = expr(
        "xxhash64(bit_xor(xxhash64(1, node)), bit_xor(xxhash64(2, node))) AS line_up"
    )
    hashed = shuffled_join(
        memberships, memberships.groupBy("group").agg(member_hash), "group"
    )
    return hashed.selectExpr("node", "line_up AS group", "size").distinct()


def _build_edge_groups(memberships: DataFrame, stage: scratch.Stage) -> DataFrame:
    """Return the deduplicated large groups, plus a two-node group for each edge that they do not cover."""
    large_groups = stage(
        _deduplicate_groups(memberships.filter(col("size") > MAX_SMALL_GROUP_SIZE))
    )
    edges = build_small_group_edges(memberships)
    if not large_groups.isEmpty():
        # Look up shared large groups from the endpoint that belongs to fewer of them.
        groups_per_node = large_groups.groupBy("node").count()
        edges_with_counts = shuffled_join(
            shuffled_join(edges, groups_per_node, "node"),
            groups_per_node.toDF("other", "other_count"),
            "other",
        )
        candidates = shuffled_join(
            edges_with_counts.filter("count <= other_count"), large_groups, "node"
        )
        covered_edges = shuffled_join(
            candidates,
            large_groups.selectExpr("node AS other", "group"),
            ["other", "group"],
            "left_semi",
        )
        edges = edges.subtract(
            covered_edges.selectExpr("least(node, other)", "greatest(node, other)")
        )
    pair_groups = edges.filter("node < other").selectExpr(
        "explode(array(node, other))", "xxhash64(node, other)", "2"
    )
    return large_groups.union(pair_groups)


def _with_community_volumes(df: DataFrame, assignments: DataFrame) -> DataFrame:
    return shuffled_join(
        df,
        assignments.groupBy("community").agg(F.sum("degree").alias("volume")),
        "community",
    )


def _count_group_communities(
    memberships: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count nodes per ``group`` and ``community``, and add the community's ``volume``."""
    counts = (
        shuffled_join(memberships, assignments, "node")
        .groupBy("group", "size", "community")
        .count()
    )
    return _with_community_volumes(counts, assignments)


def _links(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count each node's edges to each ``other`` community, including its own, as ``weight``, with both volumes."""
    nodes = _with_community_volumes(assignments, assignments)
    neighbours = nodes.selectExpr(
        "node AS neighbour", "community AS other", "volume AS other_volume"
    )
    labelled_edges = shuffled_join(
        edges.toDF("node", "neighbour"), neighbours, "neighbour"
    )
    weights = labelled_edges.groupBy("node", "other", "other_volume").agg(
        count("*").alias("weight")
    )
    return shuffled_join(weights, nodes, "node")


def _select_candidate_communities(
    group_counts: DataFrame, total_weight: float, exhaustive: bool
) -> DataFrame:
    """Select each group's top communities by the gain for a node in only that group, or all if ``exhaustive``."""
    gain = expr(f"count - (size - 1) * (volume / {total_weight!r}D)")
    order = [gain.desc(), xxhash64("community").desc()]
    candidates = (
        group_counts
        if exhaustive
        else top_n_per_group(group_counts, ["group"], order, CANDIDATES_PER_GROUP)
    )
    return candidates.selectExpr(
        "group", "community AS other", "volume AS other_volume"
    )


def _join_moves_on_shared_groups(
    moves: DataFrame,
    source_col: str,
    source_groups: DataFrame,
    target_groups: DataFrame,
) -> DataFrame:
    """Join each staged move to its source's and its target's (``other``) rows for every group that they share.

    The join starts from the side with the smaller volume, so a hub's groups are not expanded once
    for each of its neighbours.
    """
    from_source = shuffled_join(
        moves.filter("volume <= other_volume"), source_groups, source_col
    )
    from_target = shuffled_join(
        moves.filter("volume > other_volume"), target_groups, "other"
    )
    joined = shuffled_join(from_source, target_groups, ["group", "other"])
    return joined.unionByName(
        shuffled_join(from_target, source_groups, ["group", source_col])
    )


def _add_move_weights(
    moves: DataFrame,
    source_col: str,
    source_counts: DataFrame,
    group_counts: DataFrame,
    overlaps: DataFrame | None,
) -> DataFrame:
    """Add ``weight`` to staged moves: the number of distinct edges between the source and ``other``.

    ``source_counts`` holds the source's ``count`` of nodes per ``group``.
    """
    target_counts = group_counts.selectExpr(
        "group", "community AS other", "count AS other_count"
    )
    joined = _join_moves_on_shared_groups(
        moves,
        source_col,
        source_counts.select("group", source_col, "count"),
        target_counts,
    )
    weights = joined.selectExpr(*moves.columns, "count * other_count AS weight")
    if overlaps is not None:
        cohorts = overlaps.groupBy("group", source_col, "cohort").count()
        joined = _join_moves_on_shared_groups(
            moves,
            source_col,
            cohorts,
            build_bitmaps(overlaps).withColumnRenamed("community", "other"),
        )
        duplicates = count_duplicate_bits(joined, [*moves.columns, "cohort", "count"])
        weights = weights.union(duplicates.selectExpr(*moves.columns, "-count * again"))
    return weights.groupBy(*moves.columns).agg(F.sum("weight").alias("weight"))


def _add_move_weights_with_links(
    candidates: DataFrame,
    links: DataFrame | None,
    add_group_weights: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Combine candidate moves with those implied by ``links``, summing link and group weights into ``weight``."""
    if links is None:
        return add_group_weights(candidates.distinct())
    link_weights = links.filter("community != other").select(
        *candidates.columns, "weight"
    )
    group_weights = add_group_weights(
        candidates.union(link_weights.drop("weight")).distinct()
    )
    return (
        group_weights.union(link_weights)
        .groupBy(*candidates.columns)
        .agg(F.sum("weight").alias("weight"))
    )


def _subtract_duplicate_edges(
    nodes: DataFrame, column: str, overlaps: DataFrame | None
) -> DataFrame:
    """Convert ``column`` from each node's intra-community edge count, summed over its groups, to a distinct count."""
    if overlaps is None:
        return nodes
    with_duplicate_counts = shuffled_join(
        nodes, count_duplicate_internal_edges(overlaps), "node", "left"
    )
    return with_duplicate_counts.withColumn(
        column, expr(f"{column} - coalesce(again, 0)")
    ).drop("again")


def _compute_modularity(
    group_counts: DataFrame,
    total_weight: float,
    overlaps: DataFrame | None,
    links: DataFrame | None = None,
) -> float:
    duplicate_weight = (
        0
        if overlaps is None
        else count_duplicate_internal_edges(overlaps).agg(F.sum("again")).first()[0]
    )
    weights = group_counts.selectExpr(
        "community", "volume", "count * (count - 1D) AS weight"
    )
    if links is not None:
        weights = weights.union(
            links.selectExpr("community", "volume", _INTRA_COMMUNITY_WEIGHT)
        )
    communities = weights.groupBy("community", "volume").agg(
        F.sum("weight").alias("inside")
    )
    contribution = col("inside") / total_weight - (col("volume") / total_weight) ** 2
    return round(
        (communities.agg(F.sum(contribution)).first()[0] or 0.0)
        - duplicate_weight / total_weight,
        9,
    )


def _find_community_merges(
    group_counts: DataFrame,
    total_weight: float,
    stage: scratch.Stage = scratch.stage,
    exhaustive: bool = False,
    overlaps: DataFrame | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Map each ``community`` to its merge target, ``into``.

    The target is the neighbour with the best volume-normalised gain, if it is the larger of the two, so that
    two communities that choose each other do not swap labels. Otherwise the community maps to itself.
    """
    candidates = shuffled_join(
        group_counts,
        _select_candidate_communities(group_counts, total_weight, exhaustive),
        "group",
    ).filter("community != other")
    weights = _add_move_weights_with_links(
        candidates.select("community", "volume", "other", "other_volume"),
        links,
        lambda moves: _add_move_weights(
            stage(moves), "community", group_counts, group_counts, overlaps
        ),
    )
    volume_product = expr("volume * other_volume")
    gains = weights.withColumn(
        "gain", (col("weight") - volume_product / total_weight) / sqrt(volume_product)
    ).filter("gain > 0")
    merge_target = """greatest(
        struct(volume, xxhash64(community), community AS id),
        max_by(struct(other_volume AS volume, xxhash64(other), other AS id), struct(gain, xxhash64(other)))).id"""
    return (
        gains.groupBy("community", "volume")
        .agg(expr(merge_target).alias("into"))
        .drop("volume")
    )


def _reassign_nodes(
    memberships: DataFrame,
    assignments: DataFrame,
    group_counts: DataFrame,
    total_weight: float,
    stage: scratch.Stage = scratch.stage,
    exhaustive: bool = False,
    overlaps: DataFrame | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Assign each node to the community, current or candidate, with the highest modularity gain."""
    node_groups = shuffled_join(memberships.drop("size"), assignments, "node")
    candidates = shuffled_join(
        node_groups,
        _select_candidate_communities(group_counts, total_weight, exhaustive),
        "group",
    ).filter("community != other")
    move_weights = _add_move_weights_with_links(
        candidates.selectExpr(
            "node", "community", "degree AS volume", "other", "other_volume"
        ),
        None if links is None else links.withColumn("volume", col("degree")),
        lambda moves: _add_move_weights(
            stage(moves),
            "node",
            memberships.withColumn("count", lit(1)),
            group_counts,
            overlaps,
        ),
    )
    current_columns = (
        *assignments.columns,
        "community AS other",
        "volume - degree AS other_volume",
    )
    current_weights = shuffled_join(
        node_groups, group_counts, ["group", "community"]
    ).selectExpr(*current_columns, "count - 1 AS weight")
    if links is not None:
        current_weights = current_weights.union(
            links.selectExpr(*current_columns, _INTRA_COMMUNITY_WEIGHT)
        )
    current_weights = current_weights.groupBy(
        *assignments.columns, "other", "other_volume"
    ).agg(F.sum("weight").alias("weight"))
    weights = move_weights.withColumnRenamed("volume", "degree").unionByName(
        _subtract_duplicate_edges(current_weights, "weight", overlaps)
    )
    gain = f"weight - degree * other_volume / {total_weight!r}D"
    best_community = expr(
        f"max_by(other, struct({gain}, other = community, xxhash64(other))) AS community"
    )
    return weights.groupBy("node", "degree").agg(best_community)


def find_communities(memberships: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Label each ``node`` in staged ``filter_shared_groups`` output with the ``smallest`` node of its community.

    Two neighbours are connected by one edge, regardless of the number or size of the groups they share.
    The search stops after two consecutive iterations that improve modularity by less than ``min_gain``,
    and returns the best assignment seen. Communities grow only through groups, so none spans two components.
    Weights are exact and ties are broken by hash, so the result does not depend on the partitioning.
    """
    with scratch.temporary_stage(memberships.sparkSession) as stage:
        edge_groups = stage(_build_edge_groups(memberships, stage))
        edges = stage(build_small_group_edges(edge_groups))
        large_groups, stage_large = (
            edge_groups.filter(col("size") > MAX_SMALL_GROUP_SIZE),
            stage,
        )
        if large_groups.isEmpty():
            # The optimiser prunes all work on a relation that it knows is empty; staging would prevent that.
            large_groups, stage_large = large_groups.limit(0), lambda df: df
        overlap_index = index_overlapping_memberships(large_groups, stage)

        def compute_community_stats(
            node_communities: DataFrame,
        ) -> tuple[DataFrame, DataFrame | None, DataFrame]:
            labelled_overlaps = (
                None
                if overlap_index is None
                else stage(
                    shuffled_join(
                        overlap_index, node_communities.drop("degree"), "node"
                    )
                )
            )
            return (
                stage_large(_count_group_communities(large_groups, node_communities)),
                labelled_overlaps,
                stage(_links(edges, node_communities)),
            )

        global_overlaps = (
            None
            if overlap_index is None
            else overlap_index.withColumn("community", lit(0))
        )
        singleton_columns = expr("sum(size - 1D) AS degree"), expr("node AS community")
        best_assignments = assignments = stage(
            _subtract_duplicate_edges(
                edge_groups.groupBy("node").agg(*singleton_columns),
                "degree",
                global_overlaps,
            )
        )
        total_weight = assignments.agg(F.sum("degree")).first()[0] or 1.0
        best_modularity, stalled_steps = -1.0, 0
        while True:
            group_counts, overlaps, links = compute_community_stats(assignments)
            modularity = _compute_modularity(
                group_counts, total_weight, overlaps, links
            )
            stalled_steps = (
                stalled_steps + 1 if modularity < best_modularity + min_gain else 0
            )
            if modularity > best_modularity:
                best_assignments, best_modularity = assignments, modularity
            if stalled_steps == 2:
                return relabel_by_min_node(best_assignments.select("node", "community"))
            merges = _find_community_merges(
                group_counts,
                total_weight,
                stage_large,
                stalled_steps > 0,
                overlaps,
                links,
            )
            merged = stage(relabel(assignments, "community", merges))
            group_counts, overlaps, links = compute_community_stats(merged)
            reassigned = _reassign_nodes(
                large_groups,
                merged,
                group_counts,
                total_weight,
                stage_large,
                stalled_steps > 0,
                overlaps,
                links,
            )
            assignments = stage(reassigned)
