"""Edge-case tests for the graph and set algorithms, checked against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from linernotes.operators import communities, graph, similar_sets
from linernotes.operators.communities import find_communities
from linernotes.operators.effects import fit_two_way_effects
from linernotes.operators.overlaps import index_overlapping_memberships
from linernotes.sources import scratch
from linernotes.sources.scratch import stage
from tests.support import plain_graph
from tests.support.plans import task_totals
from tests.support.rows import assert_same_rows, to_tuples


def stage_shared_groups(spark, memberships):
    return stage(
        graph.filter_shared_groups(
            spark.createDataFrame(sorted(set(memberships)), "node string, group string")
        )
    )


def test_long_chain_forms_single_component(spark):
    chain = [
        (f"n{edge + offset:04d}", f"g{edge}")
        for edge in range(300)
        for offset in (0, 1)
    ]
    components_df = graph.connected_components(
        stage_shared_groups(
            spark, [*chain, ("x", "pair"), ("", "pair"), ("alone", "solo")]
        )
    )
    assert_same_rows(
        components_df,
        [*((f"n{n:04d}", "n0000") for n in range(301)), ("x", ""), ("", "")],
    )


def test_count_neighbours_deduplicates_across_large_and_small_groups(spark):
    rng = random.Random(3)
    sizes = [
        250,
        200,
        graph.MAX_SMALL_GROUP_SIZE + 1,
        graph.MAX_SMALL_GROUP_SIZE,
        *[3] * 100,
    ]
    groups = [rng.sample(range(500), size) for size in sizes]
    memberships = [
        (str(node), str(group)) for group, nodes in enumerate(groups) for node in nodes
    ]
    expected = [
        (node, len(neighbours))
        for node, neighbours in plain_graph.neighbours(memberships).items()
    ]
    assert_same_rows(
        graph.count_neighbours(stage_shared_groups(spark, memberships)), expected
    )


def test_count_neighbours_does_not_expand_large_group_into_pairs(spark):
    size = 100_000
    memberships_df = stage(
        graph.filter_shared_groups(
            spark.range(size).selectExpr("string(id) AS node", "'all' AS group")
        )
    )
    assert to_tuples(
        graph.count_neighbours(memberships_df).groupBy("neighbours").count()
    ) == [(size - 1, size)]


def test_finds_planted_communities_regardless_of_partitioning(spark, configure):
    cliques = [
        (f"{clique}-{node:02d}", f"clique-{clique}")
        for clique in range(3)
        for node in range(60 + 5 * clique)
    ]
    bridges = [
        (f"{(clique + offset) % 3}-0{offset + 1}", f"bridge-{clique}")
        for clique in range(3)
        for offset in (0, 1)
    ]
    expected = [(node, f"{node[0]}-00") for node, _ in cliques]
    assert_same_rows(
        find_communities(stage_shared_groups(spark, cliques + bridges)), expected
    )
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(
        find_communities(stage_shared_groups(spark, cliques + bridges)), expected
    )


def test_find_communities_does_not_collect_nodes_to_driver(spark):
    rng = random.Random(1)
    groups = [[rng.randbytes(4000).hex() for _ in range(3)] for _ in range(400)]
    memberships_df = stage_shared_groups(
        spark,
        [
            (node, str(group_id))
            for group_id, group in enumerate(groups)
            for node in group
        ],
    )
    with task_totals(spark) as metrics:
        communities_df = find_communities(memberships_df)
    assert_same_rows(
        communities_df, [(node, min(group)) for group in groups for node in group]
    )
    assert (
        0
        < metrics["result_bytes"]
        < sum(len(node) for group in groups for node in group)
    )


@pytest.mark.parametrize(("size", "repeats"), [(64, 0), (65, 30), (5000, 0)])
def test_groups_sharing_only_min_node_stay_separate_despite_duplicate_groups(
    spark, size, repeats
):
    non_hub_memberships = [
        (f"{group}-{node:04d}", str(group))
        for group in range(10)
        for node in range(1, size)
    ]
    memberships = non_hub_memberships + [("!hub", str(group)) for group in range(10)]
    memberships += [
        (node, f"again-{copy}")
        for node, group in memberships
        if group == "0"
        for copy in range(repeats)
    ]
    community_by_node = dict(
        to_tuples(find_communities(stage_shared_groups(spark, memberships)))
    )
    assert (
        len({(community_by_node[node], group) for node, group in non_hub_memberships})
        == len(set(community_by_node.values()))
        == 10
    )


def test_find_communities_deduplicates_edges_across_small_groups(spark):
    groups = [[f"{band}-{member}" for member in range(24)] for band in range(8)]
    groups += [
        [f"{band}-{member}" for band in trio]
        for member in range(24)
        for trio in combinations(range(8), 3)
    ]
    memberships = [
        (node, str(group_id)) for group_id, nodes in enumerate(groups) for node in nodes
    ]
    community_by_node = dict(
        to_tuples(find_communities(stage_shared_groups(spark, memberships)))
    )
    edges = {pair for nodes in groups for pair in combinations(nodes, 2)}
    internal_edge_fraction = sum(
        community_by_node[src] == community_by_node[dst] for src, dst in edges
    ) / len(edges)
    assert (
        internal_edge_fraction
        - sum(
            (size / len(community_by_node)) ** 2
            for size in Counter(community_by_node.values()).values()
        )
        >= 0.5
    )


def test_find_communities_deduplicates_edges_across_large_groups(spark):
    # Each cross-band group takes nine nodes per band and is added 15 times, omitting a different node each time.
    groups = [[f"{band}-{member}" for member in range(225)] for band in range(8)]
    cross_band_groups = [
        [f"{band}-{member}" for band in range(8) for member in range(offset, 225, 25)]
        for offset in range(25)
    ]
    groups += [
        group[:omitted] + group[omitted + 1 :]
        for group in cross_band_groups
        for omitted in range(15)
    ]
    memberships = [
        (node, str(group_id)) for group_id, nodes in enumerate(groups) for node in nodes
    ]
    community_by_node = dict(
        to_tuples(find_communities(stage_shared_groups(spark, memberships)))
    )
    assert (
        plain_graph.modularity(plain_graph.neighbours(memberships), community_by_node)
        >= 0.5
    )


def test_edge_weights_and_modularity_use_distinct_pairs_of_overlapping_large_groups(
    spark,
):
    rng = random.Random(3)
    memberships = [
        (str(node), str(group))
        for group in range(12)
        for node in rng.sample(range(300), (90, 5)[group % 2])
    ]
    neighbours = plain_graph.neighbours(memberships)
    community_by_node = {node: int(node) % 7 for node in neighbours}
    rows = [
        (node, float(len(adjacent)), community_by_node[node])
        for node, adjacent in neighbours.items()
    ]
    nodes_df = stage(
        spark.createDataFrame(rows, "node string, degree double, community int")
    )
    memberships_df = stage(
        communities._build_edge_groups(stage_shared_groups(spark, memberships), stage)
    )
    overlaps_df = stage(
        index_overlapping_memberships(memberships_df.filter("size > 2"), stage).join(
            nodes_df, "node"
        )
    )
    group_communities_df = stage(
        communities._count_group_communities(memberships_df, nodes_df)
    )

    modularity = communities._compute_modularity(
        group_communities_df, sum(row[1] for row in rows), overlaps_df
    )
    assert modularity == pytest.approx(
        plain_graph.modularity(neighbours, community_by_node)
    )
    edge_counts = Counter(
        (community_by_node[node], community_by_node[neighbour])
        for node in neighbours
        for neighbour in neighbours[node]
    )
    moves = [(src, src, dst, dst) for src, dst in edge_counts if src != dst]
    moves_df = spark.createDataFrame(
        moves, "community int, volume int, other int, other_volume int"
    )
    weighted_df = communities._add_move_weights(
        moves_df, "community", group_communities_df, group_communities_df, overlaps_df
    )
    assert_same_rows(weighted_df, [(*move, edge_counts[move[1:3]]) for move in moves])


def test_small_group_does_not_duplicate_edge_from_large_group(spark):
    memberships = [
        (str(node), "large") for node in range(graph.MAX_SMALL_GROUP_SIZE + 1)
    ] + [(node, "small") for node in "12x"]
    endpoints_df = (
        communities._build_edge_groups(stage_shared_groups(spark, memberships), stage)
        .filter("size = 2")
        .select("node")
    )
    assert_same_rows(endpoints_df, zip("12xx"))


@pytest.mark.parametrize("degree", [10.0, 30.0])
def test_move_weight_includes_groups_where_target_is_not_a_candidate(spark, degree):
    # "mover" shares five groups with "steady", which is a candidate only in the first, and has two edges to each rival in one group.
    rows = [(str(group), "mover", 1, degree) for group in range(5)]
    rows += [(str(group), "steady", 1, 20.0) for group in range(5)]
    rows += [
        (str(group), f"rival-{group}-{n}", 2, 40.0)
        for group in range(1, 5)
        for n in range(communities.CANDIDATES_PER_GROUP)
    ]
    group_communities_df = spark.createDataFrame(
        rows, "group string, community string, count long, volume double"
    )
    group_communities_df = stage(
        group_communities_df.selectExpr(
            "*", "sum(count) OVER (PARTITION BY group) AS size"
        )
    )
    memberships_df = group_communities_df.filter("community = 'mover'").selectExpr(
        "community AS node", "group", "size"
    )
    nodes_df = spark.createDataFrame(
        [("mover", degree, "mover")], "node string, degree double, community string"
    )

    merged_into = dict(
        to_tuples(communities._find_community_merges(group_communities_df, 1e5))
    )["mover"]
    ((_, _, moved_to),) = to_tuples(
        communities._reassign_nodes(memberships_df, nodes_df, group_communities_df, 1e5)
    )

    assert (merged_into, moved_to) == ("steady" if degree < 20 else "mover", "steady")


def test_overlapping_large_groups_stage_few_rows_per_node(spark, monkeypatch):
    rng, staged_row_counts = random.Random(8), []
    groups = [set(rng.sample(range(2000), 500)) for _ in range(20)]
    memberships_df = stage_shared_groups(
        spark,
        [
            (str(node), str(group))
            for group, nodes in enumerate(groups)
            for node in nodes
        ],
    )

    def write_and_count(*args, write=scratch._write_and_read):
        staged_row_counts.append((df := write(*args)).count())
        return df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count)
    neighbourhoods = {
        node: set().union(*(nodes for nodes in groups if node in nodes))
        for node in set().union(*groups)
    }
    assert_same_rows(
        graph.count_neighbours(memberships_df),
        [
            (str(node), len(neighbourhood) - 1)
            for node, neighbourhood in neighbourhoods.items()
        ],
    )
    assert sum(staged_row_counts) <= 3 * 2000


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similar_sets, "SETS_PER_BUCKET", 10)
    rng = random.Random(5)
    sets = {
        f"s{n:03d}": {*rng.sample(range(1, 25), rng.randint(1, 9)), *[0] * (n % 2)}
        for n in range(150)
    }
    sets |= {"copy": sets["s001"], "nearly": {*sets["s001"], 99}}
    rows = [(name, member) for name in sets for member in sets[name]]
    members_df = spark.createDataFrame(rows * 2, "name string, member int")
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 3), 2
        )
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert len(expected) > 10
    assert_same_rows(
        similar_sets.find_similar_sets(members_df, threshold, min_size=3), expected
    )


def test_equal_scores_produce_zero_effects(spark):
    ratings_df = spark.createDataFrame(
        [("a", "x", 7.0), ("b", "x", 7.0)], "item string, rater string, score double"
    )
    assert_same_rows(
        fit_two_way_effects(ratings_df, 5.0), [("a", 1, 7.0, 7.0), ("b", 1, 7.0, 7.0)]
    )
