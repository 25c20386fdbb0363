"""Reference graph metrics computed from explicit edges, used to verify the Spark algorithms."""

from collections import Counter, defaultdict
from itertools import permutations

from tests.support.plain_crawl import group_by


def neighbours(memberships):
    """Build a weighted adjacency map from (node, group) pairs, where each weight is the number of shared groups."""
    adjacency = defaultdict(Counter)
    for members in group_by(set(memberships), lambda pair: pair[1]).values():
        for (node, _), (neighbour, _) in permutations(members, 2):
            adjacency[node][neighbour] += 1
    return adjacency


def hop_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(adjacency, nodes):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for node in nodes:
        if node not in components:
            component = frozenset(hop_distances(adjacency, node))
            components.update(dict.fromkeys(component, component))
    return components


def page_rank(adjacency, nodes, iterations=20):
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            ranks[node] for node in nodes if node not in adjacency
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for node, edge_weights in adjacency.items():
            for neighbour, weight in edge_weights.items():
                contributions[neighbour] += ranks[node] * weight / edge_weights.total()
        ranks = {
            node: 0.15 / len(nodes) + 0.85 * value
            for node, value in contributions.items()
        }
    return ranks


def modularity(adjacency, community_by_node):
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community_by_node[node] == community_by_node[neighbour]
        for node in adjacency
        for neighbour in adjacency[node]
    )
    community_degrees = Counter()
    for node, edge_weights in adjacency.items():
        community_degrees[community_by_node[node]] += len(edge_weights)
    return internal_degree / total_degree - sum(
        (degree / total_degree) ** 2 for degree in community_degrees.values()
    )
