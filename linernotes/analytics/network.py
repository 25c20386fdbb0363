"""Collaboration graph reports. Nodes are linked artists, and an edge connects two credited on the same review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from linernotes.analytics.facts import linked_artists, linked_credits
from linernotes.operators import graph
from linernotes.operators.communities import find_communities
from linernotes.operators.partitioning import skew_join
from linernotes.schemas import Tables
from linernotes.sources.scratch import stage


def _nodes(tables: Tables) -> DataFrame:
    return linked_artists(tables).withColumnRenamed("artist_id", "node")


def _shared_reviews(tables: Tables) -> DataFrame:
    return stage(
        graph.filter_shared_groups(
            linked_credits(tables).selectExpr(
                "artist_id AS node", "review_url AS group"
            )
        )
    )


def _with_collaborator_count(tables: Tables, shared_reviews: DataFrame) -> DataFrame:
    degrees = _nodes(tables).join(
        graph.count_neighbours(shared_reviews), "node", "left"
    )
    return degrees.selectExpr("node", "coalesce(neighbours, 0) AS collaborators")


def _with_group_size(members: DataFrame, group_col: str, size_col: str) -> DataFrame:
    return skew_join(
        members, members.groupBy(group_col).agg(count("*").alias(size_col)), group_col
    )


def collaboration_components(tables: Tables) -> DataFrame:
    """Return each artist's collaborator count and the id and size of their connected component."""
    shared_reviews = _shared_reviews(tables)
    components = _with_group_size(
        graph.connected_components(shared_reviews), "smallest", "size"
    )
    return (
        _with_collaborator_count(tables, shared_reviews)
        .join(components, "node", "left")
        .selectExpr(
            "node AS artist_id",
            "collaborators",
            "coalesce(smallest, node) AS component_id",
            "coalesce(size, 1) AS component_size",
        )
    )


def collaboration_distance(tables: Tables) -> DataFrame:
    """Return each artist's hop count and predecessor on a shortest path from the artist with the most collaborators."""
    shared_reviews = _shared_reviews(tables)
    source = _with_collaborator_count(tables, shared_reviews).selectExpr(
        "min_by(node, struct(-collaborators, node)) AS node"
    )
    distances = _nodes(tables).join(
        graph.breadth_first_search(shared_reviews, source), "node", "left"
    )
    return distances.selectExpr("node AS artist_id", "hops", "via AS via_artist_id")


def artist_influence_rank(tables: Tables) -> DataFrame:
    """Compute each artist's PageRank, with edges weighted by the number of shared reviews."""
    ranks = graph.page_rank(_nodes(tables), _shared_reviews(tables))
    return ranks.selectExpr("node AS artist_id", "name", "rank AS influence")


def artist_scenes(tables: Tables) -> DataFrame:
    """Assign each artist with a collaborator to a scene: a community of artists who mostly work with each other."""
    scenes = _with_group_size(
        find_communities(_shared_reviews(tables)), "smallest", "scene_size"
    )
    return scenes.selectExpr("node AS artist_id", "smallest AS scene_id", "scene_size")
