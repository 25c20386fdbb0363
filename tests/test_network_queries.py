"""Compare the iterative reports with reference results from explicit-edge graphs and an exact linear solve."""

from collections import Counter

import numpy as np

from linernotes.queries import reports
from linernotes.schemas import ARTIST_REVIEW_MAP, ARTISTS
from tests.support import plain_graph
from tests.support.plain_crawl import group_by
from tests.support.rows import assert_same_rows, read_rows, to_tuples


def read_artist_network(data_dir):
    """Return an ID-to-name map of artists that have a URL, and their adjacency list without isolated nodes."""
    names = {
        artist_id: name
        for artist_id, name, url in read_rows(data_dir, ARTISTS)
        if url is not None
    }
    credits = [
        (artist_id, review_url)
        for review_url, artist_id in read_rows(data_dir, ARTIST_REVIEW_MAP)
        if artist_id in names
    ]
    return names, plain_graph.neighbours(credits)


def test_collaboration_components(spark, data_dir):
    names, graph = read_artist_network(data_dir)
    components = plain_graph.connected_components(graph, names)
    expected = [
        (node, len(graph.get(node, ())), min(members), len(members))
        for node, members in components.items()
    ]
    assert_same_rows(reports.collaboration_components(spark, data_dir), expected)


def test_collaboration_distance(spark, given_dir):
    names, graph = read_artist_network(given_dir)
    hops = plain_graph.hop_distances(
        graph, max(sorted(graph), key=lambda node: len(graph[node]))
    )
    expected = [
        (
            node,
            hops.get(node),
            min(
                (n for n in graph[node] if node in hops and hops[n] < hops[node]),
                default=None,
            ),
        )
        for node in names
    ]
    assert_same_rows(reports.collaboration_distance(spark, given_dir), expected)


def test_artist_influence_rank(spark, data_dir):
    names, graph = read_artist_network(data_dir)
    expected = [
        (node, names[node], rank)
        for node, rank in plain_graph.page_rank(graph, names).items()
    ]
    assert_same_rows(reports.artist_influence_rank(spark, data_dir), expected)


def test_artist_scenes(spark, given_dir):
    _, graph = read_artist_network(given_dir)
    components = plain_graph.connected_components(graph, graph)

    rows = to_tuples(reports.artist_scenes(spark, given_dir))

    assert sorted(row[0] for row in rows) == sorted(graph)
    for (scene_id, size), members in group_by(rows, lambda row: row[1:]).items():
        assert (scene_id, size) == (min(members)[0], len(members))
        assert {member[0] for member in members} <= components[scene_id]
    assert (
        plain_graph.modularity(graph, {artist: scene for artist, scene, _ in rows})
        >= 0.7
    )


def test_author_adjusted_artist_scores(spark, data_dir, duck):
    observations = duck.execute("""
        SELECT artist_id, author, score FROM (
            SELECT DISTINCT * FROM artist_review_map JOIN author_review_map USING (review_url) JOIN (
                SELECT review_url, avg(score) AS score FROM (SELECT DISTINCT * FROM tombstones)
                WHERE score BETWEEN 0 AND 10 GROUP BY ALL
            ) USING (review_url)
            WHERE author IS NOT NULL AND review_url IN (SELECT review_url FROM reviews WHERE pub_date IS NOT NULL))
        """).fetchall()
    global_mean = np.mean([score for _, _, score in observations])
    index = {
        key: i
        for i, key in enumerate(
            Counter(key for row in observations for key in enumerate(row[:2]))
        )
    }
    normal_matrix = 5 * np.eye(len(index))
    residual_sums = np.zeros(len(index))
    for artist, author, score in observations:
        effect_indices = [index[0, artist], index[1, author]]
        normal_matrix[np.ix_(effect_indices, effect_indices)] += 1
        residual_sums[effect_indices] += score - global_mean
    effects = np.linalg.solve(normal_matrix, residual_sums)
    expected = [
        (
            artist,
            len(rows),
            float(np.mean([row[2] for row in rows])),
            float(global_mean + effects[index[0, artist]]),
        )
        for artist, rows in group_by(observations, lambda row: row[0]).items()
    ]
    assert_same_rows(
        reports.author_adjusted_artist_scores(spark, data_dir), expected, tolerance=1e-7
    )
