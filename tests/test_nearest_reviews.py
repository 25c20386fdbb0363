"""Compare nearest-neighbor review search with a brute-force baseline on synthetic vectors."""

import numpy as np
import pyarrow as pa

from linernotes.learning import semantics
from linernotes.sources import scratch
from linernotes.sources.scratch import stage
from tests.support.rows import to_tuples


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_unit_vectors(count, seed=1):
    return normalize_vectors(
        np.random.default_rng(seed).normal(size=(count, semantics.DIMENSIONS))
    )


def find_nearest_brute_force(vectors, reviews_by_artist):
    for review, query_vector in enumerate(vectors):
        similarities = np.einsum("rd,d->r", vectors, query_vector).round(9)
        similarities[
            list(
                {review}.union(
                    *(reviews for reviews in reviews_by_artist if review in reviews)
                )
            )
        ] = -np.inf
        candidates = np.flatnonzero(
            np.isfinite(similarities)
            & (similarities >= np.partition(similarities, -5)[-5])
        )
        for rank, neighbor in enumerate(
            candidates[np.argsort(-similarities[candidates], kind="stable")[:5]], 1
        ):
            yield f"{review:06d}", rank, f"{neighbor:06d}"


def assert_nearest_matches_brute_force(spark, vectors, reviews_by_artist=()):
    rows = [(f"{review:06d}", vector) for review, vector in enumerate(vectors.tolist())]
    vectors_df = stage(
        spark.createDataFrame(rows, "review_url string, vector array<double>")
    )
    credit_rows = [
        (f"{review:06d}", str(artist))
        for artist, reviews in enumerate(reviews_by_artist)
        for review in reviews
    ]
    credits_df = spark.createDataFrame(
        credit_rows, "review_url string, artist_id string"
    )
    expected = set(find_nearest_brute_force(vectors, reviews_by_artist))

    actual = to_tuples(
        semantics.nearest_reviews(vectors_df, credits_df, 5).drop("similarity")
    )

    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall == 1
    assert len(actual) == len(expected) and not expected.difference(actual)


def test_searches_all_blocks_of_oversized_cell(spark, monkeypatch):
    monkeypatch.setattr(semantics, "MAX_CENTRES", 2)
    assert_nearest_matches_brute_force(
        spark, generate_unit_vectors(8 * semantics.BLOCK_SIZE)
    )


def test_finds_exact_neighbors_with_many_small_cells(spark, monkeypatch):
    monkeypatch.setattr(semantics, "REVIEWS_PER_CELL", 10)
    assert_nearest_matches_brute_force(spark, generate_unit_vectors(5000))


def test_handles_duplicates_zero_vectors_and_single_artist_clusters(spark):
    centroids = generate_unit_vectors(6, seed=2)
    clustered = normalize_vectors(
        np.repeat(centroids, 400, axis=0) + 0.3 * generate_unit_vectors(2400)
    )
    duplicates = np.repeat(centroids[:1], 3 * semantics.BLOCK_SIZE, axis=0)
    vectors = np.vstack([clustered, duplicates, np.zeros((9, semantics.DIMENSIONS))])
    reviews_by_artist = [
        {*range(400), *range(2400, 3000)},
        set(range(400, 1200)),
        set(range(0, len(vectors), 3)),
    ]
    assert_nearest_matches_brute_force(spark, vectors, reviews_by_artist)


def test_finds_neighbors_when_almost_all_reviews_share_an_artist(spark):
    assert_nearest_matches_brute_force(
        spark, generate_unit_vectors(3000), [set(range(3, 3000))]
    )


def test_approximate_search_uses_few_probes_and_no_cartesian_product_despite_duplicates(
    spark, monkeypatch
):
    def capture_plan(spark, df, path, write=scratch._write_and_read):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(spark, df, path)

    def capture_probe_fraction(
        indexed_vectors, buckets, *args, estimate_probes=semantics._probes_needed
    ):
        probe_fractions.append(
            (num_probes := estimate_probes(indexed_vectors, buckets, *args))
            / len(buckets)
        )
        return num_probes

    plans = []
    probe_fractions = []
    centroids = generate_unit_vectors(10, seed=2)
    clustered = normalize_vectors(
        np.tile(centroids, (2000, 1)) + 0.7 * generate_unit_vectors(20_000)
    )
    vectors = np.vstack(
        [clustered, np.repeat(generate_unit_vectors(1, seed=3), 10_000, axis=0)]
    )
    urls = [f"{review:06d}" for review in range(len(vectors))]
    vectors_df = stage(
        spark.createDataFrame(
            pa.table({"review_url": urls, "vector": vectors.tolist()})
        )
    )
    monkeypatch.setattr(scratch, "_write_and_read", capture_plan)
    monkeypatch.setattr(semantics, "_probes_needed", capture_probe_fraction)
    monkeypatch.setattr(semantics, "SHELF_SIZE", 1000)
    credits_df = spark.createDataFrame([], "review_url string, artist_id string")

    actual = to_tuples(
        semantics.nearest_reviews(vectors_df, credits_df, 5, semantics.RELATED_RECALL)
    )

    expected = {
        row[::2] for row, _ in zip(find_nearest_brute_force(vectors, ()), range(2500))
    }
    assert len(actual) == 5 * len(vectors) and len(
        expected & {row[::2] for row in actual}
    ) >= 0.9 * len(expected)
    assert probe_fractions[0] < 0.2 and not any(
        "Cartesian" in plan or "NestedLoop" in plan for plan in plans
    )
