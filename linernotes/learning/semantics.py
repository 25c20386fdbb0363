"""Embed reviews with latent semantic analysis, and use the embeddings for topic clustering and nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    unwrap_udt,
    xxhash64,
    year,
)

from linernotes.analytics.facts import genre_sets
from linernotes.learning import kernels
from linernotes.learning.features import tokenise_reviews, with_word_counts
from linernotes.operators.partitioning import skew_join, top_n_per_group
from linernotes.operators.sequences import add_running_aggregates, total
from linernotes.schemas import Table, Tables
from linernotes.sources import scratch
from linernotes.sources.versions import Version

NUM_HASH_FEATURES = 2**15
DIMENSIONS = 16
POWER_ITERATIONS = 4
MERGE_GROUPS = 64
SEED = 20240101

REVIEWS_PER_CELL = 100
MAX_CENTRES = 2**16
"""Caps the centroids sent to every task. Beyond this limit, cells grow and are split into more clusters."""
HASH_BITS = 62
BLOCK_SIZE = 512
SHELF_SIZE = 8192
RECALL_SAMPLE_SIZE = 500
"""Number of reviews whose neighbours are found by brute force, to estimate how many clusters to probe."""
RELATED_RECALL = 0.96

CANDIDATES_PER_TOPIC = 50
MIN_TOPIC_GAIN = 1e-3

RELATED_REVIEWS = Table(
    "related_reviews",
    {
        "review_url": "string",
        "place": "int",
        "related_url": "string",
        "similarity": "double",
    },
)
GENRE_AGREEMENT = Table(
    "genre_agreement", {"pair_count": "bigint", "agreement": "double"}
)


def _compute_idf(term_indices: DataFrame, words: int, reviews: int) -> np.ndarray:
    """Return the inverse document frequency of each hashed feature."""
    doc_freqs = (
        term_indices.select(explode("indices").alias("word"))
        .groupBy("word")
        .count()
        .toArrow()
    )
    counts = np.bincount(
        doc_freqs["word"].to_numpy(), doc_freqs["count"].to_numpy(), words
    )
    return np.log((reviews + 1) / (counts + 1))


def _compute_principal_axes(
    term_indices: DataFrame, idf: np.ndarray, reviews: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean TF-IDF vector and the top principal axes, using subspace iteration (Halko et al., 2011).

    Each iteration is one pass over the reviews. Only a features-by-dimensions matrix of bounded size is kept.
    """
    num_features = len(idf)
    axes = np.random.default_rng(SEED).normal(
        size=(num_features, min(DIMENSIONS, num_features))
    )
    for _ in range(POWER_ITERATIONS):
        partial_sums = term_indices.select("indices").mapInArrow(
            kernels.moments_mapper(idf, axes), "sums array<double>"
        )
        merged = partial_sums.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
            Summarizer.sum(array_to_vector(col("sums"))).alias("sums")
        )
        moments = (
            merged.agg(Summarizer.sum(col("sums")))
            .first()[0]
            .toArray()
            .reshape(-1, num_features)
            .T
            / reviews
        )
        mean = moments[:, 0]
        axes = np.linalg.qr(moments[:, 1:] - np.outer(mean, mean @ axes))[0]
    return mean, axes


def embed_reviews(
    reviews: DataFrame, stage: scratch.Stage = scratch.stage
) -> DataFrame:
    """Return the reviews that have a body, with their distinct ``words`` and a unit ``vector`` learned from the text alone."""
    texts = tokenise_reviews(reviews).selectExpr(
        "review_url", "pub_date", "array_distinct(words) AS words"
    )
    hashed = with_word_counts(texts, binary=True, slots=NUM_HASH_FEATURES)
    with scratch.temporary_stage(reviews.sparkSession) as temp_stage:
        term_indices = temp_stage(
            hashed.select(*texts.columns, unwrap_udt("counts").indices.alias("indices"))
        )
        if not (num_reviews := term_indices.count()):
            return stage(
                term_indices.drop("indices").withColumn("vector", array(lit(0.0)))
            )
        idf = _compute_idf(term_indices, NUM_HASH_FEATURES, num_reviews)
        mean, axes = _compute_principal_axes(term_indices, idf, num_reviews)
        schema = "review_url string, pub_date timestamp_ntz, words array<string>, vector array<double>"
        return stage(
            term_indices.mapInArrow(kernels.embedding_mapper(idf, mean, axes), schema)
        )


def _sample_vectors(embeddings: DataFrame, count: int) -> np.ndarray:
    """Return a deterministic sample: the vectors of the ``count`` reviews with the lowest URL hashes."""
    url_hash = pmod(xxhash64("review_url"), lit(2**48))
    prefiltered = embeddings.filter(
        url_hash < (2 * count + 50) / embeddings.count() * 2**48
    )
    return kernels.to_matrix(
        prefiltered.orderBy(url_hash)
        .limit(count)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )


def _nearest_centroid_ids(centroids: np.ndarray, count: int) -> Column:
    return arrow_udf(
        kernels.nearest_centroids(centroids, count), "array<bigint>"
    ).asNondeterministic()("vector")


def _update_centroids(
    embeddings: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one spherical k-means iteration. Return the new centroids and the total review-to-centroid similarity."""
    by_centroid = embeddings.select(
        _nearest_centroid_ids(centroids, 1)[0].alias("centre"), "vector"
    ).groupBy("centre")
    sums = np.zeros_like(centroids)
    for centroid_id, *vector_sum in by_centroid.agg(
        *(F.sum(col("vector")[dim]) for dim in range(DIMENSIONS))
    ).collect():
        sums[centroid_id] = vector_sum
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return (
        np.where(norms > 1e-6, sums / np.maximum(norms, 1e-6), centroids),
        norms.sum(),
    )


def _build_ivf_index(
    embeddings: DataFrame, credits: DataFrame, count: int, stage: scratch.Stage
) -> DataFrame:
    """Build an IVF index of each review's ``vector``, ``artists``, cluster ID (``shelf``) and ``block`` of similar reviews.

    The reviews in each centroid's cell are sorted by a locality-sensitive hash and split into clusters.
    However skewed the cells are, there are at most twice ``MAX_CENTRES`` clusters.
    """
    num_cells = min(1 + count // REVIEWS_PER_CELL, math.isqrt(count), MAX_CENTRES)
    centroids, _ = _update_centroids(embeddings, _sample_vectors(embeddings, num_cells))
    normals = np.random.default_rng(SEED).normal(size=(DIMENSIONS, HASH_BITS))
    lsh_hash = arrow_udf(kernels.hyperplane_hash(normals), "bigint")("vector")
    assigned = stage(
        embeddings.select(
            "review_url",
            "vector",
            _nearest_centroid_ids(centroids, 1)[0].alias("cell"),
            lsh_hash.alias("hash"),
        )
    )
    numbered = add_running_aggregates(
        assigned, ["cell"], ["hash", "review_url"], stage, seat=total(lit(1))
    ).fillna(0)
    cluster_expr = f"seat DIV {max(SHELF_SIZE, 1 + count // MAX_CENTRES)} * {MAX_CENTRES} + cell AS shelf"
    artists = credits.groupBy("review_url").agg(
        collect_set("artist_id").alias("artists")
    )
    clustered = numbered.selectExpr(
        "review_url", "vector", cluster_expr, f"seat DIV {BLOCK_SIZE} AS block"
    )
    return stage(skew_join(clustered, artists, "review_url", "left"))


def _cluster_centroids(ivf_index: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cluster IDs and the L2-normalised centroid of each cluster."""
    sums = [
        F.sum(col("vector")[dim].cast("decimal(15, 14)")).cast("double")
        for dim in range(DIMENSIONS)
    ]
    cluster_ids, centroids = map(
        np.array, zip(*sorted(ivf_index.groupBy("shelf").agg(array(*sums)).collect()))
    )
    return cluster_ids, centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9
    )


def _top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["review_url"], [desc("similarity"), "related_url"], k
    )


def _probes_needed(
    ivf_index: DataFrame,
    cluster_ids: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate from a sample how many of its nearest clusters each review must probe to reach the target ``recall``."""
    if recall >= 1:
        return len(cluster_ids)
    sample = (
        ivf_index.orderBy(xxhash64(lit(SEED), "review_url"))
        .limit(RECALL_SAMPLE_SIZE)
        .toArrow()
    )
    ground_truth = _top_neighbours(
        ivf_index.mapInArrow(
            kernels.brute_force_knn_mapper(sample, k), kernels.PAIRS_SCHEMA
        ),
        k,
    )
    neighbour_clusters = ivf_index.selectExpr(
        "review_url AS related_url", "shelf"
    ).join(broadcast(ground_truth), "related_url")
    vectors = dict(
        zip(
            sample["review_url"].to_pylist(),
            kernels.to_matrix(sample["vector"].combine_chunks()),
        )
    )
    probe_counts = []
    for url, cluster_id in neighbour_clusters.select("review_url", "shelf").collect():
        similarities = (centroids @ vectors[url]).round(9)
        position = cluster_ids.searchsorted(cluster_id)
        probe_counts.append(
            np.sum(similarities > similarities[position])
            + np.sum(similarities[: position + 1] == similarities[position])
        )
    return int(np.quantile(probe_counts or [1], recall, method="higher"))


def _probe_clusters(
    queries: DataFrame,
    wanted: Column,
    ivf_index: DataFrame,
    k: int,
    stage: scratch.Stage,
) -> DataFrame:
    """Search each query's ``wanted`` clusters for neighbours. Heavily probed clusters are salted to limit skew."""
    probes = stage(queries.withColumn("shelf", wanted)).withColumn(
        "shelf", explode("shelf")
    )
    salt_counts = broadcast(
        probes.groupBy("shelf").agg(expr(f"1 + count(*) DIV {SHELF_SIZE} AS turns"))
    )
    salted_queries = probes.join(salt_counts, "shelf").withColumn(
        "turn", expr("pmod(xxhash64(review_url), turns)")
    )
    candidates = ivf_index.join(salt_counts, "shelf").withColumn(
        "turn", expr("explode(sequence(0, turns - 1))")
    )
    # Both sides derive from the same DataFrame, so re-alias the columns to let the planner disambiguate them.
    cogrouped = salted_queries.groupBy("shelf", "turn").cogroup(
        candidates.toDF(*candidates.columns).groupBy("shelf", "turn")
    )
    return cogrouped.applyInArrow(kernels.cluster_knn_kernel(k), kernels.PAIRS_SCHEMA)


def nearest_reviews(
    embeddings: DataFrame, credits: DataFrame, k: int, recall: float = 1.0
) -> DataFrame:
    """For each review from ``embed_reviews``, return the ``k`` nearest by cosine similarity that share no artist with it.

    Each review probes its nearest clusters, with the probe count calibrated against brute force on a sample
    to reach the target ``recall``. A review with fewer than ``k`` neighbours keeps doubling its probe count
    until no clusters remain. A recall of 1 probes every cluster for every review: the result is exact, with
    ties going to the smaller URL, but the cost is quadratic in the number of reviews.
    """
    spark = embeddings.sparkSession
    top_k = spark.createDataFrame([], RELATED_REVIEWS.ddl)
    if not (num_reviews := embeddings.count()):
        return top_k
    with scratch.temporary_stage(spark) as stage:
        ivf_index = _build_ivf_index(embeddings, credits, num_reviews, stage)
        cluster_ids, centroids = _cluster_centroids(ivf_index)
        num_probes = _probes_needed(ivf_index, cluster_ids, centroids, k, recall)
        # Probe the nearest cluster first: its results set thresholds that prune most of the work on the others.
        queries, num_probed, probe_limit = ivf_index, 0, 1
        while num_probed < len(cluster_ids) and not queries.isEmpty():
            next_clusters = arrow_udf(
                kernels.next_nearest_clusters(
                    cluster_ids, centroids, num_probed, probe_limit
                ),
                "array<bigint>",
            )("vector")
            pairs = _probe_clusters(queries, next_clusters, ivf_index, k, stage)
            top_k = stage(
                _top_neighbours(
                    pairs.unionByName(top_k.drop("place")) if num_probed else pairs, k
                )
            )
            kth_neighbours = top_k.filter(col("place") == k)
            thresholds = kth_neighbours.selectExpr(
                "review_url", "struct(related_url, similarity) AS to_beat"
            )
            queries = ivf_index.join(
                thresholds,
                "review_url",
                "left" if probe_limit < num_probes else "left_anti",
            )
            num_probed, probe_limit = probe_limit, max(num_probes, 2 * probe_limit)
        return scratch.stage(top_k.select(*RELATED_REVIEWS.columns))


def related_reviews(tables: Tables, k: int = 5) -> DataFrame:
    """For each review, return up to ``k`` reviews with similar text that share no artist with it."""
    with scratch.temporary_stage(tables["reviews"].sparkSession) as stage:
        embeddings = embed_reviews(tables["reviews"], stage)
        return nearest_reviews(
            embeddings, tables["artist_review_map"], k, RELATED_RECALL
        )


def genre_agreement(related: DataFrame, tables: Tables) -> DataFrame:
    """Return one row with the fraction of ``related_reviews`` pairs that share a genre, among pairs where both have genres."""
    genres = genre_sets(tables)
    tagged_pairs = skew_join(
        related.join(genres, "review_url"),
        genres.toDF("related_url", "related_genres"),
        "related_url",
    )
    return tagged_pairs.selectExpr(
        "count(*) AS pair_count",
        "avg(int(arrays_overlap(genres, related_genres))) AS agreement",
    )


def publish_related_reviews(tables: Tables, out: str) -> Version:
    """Publish the ``related_reviews`` and ``genre_agreement`` tables together in one version."""
    draft = Version.latest(tables["reviews"].sparkSession, out).draft()
    related = related_reviews(tables)
    draft.write(RELATED_REVIEWS, related, replace=True)
    draft.write(GENRE_AGREEMENT, genre_agreement(related, tables), replace=True)
    return draft.publish()


def _fit_topic_centroids(embeddings: DataFrame, topics: int) -> np.ndarray:
    """Run spherical k-means over all reviews until the relative improvement is at most ``MIN_TOPIC_GAIN``.

    Initial centroids are chosen greedily from a sample to maximise its total similarity to the nearest centroid.
    """
    sample = _sample_vectors(embeddings, topics * CANDIDATES_PER_TOPIC)
    similarities = (sample @ sample.T).round(6)
    max_similarity = np.full(len(sample), -1.0)
    seed_indices = []
    for _ in range(topics):
        seed_indices.append(
            np.maximum(similarities, max_similarity).sum(axis=1).round(6).argmax()
        )
        max_similarity = np.maximum(max_similarity, similarities[seed_indices[-1]])
    centroids = sample[seed_indices]
    objective = 0.0
    prev_objective = -1.0
    while objective - prev_objective > MIN_TOPIC_GAIN * objective:
        prev_objective, (centroids, objective) = objective, _update_centroids(
            embeddings, centroids
        )
    return centroids


def _top_topic_words(assigned: DataFrame, count: int) -> DataFrame:
    """Return each topic's ``top_words``: those that are both frequent in it and overrepresented relative to the corpus."""
    word_counts = (
        assigned.selectExpr("topic", "explode(words) AS word")
        .filter("word != ''")
        .groupBy("topic", "word")
        .count()
    )
    corpus_shares = word_counts.groupBy("word").agg(
        (F.sum("count") / max(assigned.count(), 1)).alias("overall")
    )
    topic_sizes = assigned.groupBy("topic").agg(F.count("*").alias("size"))
    shares = skew_join(
        skew_join(word_counts, corpus_shares, "word"), topic_sizes, "topic"
    ).withColumn("share", expr("count / size"))
    top_words = top_n_per_group(
        shares, ["topic"], [expr("share * ln(share / overall)").desc(), "word"], count
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("top_words")
    )


def review_topics(
    reviews: DataFrame, topics: int = 10, words_per_topic: int = 8
) -> DataFrame:
    """Cluster review embeddings into topics with k-means, and return each topic's top words and share of each year.

    Random choices are derived from word or URL hashes, so the same reviews always give the same topics.
    """
    with scratch.temporary_stage(reviews.sparkSession) as stage:
        embeddings = embed_reviews(reviews, stage)
        topic = (
            lit(0)
            if embeddings.isEmpty()
            else _nearest_centroid_ids(_fit_topic_centroids(embeddings, topics), 1)[
                0
            ].cast("int")
        )
        assigned = stage(embeddings.select("pub_date", "words", topic.alias("topic")))
        yearly_counts = (
            assigned.filter("pub_date IS NOT NULL")
            .groupBy("topic", year("pub_date").alias("pub_year"))
            .count()
        )
        labelled = yearly_counts.join(
            _top_topic_words(assigned, words_per_topic), "topic", "left"
        ).fillna("")
        year_share = (
            col("count") / F.sum("count").over(Window.partitionBy("pub_year"))
        ).alias("year_share")
        return scratch.stage(
            labelled.select(
                "topic",
                "top_words",
                "pub_year",
                expr("count AS review_count"),
                year_share,
            )
        )
