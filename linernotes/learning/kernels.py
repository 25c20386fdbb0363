"""NumPy kernels that run on executors, on one Arrow batch or one cluster of reviews at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_MATRIX_CELLS = 1 << 21
SIMILARITY_SCALE = 1e9
ANGLE_TOLERANCE = 1e-6
"""Widens a block's bounding cone so that rounding errors never prune one of its reviews."""
MIN_RANK_KEY = -(1 << 62)
PAIRS_SCHEMA = "review_url string, related_url string, similarity double"

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _tfidf_entries(
    batch: pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF rows in COO form (row, term, weight), built from each review's term ``indices``."""
    indices = batch.column("indices")
    rows = np.repeat(np.arange(batch.num_rows), indices.value_lengths().to_numpy())
    terms = indices.flatten().to_numpy().astype(np.intp)
    norms = np.sqrt(np.bincount(rows, idf[terms] ** 2, batch.num_rows))
    return rows, terms, idf[terms] / np.maximum(norms, 1e-9)[rows]


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in COO form by a dense matrix."""
    return np.column_stack(
        [np.bincount(rows, weights * column[columns], num_rows) for column in dense.T]
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def moments_mapper(idf: np.ndarray, axes: np.ndarray) -> BatchMapper:
    """Return a mapper that emits one row per partition: the column sums of its TF-IDF matrix X, then ``X'X @ axes``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(axes), 1 + axes.shape[1]))
        for batch in batches:
            rows, terms, weights = _tfidf_entries(batch, idf)
            projected = _sparse_dense_matmul(rows, terms, weights, axes, batch.num_rows)
            sums += _sparse_dense_matmul(
                terms,
                rows,
                weights,
                np.column_stack([np.ones(batch.num_rows), projected]),
                len(axes),
            )
        yield pa.record_batch({"sums": [sums.T.ravel()]})

    return apply


def embedding_mapper(
    idf: np.ndarray, mean: np.ndarray, axes: np.ndarray
) -> BatchMapper:
    """Return a mapper that replaces each review's ``indices`` with its centred, L2-normalised projection onto ``axes``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = (
                _sparse_dense_matmul(*_tfidf_entries(batch, idf), axes, batch.num_rows)
                - mean @ axes
            )
            projected /= np.maximum(
                np.linalg.norm(projected, axis=1, keepdims=True), 1e-9
            )
            vectors = pa.ListArray.from_arrays(
                np.arange(0, projected.size + 1, axes.shape[1]), projected.ravel()
            )
            yield batch.drop_columns(["indices"]).append_column("vector", vectors)

    return apply


def _top_k_columns(similarities: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` largest values, largest first."""
    top_k = np.argpartition(
        -similarities, min(count, similarities.shape[1]) - 1, axis=1
    )[:, :count]
    return np.take_along_axis(
        top_k,
        np.lexsort((top_k, -np.take_along_axis(similarities, top_k, axis=1))),
        axis=1,
    )


def nearest_centroids(
    centroids: np.ndarray, count: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps each vector to the indices of its ``count`` nearest centroids, nearest first."""
    chunk_size = max(1, MAX_MATRIX_CELLS // len(centroids))

    def apply(vectors: pa.Array) -> pa.Array:
        chunks = np.split(
            to_matrix(vectors), range(chunk_size, len(vectors), chunk_size)
        )
        nearest = np.concatenate(
            [_top_k_columns((chunk @ centroids.T).round(9), count) for chunk in chunks]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, nearest.size + 1, nearest.shape[1]), nearest.ravel()
        )

    return apply


def next_nearest_clusters(
    cluster_ids: np.ndarray, centroids: np.ndarray, offset: int, limit: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps each vector to its ``limit`` nearest clusters, excluding the first ``offset``."""
    find_nearest = nearest_centroids(centroids, limit)

    def apply(vectors: pa.Array) -> pa.Array:
        selected = cluster_ids[to_matrix(find_nearest(vectors))[:, offset:]]
        return pa.ListArray.from_arrays(
            np.arange(0, selected.size + 1, selected.shape[1]), selected.ravel()
        )

    return apply


def hyperplane_hash(normals: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """Return a locality-sensitive hash function whose bits record which side of each hyperplane a vector lies on."""

    def apply(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (to_matrix(vectors) @ normals > 0) @ (1 << np.arange(normals.shape[1]))
        )

    return apply


def _similarity_upper_bounds(
    vectors: np.ndarray, norms: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each vector's similarity to any vector in the block, using the block's bounding cone."""
    directions = block / np.maximum(
        np.linalg.norm(block, axis=1, keepdims=True), 1e-100
    )
    axis = directions.sum(axis=0)
    axis /= max(np.linalg.norm(axis), 1e-100)
    half_angle = np.arccos(np.clip((directions @ axis).min(), -1, 1)) + ANGLE_TOLERANCE
    projections = vectors @ axis
    edge_similarity = projections * np.cos(half_angle) + np.sqrt(
        np.maximum(norms**2 - projections**2, 0)
    ) * np.sin(half_angle)
    return np.where(
        projections >= norms * np.cos(half_angle), norms, np.maximum(edge_similarity, 0)
    )


def _artist_overlap_mask(
    query_artists: pa.Array, candidate_artists: pa.Array
) -> np.ndarray:
    """Return a boolean matrix that marks the (query, candidate) pairs with an artist in common."""
    artist_ids = pc.unique(candidate_artists.flatten())
    rows, columns = (
        pc.list_parent_indices(side).to_numpy()
        for side in (query_artists, candidate_artists)
    )
    left, right = (
        pc.index_in(side.flatten(), artist_ids).fill_null(-1).to_numpy()
        for side in (query_artists, candidate_artists)
    )
    mask = np.zeros((len(query_artists), len(candidate_artists)), bool)
    for artist in np.unique(left[left >= 0]):
        mask[np.ix_(rows[left == artist], columns[right == artist])] = True
    return mask


def _search_top_k(
    queries: pa.StructArray,
    candidates: pa.StructArray,
    count: int,
    thresholds: pa.StructArray | None = None,
) -> tuple[np.ndarray, pa.StructArray]:
    """Find each query's ``count`` nearest candidates that outrank its threshold, excluding itself and its artists' reviews.

    Returns the query row indices and, for each, a ``related_url`` with its ``similarity``, nearest first.
    Each pair has a single integer rank key that orders by rounded similarity and then by URL. When many blocks
    hold identical vectors, the upper bound therefore prunes all blocks after those that fill a query's top k.
    """
    urls = [queries.field("review_url"), candidates.field("review_url")]
    null_thresholds = pa.nulls(len(queries), urls[0].type), pa.nulls(
        len(queries), pa.float64()
    )
    threshold_urls, threshold_similarities = (
        null_thresholds if thresholds is None else thresholds.flatten()
    )
    url_ranks = (
        pc.rank(
            pa.concat_arrays([*urls, threshold_urls]), "descending", tiebreaker="dense"
        )
        .to_numpy()
        .astype(np.int64)
    )
    query_ranks, candidate_ranks, threshold_ranks = np.split(
        url_ranks, [len(queries), len(queries) + len(candidates)]
    )
    base = len(url_ranks) + 1

    def rank_key(similarity: np.ndarray, url_rank: np.ndarray) -> np.ndarray:
        return np.rint(similarity * SIMILARITY_SCALE).astype(np.int64) * base + url_rank

    query_vectors = to_matrix(queries.field("vector"))
    candidate_vectors = to_matrix(candidates.field("vector"))
    block_ids = candidates.field("block")
    norms = np.linalg.norm(query_vectors, axis=1)
    block_order = np.argsort(block_ids.to_numpy())
    cutoffs = np.where(
        np.asarray(threshold_urls.is_valid()),
        rank_key(threshold_similarities.fill_null(0).to_numpy(), threshold_ranks),
        MIN_RANK_KEY,
    )
    top_keys = np.full((len(queries), count), MIN_RANK_KEY)
    for block_rows in np.split(
        block_order, np.flatnonzero(np.diff(block_ids.to_numpy()[block_order])) + 1
    ):
        block = candidate_vectors[block_rows]
        block_ranks = candidate_ranks[block_rows]
        rows = np.flatnonzero(
            rank_key(
                _similarity_upper_bounds(query_vectors, norms, block), block_ranks.max()
            )
            > cutoffs
        )
        similarities = block @ query_vectors.take(rows, axis=0).T
        can_improve = (
            rank_key(similarities.max(axis=0), block_ranks.max()) > cutoffs[rows]
        )
        if can_improve.any():
            rows = rows[can_improve]
            keys = rank_key(similarities.T[can_improve], block_ranks)
            shares_artist = _artist_overlap_mask(
                queries.field("artists").take(rows),
                candidates.field("artists").take(block_rows),
            )
            keys[
                shares_artist
                | (query_ranks[rows, None] == block_ranks)
                | (keys <= cutoffs[rows, None])
            ] = MIN_RANK_KEY
            top_keys[rows] = -np.sort(-np.hstack([top_keys[rows], keys]), axis=1)[
                :, :count
            ]
            cutoffs[rows] = np.maximum(cutoffs[rows], top_keys[rows, -1])
    rows, positions = np.nonzero(top_keys > MIN_RANK_KEY)
    scaled_similarities, neighbour_ranks = np.divmod(top_keys[rows, positions], base)
    candidate_by_rank = np.zeros(base, np.intp)
    candidate_by_rank[candidate_ranks] = np.arange(len(candidates))
    neighbours = [
        urls[1].take(candidate_by_rank[neighbour_ranks]),
        pa.array(scaled_similarities / SIMILARITY_SCALE),
    ]
    return rows, pa.StructArray.from_arrays(neighbours, ["related_url", "similarity"])


def _top_k_pairs(
    queries: pa.StructArray, candidates: pa.StructArray, count: int
) -> pa.RecordBatch:
    rows, neighbours = _search_top_k(
        queries,
        candidates,
        count,
        queries.field("to_beat") if "to_beat" in queries.type.names else None,
    )
    columns = [queries.field("review_url").take(rows), *neighbours.flatten()]
    return pa.record_batch(columns, names=["review_url", "related_url", "similarity"])


def brute_force_knn_mapper(queries: pa.Table, count: int) -> BatchMapper:
    """Return a mapper that emits the ``count`` nearest neighbours per batch for a small query set, as ``PAIRS_SCHEMA``."""
    query_structs = queries.to_struct_array().combine_chunks()
    return lambda batches: (
        _top_k_pairs(query_structs, batch.to_struct_array(), count)
        for batch in batches
        if len(batch)
    )


def cluster_knn_kernel(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a cogroup function that emits up to ``count`` neighbours per query from one cluster, as ``PAIRS_SCHEMA``.

    If a query has a ``to_beat`` threshold, only neighbours that outrank it are emitted.
    """

    def apply(queries, candidates):
        if not len(queries):
            return pa.table({})
        return pa.table(
            _top_k_pairs(
                *(
                    side.to_struct_array().combine_chunks()
                    for side in (queries, candidates)
                ),
                count,
            )
        )

    return apply


def _compute_margins(
    weights: np.ndarray, indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each row's margin (dot product plus intercept), and the row, feature index and value of every entry."""
    rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
    feature_indices = indices.flatten().to_numpy()
    feature_values = values.flatten().to_numpy()
    return (
        np.bincount(rows, feature_values * weights[feature_indices], len(indices))
        + weights[-1],
        rows,
        feature_indices,
        feature_values,
    )


def margins(weights: np.ndarray) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Return a function that computes a linear model's margins for sparse rows. The last weight is the intercept."""

    def apply(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(_compute_margins(weights, indices, values)[0])

    return apply


def loss_and_gradient(weights: np.ndarray, logistic: bool) -> BatchMapper:
    """Return a mapper that emits a partition's squared or logistic loss gradient by ``slot``, with the loss in an extra slot."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 1)
        for batch in batches:
            margin, rows, feature_indices, feature_values = _compute_margins(
                weights, batch.column("indices"), batch.column("values")
            )
            label = batch.column("label").to_numpy()
            softplus = np.logaddexp(0, margin)
            error = (np.exp(margin - softplus) if logistic else margin) - label
            sums += np.bincount(
                feature_indices, feature_values * error[rows], len(sums)
            )
            sums[-2:] += error.sum(), np.sum(
                softplus - label * margin if logistic else error**2 / 2
            )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "part": sums[sums != 0]})

    return apply
