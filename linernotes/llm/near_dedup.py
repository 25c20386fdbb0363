"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical word sequences are first collapsed into one node. An inverted-index join on the nodes'
MinHash signatures (``signature_join``) generates candidate pairs, which are verified against the exact shingles.
The clusters are the resulting connected components. Texts are only read a second time for verification.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from linernotes.concurrency import run_concurrently
from linernotes.llm.arrays import to_list_array, lengths_to_offsets
from linernotes.llm.batches import with_kernel_columns
from linernotes.llm.lookups import split_by_verdict
from linernotes.llm.minhash import (
    NUM_PERMUTATIONS,
    match_threshold,
    shingle_sets,
    signatures,
    exact_shingles,
)
from linernotes.llm.signature_join import (
    verify_candidate_links,
    build_initial_tiles,
    build_prefixes,
    build_remaining_tiles,
    filter_entries_with_candidates,
)
from linernotes.llm.staging import workspace
from linernotes.operators.graph import connected_components, relabel
from linernotes.operators.partitioning import prefiltered_join, skew_join
from linernotes.sources import scratch

SKETCH_SLICE_BYTES = 1 << 18
"""Kept small because each MinHash permutation rescans all shingles in a slice."""


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its shingle count, MinHash ``signature`` and word ``digest`` (null if it has no words)."""

    def compute_sketches(encoded_texts: list[bytes]) -> list:
        shingles, bounds = shingle_sets(encoded_texts, shingle_words)
        shingle_counts = np.array(
            [len(exact_shingles(text, shingle_words)) for text in encoded_texts]
        )
        normalized_texts = (b" ".join(text.lower().split()) for text in encoded_texts)
        digests = [
            blake2b(normalized, digest_size=16).digest() if normalized else None
            for normalized in normalized_texts
        ]
        tokens = signatures(shingles, bounds[:-1][shingle_counts > 0])
        return [
            shingle_counts,
            digests,
            to_list_array(
                lengths_to_offsets(shingle_counts > 0) * NUM_PERMUTATIONS,
                tokens.ravel(),
            ),
        ]

    schema = "n_shingles long, digest binary, signature array<long>"
    return with_kernel_columns(
        texts, compute_sketches, ["text"], schema, SKETCH_SLICE_BYTES
    ).drop("text")


def _build_prefix_index(
    texts: DataFrame, shingle_words: int, min_matches: int, stage: scratch.Stage
) -> list[DataFrame]:
    """Stage and return the documents with their word ``digest``, one ``node`` per digest, and the node prefixes.

    Signatures make up most of the data, so they are deleted as soon as these three tables are written.
    """
    with scratch.temporary_stage(texts.sparkSession) as temp_stage:
        sketches = _compute_signatures(texts, shingle_words).withColumn(
            "digest", expr("if(doc_id IS NULL, NULL, digest)")
        )
        sketches = temp_stage(sketches)
        representative = F.min(
            struct("doc_id", "version", "n_shingles", "signature")
        ).alias("first")
        nodes = (
            sketches.filter("digest IS NOT NULL").groupBy("digest").agg(representative)
        )
        nodes = temp_stage(
            nodes.select(
                "digest", "first.*", monotonically_increasing_id().alias("node")
            )
        )
        outputs = (
            sketches.drop("signature"),
            nodes.drop("signature"),
            build_prefixes(nodes, min_matches, temp_stage),
        )
        return run_concurrently(
            texts.sparkSession, *(partial(stage, df) for df in outputs)
        )


def _label_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    miss_rate: float,
    tile_size: int,
) -> DataFrame:
    """Return the ``near_duplicates`` result with an extra ``version`` column containing the text hash."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    thresholds = match_threshold(similarity, miss_rate), Fraction(str(similarity))
    texts = docs.select(
        "doc_id", xxhash64("text").alias("version"), col("text").cast("binary")
    )

    with workspace(docs.sparkSession) as stage:
        doc_digests, nodes, prefixes = _build_prefix_index(
            texts, shingle_words, thresholds[0], stage
        )
        candidates = stage(
            nodes.join(prefixes, "node", "left_semi").select(
                "doc_id", "version", "node"
            )
        )
        candidate_texts = prefiltered_join(
            texts, candidates, ["doc_id", "version"]
        ).select("node", "text")
        candidate_texts = stage(candidate_texts.dropDuplicates(["node"]))

        def find_components(tiles: DataFrame) -> DataFrame:
            tile_entries = stage(filter_entries_with_candidates(tiles, *thresholds))
            links = stage(
                verify_candidate_links(
                    prefiltered_join(candidate_texts, tile_entries, ["node"]),
                    shingle_words,
                    *thresholds,
                )
            )
            return links if links.isEmpty() else stage(connected_components(links))

        initial_components = find_components(build_initial_tiles(prefixes, tile_size))
        hot_prefixes = prefixes.filter(array_max("prefix") > tile_size).withColumn(
            "label", col("node")
        )
        remaining_components = find_components(
            build_remaining_tiles(
                stage(relabel(hot_prefixes, "label", initial_components)),
                tile_size,
                stage,
            )
        )

        labelled = nodes.select("digest", "doc_id", col("node").alias("label"))
        labelled = stage(
            relabel(
                relabel(labelled, "label", initial_components),
                "label",
                remaining_components,
            )
        )
        components = skew_join(
            labelled,
            labelled.groupBy("label").agg(F.min("doc_id").alias("smallest")),
            "label",
        )
        assignments = skew_join(
            doc_digests, components.select("digest", "smallest"), "digest", "left"
        )
        assignments = assignments.selectExpr(
            "doc_id",
            "version",
            "n_shingles",
            "coalesce(smallest, doc_id) AS component_id",
        )
        return scratch.stage(
            assignments.selectExpr("*", "doc_id <=> component_id AS kept")
        )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    tile_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A document's shingles are the distinct ``shingle_words``-word n-grams of its full ``text``, split on ASCII
    whitespace with ASCII letters lowercased; a shorter text is one shingle. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``similarity``. ``component_id`` is the smallest id in
    the connected component, and that document is ``kept``. There are no false positives. A pair exactly at the
    threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often.
    ``tile_size`` limits how many sets a task compares at once and does not affect the result.

    Rows with a null, empty or blank text are never linked and always kept. The same applies to rows with a null
    id, whose component is null. Rows that share an id are each evaluated on their own text, so duplicate rows get
    identical results. Empty input gives empty output, and other columns are ignored.
    """
    return _label_near_duplicates(
        docs, shingle_words, similarity, miss_rate, tile_size
    ).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    tile_size: int = 128,
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns, deduplicated by id and text.

    Exact duplicates are counted on the labels rather than the documents, so only duplicate rows are aggregated
    with their texts, and only candidates for removal are joined.
    """
    labels = _label_near_duplicates(
        docs, shingle_words, similarity, miss_rate, tile_size
    )
    counts = labels.groupBy("doc_id", "version", "kept").count()
    duplicate_keys = scratch.stage(counts.filter("NOT kept OR count > 1").drop("count"))
    candidates, unaffected = split_by_verdict(docs, duplicate_keys)
    candidates = candidates.alias("doc")
    duplicate_keys = duplicate_keys.alias("surplus")
    join_condition = expr(
        "doc.doc_id <=> surplus.doc_id AND xxhash64(doc.text) = surplus.version"
    )
    unique_docs = unaffected.union(
        candidates.join(duplicate_keys, join_condition, "left_anti")
    )
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        candidates.join(
            kept_duplicate_keys, join_condition, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )
