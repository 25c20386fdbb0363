"""Similarity join on MinHash signatures, using prefix filtering over one posting list per coordinate and value.

Each set sorts its posting lists by ascending size. Two sets with ``min_matches`` equal coordinates must share
a list in their *prefixes*, which exclude the ``min_matches - 1`` longest lists. Only prefix lists are joined.
Membership in the longer lists is checked against the candidate's signature instead. To avoid duplicates,
a pair is only emitted for the first list it shares.

Lists are partitioned into *tiles* of bounded size, and pairs are only materialised inside the task that processes
a tile. The task skips sets already known to be connected and returns only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from linernotes.llm.arrays import list_offsets, segment_ids, concat_ranges, run_starts
from linernotes.llm.batches import map_groups, text_slices
from linernotes.llm.minhash import NUM_PERMUTATIONS, shingle_sets, exact_shingles
from linernotes.operators.partitioning import prefiltered_join, skew_join
from linernotes.sources.scratch import Stage

SHINGLES_PER_TILE_ENTRY = 16_384
"""A set uses one unit of tile capacity, plus one per this many shingles, so tiles of long texts hold fewer sets."""

PAIRS_PER_STEP = 1 << 15
WITHIN, LEFT, RIGHT = 0, 1, 2
"""A tile either self-joins its sets (``WITHIN``) or joins its ``LEFT`` side to its ``RIGHT`` side."""

TILE_ENTRY_SCHEMA = "tile long, side int, node long, label long, n_shingles long, place int, tokens array<long>"
_TILE_ENTRY_COLUMNS = [column.split()[0] for column in TILE_ENTRY_SCHEMA.split(", ")]


def build_prefixes(signatures: DataFrame, min_matches: int, stage: Stage) -> DataFrame:
    """Return the sets that share at least ``min_matches`` tokens with other sets.

    ``tokens`` holds the shared tokens, rarest first, and ``prefix`` the weighted sizes of the prefix posting lists.
    """
    postings = signatures.select(
        "node", "n_shingles", explode("signature").alias("token")
    )
    size_aggs = count("*").alias("sets"), expr(
        f"sum(1 + n_shingles div {SHINGLES_PER_TILE_ENTRY}) AS seats"
    )
    list_sizes = stage(
        postings.groupBy("token").agg(*size_aggs).filter("sets > 1").drop("sets")
    )
    sorted_lists = sort_array(collect_list(struct("seats", "token"))).alias("lists")
    shared = (
        prefiltered_join(postings, list_sizes, ["token"])
        .groupBy("node", "n_shingles")
        .agg(sorted_lists)
    )
    prefix_expr = f"slice(lists.seats, 1, size(lists) - {min_matches} + 1) AS prefix"
    return shared.filter(size("lists") >= min_matches).selectExpr(
        "node", "n_shingles", "lists.token AS tokens", prefix_expr
    )


def _explode_postings(prefixes: DataFrame) -> DataFrame:
    exploded = prefixes.select("*", posexplode("prefix").alias("place", "seats"))
    return exploded.withColumn("token", col("tokens")[col("place")])


def build_initial_tiles(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Build one tile per short posting list, and hash-partition each long list into tiles twice with different salts.

    This misses most pairs in a long list, but connects a near-duplicate group of any size at a cost
    linear in that size. ``build_remaining_tiles`` covers the pairs that are still disconnected.
    """
    postings = _explode_postings(prefixes).withColumn(
        "blocks", ceil(col("seats") / tile_size)
    )
    salted = postings.withColumn(
        "deal", expr("explode(if(blocks > 1, array(0, 1), array(0)))")
    )
    tile = expr("xxhash64(token, deal, pmod(xxhash64(token, deal, node), blocks))")
    return salted.withColumns(
        {"tile": tile, "side": lit(WITHIN), "label": col("node")}
    ).select(_TILE_ENTRY_COLUMNS)


def build_remaining_tiles(
    labelled_prefixes: DataFrame, tile_size: int, stage: Stage
) -> DataFrame:
    """Build tiles covering every pair of sets in a long posting list that have different component labels.

    The largest component of a list gets its own blocks, which are never paired with each other.
    A list that is already a single component produces no tiles.
    """
    postings = _explode_postings(labelled_prefixes).filter(col("seats") > tile_size)
    component_sizes = postings.groupBy("token", "label").agg(
        expr(f"sum(1 + n_shingles div {SHINGLES_PER_TILE_ENTRY}) AS taken")
    )
    block_size = 2 * tile_size
    block_counts = component_sizes.groupBy("token").agg(
        F.max(struct("taken", "label"))["label"].alias("largest"),
        ceil(F.max("taken") / block_size).alias("inner_blocks"),
        ceil((F.sum("taken") - F.max("taken")) / block_size).alias("outer_blocks"),
    )
    block_expr = "if(label = largest, outer_blocks + pmod(xxhash64(node), inner_blocks), pmod(xxhash64(node), outer_blocks))"
    partners_expr = (
        "sequence(0L, outer_blocks - 1 + if(label = largest, 0, inner_blocks))"
    )
    unresolved = skew_join(
        postings, stage(block_counts.filter("outer_blocks > 0")), "token"
    )
    paired = unresolved.selectExpr(
        "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
    )
    tile = expr("xxhash64(token, least(block, partner), greatest(block, partner))")
    side = expr(
        f"CASE WHEN block = partner THEN {WITHIN} WHEN block < partner THEN {LEFT} ELSE {RIGHT} END"
    )
    return paired.withColumns({"tile": tile, "side": side}).select(_TILE_ENTRY_COLUMNS)


class _TilePairIndex:
    """An index over entries sorted by tile and side. Each entry is paired with those in ``[first, last)``."""

    def __init__(self, table: pa.Table):
        tile = np.cumsum(run_starts(table["tile"].to_numpy()))
        side = table["side"].to_numpy()
        entries = np.arange(len(tile))
        self.last = np.searchsorted(tile, tile, "right")
        right_start = np.searchsorted(3 * tile + side, 3 * tile + RIGHT)
        self.first = np.choose(side, [entries + 1, right_start, self.last])
        self.sizes = table["n_shingles"].to_numpy()

        token_lists = table["tokens"].combine_chunks()
        tokens = token_lists.flatten().to_numpy()
        offsets = list_offsets(token_lists)
        entry_idx = segment_ids(offsets)
        coordinate = tokens % NUM_PERMUTATIONS
        # Tokens unique to one set were dropped. Their placeholders encode the wrong coordinate, so they never match.
        self.signatures = entries[:, None] * NUM_PERMUTATIONS + np.roll(
            np.arange(NUM_PERMUTATIONS), 1
        )
        self.signatures[entry_idx, coordinate] = tokens
        self.earlier = np.zeros(self.signatures.shape, bool)
        self.earlier[entry_idx, coordinate] = (
            concat_ranges(0, np.diff(offsets)) < table["place"].to_numpy()[entry_idx]
        )
        self.previous = coordinate[
            offsets[:-1] + np.maximum(table["place"].to_numpy() - 1, 0)
        ]

    def candidates(
        self, min_matches: int, threshold: Fraction, wanted: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of entry pairs with enough hash collisions. The ``wanted`` filter is re-evaluated per batch."""
        entries = np.flatnonzero(self.first < self.last)
        offset = 0
        width = 1
        while len(entries):
            counts = np.minimum(
                self.last[entries] - self.first[entries] - offset, width
            )
            left = np.repeat(entries, counts)
            right = concat_ranges(self.first[entries] + offset, counts)
            # Cheap prefilter: most pairs that share an earlier posting list share the immediately preceding one.
            previous = self.previous[left]
            already_seen = self.earlier[left, previous] & (
                self.signatures[left, previous] == self.signatures[right, previous]
            )
            sizes = self.sizes[left], self.sizes[right]
            has_similar_size = np.minimum(*sizes) >= np.floor(
                np.maximum(*sizes) * float(threshold)
            )
            needs_check = has_similar_size & ~already_seen & wanted(left, right)
            left = left[needs_check]
            right = right[needs_check]
            collisions = self.signatures[left] == self.signatures[right]
            is_candidate = (collisions.sum(axis=1) >= min_matches) & ~(
                collisions & self.earlier[left]
            ).any(axis=1)
            yield left[is_candidate], right[is_candidate]
            offset += width
            entries = entries[self.first[entries] + offset < self.last[entries]]
            width = max(1, min(2 * width, PAIRS_PER_STEP // max(len(entries), 1)))


def filter_entries_with_candidates(
    tiles: DataFrame, min_matches: int, threshold: Fraction
) -> DataFrame:
    """Return the entries that have a candidate match in their tile. Only these need their text for verification."""

    def filter_entries(table: pa.Table) -> list[pa.ChunkedArray]:
        labels = table["label"].to_numpy()
        has_candidate = np.zeros(len(table), bool)

        def needs_check(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (labels[left] != labels[right]) & ~(
                has_candidate[left] & has_candidate[right]
            )

        for left, right in _TilePairIndex(table).candidates(
            min_matches, threshold, needs_check
        ):
            has_candidate[left] = has_candidate[right] = True
        return table.filter(has_candidate).columns

    return map_groups(tiles, ["tile", "side"], filter_entries, TILE_ENTRY_SCHEMA)


def verify_candidate_links(
    tiles: DataFrame, shingle_words: int, min_matches: int, threshold: Fraction
) -> DataFrame:
    """Return enough (``node``, ``hub``) edges between labels to connect all verified candidate pairs.

    A pair is verified if the shingle sets of its two ``text`` values meet the Jaccard threshold.
    """

    def verify_pairs(table: pa.Table) -> list[np.ndarray]:
        labels, label_idx = np.unique(table["label"].to_numpy(), return_inverse=True)
        batches = (
            shingle_sets(texts, shingle_words)
            for _, texts in text_slices(table["text"])
        )
        sets = [
            shingle_set
            for shingles, offsets in batches
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        component, edges = np.arange(len(labels)), []

        def is_disconnected(left, right):
            return component[label_idx[left]] != component[label_idx[right]]

        def is_similar(left: int, right: int) -> bool:
            left_set, right_set = sets[left], sets[right]
            n_common = int(
                np.count_nonzero(
                    right_set.take(right_set.searchsorted(left_set), mode="clip")
                    == left_set
                )
            )
            if not _meets_jaccard_threshold(
                n_common, len(left_set) + len(right_set), threshold
            ):
                return False
            left_set, right_set = (
                exact_shingles(table["text"][entry].as_py(), shingle_words)
                for entry in (left, right)
            )
            return _meets_jaccard_threshold(
                len(left_set & right_set), len(left_set) + len(right_set), threshold
            )

        for left_entries, right_entries in _TilePairIndex(table).candidates(
            min_matches, threshold, is_disconnected
        ):
            for left, right in zip(left_entries.tolist(), right_entries.tolist()):
                if is_disconnected(left, right) and is_similar(left, right):
                    component[component == component[label_idx[left]]] = component[
                        label_idx[right]
                    ]
                    edges.append((label_idx[left], label_idx[right]))
        return list(labels[np.array(edges, np.int64).reshape(-1, 2).T])

    return map_groups(tiles, ["tile", "side"], verify_pairs, "node long, hub long")


def _meets_jaccard_threshold(
    n_common: int, total_size: int, threshold: Fraction
) -> bool:
    return (
        n_common * threshold.denominator
        >= (total_size - n_common) * threshold.numerator
    )
