"""A distributed, prefix-partitioned generalised suffix tree of bounded depth.

Suffixes are partitioned by variable-length prefixes: a prefix extends to its first symbol that is
not common in the corpus, so that the group of suffixes sharing it fits in memory. Each group is
shuffled to one task, which builds its subtree. A node at full depth represents the common prefix
of all suffixes below it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    posexplode,
    when,
    xxhash64,
)

from linernotes.llm.arrays import to_list_array, list_offsets, run_starts
from linernotes.llm.batches import map_groups
from linernotes.sources.scratch import Stage

MAX_COMMON = 1 << 20
"""Upper bound on the number of common symbols and of skewed nodes, both of which are sent to every task."""


def find_full_depth_nodes(
    roots: np.ndarray, symbols: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the subtrees under ``roots`` top-down and return the internal nodes that reach full depth.

    ``roots`` is sorted and gives each suffix's subtree, and ``symbols[depth]`` gives its symbol at that depth.
    At each depth, a node's suffixes are partitioned into children by their next symbol. A child with a single
    suffix is a leaf and is dropped. Returns the suffix indices grouped by node, and each node's start offset.
    """
    suffixes = np.arange(len(roots))
    node_ids = np.cumsum(run_starts(roots))
    for column in symbols:
        next_symbols = column[suffixes]
        branching = np.flatnonzero(
            np.isin(
                node_ids, node_ids[run_starts(next_symbols) & ~run_starts(node_ids)]
            )
        )
        sorted_indices = branching[
            np.lexsort((next_symbols[branching], node_ids[branching]))
        ]
        suffixes[branching], next_symbols[branching] = (
            suffixes[sorted_indices],
            next_symbols[sorted_indices],
        )
        child_ids = np.cumsum(run_starts(node_ids, next_symbols))
        is_internal = np.bincount(child_ids)[child_ids] > 1
        suffixes = suffixes[is_internal]
        node_ids = child_ids[is_internal]
    return suffixes, np.flatnonzero(run_starts(node_ids))


def _with_prefix_lengths(
    passages_df: DataFrame, symbol_offsets: Sequence[int], threshold: int
) -> DataFrame:
    """Add ``leading``: the number of leading common symbols in the suffix at each offset."""
    counts_df = (
        passages_df.select(explode("symbols").alias("symbol")).groupBy("symbol").count()
    )
    common_symbols = (
        counts_df.filter(col("count") > threshold).toArrow()["symbol"].combine_chunks()
    )

    def count_leading(symbols: pa.Array) -> pa.Array:
        is_common = pc.is_in(symbols.flatten(), common_symbols).to_numpy(
            zero_copy_only=False
        )
        is_common_prefix = np.logical_and.accumulate(
            [np.roll(is_common, -offset) for offset in symbol_offsets]
        )
        return to_list_array(
            list_offsets(symbols), is_common_prefix.sum(axis=0, dtype=np.int8)
        )

    return passages_df.withColumn(
        "leading",
        arrow_udf(count_leading, "array<tinyint>").asNondeterministic()("symbols"),
    )


def _explode_suffixes(
    passages_df: DataFrame, symbol_offsets: Sequence[int], symbol_cols: Sequence[str]
) -> DataFrame:
    """Return one row per suffix, with its symbols in ``symbol_cols`` and the hash of its prefix as ``root``."""
    columns = [
        F.slice("symbols", offset + 1, col("windows")).alias(name)
        for offset, name in zip(symbol_offsets, symbol_cols)
    ]
    suffix_structs = arrays_zip(
        F.slice("leading", 1, col("windows")).alias("leading"), *columns
    )
    root = when(col("leading") == 0, col(symbol_cols[0]))
    for leading in range(1, len(symbol_cols) + 1):
        root = root.when(
            col("leading") == leading, xxhash64(*symbol_cols[: leading + 1])
        )
    suffixes_df = passages_df.select(
        "passage",
        "owner",
        "last_owner",
        posexplode(suffix_structs).alias("offset", "suffix"),
    )
    return suffixes_df.select(
        "passage", "owner", "last_owner", "offset", "suffix.*"
    ).withColumn("root", root)


def find_repeated_suffixes(
    passages_df: DataFrame,
    symbol_offsets: Sequence[int],
    max_group_size: int,
    stage: Stage,
) -> DataFrame:
    """Return ``passage`` and ``offset`` of each suffix that shares a full-depth node with a leaf of a smaller document id.

    A suffix has one leaf per document containing its passage, with ids from ``owner`` to ``last_owner``. It is a
    repeat in every document but the owner if the node's smallest id is below ``last_owner``, and in the owner
    too (``for_all``) if that id is below ``owner``.

    Each staged passage has a suffix at each of its first ``windows`` offsets, made up of the ``symbols`` at
    ``symbol_offsets`` from there. A symbol is common if it occurs more than ``max_group_size`` times. For very
    large corpora, this threshold is raised so that at most ``MAX_COMMON`` symbols are common.

    Identical suffixes cannot be partitioned by prefix. When there are too many for one group, their smallest
    owner is pre-aggregated and joined to them, and the key is salted to spread them across tasks.
    """
    symbol_cols = [f"symbol_{offset}" for offset in symbol_offsets]

    def find_subtree_repeats(table: pa.Table) -> list[pa.ChunkedArray]:
        suffixes, starts = find_full_depth_nodes(
            table["root"].to_numpy(), [table[name].to_numpy() for name in symbol_cols]
        )
        min_owner = pc.coalesce(table["smallest"], table["owner"]).to_numpy().copy()
        min_owner[suffixes] = np.repeat(
            np.minimum.reduceat(min_owner[suffixes], starts),
            np.diff(starts, append=len(suffixes)),
        )
        flagged = table.select(["passage", "offset"]).append_column(
            "for_all", pc.greater(table["owner"], min_owner)
        )
        return flagged.filter(table["last_owner"].to_numpy() > min_owner).columns

    threshold = max(
        max_group_size,
        (passages_df.select(F.sum(col("windows") + symbol_offsets[-1])).first()[0] or 0)
        // MAX_COMMON,
    )
    prefixed_df = _with_prefix_lengths(passages_df, symbol_offsets, threshold)
    skew_candidates_df = _explode_suffixes(
        prefixed_df.filter(array_max("leading") == len(symbol_offsets)),
        symbol_offsets,
        symbol_cols,
    )
    nodes = skew_candidates_df.filter(col("leading") == len(symbol_offsets)).groupBy(
        "root"
    )
    nodes = nodes.agg(count("*").alias("size"), F.min("owner").alias("smallest"))
    skewed_nodes_df = broadcast(
        stage(nodes.filter(col("size") > threshold).drop("size"))
    )
    suffixes_df = (
        _explode_suffixes(prefixed_df, symbol_offsets, symbol_cols)
        .drop("leading")
        .join(skewed_nodes_df, "root", "left")
    )
    salted_df = suffixes_df.withColumn(
        "root", expr("if(smallest IS NULL, root, xxhash64(passage, offset))")
    )
    return map_groups(
        salted_df,
        ["root"],
        find_subtree_repeats,
        "passage long, offset int, for_all boolean",
    )
