"""Count the duplicate edges created by overlapping large groups, without enumerating node pairs.

Only nodes in multiple large groups can have duplicate edges. They are encoded as one bitmap of 64-bit words per
group and community. The union of a node's group bitmaps gives the distinct nodes it reaches in a community, and
the sum of their bit counts minus the union's gives the duplicates. This is computed once per cohort, the set of
nodes with identical groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr

from linernotes.operators.graph import assign_cohorts
from linernotes.operators.partitioning import shuffled_join
from linernotes.sources.scratch import Stage


def index_overlapping_memberships(
    large_groups: DataFrame, stage: Stage
) -> DataFrame | None:
    """Return the staged memberships of multi-group nodes with ``cohort``, ``word`` and ``bit``, or None if there are none."""
    multi_group_nodes = (
        large_groups.groupBy("node").count().filter("count > 1").select("node")
    )
    if multi_group_nodes.isEmpty():
        return None
    memberships = stage(shuffled_join(large_groups, multi_group_nodes, "node"))
    indexed_nodes = assign_cohorts(memberships, stage)
    cohort_offsets = indexed_nodes.groupBy("cohort").agg(F.min("before").alias("first"))
    bit_positions = shuffled_join(indexed_nodes, cohort_offsets, "cohort").selectExpr(
        "node",
        "first AS cohort",
        "before div 64 AS word",
        "shiftleft(1L, int(before % 64)) AS bit",
    )
    return stage(shuffled_join(memberships.drop("size"), bit_positions, "node"))


def build_bitmaps(memberships: DataFrame) -> DataFrame:
    """Aggregate indexed memberships into a ``bits`` mask per ``group``, ``community`` and ``word``."""
    return memberships.groupBy("group", "community", "word").agg(
        bit_or("bit").alias("bits")
    )


def count_duplicate_bits(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``again`` per key: the total number of set ``bits`` minus the number set in their union."""
    per_word = bitmaps.groupBy(*keys, "word").agg(
        expr("sum(bit_count(bits)) - bit_count(bit_or(bits)) AS again")
    )
    return per_word.groupBy(*keys).agg(F.sum("again").alias("again"))


def count_duplicate_internal_edges(memberships: DataFrame) -> DataFrame:
    """Return ``again`` per ``node``: its number of duplicate edges to other nodes in its ``community``."""
    keys = ["community", "cohort"]
    cohort_bitmaps = shuffled_join(
        memberships.select("group", *keys).distinct(),
        build_bitmaps(memberships),
        ["group", "community"],
    )
    node_counts = shuffled_join(
        memberships.groupBy("node", *keys).count(),
        count_duplicate_bits(cohort_bitmaps, keys),
        keys,
    )
    # A node's own bit is set in each of its groups, so subtract those duplicates.
    return node_counts.selectExpr("node", "again - (count - 1) AS again")
