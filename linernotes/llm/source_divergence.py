"""Audit vocabulary differences between the sources of a corpus, per language.

The audit finds sources similar enough to be likely mirrors, and the terms that distinguish a source, such as
template boilerplate. Probabilities are integers scaled by 10**9, so results are identical on any cluster.

Divergences are computed directly from merged stripes, in tiles with a bounded number of terms and sources. Each
tile sums its differences in a matrix and emits one sum per source pair, avoiding a row per term and pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from linernotes.llm.stripes import build_term_stripes
from linernotes.operators.partitioning import skew_join, top_n_per_group
from linernotes.sources import scratch

_TILE_KEY = ["lang", "shard", "low_block", "high_block"]
_TILE_RESULT_SCHEMA = (
    "lang string, source string, part string, item binary, value bigint"
)


def fixed_point_probabilities(
    counts: np.ndarray, totals: np.ndarray | int, n_terms: int, smoothing: int
) -> np.ndarray:
    """Return ``1 + floor(10**9 * (count + smoothing) / (total + smoothing * n_terms))``, exact for totals up to 9e15.

    Uses long division, three digits at a time, because the direct product overflows at about nine billion words.
    """
    divisors = np.maximum(totals + smoothing * n_terms, 1)
    quotients, remainders = 0, counts + smoothing
    for _ in range(3):
        digits, remainders = np.divmod(1000 * remainders, divisors)
        quotients = 1000 * quotients + digits
    return quotients + 1


def _compute_tile_results(
    tile_key: tuple, stripes: pa.Table, groups: pa.Table, smoothing: int
) -> Iterator[pa.Table]:
    """Yield a tile's partial distances between its two source blocks and, on diagonal tiles, overrepresented terms."""
    lang, shard, low_block, high_block = (key.as_py() for key in tile_key)
    sources = groups["source"].combine_chunks()
    blocks = groups["block"].to_numpy()
    totals = groups["total"].to_numpy()
    n_terms = groups["n_terms"][0].as_py()
    lang_total = groups["lang_total"][0].as_py()

    def build_result(
        part: str, rows: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        columns = [
            pa.repeat(lang, len(rows)),
            sources.take(rows),
            pa.repeat(part, len(rows)),
            items.cast(pa.binary()),
        ]
        return pa.table([*columns, values], ["lang", "source", "part", "item", "value"])

    unseen_probs = fixed_point_probabilities(
        np.zeros_like(totals), totals, n_terms, smoothing
    )
    probs = np.repeat(unseen_probs[:, None], len(stripes), axis=1)
    if len(stripes):
        cells = stripes["cells"].combine_chunks()
        term_idx, (source_names, counts) = (
            pc.list_parent_indices(cells).to_numpy(),
            cells.flatten().flatten(),
        )
        rows = pc.index_in(source_names, sources).to_numpy()
        probs[rows, term_idx] = fixed_point_probabilities(
            counts.to_numpy(), totals[rows], n_terms, smoothing
        )
        if low_block == high_block:
            lang_probs = fixed_point_probabilities(
                stripes["lang_count"].to_numpy(), lang_total, n_terms, smoothing
            )
            excess = probs[rows, term_idx] - lang_probs[term_idx]
            yield build_result(
                "term",
                rows[excess > 0],
                stripes["term"].take(term_idx[excess > 0]),
                excess[excess > 0],
            )

    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    high_probs = probs[high_rows]
    distances = np.array(
        [np.abs(high_probs - probs[row]).sum(axis=1) for row in low_rows], np.int64
    ).ravel()
    left = np.repeat(low_rows, len(high_rows))
    right = np.tile(high_rows, len(low_rows))
    # Shard 0 adds a baseline with every term unseen by both sources. Each shard subtracts it for its own terms.
    distances += (n_terms * (shard == 0) - len(stripes)) * np.abs(
        unseen_probs[left] - unseen_probs[right]
    )
    is_unique_pair = (left < right) | (low_block != high_block)
    yield build_result(
        "pair",
        left[is_unique_pair],
        sources.take(right[is_unique_pair]),
        distances[is_unique_pair],
    )


def _source_block_id(source: Column) -> Column:
    return pmod(F.hash(source), col("n_blocks"))


def _replicate_to_tiles(df: DataFrame, blocks: Column) -> DataFrame:
    """Replicate each row once for every block pair in its language that includes one of ``blocks``."""
    all_blocks = sequence(lit(0), col("n_blocks") - 1)

    def build_block_pairs(block: Column) -> Column:
        return transform(
            all_blocks,
            lambda other: struct(least(block, other), greatest(block, other)),
        )

    return df.select(
        "*",
        inline(array_distinct(flatten(transform(blocks, build_block_pairs)))).alias(
            *_TILE_KEY[2:]
        ),
    )


def _assign_groups_to_tiles(groups: DataFrame, lang_stats: DataFrame) -> DataFrame:
    joined = skew_join(groups, lang_stats, "lang").withColumn(
        "block", _source_block_id(col("source"))
    )
    return _replicate_to_tiles(joined, array("block")).withColumn(
        "shard", expr("explode(sequence(0, n_shards - 1))")
    )


def _assign_stripes_to_tiles(stripes: DataFrame, lang_stats: DataFrame) -> DataFrame:
    joined = skew_join(stripes.filter("length(term) > 0"), lang_stats, "lang")
    tiled = _replicate_to_tiles(
        joined,
        array_distinct(
            transform("cells", lambda cell: _source_block_id(cell["source"]))
        ),
    )
    tile_cells = F.filter(
        "cells",
        lambda cell: _source_block_id(cell["source"]).isin(
            col("low_block"), col("high_block")
        ),
    )
    return tiled.withColumn(
        "shard", expr("int(pmod(xxhash64(term), n_shards))")
    ).select(
        *_TILE_KEY,
        "term",
        expr("aggregate(cells.count, 0L, (a, b) -> a + b) AS lang_count"),
        tile_cells.alias("cells"),
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    spill_bytes: int = 32 << 20,
    tile_terms: int = 4096,
    tile_sources: int = 128,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by distance and its terms by overrepresentation.

    A term is a run of letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary is the
    terms found in at least ``min_docs`` of its documents. Each source, and the language as a whole, assigns every
    vocabulary term a probability using ``fixed_point_probabilities``. Rows whose ``part`` is ``pair`` have another
    source as ``item`` and the L1 distance between the two distributions as ``value``. Rows whose ``part`` is
    ``term`` list the ``top_terms`` terms whose probability most exceeds the language's. ``rank`` starts at 1 and
    orders by descending value, breaking ties by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. A source with no terms still gets pair rows,
    whose values are all 0 if the language's vocabulary is empty. Long texts are not truncated, and duplicate rows
    are each counted. Empty input gives empty output. Only those three columns are read, so other column names
    cannot collide. The last three parameters limit per-task memory and do not affect the result.
    """

    def process_tile(tile_key: tuple, stripes: pa.Table, groups: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _compute_tile_results(tile_key, stripes, groups, smoothing)
        )

    with scratch.temporary_stage(docs.sparkSession) as stage:
        stripes = stage(build_term_stripes(docs, min_docs, spill_bytes))
        cells = stripes.selectExpr(
            "lang", "length(term) > 0 AS is_term", "posexplode(cells) AS (place, cell)"
        )
        aggs = expr("sum(if(is_term, cell.count, 0)) AS total"), expr(
            "count_if(is_term AND place = 0) AS leads"
        )
        groups = stage(cells.groupBy("lang", "cell.source").agg(*aggs))
        lang_stats = stage(
            groups.groupBy("lang").agg(
                F.sum("leads").alias("n_terms"),
                F.sum("total").alias("lang_total"),
                expr(f"int(1 + sum(leads) div {tile_terms}) AS n_shards"),
                expr(f"int(1 + (count(*) - 1) div {tile_sources}) AS n_blocks"),
            )
        )
        sources_by_tile = _assign_groups_to_tiles(groups, lang_stats).groupBy(_TILE_KEY)
        tiles = (
            _assign_stripes_to_tiles(stripes, lang_stats)
            .groupBy(_TILE_KEY)
            .cogroup(sources_by_tile)
        )
        results = stage(
            tiles.applyInArrow(process_tile, _TILE_RESULT_SCHEMA)
        ).withColumn("item", expr("string(item)"))

        symmetric_pairs_expr = "stack(2, source, item, item, source) AS (source, item)"
        distances = results.filter("part = 'pair'").selectExpr(
            "lang", symmetric_pairs_expr, "part", "value"
        )
        order_by = [desc("value"), "item"]
        pairs = (
            distances.groupBy("lang", "source", "part", "item")
            .agg(F.sum("value").alias("value"))
            .withColumn(
                "rank",
                row_number().over(
                    Window.partitionBy("lang", "source").orderBy(*order_by)
                ),
            )
        )
        terms = top_n_per_group(
            results.filter("part = 'term'"), ["lang", "source"], order_by, top_terms
        )
        return scratch.stage(pairs.union(terms))
