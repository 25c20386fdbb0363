"""Prefilter documents with a Bloom filter, so joining results for a small subset does not shuffle the other texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from linernotes.operators.partitioning import KEYS_PER_FILTER_WORD, MAX_SIEVE_WORDS


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash may be in ``wanted`` and rows whose hash definitely is not.

    ``wanted`` is a staged single-column table of hashes, from which a bitmap of at most ``MAX_SIEVE_WORDS``
    words is built and broadcast. Neither output requires a shuffle, and only the first needs to be joined.
    As the bitmap saturates, false positives increase until the first output contains all rows.
    """
    n_words = min(1 + wanted.count() // KEYS_PER_FILTER_WORD, MAX_SIEVE_WORDS)
    bit_positions = wanted.toDF("hashed").selectExpr(
        f"pmod(hashed, {64 * n_words}) AS place"
    )
    bits = expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    bitmap = bit_positions.groupBy(expr("place div 64 AS word")).agg(bits)

    bit_position = pmod(key_hash, lit(64 * n_words))
    is_bit_set = (shiftright(bit_position, 6) == bitmap["word"]) & (
        getbit(bitmap["bits"], (bit_position % 64).cast("int")) == 1
    )
    candidates, unmatched = (
        df.join(broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def split_by_verdict(
    docs: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply ``split_by_bloom_filter`` to verdicts keyed by a nullable ``doc_id`` and ``version`` (the text hash)."""
    key_hash = xxhash64(docs["doc_id"], xxhash64(docs["text"]))
    return split_by_bloom_filter(
        docs, key_hash, verdicts.select(xxhash64("doc_id", "version"))
    )
