"""Join and ranking helpers that mitigate data skew and reduce shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

KEYS_PER_FILTER_WORD = 4
MAX_SIEVE_WORDS = 1 << 21
"""Maximum size of the broadcast Bloom filter, in 64-bit words. More keys only raise the false positive rate."""


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join that tolerates skewed keys in ``left``, or on either side if inner.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly from
    a shuffle and the next step does not rely on the join's partitioning. A side that was just
    grouped by the key, as is typical for a lookup, silently disables this. Adding the keys' hash to
    the join condition gives the join its own partitioning. It also speeds up the sort, whose prefix
    comparison uses only eight bytes, identical in every URL. A side measured as small is still broadcast.

    The result has the columns of ``left``, followed by the non-key columns of ``right``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(
        left.schema[key].dataType.simpleString()
        != right.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or their hashes will differ"
        )
    right_keys = [f"_right_{key}" for key in keys]
    conditions = [
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_keys)})",
        *map("{} = {}".format, keys, right_keys),
    ]
    joined = left.join(
        right.withColumnsRenamed(dict(zip(keys, right_keys))),
        expr(" AND ".join(conditions)),
        how,
    )
    return joined if how in ("left_semi", "left_anti") else joined.drop(*right_keys)


def shuffled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` as a sort-merge join that broadcasts neither side, for iterative algorithms.

    Broadcasts go through the driver, so a loop would collect its intermediate tables there on every join.
    """
    return skew_join(left, right.hint("merge"), on, how)


def sieve(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], count: int = 0
) -> DataFrame:
    """Keep the rows whose key is in the staged table ``wanted``, plus some false positives, without shuffling them.

    The keys are hashed into a single-hash Bloom filter of bounded size, which is broadcast to the executors.
    It is sized for about ``count`` keys if given, or else by counting ``wanted``.
    """
    num_words = min(
        1 + (count or wanted.count()) // KEYS_PER_FILTER_WORD, MAX_SIEVE_WORDS
    )
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {num_words})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = wanted.groupBy(expr(f"{word_index} AS sieve_word")).agg(
        expr(f"bit_or({bit_mask}) AS sieve_bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"{word_index} = sieve_word AND ({bit_mask} & sieve_bits) != 0"),
        "left_semi",
    )


def prefiltered_join(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or semi ``skew_join``, using a Bloom filter to drop most unmatched rows before the shuffle."""
    return skew_join(sieve(rows, wanted, on), wanted, on, how)


def find_existing_keys(
    batch: DataFrame, stored: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``batch`` that also exist in ``stored``.

    The batch is the build side of the join, so for a small batch a large table is scanned but not shuffled.
    """
    return skew_join(
        stored.select(*on), batch.select(*on).distinct(), on, "left_semi"
    ).distinct()


def exclude_existing_keys(
    batch: DataFrame, stored: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join ``batch`` against ``stored`` without shuffling all of it for a small batch. Reads the batch twice."""
    return batch.join(find_existing_keys(batch, stored, on), list(on), "left_anti")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """The first ``count`` rows of each group, numbered from 1 in ``place``.

    Spark applies a row-number limit in every task before the shuffle, so the task that ranks a
    group receives at most ``count`` of its rows from each, however large the group is. The
    hash in front of the keys only makes the sort cheaper.
    """
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)
    )
    return rows.withColumn("place", row_number).filter(col("place") <= count)
