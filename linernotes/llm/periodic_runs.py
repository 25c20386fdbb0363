"""Detect and collapse periodic runs: spans in which a text repeats the same word sequence consecutively.

Degenerate generator output, spam and broken templates produce such runs, and a model trained on them learns to loop.
Each text is processed within its input partition, so there is no shuffle and no skew from large sources or duplicates.
Texts are first split at points no run can cross, so suffix array size depends on the longest loop, not the text length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, get, sha2, size, when

from linernotes.llm import suffix_array
from linernotes.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from linernotes.llm.batches import with_kernel_columns, slice_by_size
from linernotes.llm.words import (
    TokenizedTexts,
    mix64,
    normalize_word_spacing,
    window_fingerprints,
)

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

ARRAY_WORDS = 1 << 18
"""Target number of words per suffix array, exceeded by at most one span. Does not affect the result."""


def _find_candidate_spans(
    words: TokenizedTexts, min_repeats: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of spans such that every run lies within one span and no span crosses texts.

    Every bigram in a run occurs at least ``min_repeats - 1`` times, so a text can be split at any less frequent
    bigram. Bigrams are counted in hash buckets; collisions only cause fewer splits, never missed runs.
    """
    text_ids = segment_ids(words.bounds)
    bigram_hashes = mix64(
        window_fingerprints(words.fingerprints(), 2) + text_ids[1:].astype(np.uint64)
    )
    buckets = (bigram_hashes % (2 * len(bigram_hashes) + 1)).astype(np.int64)
    is_frequent = (np.bincount(buckets)[buckets] >= min_repeats - 1) & (
        text_ids[1:] == text_ids[:-1]
    )
    edges = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
    starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2] + 1
    return starts[lengths >= min_length], lengths[lengths >= min_length]


def _find_runs_in_spans(
    word_array: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the start, length and period of every run in the given spans of words.

    Words are compared by exact bytes rather than by hash. Each span has its own alphabet and spans are separated by
    unique sentinels, so no match crosses a span boundary and no work is wasted on matching duplicate spans.
    """
    positions = concat_ranges(starts, lengths)
    bounds = lengths_to_offsets(lengths)
    span_ids = segment_ids(bounds)
    encoded_words = word_array.take(positions).dictionary_encode()
    sentinel_positions = bounds + np.arange(len(bounds))
    symbols = np.empty(sentinel_positions[-1] + 1, np.int64)
    symbols[sentinel_positions] = -1 - np.arange(len(sentinel_positions))
    symbols[concat_ranges(sentinel_positions[:-1] + 1, lengths)] = (
        span_ids * len(encoded_words.dictionary) + encoded_words.indices.to_numpy()
    )
    runs = suffix_array.runs(symbols)
    runs[0] = positions[runs[0] - np.searchsorted(sentinel_positions, runs[0])]
    return runs


def _find_word_runs(
    words: TokenizedTexts, min_repeats: int, min_length: int
) -> np.ndarray:
    """Return the start, length and period of the runs that meet both thresholds, in order, using batch-wide word indices."""
    starts, lengths = _find_candidate_spans(words, min_repeats, min_length)
    word_array = words.to_arrow()
    runs_by_chunk = [
        _find_runs_in_spans(word_array, starts[chunk], lengths[chunk])
        for chunk in slice_by_size(lengths, ARRAY_WORDS)
    ]
    all_runs = np.concatenate([np.empty((3, 0), np.int64), *runs_by_chunk], axis=1)
    return all_runs[:, all_runs[1] >= np.maximum(min_length, min_repeats * all_runs[2])]


def _remove_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> list[bytes | None]:
    """Return each text with the given spans and their leading whitespace removed, or None if it has no spans."""
    texts: list[bytes | None] = [None] * len(words.counts)
    bounds = np.searchsorted(starts, words.bounds)
    byte_starts = words.ends[starts - 1]
    byte_ends = words.ends[ends - 1]
    for text_id in np.flatnonzero(np.diff(bounds)):
        spans = slice(bounds[text_id], bounds[text_id + 1])
        kept_ranges = zip(
            [words.text_bounds[text_id], *byte_ends[spans]],
            [*byte_starts[spans], words.text_bounds[text_id + 1] - 1],
        )
        texts[text_id] = b"".join(words.data[start:end] for start, end in kept_ranges)
    return texts


def _find_runs_kernel(texts: list[bytes], min_repeats: int, min_length: int) -> tuple:
    words = TokenizedTexts(texts)
    starts, lengths, periods = _find_word_runs(words, min_repeats, min_length)
    offsets = starts - words.bounds[words.text_of(starts)]
    run_structs = pa.StructArray.from_arrays(
        [offsets, lengths, periods], ["start", "length", "period"]
    )
    dropped_spans = words.merge_spans(starts + periods, starts + lengths)
    n_dropped, _ = words.report_spans(*dropped_spans)
    return (
        words.counts,
        to_list_array(np.searchsorted(starts, words.bounds), run_structs),
        n_dropped,
        _remove_spans(words, *dropped_spans),
    )


def find_runs(docs: DataFrame, min_repeats: int = 4, min_length: int = 6) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_dropped`` and ``collapsed``, computed from the full ``text``, to each row.

    A run is a maximal periodic span of words, and ``period`` is its smallest period. It is reported if it has at
    least ``min_length`` words and ``min_repeats`` periods. Runs may overlap, and are sorted by 0-based ``start``
    and then by period. ``collapsed`` is the text with every word after the first period of any run removed,
    preserving the whitespace before each remaining word.

    A null text has no words and a null ``collapsed``; an empty text stays empty. Long texts are not truncated, and
    the longest repetitive span needs up to 700 bytes of memory per word. Duplicate rows get identical results, and
    empty input gives empty output. Existing columns with these four names are overwritten, and others pass through.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    kernel = partial(_find_runs_kernel, min_repeats=min_repeats, min_length=min_length)
    docs_with_runs = with_kernel_columns(
        docs,
        kernel,
        ["text"],
        f"n_words bigint, runs {RUNS}, n_dropped bigint, collapsed binary",
    )
    return docs_with_runs.withColumn(
        "collapsed", expr("coalesce(string(collapsed), text)")
    )


def strongest_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are no runs."""
    return aggregate(
        runs,
        get(runs, 0),
        lambda best, run: when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, strongest run, and SHA-256 digests of its runs and collapsed text."""
    serialized_runs = expr(
        r"array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')"
    )
    docs_with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "strongest", strongest_run(col("runs"))
    )
    return docs_with_runs.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period AS exponent_milli"),
        sha2(serialized_runs, 256).alias("runs_sha256"),
        sha2(normalize_word_spacing("collapsed"), 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )
