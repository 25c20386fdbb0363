"""Remove the passages of each document that also occur in a document with a smaller id.

Repeats are the full-depth internal nodes of a prefix-partitioned suffix tree over the words of the corpus
(``suffix_tree``). Overlapping repeats are merged into maximal repeats. Three optimisations keep the tree
small, none of which can miss a repeat:

- Equal windows share an *anchor* (minimizer), their n-gram with the lowest hash. A suffix whose anchor occurs
  in no other document cannot be a repeat and is filtered out. There is about one anchor per sixteen words.
- The remaining suffixes form passages, which are deduplicated, keeping their smallest and largest document id.
- Each tree symbol is the 64-bit fingerprint of a fifth of a window, so a suffix takes 40 bytes.

Fingerprints use a random hash key generated on every call, so a text cannot be crafted to collide with another.
The key is fixed before the first task starts, so a retried task produces the same rows.
"""

from __future__ import annotations

import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from linernotes.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from linernotes.llm.batches import with_kernel_columns, unique_column_name
from linernotes.llm.lookups import split_by_verdict
from linernotes.llm.staging import workspace
from linernotes.llm.suffix_tree import find_repeated_suffixes
from linernotes.llm.words import SPANS_TYPE, TokenizedTexts, window_fingerprints
from linernotes.operators.partitioning import prefiltered_join, skew_join
from linernotes.sources import scratch

SYMBOLS_PER_WINDOW = 5
DOCUMENT_KEY = ["doc_id", "version"]
"""``version`` is the hash of the text, which distinguishes different texts that share an id."""


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_candidate_windows(
    texts_df: DataFrame, window: int, hash_key: int, stage: scratch.Stage
) -> DataFrame:
    """Return each document's candidates as ``suspects``: runs of windows whose anchor also occurs in another document."""
    ngram_size = max(1, 2 * window // 5)

    def find_anchors(texts: list[bytes]) -> list[pa.Array]:
        words = TokenizedTexts(texts)
        starts, bounds = words.windows(window)
        anchors = _sliding_minimum(
            window_fingerprints(words.fingerprints(hash_key), ngram_size),
            window - ngram_size + 1,
        )[starts]
        text_indices = segment_ids(bounds)
        run_offsets = np.flatnonzero(run_starts(anchors, text_indices))
        columns = [
            anchors[run_offsets].view(np.int64),
            run_offsets - bounds[text_indices[run_offsets]],
            np.diff(run_offsets, append=len(starts)),
        ]
        anchor_runs = pa.StructArray.from_arrays(columns, ["anchor", "start", "length"])
        return [to_list_array(np.searchsorted(run_offsets, bounds), anchor_runs)]

    anchors_df = with_kernel_columns(
        texts_df,
        find_anchors,
        ["text"],
        "runs array<struct<anchor: long, start: int, length: int>>",
    )
    runs_df = stage(anchors_df.drop("text")).select(*DOCUMENT_KEY, inline("runs"))
    shared_anchors_df = (
        runs_df.groupBy("anchor")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("is_shared"))
        .filter("is_shared")
    )
    candidates_df = prefiltered_join(
        runs_df, stage(shared_anchors_df.select("anchor")), ["anchor"], "left_semi"
    )
    return stage(
        candidates_df.groupBy(DOCUMENT_KEY).agg(
            collect_set(struct("start", "length")).alias("suspects")
        )
    )


def _encode_passages(
    candidates_df: DataFrame, window: int, words_per_symbol: int, hash_key: int
) -> DataFrame:
    """Return one row per maximal run of candidate windows, with its ``start`` and the ``symbols`` that begin at each word."""

    def encode_batch(
        texts: list[bytes], candidate_spans: pa.ListArray
    ) -> list[pa.Array]:
        words = TokenizedTexts(texts)
        starts, ends = words.merge_spans(*words.read_spans(candidate_spans))
        sizes = ends - starts + window - words_per_symbol
        symbols = window_fingerprints(words.fingerprints(hash_key), words_per_symbol)[
            concat_ranges(starts, sizes)
        ].view(np.int64)
        columns = [
            starts - words.bounds[words.text_of(starts)],
            ends - starts,
            to_list_array(lengths_to_offsets(sizes), symbols),
        ]
        passages = pa.StructArray.from_arrays(columns, ["start", "windows", "symbols"])
        return [to_list_array(np.searchsorted(starts, words.bounds), passages)]

    schema = "passages array<struct<start: int, windows: int, symbols: array<long>>>"
    passages_df = with_kernel_columns(
        candidates_df, encode_batch, ["text", "suspects"], schema
    ).select(*DOCUMENT_KEY, inline("passages"))
    return passages_df.withColumns(
        {"head": col("symbols")[0], "digest": xxhash64("symbols")}
    )


def _merge_consecutive_windows(windows_df: DataFrame, window: int) -> DataFrame:
    """Merge the consecutive windows of each ``passage`` into the span arrays ``for_owner`` and ``for_others``."""

    def collect_spans(offset: Column) -> Column:
        offsets = collect_list(offset)
        next_offsets = collect_list(offset + 1)
        starts = sort_array(array_except(offsets, next_offsets))
        ends = sort_array(array_except(next_offsets, offsets))
        return zip_with(
            starts, ends, lambda start, end: struct(start, end - start + window - 1)
        ).cast(SPANS_TYPE)

    owner_spans = collect_spans(when(col("for_all"), col("offset"))).alias("for_owner")
    return windows_df.groupBy("passage").agg(
        owner_spans, collect_spans(col("offset")).alias("for_others")
    )


def find_repeated_spans(docs: DataFrame, window: int, max_group_size: int) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``repeats``: one word span per run of windows found in earlier documents.

    Each repeat is a single span regardless of its length. Spans are unordered and may overlap.
    """
    texts_df = docs.select("doc_id", xxhash64("text").alias("version"), "text").dropna()
    words_per_symbol = -(-window // SYMBOLS_PER_WINDOW)
    symbol_offsets = [
        *range(0, window - words_per_symbol, words_per_symbol),
        window - words_per_symbol,
    ]
    content_key = ["head", "digest"]
    hash_key = secrets.randbits(64)

    with workspace(docs.sparkSession) as stage:
        with scratch.temporary_stage(docs.sparkSession) as temp_stage:
            candidates_df = prefiltered_join(
                texts_df,
                _find_candidate_windows(texts_df, window, hash_key, temp_stage),
                DOCUMENT_KEY,
            )
            encoded_df = temp_stage(
                _encode_passages(candidates_df, window, words_per_symbol, hash_key)
            )
            owner_aggs = F.min("doc_id").alias("owner"), F.max("doc_id").alias(
                "last_owner"
            )
            passages_df = encoded_df.groupBy(*content_key, "windows").agg(
                *owner_aggs, first("symbols").alias("symbols")
            )
            passages_df = stage(
                passages_df.withColumn("passage", monotonically_increasing_id())
            )
            occurrences_df = stage(encoded_df.drop("symbols").distinct())

        spans_df = stage(
            _merge_consecutive_windows(
                find_repeated_suffixes(
                    passages_df, symbol_offsets, max_group_size, stage
                ),
                window,
            )
        )
        matched_df = skew_join(
            occurrences_df,
            passages_df.select(*content_key, "passage", "owner").join(
                spans_df, "passage"
            ),
            content_key,
        )
        matched_df = matched_df.selectExpr(
            "*", "if(doc_id = owner, for_owner, for_others) AS spans"
        ).filter("size(spans) > 0")
        doc_spans_expr = "transform(spans, span -> struct(start + span.start AS start, span.length AS length))"
        return scratch.stage(
            matched_df.groupBy(DOCUMENT_KEY).agg(
                expr(f"flatten(collect_list({doc_spans_expr})) AS repeats")
            )
        )


def _remove_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> list[str | None]:
    """Return each text without the given word spans and their trailing whitespace, or None if it has no spans."""
    text_indices = words.text_of(starts)
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ranges = np.column_stack(
        [
            words.starts[starts],
            np.minimum(next_word_starts, words.text_bounds[text_indices + 1] - 1),
        ]
    )
    cleaned_texts: list[str | None] = [None] * len(words.counts)
    affected_indices, group_starts = np.unique(text_indices, return_index=True)
    for index, text_ranges in zip(
        affected_indices, np.split(byte_ranges, group_starts[1:])
    ):
        boundaries = [
            words.text_bounds[index],
            *text_ranges.ravel(),
            words.text_bounds[index + 1] - 1,
        ]
        remaining = b"".join(
            words.data[start:end]
            for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        cleaned_texts[index] = (
            remaining.rstrip() if boundaries[-2] == boundaries[-1] else remaining
        ).decode(errors="replace")
    return cleaned_texts


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, max_group_size: int = 2048
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input,
    not the deduplicated output, and repeats confined to one document are kept. The remaining text keeps its
    formatting. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the maximal
    repeats. ``max_group_size`` controls the subtree size and does not affect the result.

    Null and empty texts, and those shorter than a window, are unchanged; long texts are not truncated.
    A row with a null id is never matched against other rows. Rows that share an id are not deduplicated
    against each other, and each gets its own result. Empty input gives empty output. Other columns pass
    through unless an output column replaces them.
    """

    def remove_repeats(texts: list[bytes], repeats: pa.ListArray) -> list:
        words = TokenizedTexts(texts)
        spans = words.merge_spans(*words.read_spans(repeats))
        return [words.counts, *words.report_spans(*spans), _remove_spans(words, *spans)]

    version_col, repeats_col, cleaned_col = (
        unique_column_name(docs, name) for name in ("version", "repeats", "rest")
    )
    repeats_df = find_repeated_spans(docs, window, max_group_size)
    candidates_df, unaffected_df = (
        df.withColumn(version_col, xxhash64("text"))
        for df in split_by_verdict(docs, repeats_df)
    )
    annotated_df = candidates_df.join(
        repeats_df.toDF("doc_id", version_col, repeats_col),
        ["doc_id", version_col],
        "left",
    )
    annotated_df = unaffected_df.withColumn(
        repeats_col, lit(None).cast(SPANS_TYPE)
    ).unionByName(annotated_df)
    schema = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, {cleaned_col} string"
    deduplicated_df = with_kernel_columns(
        annotated_df, remove_repeats, ["text", repeats_col], schema
    )
    return deduplicated_df.withColumn("text", coalesce(cleaned_col, "text")).drop(
        version_col, repeats_col, cleaned_col
    )
