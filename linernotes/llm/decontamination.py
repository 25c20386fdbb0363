"""Detect evaluation benchmark passages in training documents.

The benchmark is sent to every task, so documents are searched map-side and never shuffled.
A benchmark too large for one task is split into shards, with one pass over the documents per shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    expr,
    sort_array,
)

from linernotes.llm.arrays import (
    to_list_array,
    list_offsets,
    segment_ids,
    concat_ranges,
)
from linernotes.llm.batches import (
    ROW_OVERHEAD_BYTES,
    with_kernel_columns,
    slice_by_size,
)
from linernotes.llm.staging import apply_model_in_passes
from linernotes.llm.words import SPANS_TYPE, TokenizedTexts
from linernotes.llm.wu_manber import WuManber
from linernotes.operators.sequences import add_running_aggregates, total

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
PAIRS_PER_STEP = 1 << 20
_LOW_32_BITS_MASK = (1 << 32) - 1


def _words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts], SEPARATORS)


class _WindowIndex:
    """An inverted index from distinct windows of one length to the benchmark items that contain them."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        distinct_windows, window_ids = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(distinct_windows)
        pairs = np.unique(window_ids.ravel() << 32 | items)
        self.items = pairs & _LOW_32_BITS_MASK
        self.item_bounds = np.searchsorted(
            pairs >> 32, np.arange(len(distinct_windows) + 1)
        )

    def find(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of all matches, and the matched (text, item) pairs, each packed into an integer."""
        starts, window_ids = self.matcher.search(word_ids)
        text_indices = words.text_of(starts)
        within_text = starts + self.matcher.length <= words.bounds[text_indices + 1]
        matches = np.unique(text_indices[within_text] << 32 | window_ids[within_text])
        item_starts = self.item_bounds[matches & _LOW_32_BITS_MASK]
        item_counts = self.item_bounds[(matches & _LOW_32_BITS_MASK) + 1] - item_starts
        # Expand in chunks to bound memory: templated items share many windows, and each window lists all of them.
        pairs = matches[:0]
        for chunk in slice_by_size(item_counts, PAIRS_PER_STEP):
            items = self.items[concat_ranges(item_starts[chunk], item_counts[chunk])]
            pairs = np.union1d(
                pairs, np.repeat(matches[chunk] >> 32, item_counts[chunk]) << 32 | items
            )
        return starts[within_text], starts[within_text] + self.matcher.length, pairs


class _BenchmarkShard:
    """Benchmark items encoded as word ids, with one index per window length so short items do not slow the rest."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(items["text"].to_pylist())
        encoded = words.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()
        word_ids = encoded.indices.to_numpy()
        window_lengths = np.minimum(words.counts, window)
        self.by_length = []
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            starts, offsets = words.windows(length)
            item_indices = segment_ids(offsets)
            has_length = window_lengths[item_indices] == length
            self.by_length.append(
                _WindowIndex(
                    word_ids[starts[has_length, None] + np.arange(length)],
                    item_indices[has_length],
                )
            )

    def search(
        self,
        texts: list[bytes],
        previous_spans: pa.ListArray,
        previous_ids: pa.ListArray,
    ) -> list:
        """Search ``texts`` against this shard and merge the hits with those from previous shards."""
        words = _words(texts)
        word_ids = (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        previous_hits = *words.read_spans(previous_spans), np.empty(0, np.int64)
        hits = [
            previous_hits,
            *(index.find(words, word_ids) for index in self.by_length),
        ]
        starts, ends, pairs = map(np.concatenate, zip(*hits))

        pairs = np.unique(pairs)
        text_indices = np.r_[segment_ids(list_offsets(previous_ids)), pairs >> 32]
        ids = pa.concat_arrays(
            [
                previous_ids.flatten().cast(self.item_ids.type),
                self.item_ids.take(pairs & _LOW_32_BITS_MASK),
            ]
        )
        order = np.argsort(text_indices, kind="stable")
        item_ids = to_list_array(
            np.searchsorted(text_indices[order], np.arange(len(texts) + 1)),
            ids.take(order),
        )
        return [
            words.counts,
            *words.report_spans(*words.merge_spans(starts, ends)),
            item_ids,
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20
) -> DataFrame:
    """Annotate each row with the spans of its ``text`` that match ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching is case-insensitive for A to Z only.
    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. The added
    columns are ``n_words``, ``n_hit`` (words covered by any matching window), ``hit_spans`` (runs of those words),
    ``item_ids`` (the matched items, as sorted strings) and ``contaminated``.

    A task holds at most ``part_bytes`` of benchmark text plus one item. Larger benchmarks take additional
    passes over the documents and give the same result.

    Null and empty texts have no words in either input, and long texts are never truncated. Items that share an
    id are listed once; an item with a null id produces hits but is not listed. A window shared by several items
    matches all of them. Duplicate documents get identical results. An empty benchmark produces no hits, and
    empty ``docs`` produce no rows. Other columns pass through unless an added column has the same name.
    """
    items = (
        benchmark.selectExpr("string(item_id)", "binary(string(text)) AS text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    sharded_items = add_running_aggregates(
        items,
        [],
        ["item_id", "text"],
        before=total(F.length("text") + ROW_OVERHEAD_BYTES),
    )
    sharded_items = sharded_items.withColumn(
        "part", expr(f"coalesce(before, 0) div {part_bytes}")
    )
    shard_ids = sorted(
        row.part for row in sharded_items.select("part").distinct().collect()
    ) or [0]

    def search_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard = _BenchmarkShard(
            sharded_items.filter(col("part") == shard_id).toArrow(), window
        )
        schema = (
            f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
        )
        return with_kernel_columns(
            df, shard.search, ["text", "hit_spans", "item_ids"], schema
        )

    initial_values = {
        "hit_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    annotated_docs = apply_model_in_passes(
        docs, shard_ids, search_shard, initial_values, lambda acc, x: concat(acc, x)
    )
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return annotated_docs.withColumns(
        {"item_ids": item_ids, "contaminated": col("n_hit") > 0}
    )
