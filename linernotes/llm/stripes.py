"""Count terms as stripes: per language and term, the document frequency and the occurrence counts by source.

Each task pre-aggregates its documents in a hash table and emits one stripe per term instead of one pair per
occurrence (Lin and Dyer, 2010). When the table exceeds its size limit, it is spilled to the shuffle and reset.
However frequent a term or large a source, the merge step receives only one row per term and spill.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linernotes.llm.arrays import to_list_array, segment_ids, run_starts
from linernotes.llm.batches import text_slices
from linernotes.llm.words import TokenizedTexts

STRIPE_SCHEMA = "lang string, term binary, n_docs bigint, cells array<struct<source: string, count: bigint>>"
TERM_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
STRIPES_PER_BATCH = 4096

_CELL = ["lang", "term", "source"]
_COUNTS = ["n_docs", "count"]


def _dictionary_indices(cells: pa.Table, name: str) -> np.ndarray:
    return cells[name].chunk(0).indices.to_numpy().astype(np.int64)


def _stripe_keys(cells: pa.Table) -> np.ndarray:
    return _dictionary_indices(cells, "lang") << 32 | _dictionary_indices(cells, "term")


def _sum_cells(cell_tables: Sequence[pa.Table]) -> pa.Table:
    """Aggregate to one cell per language, term and source, keeping the cells of each stripe contiguous.

    The three key columns are dictionary-encoded. Hashing unifies the tables' dictionaries and assigns stripe ids,
    so the aggregation itself runs on plain integer keys.
    """
    cells = pa.concat_tables(cell_tables).unify_dictionaries().combine_chunks()
    stripe_ids = (
        pa.array(_stripe_keys(cells))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    keys = stripe_ids << 32 | _dictionary_indices(cells, "source")
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_starts(keys[order]))
    sums = [
        np.add.reduceat(cells[name].to_numpy()[order], group_starts) for name in _COUNTS
    ]
    return pa.table(
        [*cells.select(_CELL).take(order[group_starts]).columns, *sums],
        [*_CELL, *_COUNTS],
    )


def _texts_to_cells(texts: list[bytes], batch: pa.RecordBatch) -> pa.Table:
    """Return one cell per document and term. Each document also counts once under the empty term, so every group appears."""
    words = TokenizedTexts([text.lower() for text in texts], TERM_SEPARATORS)
    encoded_words = words.to_arrow().dictionary_encode()
    terms = pa.concat_arrays(
        [encoded_words.dictionary.cast(pa.binary()), pa.array([b""])]
    )
    occurrence_keys = (
        segment_ids(words.bounds) * len(terms) + encoded_words.indices.to_numpy()
    )
    empty_term_keys = np.arange(1, len(texts) + 1) * len(terms) - 1
    doc_term_keys, counts = np.unique(
        np.concatenate([occurrence_keys, empty_term_keys]), return_counts=True
    )
    doc_indices, term_indices = np.divmod(doc_term_keys, len(terms))
    langs, sources = (
        batch[name].dictionary_encode().take(doc_indices) for name in ("lang", "source")
    )
    key_columns = [
        langs,
        pa.DictionaryArray.from_arrays(term_indices.astype(np.int32), terms),
        sources,
    ]
    return pa.table([*key_columns, np.ones_like(counts), counts], [*_CELL, *_COUNTS])


def _stripes_to_cells(stripes: pa.RecordBatch) -> pa.Table:
    """Explode stripes into cells. The first cell of each stripe holds the stripe's entire document count."""
    parent_indices = pc.list_parent_indices(stripes["cells"]).to_numpy()
    sources, counts = stripes["cells"].flatten().flatten()
    langs, terms = (
        stripes[name].dictionary_encode().take(parent_indices)
        for name in ("lang", "term")
    )
    n_docs = stripes["n_docs"].to_numpy()[parent_indices] * run_starts(parent_indices)
    return pa.table(
        [langs, terms, sources.dictionary_encode(), n_docs, counts], [*_CELL, *_COUNTS]
    )


def _cells_to_stripes(cell_tables: Sequence[pa.Table]) -> pa.RecordBatch:
    """Sum cells and group them into one stripe per language and term."""
    cells = _sum_cells(cell_tables)
    stripe_starts = np.flatnonzero(run_starts(_stripe_keys(cells)))
    langs, terms, sources, n_docs, counts = (
        column.chunk(0) for column in cells.columns
    )
    entries = pa.StructArray.from_arrays(
        [sources.dictionary_decode(), counts], ["source", "count"]
    )
    return pa.record_batch(
        {
            "lang": langs.take(stripe_starts).dictionary_decode(),
            "term": terms.take(stripe_starts).dictionary_decode(),
            "n_docs": np.add.reduceat(n_docs.to_numpy(), stripe_starts),
            "cells": to_list_array(np.append(stripe_starts, len(cells)), entries),
        }
    )


def _combine_partition(
    batches: Iterator[pa.RecordBatch], spill_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []

    def spill() -> list[pa.RecordBatch]:
        stripes = _cells_to_stripes(buffer)
        buffer.clear()
        return pa.table(stripes).to_batches(STRIPES_PER_BATCH)

    for batch in batches:
        for row_slice, texts in text_slices(batch["text"]):
            buffer.append(_texts_to_cells(texts, batch[row_slice]))
            if sum(cells.nbytes for cells in buffer) > spill_bytes:
                buffer[:] = [_sum_cells(buffer)]
                if 2 * buffer[0].nbytes > spill_bytes:
                    yield from spill()
    if buffer:
        yield from spill()


def _merge_sorted_stripes(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Merge stripes that are sorted by key. Only the partial sum of the last key is carried between batches."""

    def filter_by_min_docs(stripes: pa.RecordBatch) -> pa.RecordBatch:
        return stripes.filter(
            pc.or_(
                pc.greater_equal(stripes["n_docs"], min_docs),
                pc.equal(stripes["term"], b""),
            )
        )

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        merged = _cells_to_stripes(
            [_stripes_to_cells(stripes) for stripes in (*pending, batch)]
        )
        is_last_key = pc.and_(
            *(pc.equal(merged[name], batch[name][-1]) for name in ("lang", "term"))
        )
        pending = [merged.filter(is_last_key)]
        yield filter_by_min_docs(merged.filter(pc.invert(is_last_key)))
    yield from map(filter_by_min_docs, pending)


def build_term_stripes(docs: DataFrame, min_docs: int, spill_bytes: int) -> DataFrame:
    """Return one ``STRIPE_SCHEMA`` row per language and term that occurs in at least ``min_docs`` of its documents.

    Each language also gets a stripe for the empty term, which holds the document counts of all its sources.
    """
    key_exprs = [
        f"coalesce(string({name}), '') AS {name}" for name in ("lang", "source")
    ]
    texts_df = docs.selectExpr(*key_exprs, "binary(text) AS text")
    partial_stripes_df = texts_df.mapInArrow(
        partial(_combine_partition, spill_bytes=spill_bytes), STRIPE_SCHEMA
    )
    sorted_df = partial_stripes_df.repartition("lang", "term").sortWithinPartitions(
        "term", "lang"
    )
    return sorted_df.mapInArrow(
        partial(_merge_sorted_stripes, min_docs=min_docs), STRIPE_SCHEMA
    )
