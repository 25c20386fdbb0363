"""Tests for word tokenization, fingerprints and the helpers that pass row batches to NumPy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linernotes.llm.batches import with_kernel_columns, map_groups, slice_by_size
from linernotes.llm.fitting import bounded_sample
from linernotes.llm.words import TokenizedTexts, window_fingerprints
from tests.llm import plain
from tests.support.rows import assert_same_rows, to_tuples

TEXTS_STRATEGY = st.lists(st.text("ab\x00é \n\t", max_size=40), min_size=1, max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_reference(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    assert tokenized.counts.tolist() == [len(plain.words(text)) for text in texts]
    assert tokenized.to_arrow().to_pylist() == [
        word.encode() for text in texts for word in plain.words(text)
    ]


@given(TEXTS_STRATEGY, st.integers(1, 7))
@settings(deadline=None)
def test_fingerprints_are_equal_iff_windows_are_equal(texts, window_size):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    windows = plain.windows(tokenized.to_arrow().to_pylist(), window_size)
    fingerprints = window_fingerprints(tokenized.fingerprints(), window_size).tolist()
    assert (
        len(set(zip(windows, fingerprints, strict=True)))
        == len(set(windows))
        == len(set(fingerprints))
    )


def test_fingerprint_depends_on_every_byte_of_long_word():
    variants = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)] + [
        b"\x00" * size for size in range(1, 20)
    ]
    assert len(set(TokenizedTexts(variants).fingerprints())) == len(variants)


def test_slices_cover_all_rows_and_stay_near_size_limit():
    sizes = np.array([10, 5000, 0, 0, 700, 700, 700])
    assert [
        row for row_slice in slice_by_size(sizes, 1000) for row in range(7)[row_slice]
    ] == list(range(7))
    assert all(
        sizes[row_slice][1:].sum() <= 1000 for row_slice in slice_by_size(sizes, 1000)
    )


def test_filter_on_kernel_column_evaluates_udf_once(spark, capsys):
    lengths_df = with_kernel_columns(
        spark.range(5).selectExpr("string(id) AS text"),
        lambda texts: [map(len, texts)],
        ["text"],
        "n int",
    )
    lengths_df.filter("n > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_groups_are_not_split_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    keys_df = spark.range(400).selectExpr("bigint(sqrt(id)) - 9 AS key")
    counts_df = map_groups(
        keys_df,
        ["key"],
        lambda table: np.unique(table["key"], return_counts=True),
        "key long, n long",
    )
    assert_same_rows(counts_df, [(root - 9, 2 * root + 1) for root in range(20)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_tuples(bounded_sample(spark.range(5000, numPartitions=n_partitions), 100))
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
