import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linernotes.llm import periodic_runs, suffix_array
from linernotes.llm.periodic_runs import find_runs, run_report
from linernotes.llm.words import TokenizedTexts
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows, to_tuples

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)), max_size=8
).map(lambda parts: [symbol for root, repeats in parts for symbol in root * repeats])


def add_sentinels(sequence):
    return np.array([-1, *sequence, -2])


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@settings(deadline=None)
@given(REPETITIVE_SEQUENCES)
def test_suffix_and_lcp_arrays_match_naive_sort(sequence):
    symbols = add_sentinels(sequence).tolist()
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        [x == y for x, y in zip(symbols[a:], symbols[b:])].index(False)
        for a, b in zip(order, order[1:])
    ]
    array = suffix_array.build_enhanced_suffix_array(add_sentinels(sequence))
    assert (array.order.tolist(), array.lcp.tolist()) == (order, [0, *lcp])
    assert array.ranks[order].tolist() == list(range(len(symbols)))


@settings(deadline=None, max_examples=400)
@given(REPETITIVE_SEQUENCES | st.integers(0, 400).map(fibonacci_word))
def test_runs_match_brute_force(sequence):
    actual = [
        (start - 1, length, period)
        for start, length, period in suffix_array.runs(
            add_sentinels(sequence)
        ).T.tolist()
    ]
    assert actual == plain.runs(sequence, min_repeats=2, min_length=2)


@pytest.mark.parametrize("root", [[0], [0, 1, 2], list(range(5000))], ids=len)
def test_very_long_run_is_not_split(root):
    sequence = root * (400_000 // len(root))
    assert suffix_array.runs(add_sentinels(sequence)).T.tolist() == [
        [1, len(sequence), len(root)]
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(REPETITIVE_SEQUENCES, max_size=4),
    st.integers(2, 5),
    st.integers(0, 8),
    st.sampled_from([1, 1 << 18]),
)
def test_chunking_does_not_drop_or_truncate_runs(
    texts, min_repeats, min_length, array_words
):
    tokenized = TokenizedTexts([" ".join(map(str, text)).encode() for text in texts])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "ARRAY_WORDS", array_words)
        actual = periodic_runs._find_word_runs(tokenized, min_repeats, min_length)
    assert actual.T.tolist() == [
        [offset + start, length, period]
        for offset, text in zip(tokenized.bounds, texts)
        for start, length, period in plain.runs(
            text, min_repeats=min_repeats, min_length=min_length
        )
    ]


def test_long_text_finds_all_runs_via_bounded_suffix_arrays(monkeypatch):
    tokenized = TokenizedTexts(
        [" ".join(f"w{i} " + f"a{i} b{i} " * 25 for i in range(20_000)).encode()]
    )
    array_sizes = []
    assert periodic_runs._find_word_runs(tokenized, 4, 6).T.tolist() == [
        [51 * i + 1, 50, 2] for i in range(20_000)
    ]
    monkeypatch.setattr(
        suffix_array,
        "branching_squares",
        lambda array: array_sizes.append(len(array.order)) or [],
    )
    assert periodic_runs._find_word_runs(tokenized, 4, 6).size == 0
    assert max(array_sizes) <= periodic_runs.ARRAY_WORDS < tokenized.counts[0] / 3


def test_report_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(3)

    def generate_repetitive_text():
        roots = [
            rng.choices(["a", "A", "é", "bb"], k=rng.randint(1, 4))
            for _ in range(rng.randint(0, 6))
        ]
        words = [
            word for root in roots for word in root * rng.randint(1, 7)
        ] * rng.choice([1, 1, 4])
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    boundary_rows = [
        (500, "a b " * 6 + "c " * 6),
        (501, "x x x"),
        (502, "x x x"),
        (503, "x " * 5),
        (504, "x " * 6),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_rows,
        *((doc_id, generate_repetitive_text()) for doc_id in range(300)),
    ]
    expected = [
        (doc_id, *plain.periodic_run_report(plain.words(text))) for doc_id, text in rows
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "runs", "strongest", "start"
    )
    assert_same_rows(run_report(docs_df), expected)


def test_collapsing_preserves_surrounding_whitespace_and_other_columns(spark):
    rows = [
        (1, " Buy\tnow! " + "click here " * 5 + "\nThe end.\n"),
        (2, None),
        (3, ""),
        (4, "a  b"),
    ]
    result_df = find_runs(
        with_clashing_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "runs", "collapsed"
        )
    )
    assert to_tuples(
        result_df.orderBy("doc_id").select(
            "runs", "n_dropped", "collapsed", "found", "`a.b`"
        )
    ) == [
        (((2, 10, 2),), 8, " Buy\tnow! click here \nThe end.\n", "theirs", "theirs"),
        *(((), 0, text, "theirs", "theirs") for _, text in rows[1:]),
    ]


def test_finds_run_at_end_of_long_text(spark):
    docs_df = spark.createDataFrame(
        [(1, LONG_DOCUMENT[1] + " and so on" * 1000)], DOCUMENT_SCHEMA
    )
    (row,) = find_runs(docs_df).collect()
    assert tuple(row.runs[-1]) == (200_000, 3000, 3) and row.collapsed.endswith(
        ". and so on"
    )


def test_handles_empty_input_and_plans_no_shuffle(spark):
    report_df = run_report(spark.createDataFrame([], DOCUMENT_SCHEMA))
    assert (
        report_df.collect() == []
        and "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
    )
