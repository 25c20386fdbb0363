"""Tests for converting the draws of a source mix into ordered training texts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from linernotes.llm.curriculum import (
    assign_schedules_round_robin,
    mix_sources,
    phase_shares,
    training_texts,
)
from tests.llm import plain
from tests.llm.samples import LONG_DOCUMENT, prose, with_clashing_columns
from tests.support.rows import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
SCHEDULES = [(3, 1), (1, 3), (1,)]
EDGE_CASE_ROWS = [
    *[
        (None, None, "no id"),
        (None, None, " another\twithout \n an id "),
        (900, "a", None),
        (901, "b", " \n"),
    ],
    *[
        (902, "a", "one text"),
        (902, "a", "its namesake"),
        (903, "b", "a  copy"),
        (903, "b", "a  copy"),
    ],
    (904, "long", LONG_DOCUMENT[1]),
]
INPUT_ROWS = [
    *((i, "aab"[i % 3], prose(1000 + i, i)) for i in range(150)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def mixed(spark):
    docs_df = with_clashing_columns(
        spark.createDataFrame(INPUT_ROWS, DOCUMENT_SCHEMA),
        "document",
        "turn",
        "n_words",
    )
    return (
        docs_df,
        mix_sources(docs_df, assign_schedules_round_robin(docs_df, SCHEDULES)).draws,
    )


def test_output_files_contain_text_of_each_draw_in_order(
    mixed, many_partitions, tmp_path
):
    docs_df, draws_df = mixed
    ordered_df = training_texts(docs_df, draws_df)
    ordered_df.write.parquet(str(tmp_path / "mix"))
    files = sorted((tmp_path / "mix").glob("*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]

    assert len(files) > 1 and [row["turn"] for row in rows] == list(
        range(draws_df.count())
    )
    assert all(len(plain.words(row["text"])) == row["n_words"] for row in rows)
    draw_counts = Counter((row["doc_id"], row["source"], row["text"]) for row in rows)
    truncated_docs = [doc for doc in draw_counts if doc not in INPUT_ROWS]
    assert 0 < len(truncated_docs) == len({source for _, source, _ in truncated_docs})
    assert all(
        any(row[0] == doc_id and row[2].startswith(text) for row in INPUT_ROWS)
        for doc_id, _, text in truncated_docs
    )
    assert [draw_counts[row] for row in EDGE_CASE_ROWS[:4]] == [3, 3, 0, 0] and all(
        draw_counts[row] for row in EDGE_CASE_ROWS[4:8]
    )
    plan = ordered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "rangepartitioning(turn" in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )


@pytest.mark.parametrize("phases", [1, 7])
def test_phase_shares_match_naive_word_count(mixed, phases):
    word_sources = [
        draw.source
        for draw in mixed[1].orderBy("turn").collect()
        for _ in range(draw.n_words)
    ]
    phase_size = -(-len(word_sources) // phases)
    phase_counts = [
        Counter(word_sources[start : start + phase_size])
        for start in range(0, len(word_sources), phase_size)
    ]
    expected = [
        (phase, source, n, n / counts.total())
        for phase, counts in enumerate(phase_counts)
        for source, n in counts.items()
    ]
    assert_same_rows(phase_shares(mixed[1], phases), expected)


def test_empty_draws(mixed):
    docs_df, draws_df = mixed
    assert (
        training_texts(docs_df, draws_df.limit(0)).isEmpty()
        and phase_shares(draws_df.limit(0)).isEmpty()
    )
