import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from linernotes.llm.decontamination import _BenchmarkShard, find_contamination
from linernotes.llm.wu_manber import WuManber
from linernotes.sources import scratch
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    prose,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = prose(25, "question")
BENCHMARK = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION[:120]),
    (9, "Short item"),
    (7, "漢字かな"),
    (6, "again " * 11),
    (5, LONG_DOCUMENT[1][-300:]),
    (None, prose(12, "no id")),
    (4, None),
    (3, "?!"),
]
CONTAMINATED_DOCUMENTS = [
    (1, f"{prose(30, 1)} {QUESTION.upper().replace(' ', ' -- ')} {prose(30, 2)}"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:18])),
    (4, " ".join(QUESTION.split()[15:])),
    (5, "A SHORT, item; a short items"),
    (6, prose(12, "no id")),
]


@pytest.mark.parametrize("length", [1, 2, 3, 4, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 3000)
    patterns = np.unique(
        [
            symbols[start : start + length]
            for start in (0, *rng.integers(0, 2000, 9), 3000 - length)
        ],
        axis=0,
    )
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    expected = [
        (start, pattern_ids[ngram])
        for start, ngram in enumerate(plain.windows(symbols, length))
        if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(symbols))) == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_hits_match_brute_force_with_one_or_many_shards(spark, part_bytes):
    docs = [*CONTAMINATED_DOCUMENTS, *EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]
    docs_df = with_clashing_columns(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(1),
        "n_hit",
        "item_ids",
        "hit_spans",
    )
    rows = find_contamination(
        docs_df,
        spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA),
        part_bytes=part_bytes,
    ).collect()
    assert all(
        row.contaminated == (row.n_hit > 0) and row["a.b"] == "theirs" for row in rows
    )
    hit_positions = [
        [start + offset for start, length in row.hit_spans for offset in range(length)]
        for row in rows
    ]
    assert [row.n_hit for row in rows] == list(map(len, hit_positions))
    expected = list(plain.contamination(docs, BENCHMARK))
    assert_same_rows(
        [
            (row.doc_id, row.n_words, positions, row.item_ids)
            for row, positions in zip(rows, hit_positions)
        ],
        expected,
    )
    assert [
        (doc_id, item_ids)
        for doc_id, _, positions, item_ids in expected[:6]
        if positions
    ] == [(1, ["10", "9"]), (4, ["10"]), (5, ["9"]), (6, [])]


def test_searching_templated_benchmark_dump_uses_bounded_memory():
    items = [
        (item_id, f"please work out number n{item_id} now and give the answer")
        for item_id in range(50_000)
    ]
    dump = "\n".join(f"Question {item_id}: {text}" for item_id, text in items)
    table = pa.table(
        {
            "item_id": [str(item_id) for item_id, _ in items],
            "text": [text.encode() for _, text in items],
        }
    )
    empty_spans = pa.array(
        [[]], pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))
    )
    tracemalloc.start()
    n_words, n_hit, _, item_ids = _BenchmarkShard(table, 10).search(
        [dump.encode()], empty_spans, pa.array([[]])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 300e6 and (n_words[0], n_hit[0]) == (
        12 * len(items),
        10 * len(items),
    )
    assert item_ids[0].as_py() == table["item_id"].to_pylist()


def test_ten_shards_stage_fewer_bytes_than_input(spark, monkeypatch):
    def get_size_bytes(df):
        return sum(
            Path(uri.removeprefix("file://")).stat().st_size for uri in df.inputFiles()
        )

    def write_and_record_size(*args, write=scratch._write_and_read):
        staged_sizes.append(get_size_bytes(df := write(*args)))
        return df

    items = [(item_id, prose(15, f"item {item_id}")) for item_id in range(10)]
    docs = [
        (doc_id, f"{prose(800, doc_id)} {items[doc_id % 10][1]}")
        for doc_id in range(200)
    ]
    docs_df = scratch.stage(spark.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(1))
    staged_sizes = []
    monkeypatch.setattr(scratch, "_write_and_read", write_and_record_size)
    result_df = find_contamination(
        docs_df, spark.createDataFrame(items, BENCHMARK_SCHEMA), part_bytes=1
    )
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids"),
        [(doc_id, 15, [str(doc_id % 10)]) for doc_id in range(200)],
    )
    assert len(staged_sizes) >= 10 and sum(staged_sizes) < get_size_bytes(docs_df) / 4


def test_handles_empty_inputs(spark):
    docs_df = spark.createDataFrame(CONTAMINATED_DOCUMENTS, DOCUMENT_SCHEMA)
    benchmark_df = spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    assert [
        row.n_hit
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [0] * len(CONTAMINATED_DOCUMENTS)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
