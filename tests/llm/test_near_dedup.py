import numpy as np
import pytest

from linernotes.llm.minhash import (
    NUM_PERMUTATIONS,
    match_threshold,
    shingle_sets,
    signatures,
)
from linernotes.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    make_near_duplicate,
    prose,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_minhash_match_counts_have_binomial_mean_and_variance():
    texts = [
        numbered_words(1000 * pair + shift, 1000 * pair + shift + 92)
        for pair in range(2000)
        for shift in (0, 10)
    ]
    shingles, bounds = shingle_sets([text.encode() for text in texts], 3)
    minhashes = signatures(shingles, bounds[:-1])
    match_counts = np.sum(minhashes[0::2] == minhashes[1::2], axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * NUM_PERMUTATIONS, rel=0.01)
    assert match_counts.var() == pytest.approx(0.8 * 0.2 * NUM_PERMUTATIONS, rel=0.15)
    assert NUM_PERMUTATIONS / 2 < match_threshold(0.8, 1e-6) <= match_counts.min()


def test_hash_collisions_do_not_count_as_duplicates(spark):
    # Two words crafted so that their fingerprints collide.
    first, second = "bkfpnil", "97vf{#^:"
    assert len(set(shingle_sets([first.encode(), second.encode()], 3)[0])) == 1
    docs = [
        (1, first),
        (2, second),
        (3, f"{first} a b {second} a b"),
        (4, first.upper()),
    ]
    result_df = near_duplicates(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), shingle_words=3
    )
    assert_same_rows(
        result_df, [(1, 1, 1, True), (2, 1, 2, True), (3, 4, 3, True), (4, 1, 1, False)]
    )


def test_handles_threshold_ties_transitive_matches_and_edge_cases(spark):
    docs = [
        *((i, numbered_words(5 * (9 - i), 5 * (9 - i) + 100)) for i in range(10)),
        (20, numbered_words(500, 522)),
        (21, numbered_words(500, 519)),
        (22, numbered_words(600, 702)),
        (23, numbered_words(600, 686)),
        (24, "ONE\n"),
        (25, "Two words"),
        (26, "two\twords"),
        (27, "ÉCOLE"),
        (28, "école"),
        (29, "again again again"),
        (30, ""),
        (31, make_near_duplicate(LONG_DOCUMENT[1], 1000, 31)),
        LONG_DOCUMENT,
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = list(plain.near_duplicates(docs, 3, 0.85))
    docs_df = with_clashing_columns(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), "kept", "node", "digest"
    )
    assert_same_rows(near_duplicates(docs_df, 3, 0.85), expected)
    component_by_id = {row[0]: row[2] for row in expected}
    assert [
        component_by_id[doc_id]
        for doc_id in (9, 21, 23, 1004, 26, 28, 1007, 1002, 1010)
    ] == [0, 20, 23, 24, 25, 28, 29, 1002, 31]


def test_finds_all_matches_when_posting_lists_exceed_tile_size(spark):
    template = prose(100, "template")
    cluster_docs = [
        (i, make_near_duplicate(prose(150, "group"), 1 + i % 4, i)) for i in range(100)
    ]
    # Every word here occurs in many documents, so even the shortest posting lists are long, and few candidate pairs match.
    fillers = [prose(14, seed) for seed in range(12)]
    pairs = [
        (left, right) for left in range(12) for right in range(12) if left != right
    ]
    templated_docs = [
        (200 + i, f"{template} {fillers[left]} {fillers[right]}")
        for i, (left, right) in enumerate(pairs)
    ]
    expected = list(plain.near_duplicates(cluster_docs + templated_docs, 3, 0.85))
    assert 50 < sum(row[3] for row in expected) < 150
    assert_same_rows(
        near_duplicates(
            spark.createDataFrame(cluster_docs + templated_docs, DOCUMENT_SCHEMA),
            3,
            0.85,
            tile_size=4,
        ),
        expected,
    )


def test_drop_distinguishes_texts_with_same_id_and_deduplicates_identical_rows(spark):
    docs = [
        (1, prose(80, 1)),
        (2, prose(80, 1)),
        (2, prose(80, 2)),
        (None, prose(80, 1)),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame([*docs, docs[0], docs[1], docs[3]], DOCUMENT_SCHEMA)
    )
    assert_same_rows(deduplicated_df, [docs[0], *docs[2:]])


def test_handles_empty_input(spark):
    assert near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
