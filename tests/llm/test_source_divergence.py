import random
from collections import Counter

import numpy as np
import pytest

from linernotes.llm.source_divergence import audit_sources, fixed_point_probabilities
from linernotes.llm.stripes import build_term_stripes
from tests.llm import plain
from tests.llm.samples import LONG_DOCUMENT, EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support.rows import assert_same_rows

DOCUMENT_SCHEMA = "lang string, source string, text string"


@pytest.fixture(scope="module")
def rows():
    """Synthetic documents with source skew, tied sources, groups without terms, and a language with no retained terms."""
    rng = random.Random(5)
    terms = [
        "The",
        "the",
        "Été",
        "été",
        "a1b",
        "don't",
        "漢字",
        "\U0001f642",
        "～",
        *"bcdefghijklmnop",
    ]

    def generate_text(source):
        weights = [1 + (i * source) % 7 for i in range(len(terms))]
        return " ".join(rng.choices(terms, weights, k=rng.randint(0, 12)))

    sources = rng.choices(range(9), [8, *[1] * 8], k=500)
    regular_rows = [
        (rng.choice(["en", "de", None, ""]), f"site {source}", generate_text(source))
        for source in sources
    ]
    tied_rows = [
        ("en", source, "b b c c") for source in ("\U0001f642", "～", "Z", None, "")
    ]
    sparse_rows = [("en", "mute", None), ("en", "digits", "1 2 3")]
    sparse_rows += [("rare", "x", "once"), ("rare", "y", ""), ("alone", "x", "b")]
    return [
        *regular_rows,
        *tied_rows,
        *sparse_rows,
        *(("en", "odd", text) for _, text in [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]),
    ]


@pytest.mark.parametrize(
    "bounds",
    [{}, {"spill_bytes": 1, "tile_terms": 5, "tile_sources": 3}],
    ids=["roomy", "tight"],
)
def test_audit_matches_brute_force(spark, configure, many_partitions, rows, bounds):
    configure(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "7" if bounds else "10000"}
    )
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "term", "cells", "value", "rank"
    )
    audit_df = audit_sources(docs_df, min_docs=8, top_terms=4, **bounds)
    assert audit_df.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert [dtype for _, dtype in audit_df.dtypes] == [*["string"] * 4, "bigint", "int"]
    assert_same_rows(audit_df, plain.source_divergences(rows, min_docs=8, top_terms=4))


def test_stripes_filter_by_document_frequency_and_merge_spills(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    input_rows = [
        ("en", "a", "often " * 99),
        *(("en", source, "Wide, wide") for source in "aabbc"),
    ]
    docs_df = spark.createDataFrame(input_rows, DOCUMENT_SCHEMA)
    stripes = {
        bytes(row.term): (row.n_docs, dict(row.cells))
        for row in build_term_stripes(docs_df, 5, spill_bytes=1).collect()
    }
    assert stripes == {
        b"": (6, Counter("aaabbc")),
        b"wide": (5, {"a": 4, "b": 4, "c": 2}),
    }


def test_fixed_point_probabilities_are_exact_for_large_counts():
    counts = [0, 1, 9_300_000_000, 7 * 10**14 + 1, 8 * 10**15]
    total = 8 * 10**15
    n_terms = 10**8
    expected = [1 + 10**9 * (count + 5) // (total + 5 * n_terms) for count in counts]
    assert (
        fixed_point_probabilities(np.array(counts), total, n_terms, 5).tolist()
        == expected
    )


def test_empty_input(spark):
    assert audit_sources(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
