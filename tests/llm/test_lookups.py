import pytest

from linernotes.llm import lookups
from tests.llm.samples import DOCUMENT_SCHEMA, with_clashing_columns


@pytest.mark.parametrize(
    ("max_words", "most_concerned"), [(lookups.MAX_SIEVE_WORDS, 400), (1, 2001)]
)
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, max_words, most_concerned
):
    monkeypatch.setattr(lookups, "MAX_SIEVE_WORDS", max_words)
    rows = [(None, None), *((doc_id, f"text {doc_id}") for doc_id in range(2000))]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "word", "bits", "place"
    )
    verdicts_df = spark.createDataFrame(rows[::10], DOCUMENT_SCHEMA).selectExpr(
        "doc_id", "xxhash64(text) AS version"
    )
    candidates, unmatched = (
        [row[:2] for row in df.collect()]
        for df in lookups.split_by_verdict(docs_df, verdicts_df)
    )
    assert set(rows[::10]) <= set(candidates) and len(candidates) <= most_concerned
    assert sorted(candidates + unmatched, key=repr) == sorted(rows, key=repr)
