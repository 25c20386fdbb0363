"""Per-stage and end-to-end pipeline tests on a small corpus with one test case for each stage."""

from hashlib import sha256

import pytest
import sentencepiece

import corpus_pipeline
from linernotes.llm import stages
from linernotes.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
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

PASSAGE = prose(68, "passage")
QUESTION = prose(17, "question")
CORPUS = [
    (1, prose(300, 1)),
    (2, prose(300, 2).replace(" ", "### ")),
    (3, make_near_duplicate(prose(300, 1), 2, 3)),
    (4, f"{prose(170, 4)}\n{PASSAGE}"),
    (5, f"{PASSAGE}\n{prose(170, 5)}"),
    (6, f"{prose(170, 6)}\n{QUESTION}"),
    (7, prose(30_000, 7)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = spark.createDataFrame(CORPUS, DOCUMENT_SCHEMA).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_pipeline_applies_every_stage(spark, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE), add_bos=True, add_eos=True
    )
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text)
        for doc_id, text in [CORPUS[0], CORPUS[3], (5, prose(170, 5)), CORPUS[6]]
    }
    expected = [
        (doc_id, len(ids), plain.pack_token_ids(ids), digest(tokenizer.decode(ids)))
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert_same_rows(corpus_pipeline.run(spark, folder), expected)


def test_encode_stage_hashes_decoded_text(spark, folder):
    # The tokenizer's whitespace marker (U+2581) decodes to a space, so hashing the input would give the wrong digest.
    docs_df = spark.createDataFrame(
        [(1, "naïve  words"), (2, "one\u2581two"), (3, None)], DOCUMENT_SCHEMA
    )
    decoded_df = stages.encode_documents(spark, docs_df, folder).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        decoded_df,
        [(1, digest("naïve  words")), (2, digest("one two")), (3, digest(""))],
    )


def test_passage_deduplication_updates_length_and_drops_emptied_documents(
    spark, folder
):
    docs_df = spark.createDataFrame(
        [*CORPUS[3:5], (8, PASSAGE)], DOCUMENT_SCHEMA
    ).selectExpr("*", "0L AS n_chars")
    deduplicated_df = stages.cut_repeated_passages(spark, docs_df, folder).select(
        "doc_id", "n_chars"
    )
    assert_same_rows(deduplicated_df, [(4, len(CORPUS[3][1])), (5, len(prose(170, 5)))])


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(corpus_pipeline.STAGES, [7, 14, 15, 15, 15]))
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, folder, stage, kept
):
    _, stage_fn = stage
    docs_df = with_clashing_columns(
        spark.createDataFrame([*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT], DOCUMENT_SCHEMA),
        "kept",
        "n_words",
        "contaminated",
        "ids",
    )
    result_df = stage_fn(spark, docs_df, folder)
    rows = result_df.collect()
    assert len(rows) == kept
    if stage_fn is not stages.encode_documents:
        assert result_df.columns == docs_df.columns and {
            value for row in rows for value in row[2:]
        } == {"theirs"}
    assert stage_fn(spark, docs_df.limit(0), folder).collect() == []
