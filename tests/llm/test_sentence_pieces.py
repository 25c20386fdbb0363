"""Tests that encoding and decoding match the sentencepiece library."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from linernotes.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from linernotes.llm.sentence_pieces import decode, encode, load_piece_model, unpack_ids
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    prose,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "====",
    "\n",
    "\t",
    "<s>",
    "<0x41>",
    "é",
    "的",
    "\x00",
]
TEXT_STRATEGY = st.one_of(
    st.text(max_size=30), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=20))
@settings(deadline=None, max_examples=60)
def test_round_trip_matches_library_for_arbitrary_text(library, model, texts):
    packed_ids = model.encode([text.encode() for text in texts])
    assert packed_ids == [plain.pack_token_ids(ids) for ids in library.encode(texts)]
    assert model.decode(packed_ids) == library.decode(library.encode(texts))


@given(
    st.lists(
        st.lists(
            st.one_of(st.integers(0, 3), st.integers(0, 300), st.integers(0, 31_999))
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_decode_matches_library_for_arbitrary_ids(library, model, sequences):
    assert model.decode([plain.pack_token_ids(ids) for ids in sequences]) == [
        library.decode(ids) for ids in sequences
    ]


def test_decode_handles_control_token_inside_multibyte_character(library, model):
    ids = [
        library.piece_to_id("<0xC3>"),
        library.eos_id(),
        library.piece_to_id("<0xA9>"),
    ]
    assert model.decode([plain.pack_token_ids(ids)]) == [library.decode(ids)]


def test_encode_handles_invalid_utf8(library, model):
    # Synthetic test data, deliberately corrupted.
    invalid_texts = [b"ab\xff cd \xe2\x96", b"\x80\x80 \xed\xa0\x80"]
    assert model.encode(invalid_texts) == [
        plain.pack_token_ids(library.encode(text)) for text in invalid_texts
    ]


def test_handles_edge_cases_and_very_long_words(spark, library, model):
    long_word = "".join(prose(20_000, 2).lower().replace(".", "").split())
    docs = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, (1, " " * 50_001), (2, long_word)]
    docs_df = with_clashing_columns(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(2), "ids", "decoded"
    )
    rows = unpack_ids(decode(encode(docs_df, model), model)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        ids = library.encode(row.text or "")
        assert (row.ids, row.n_tokens, row.decoded, row.found) == (
            ids,
            len(ids),
            library.decode(ids),
            "theirs",
        )


def test_handles_empty_input(spark, model):
    assert (
        encode(
            spark.createDataFrame([], DOCUMENT_SCHEMA), model, with_decoded=True
        ).collect()
        == []
    )
