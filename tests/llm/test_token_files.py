import io

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linernotes.llm.planes import (
    DOCUMENT_DTYPE,
    ID_TYPE,
    Layout,
    PlaneReader,
    PlaneWriter,
)
from linernotes.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from linernotes.llm.token_files import read_tokens, write_tokens
from linernotes.llm.word_tokenizer import TextEncoder
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    prose,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "'s",
    "It",
    "Σ",
    "J",
    "\u030c",
    "12",
    ".",
    "<|endoftext|>",
    "的",
]
TEXT_STRATEGY = st.one_of(
    st.text(max_size=30), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_word == (request.param == WORD_TOKENIZER_FILE)
    return tokenizer, encoder


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=10))
@settings(deadline=None, max_examples=200)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    expected = [
        plain.pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode([text.encode() for text in texts]) == expected


@pytest.mark.parametrize(
    "layout",
    [Layout(100, 16, 8), Layout(100, 17, 1), Layout(7, 32, 1), Layout(1000, 19, 8)],
)
def test_reader_supports_arbitrary_ranges(layout):
    ids = (
        np.random.default_rng(1).integers(0, 1 << layout.id_bits, 1000).astype(ID_TYPE)
    )
    documents = np.array([(3, True, 333), (4, True, 667)], DOCUMENT_DTYPE)
    file = io.BytesIO()
    writer = PlaneWriter(file, layout)
    writer.append(documents[:1], ids[:333])
    writer.append(documents[1:], ids[333:])
    writer.finish()
    reader = PlaneReader(file)
    assert reader.layout == layout and reader.documents.tolist() == documents.tolist()
    for start, end in [
        (0, 1000),
        (0, 0),
        (99, 101),
        (100, 200),
        (333, 334),
        (999, 1000),
    ]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(io.BytesIO(file.getvalue()[:-1]))


def test_rejects_id_exceeding_layout_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        Layout(8, 4, 1).split(np.array([16], ID_TYPE))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, plane_bits, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs = [
        *((i * 37 % 100, prose(30, i)) for i in range(100)),
        (50, prose(40_000, "long")),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA), "start", "ids"
    )
    write_tokens(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        plane_bits,
        block_ids=500,
        task_bytes=100_000,
    )
    rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    expected = [
        (
            doc_id,
            plain.pack_token_ids(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            ),
        )
        for doc_id, text in docs
    ]
    assert sorted(((row.doc_id, row.ids) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)


def test_empty_input(spark, tmp_path):
    write_tokens(
        spark.createDataFrame([], DOCUMENT_SCHEMA),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
