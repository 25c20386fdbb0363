"""Encode and decode text exactly as SentencePiece does, for BPE models with byte fallback.

Ids are stored in a binary column as little-endian unsigned 32-bit integers. Training code memory-maps
this format, and Spark transfers it far more cheaply than an array. Use ``unpack_ids`` to get an array column.
"""

from __future__ import annotations

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from linernotes.llm.arrays import to_list_array, lengths_to_offsets
from linernotes.llm.batches import with_kernel_columns
from linernotes.llm.piece_model import ID_TYPE, PieceModel

_PROBE = "  Ｗide ﬁne\tprint,  12 345 naïve\n\U0010fffd "


def load_piece_model(path: str) -> PieceModel:
    """Load a local ``.model`` file. The model is serialised with the tasks, so executors do not need the file.

    Raises ``ValueError`` if the model normalises text, has no byte fallback or is not BPE.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    model = PieceModel(processor)
    expected = np.array(
        processor.encode(_PROBE, add_bos=True, add_eos=True), ID_TYPE
    ).tobytes()
    if model.encode([_PROBE.encode()]) != [expected]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves text unnormalised"
        )
    return model


def encode(docs: DataFrame, model: PieceModel, with_decoded: bool = False) -> DataFrame:
    """Tokenize ``text`` without a shuffle, adding ``ids`` (including BOS and EOS) and ``n_tokens``.

    If ``with_decoded`` is set, also add the ``decoded`` column of ``decode`` in the same pass.

    Null and empty texts both encode to just BOS and EOS. Texts and words are never truncated, and
    ties between equally ranked pairs go to the leftmost. Duplicate rows get identical results, and
    empty input gives empty output. Other columns pass through unchanged, including nulls, unless an
    output column of the same name replaces them.
    """

    def encode_batch(texts: list[bytes]) -> list[list]:
        packed = model.encode(texts)
        columns = [packed, [len(ids) // ID_TYPE.itemsize for ids in packed]]
        return [*columns, model.decode(packed)] if with_decoded else columns

    schema = "ids binary, n_tokens long" + (", decoded string" if with_decoded else "")
    return with_kernel_columns(docs, encode_batch, ["text"], schema)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the packed ``ids``, adding or replacing ``decoded``. Null or empty ids decode to an empty string."""
    return with_kernel_columns(
        df, lambda packed: [model.decode(packed)], ["ids"], "decoded string"
    )


def unpack_ids(df: DataFrame) -> DataFrame:
    """Convert the packed ``ids`` to an array of integers. Null becomes an empty array."""

    def unpack_batch(packed: list[bytes]) -> list:
        offsets = lengths_to_offsets([len(ids) // ID_TYPE.itemsize for ids in packed])
        return [
            to_list_array(
                offsets, np.frombuffer(b"".join(packed), ID_TYPE).astype(np.int64)
            )
        ]

    return with_kernel_columns(df, unpack_batch, ["ids"], "ids array<long>")
