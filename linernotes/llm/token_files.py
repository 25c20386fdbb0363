"""Tokenise a corpus into one ordered stream of token ids, stored in plane-compressed files (``planes``).

The texts are range-partitioned by ``doc_id`` in a single shuffle. Each task then tokenises and writes its range
independently: a document's offset in the stream is derived from the token counts of the preceding files.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, islice
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64
from tokenizers import Tokenizer

from linernotes.llm.arrays import to_binary_array, lengths_to_offsets
from linernotes.llm.batches import ROW_OVERHEAD_BYTES, slice_by_size, text_slices
from linernotes.llm.planes import (
    DOCUMENT_DTYPE,
    ID_TYPE,
    Layout,
    PlaneReader,
    PlaneWriter,
)
from linernotes.llm.task_files import (
    Batches,
    DataFolder,
    read_dataset,
    read_index,
    write_dataset,
)
from linernotes.llm.word_tokenizer import TextEncoder
from linernotes.operators.sequences import add_running_aggregates, total

INDEX_SCHEMA = "file string, n_documents long, n_tokens long"
SLICE_BYTES = 4 << 20


def _tokenise(
    batches: Batches, tokenizer_json: str, eos_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``DOCUMENT_DTYPE`` records and token ids of each slice of texts."""
    encoder = TextEncoder(tokenizer_json)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    for batch in batches:
        for row_slice, texts in text_slices(batch["text"], SLICE_BYTES):
            packed_ids, doc_ids = encoder.encode(texts), batch["doc_id"][row_slice]
            documents = np.empty(len(texts), DOCUMENT_DTYPE)
            documents["doc_id"], documents["has_id"] = (
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
            )
            documents["n_tokens"] = [
                len(ids) // ID_TYPE.itemsize + 1 for ids in packed_ids
            ]
            yield documents, np.frombuffer(eos_bytes.join([*packed_ids, b""]), ID_TYPE)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    plane_bits: int = 8,
    block_ids: int = 1 << 17,
    task_bytes: int = 256 << 20,
) -> None:
    """Write the token ids of each ``text``, followed by ``eos_id``, to a new dataset in ascending ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver; no special tokens are added.
    ``plane_bits`` is 1 for bit planes or 8 for byte planes. Each task processes about ``task_bytes`` of text,
    and rolls over to a new file if its token ids reach twice that size.

    A null text is treated as empty and produces only ``eos_id``. Documents are never truncated and may span
    blocks. Null ids sort first. Rows that share an id, including exact duplicates, are all written, ordered
    by text hash. Empty input gives a dataset with no data files. Other columns are ignored.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane has 1 or 8 bits")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = Layout(block_ids, max_token_id.bit_length(), plane_bits)

    def write_files(batches: Batches, folder: DataFolder) -> Batches:
        token_slices = _tokenise(batches, tokenizer_json, eos_id)
        file_indices = count()
        while first_slice := list(islice(token_slices, 1)):
            with folder.create(next(file_indices), ".planes") as (name, file):
                writer = PlaneWriter(file, layout)
                for documents, ids in chain(first_slice, token_slices):
                    writer.append(documents, ids)
                    if (
                        writer.n_tokens * ID_TYPE.itemsize
                        + writer.n_documents * ROW_OVERHEAD_BYTES
                        >= 2 * task_bytes
                    ):
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
            )

    texts_df = docs.selectExpr("bigint(doc_id)", "binary(coalesce(text, '')) AS text")
    total_bytes = (
        texts_df.select(F.sum(length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        -(-total_bytes // task_bytes), docs.sparkSession.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", xxhash64("text")]
    write_dataset(
        texts_df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        path,
        write_files,
        INDEX_SCHEMA,
    )


def _read_token_file(file: BinaryIO, entry: dict) -> Batches:
    reader = PlaneReader(file)
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    for row_slice in slice_by_size(
        reader.documents["n_tokens"] * ID_TYPE.itemsize, SLICE_BYTES
    ):
        documents = reader.documents[row_slice]
        slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
        ids = to_binary_array(
            (slice_offsets - slice_offsets[0]) * ID_TYPE.itemsize,
            reader.ids(int(slice_offsets[0]), int(slice_offsets[-1])),
        )
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        starts = slice_offsets[:-1] + (entry["before"] or 0)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": np.diff(slice_offsets),
                "ids": ids.cast(pa.binary()),
            }
        )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its offset in the stream), ``n_tokens`` and packed ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the EOS id.
    """
    index_df = add_running_aggregates(
        read_index(spark, path, INDEX_SCHEMA),
        [],
        ["file"],
        before=total(col("n_tokens")),
    )
    return read_dataset(
        index_df,
        path,
        _read_token_file,
        "doc_id long, start long, n_tokens long, ids binary",
    )
