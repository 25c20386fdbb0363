"""Encode text in bulk with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from linernotes.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    joined,
    gather_bytes,
)
from linernotes.llm.planes import ID_TYPE
from linernotes.llm.words import TokenizedTexts

MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_BYTES = 24 << 20
"""Capacity of each cache buffer (words and ids). Frequent words appear early; any that do not fit are re-encoded."""

WORDS_PER_CALL = 512
_PROBE = " It's  a\tnai\u0308ve \u0301 test,\r\n\n12 345 'll ΟΔΟΣ\x0b.\x0c. "


class _AppendOnlyBuffer:
    """Preallocated, fixed-capacity buffer of byte strings, so appending never copies existing entries."""

    def __init__(self):
        self._data = np.empty(MAX_CACHED_BYTES, np.uint8)
        self._bounds = np.zeros(MAX_CACHED_WORDS + 1, np.int64)
        self._count = 0

    def entries(self) -> pa.LargeBinaryArray:
        return to_binary_array(self._bounds[: self._count + 1], self._data)

    def has_room(self, values: pa.LargeBinaryArray) -> bool:
        within_entry_limit = self._count + len(values) <= MAX_CACHED_WORDS
        return (
            within_entry_limit
            and self._bounds[self._count] + values.nbytes <= MAX_CACHED_BYTES
        )

    def append(self, values: pa.LargeBinaryArray) -> None:
        offsets = self._bounds[self._count] + lengths_to_offsets(
            pc.binary_length(values).to_numpy()
        )
        self._data[offsets[0] : offsets[-1]] = np.frombuffer(joined(values), np.uint8)
        self._bounds[self._count : self._count + len(offsets)] = offsets
        self._count += len(values)


class TextEncoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A tokenizer that discards whitespace encodes each word independently, so its output can be cached per
    word. A probe text detects this behaviour; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = self._ids(_PROBE) == [
            token_id for word in _PROBE.split() for token_id in self._ids(word)
        ]
        if self.by_word:
            # Words never contain a newline, so a newline token can delimit the words batched into one call.
            self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self._known_words = _AppendOnlyBuffer()
        self._known_ids = _AppendOnlyBuffer()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _ask(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        word_bytes = words.to_numpy(zero_copy_only=False)
        id_chunks = [np.empty(0, ID_TYPE)]
        for start in range(0, len(words), WORDS_PER_CALL):
            text = b"\n".join(
                [*word_bytes[start : start + WORDS_PER_CALL], b""]
            ).decode(errors="replace")
            id_chunks.append(np.array(self._ids(text), ID_TYPE))
        ids = np.concatenate(id_chunks)
        is_delimiter = ids == self.tokenizer.token_to_id("\n")
        return to_binary_array(
            np.r_[0, np.flatnonzero(is_delimiter) - np.arange(len(words))]
            * ID_TYPE.itemsize,
            ids[~is_delimiter],
        )

    def _encode_distinct(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        input_positions = (
            pc.index_in(self._known_words.entries(), words).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(input_positions >= 0)
        miss_positions = np.setdiff1d(
            np.arange(len(words)), input_positions[hit_slots], assume_unique=True
        )
        new_words = words.take(miss_positions)
        new_ids = self._ask(new_words)
        if self._known_words.has_room(new_words) and self._known_ids.has_room(new_ids):
            self._known_words.append(new_words)
            self._known_ids.append(new_ids)
        ids = pa.concat_arrays([self._known_ids.entries().take(hit_slots), new_ids])
        return ids.take(np.argsort(np.r_[input_positions[hit_slots], miss_positions]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as ``ID_TYPE``."""
        if not self.by_word:
            return [
                np.array(self._ids(text.decode(errors="replace")), ID_TYPE).tobytes()
                for text in texts
            ]
        words = TokenizedTexts(texts)
        dict_encoded = words.to_arrow().dictionary_encode()
        return gather_bytes(
            self._encode_distinct(dict_encoded.dictionary),
            dict_encoded.indices,
            words.bounds,
        ).to_pylist()
