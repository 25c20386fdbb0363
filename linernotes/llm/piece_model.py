"""An array-based SentencePiece BPE vocabulary, with vectorised merges that encode words in batches."""

from __future__ import annotations

import heapq
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    code_points,
    joined,
    map_characters,
    gather_bytes,
)

WORD_BOUNDARY_MARKER = "▁"
ID_TYPE = np.dtype("<u4")
LONG_WORD_THRESHOLD = 64
"""Vectorised merging needs one round per merge, which is quadratic in word length, so longer words use a heap."""

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8 as SentencePiece does, with one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


class PieceModel:
    """A BPE tokenizer built from a loaded ``SentencePieceProcessor``, which is only used to read the vocabulary.

    A *symbol* is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code
    point. Word boundary markers are stored as plain spaces. Ids are packed as ``ID_TYPE``.
    """

    def __init__(self, processor):
        self.size = processor.get_piece_size()
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        ids = range(self.size)
        piece_texts = [
            processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            for piece_id in ids
        ]
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], ID_TYPE
        )
        self.is_control = np.array([processor.is_control(piece_id) for piece_id in ids])
        special = {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        reserved_ids = [
            piece_id
            for piece_id in ids
            if self.is_control[piece_id] or processor.is_unknown(piece_id)
        ]
        special |= {
            piece_id: processor.decode([piece_id]).encode() for piece_id in reserved_ids
        }
        self.surfaces = pa.array(
            [special.get(piece_id, piece_texts[piece_id].encode()) for piece_id in ids],
            pa.large_binary(),
        )
        self.opens_word = np.array(
            [
                piece_id not in special and piece_texts[piece_id].startswith(" ")
                for piece_id in ids
            ]
        )

        pieces = {
            piece_texts[piece_id]: piece_id
            for piece_id in ids
            if piece_id not in special
        }
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("models whose pieces span several words are not supported")
        self.characters = {
            piece: piece_id for piece, piece_id in pieces.items() if len(piece) == 1
        }
        symbols = {
            character: self._symbol(character) for character in set("".join(pieces))
        } | pieces
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        # Pieces with equal scores share a rank. A trailing sentinel entry represents all pairs that cannot merge.
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )[1]
        self.pairs = pa.array(list(merges), pa.int64())
        self.no_pair = len(merges)
        self.merged, self.ranks = np.array([*merges.values(), -1]), np.append(
            ranks, self.size
        )
        bigrams = {
            symbols[left] << 32 | symbols[right]
            for piece in pieces
            for left, right in pairwise(piece)
        }
        self.neighbours = pa.array(sorted(bigrams), pa.int64())

    def _symbol(self, character: str) -> int:
        return self.characters.get(character, self.size + ord(character))

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(left << 32 | right, self.pairs)
            .fill_null(self.no_pair)
            .to_numpy()
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each word's merged symbols at their start positions, with -1 at all other positions.

        In each round, every word merges its lowest-ranked pair, taking the leftmost on a tie. The arrays are
        then compacted by dropping the right half of each merged pair and all words with no mergeable pair.
        """
        result = np.full(len(symbols), -1)
        positions = np.arange(len(symbols), dtype=np.int32)
        pairs = self._pair_numbers(symbols, np.roll(symbols, -1)).copy()
        pairs[lengths_to_offsets(lengths)[1:] - 1] = self.no_pair
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            min_keys = np.minimum.reduceat(
                self.ranks.take(pairs) << 32 | np.arange(len(pairs)), offsets[:-1]
            )
            can_merge = min_keys >> 32 < self.size
            merge_idx = min_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_idx], pairs[merge_idx] = (
                self.merged[pairs[merge_idx]],
                self.no_pair,
            )
            before = merge_idx[merge_idx > offsets[:-1][can_merge]] - 1
            after = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
            changed = np.r_[before, after]
            pairs[changed] = self._pair_numbers(
                symbols[changed], symbols[np.r_[before + 1, after + 2]]
            )
            is_active = np.repeat(can_merge, lengths)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]
            is_active[merge_idx + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            pairs = pairs[active]
            positions = positions[active]
            lengths = lengths[can_merge] - 1
        return result

    def _merge_from_heap(self, symbols: np.ndarray, lengths: np.ndarray) -> list[int]:
        """Apply the same merges in the same order as ``_merge_in_rounds``, using a heap to scale to long words."""
        pair_to_index = {
            pair: index for index, pair in enumerate(self.pairs.to_numpy().tolist())
        }
        symbols, ranks, merged, heap = (
            symbols.tolist(),
            self.ranks.tolist(),
            self.merged.tolist(),
            [],
        )
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        offsets = lengths_to_offsets(lengths).tolist()
        for start, end in pairwise(offsets):
            prev_pos[start] = next_pos[end - 1] = -1

        def get_pair(pos: int) -> int | None:
            exists = pos >= 0 and next_pos[pos] >= 0
            return (
                pair_to_index.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if exists
                else None
            )

        def push_pair(pos: int) -> None:
            if (pair := get_pair(pos)) is not None:
                heapq.heappush(heap, (ranks[pair], pos, pair))

        for pos in range(len(symbols)):
            push_pair(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if get_pair(pos) == pair:
                right = next_pos[pos]
                symbols[pos], symbols[right], next_pos[pos] = (
                    merged[pair],
                    -1,
                    next_pos[right],
                )
                if next_pos[pos] >= 0:
                    prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return symbols

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed ids of each word, using byte fallback for out-of-vocabulary characters."""
        offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        symbols = map_characters(
            code_points(joined(words).decode()), self._symbol
        ).astype(np.int64)
        # Split at character bigrams that occur in no piece, since no merge can cross them.
        # This keeps segments short for scripts written without spaces.
        is_start = ~pc.is_in(
            np.roll(symbols, 1) << 32 | symbols, self.neighbours
        ).to_numpy(zero_copy_only=False)
        is_start[offsets[:-1]] = True
        lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
        is_long = lengths > LONG_WORD_THRESHOLD
        for merge_fn, segment_mask in (
            (self._merge_in_rounds, ~is_long),
            (self._merge_from_heap, is_long),
        ):
            if segment_mask.any():
                symbol_mask = np.repeat(segment_mask, lengths)
                symbols[symbol_mask] = merge_fn(
                    symbols[symbol_mask], lengths[segment_mask]
                )

        merged = pa.array(symbols[symbols >= 0]).dictionary_encode()
        lookup = pa.array(
            [self._packed_ids(symbol) for symbol in merged.dictionary.to_pylist()],
            pa.large_binary(),
        )
        return gather_bytes(
            lookup, merged.indices, lengths_to_offsets(symbols >= 0)[offsets]
        )

    def _packed_ids(self, symbol: int) -> bytes:
        if symbol < self.size:
            return symbol.to_bytes(ID_TYPE.itemsize, "little")
        return self.byte_ids[list(chr(symbol - self.size).encode())].tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed ids of each text, including BOS and EOS. Each distinct word is encoded only once."""
        texts = [
            text
            and b" "
            + decode_utf8_lossy(text).replace(WORD_BOUNDARY_MARKER, " ").encode()
            for text in texts
        ]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(word_offsets, data).dictionary_encode()
        packed = gather_bytes(
            self._encode_words(words.dictionary),
            words.indices,
            np.searchsorted(word_offsets, text_offsets),
        )
        bos = self._packed_ids(self.begin_id)
        eos = self._packed_ids(self.end_id)
        return [bos + ids + eos for ids in packed.to_pylist()]

    def decode(self, packed: list[bytes]) -> list[str]:
        """Decode each sequence of packed ids to text, stripping the leading space added by encoding."""
        ids = np.frombuffer(b"".join(packed), ID_TYPE)
        offsets = lengths_to_offsets(
            [len(sequence) // ID_TYPE.itemsize for sequence in packed]
        )
        is_control = self.is_control.take(ids)
        non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_ids = np.append(ids, self.end_id)[
            non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ]
        # Split at control ids so that bytes on either side are not decoded as one character.
        part_offsets = np.union1d(offsets, np.flatnonzero(is_control))
        parts = [
            decode_utf8_lossy(part)
            for part in gather_bytes(self.surfaces, ids, part_offsets).to_pylist()
        ]
        texts = [
            "".join(parts[start:end])
            for start, end in pairwise(np.searchsorted(part_offsets, offsets))
        ]
        return [
            text[prefix_len:]
            for text, prefix_len in zip(texts, self.opens_word[first_ids].tolist())
        ]
