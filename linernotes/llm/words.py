"""Find and fingerprint the words of many UTF-8 texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim

from linernotes.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    list_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)

WHITE_SPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start: int, length: int>>"
"""The type of runs of words within one text. Words are counted from 0."""

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalize_word_spacing(text: Column | str) -> Column:
    """The words of a text joined by one space each. Null has none."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\x09-\x0D]", " "))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_fingerprints(prints: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of every ``size`` consecutive fingerprints, by repeated doubling."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        prints = mix64(prints[:-step] * 0x9E3779B97F4A7C15 + prints[step:])
        covered += step
    return prints


class TokenizedTexts:
    """The maximal runs of bytes other than ``separators``, which must include the line feed.

    ``data`` holds the texts, each followed by a line feed, and ``text_bounds`` their places in it. Words
    are numbered through all texts: ``starts`` and ``ends`` are their places, ``bounds`` their numbers by text.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        self.separators = separators
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.text_bounds = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        between = self.flag_bytes(separators)
        edges = np.flatnonzero(between[1:] != between[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def flag_bytes(self, members: Iterable[int]) -> np.ndarray:
        """Which bytes of ``data`` are among the given ones."""
        table = bytearray(256)
        for member in members:
            table[member] = 1
        return np.frombuffer(self.data.translate(table), bool)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The number of the text that holds each of the given words."""
        return np.searchsorted(self.bounds, words, "right") - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        return to_binary_array(
            lengths_to_offsets(self.ends - self.starts),
            self.data.translate(None, self.separators),
        )

    def fingerprints(self, key: int = 0) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time. Whoever knows ``key`` can make two collide."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prints = mix64(
            (eights[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")) ^ key
        ) + lengths.view(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        further = (lengths[longer] - 1) >> 3
        word = np.repeat(longer, further)
        skipped = 8 * concat_ranges(1, further)
        parts = eights[self.starts[word] + skipped] & _LOW_BYTE_MASKS.take(
            lengths[word] - skipped, mode="clip"
        )
        np.add.at(prints, word, mix64(mix64(parts ^ key) + skipped.view(np.uint64)))
        return prints

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every ``size`` consecutive words of one text, and the bounds of those by text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def read_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends, numbered through all texts, of a column of type ``SPANS``. Null has no spans."""
        offsets, lengths = (column.to_numpy() for column in spans.flatten().flatten())
        starts = self.bounds[segment_ids(list_offsets(spans))] + offsets
        return starts, starts + lengths

    def merge_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join the runs of words that overlap or touch within a text, and put them in order."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        reach = np.maximum.accumulate(ends[order])
        opens = run_starts(self.text_of(starts))
        opens[1:] |= starts[1:] > reach[:-1]
        return starts[opens], reach[np.roll(opens, -1)]

    def report_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Per text, the number of words in merged spans, and those spans as a column of type ``SPANS``."""
        bounds = np.searchsorted(starts, self.bounds)
        columns = [
            pa.array(values, pa.int32())
            for values in (starts - self.bounds[segment_ids(bounds)], ends - starts)
        ]
        spans = to_list_array(
            bounds, pa.StructArray.from_arrays(columns, ["start", "length"])
        )
        return np.diff(lengths_to_offsets(ends - starts)[bounds]), spans
