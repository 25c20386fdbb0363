"""Wu-Manber (1994) multi-pattern search for equal-length patterns over sequences of integer symbols."""

from __future__ import annotations

import numpy as np

from linernotes.llm.arrays import concat_ranges

BLOCK_SIZE = 3
LANE_SIZE = 128
"""Positions per lane. The input is split into lanes whose cursors all advance in one vectorised numpy step."""


def _hash_preceding_symbols(
    symbols: np.ndarray, ends: np.ndarray, count: int, bits: int
) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, count + 1):
        hashes = (
            hashes + symbols[ends - offset].astype(np.uint64)
        ) * 0x9E3779B97F4A7C15
    return (hashes >> (64 - bits)).view(np.int64)


class WuManber:
    """Matcher holding the shift table and hash buckets for ``patterns``, a matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_SIZE, self.length)
        self.bits = min(24, (64 * len(patterns)).bit_length())
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        symbols = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hash(symbols, ends - shift)] = shift
        keys = self._bucket_key(symbols, ends)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the shift table index of the block immediately before each position in ``ends``."""
        return _hash_preceding_symbols(symbols, ends, self.block, self.bits)

    def _bucket_key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build a sort key from the last block's hash, then the full pattern's, as thousands may share a suffix."""
        low_bits = 63 - self.bits
        return self._block_hash(symbols, ends) << low_bits | _hash_preceding_symbols(
            symbols, ends, self.length, low_bits
        )

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length, len(symbols) + 1, LANE_SIZE)
        lane_ends = np.minimum(cursors + LANE_SIZE, len(symbols) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hash(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        ends = self._stops(symbols)
        keys = self._bucket_key(symbols, ends)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        starts = np.repeat(ends - self.length, bucket_sizes)
        pattern_indices = self.by_bucket[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            is_match = (
                symbols[starts + offset] == self.patterns[pattern_indices, offset]
            )
            starts = starts[is_match]
            pattern_indices = pattern_indices[is_match]
        return starts, pattern_indices
