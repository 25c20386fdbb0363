"""Character n-gram hashing and interpolated Kneser-Ney smoothing, backed by sorted arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from linernotes.llm.arrays import (
    lengths_to_offsets,
    code_points,
    map_characters,
    run_starts,
)

ORDER = 4
BITS_PER_SYMBOL = 15
"""Bits per hashed letter. An n-gram hash is the bitwise concatenation of its letter hashes.

Right-shifting a hash therefore gives the hash of its context, and masking gives that of the next lower order.
"""

ALPHABET_SIZE = 1 << BITS_PER_SYMBOL


def _symbol(character: str) -> int:
    """Hash letters and combining marks case-insensitively. All other characters map to 0, the word separator."""
    is_letter = unicodedata.category(character)[0] in "LM"
    return 1 + ord(character.lower()[0]) % (ALPHABET_SIZE - 1) if is_letter else 0


def hash_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams ending at each letter and word end, and each text's offsets into them."""
    padded = [" " * (ORDER - 1) + text.decode(errors="replace") + " " for text in texts]
    symbols = map_characters(code_points("".join(padded)), _symbol)
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    is_target = symbols > 0
    is_target[1:] |= symbols[:-1] > 0
    keep_mask = is_target.copy()
    keep_mask[starts[:, None] + np.arange(ORDER - 1)] = True
    symbols = symbols[keep_mask].astype(np.int64)
    hashes = symbols.copy()
    for lag in range(1, ORDER):
        hashes[lag:] |= symbols[:-lag] << lag * BITS_PER_SYMBOL
    return hashes[is_target[keep_mask]], lengths_to_offsets(
        np.add.reduceat(is_target, starts)
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up ``wanted`` in the sorted ``keys`` and return the matching values, or 0 for missing keys."""
    indices = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return values[..., indices] * (keys[indices] == wanted)


class NgramTable:
    """N-gram counts for one order and language, sorted by hash so that n-grams sharing a context are contiguous."""

    def __init__(
        self, order: int, hashes: np.ndarray, counts: np.ndarray, discount: float
    ):
        sort_indices = np.argsort(hashes)
        self.order = order
        self.hashes = hashes[sort_indices]
        self.counts = counts[sort_indices]
        self.discount = discount
        starts = np.flatnonzero(run_starts(self.hashes >> BITS_PER_SYMBOL))
        self.contexts = self.hashes[starts] >> BITS_PER_SYMBOL
        self.totals_and_kinds = np.stack(
            [np.add.reduceat(self.counts, starts), np.diff(starts, append=len(hashes))]
        )

    def interpolate(
        self, full_hashes: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Discount this order's counts and redistribute the freed mass according to the lower-order probabilities."""
        hashes = full_hashes & ((1 << self.order * BITS_PER_SYMBOL) - 1)
        counts = _lookup_sorted(self.hashes, self.counts, hashes)
        totals, distinct_counts = _lookup_sorted(
            self.contexts, self.totals_and_kinds, hashes >> BITS_PER_SYMBOL
        )
        mass = (
            np.maximum(counts - self.discount, 0)
            + self.discount * distinct_counts * lower_order_probs
        )
        return np.where(totals > 0, mass / np.maximum(totals, 1), lower_order_probs)


def surprisal(tables: Sequence[NgramTable], hashes: np.ndarray) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last symbol, given one language's tables, lowest order first."""
    probabilities = np.full(len(hashes), 1 / ALPHABET_SIZE)
    for table in tables:
        probabilities = table.interpolate(hashes, probabilities)
    return -np.log2(probabilities)
