"""Compute shingle sets and MinHash signatures for batches of texts."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from linernotes.llm.arrays import lengths_to_offsets, run_starts
from linernotes.llm.words import TokenizedTexts, mix64, window_fingerprints

NUM_PERMUTATIONS = 64
_MULTIPLIERS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit fingerprints of each text's ``size``-word shingles, and per-text offsets.

    ASCII letters are lowercased. A text shorter than ``size`` words yields one shingle, and a blank text yields none.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    # Zero-pad short texts to the length of one full shingle.
    pad_lengths = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    padded = np.insert(
        words.fingerprints(), np.repeat(words.bounds[1:], pad_lengths), 0
    )
    fingerprints, bounds = (
        window_fingerprints(padded, size),
        lengths_to_offsets(words.counts + pad_lengths).tolist(),
    )
    sorted_shingles = [
        np.sort(fingerprints[start : max(start, end - size + 1)])
        for start, end in zip(bounds, bounds[1:])
    ]
    shingles, bounds = np.concatenate(sorted_shingles), lengths_to_offsets(
        [len(text_shingles) for text_shingles in sorted_shingles]
    )
    is_first = run_starts(shingles)
    is_first[bounds[bounds < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[bounds]


def exact_shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the shingle set as word tuples. Fingerprints only identify candidates, since collisions can be crafted."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return one row of *tokens* per non-empty set. A token is a minimum hash with its permutation index in the low bits."""
    min_hashes = np.empty((NUM_PERMUTATIONS, len(starts)), np.uint64)
    hashes = np.empty_like(shingles)
    for row, multiplier in zip(min_hashes, _MULTIPLIERS):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=hashes), starts, out=row
        )
    return (
        min_hashes.T * NUM_PERMUTATIONS + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
    ).view(np.int64)


def match_threshold(similarity: float, miss_rate: float) -> int:
    """Return the most token matches that can be required with a false negative rate within ``miss_rate`` at this Jaccard similarity."""
    probabilities = (
        math.comb(NUM_PERMUTATIONS, n_matches)
        * similarity**n_matches
        * (1 - similarity) ** (NUM_PERMUTATIONS - n_matches)
        for n_matches in range(NUM_PERMUTATIONS)
    )
    return max(
        1,
        sum(
            cumulative_probability <= miss_rate
            for cumulative_probability in accumulate(probabilities)
        ),
    )
