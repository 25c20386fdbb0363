"""Build enhanced suffix arrays over the words of a batch of texts, and find runs (maximal repetitions) with them.

The search follows Stoye and Gusfield (2002) in the array form of Abouelhoda, Kurtz and Ohlebusch (2004).
A square ``ww`` is *branching* if the next symbol differs from the first symbol of ``w``. Its two halves then
start suffixes that diverge in an LCP interval of depth ``|w|``, and it is the rightmost square of a run.
For n words, the worst case takes O(n) memory and O(n log^2 n) time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linernotes.llm.arrays import concat_ranges, run_starts
from linernotes.llm.batches import slice_by_size

MAX_CELLS_PER_STEP = 1 << 21
"""Limit on the number of symbols compared, or suffixes tested, in one array operation."""


class SuffixArray(NamedTuple):
    """The sorted suffix positions, the rank of each position, and the longest common prefix (LCP) array."""

    order: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray


def agreement(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the longest common extension of each pair of distinct positions, scanning backwards if ``step`` is -1."""
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = step * (lengths[active, None] + np.arange(width))
        left_symbols, right_symbols = (
            symbols.take(positions[active, None] + offsets, mode="clip")
            for positions in (left, right)
        )
        mismatches = left_symbols != right_symbols
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
        width = min(2 * width, 1 + MAX_CELLS_PER_STEP // (1 + len(active)))
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling. A suffix is excluded from later rounds once its prefix is unique."""
    size = len(symbols)
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    keys, depth = symbols, 1
    while len(slots):
        key_order = np.argsort(keys)
        starts = order[slots] = order[slots][key_order]
        is_group_start = run_starts(keys[key_order])
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        slots, starts = slots[is_tied], starts[is_tied]
        keys = ranks[starts] * size + ranks[starts + depth]
        depth = 2 * depth
    return order, ranks


def build_enhanced_suffix_array(symbols: np.ndarray) -> SuffixArray:
    """Build the suffix, rank and LCP arrays of a sequence whose first and last symbols are unique sentinels.

    If a suffix and its predecessor are preceded by the same symbol, their LCP is one less than that of the
    two suffixes starting at that symbol. Only the remaining, irreducible, values require comparisons.
    """
    order, ranks = _sort_suffixes(symbols)
    starts = np.arange(len(symbols))
    predecessors = order[ranks - 1]
    irreducible = np.flatnonzero(symbols[starts - 1] != symbols[predecessors - 1])
    match_ends = starts.copy()
    match_ends[irreducible] += agreement(
        symbols, irreducible, predecessors[irreducible]
    )
    return SuffixArray(
        order, ranks, (np.maximum.accumulate(match_ends) - starts)[order]
    )


def _find_previous_smaller(
    values: np.ndarray, positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each position, return the nearest earlier one with a value below its threshold.

    The first value must be below every threshold. Queries that the adjacent value does not resolve
    recurse on the pairwise minima, a sequence half as long.
    """
    result = positions - 1
    unresolved = np.flatnonzero(values[result] >= thresholds)
    if len(unresolved):
        minima = np.minimum.reduceat(values, np.arange(0, len(values), 2))
        pair_ends = (
            2
            * _find_previous_smaller(
                minima, positions[unresolved] // 2, thresholds[unresolved]
            )
            + 1
        )
        result[unresolved] = pair_ends - (values[pair_ends] >= thresholds[unresolved])
    return result


def branching_squares(
    suffix_array: SuffixArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and half lengths of all branching squares, in batches.

    Each positive LCP value is the boundary between one child of an LCP interval and the children before it.
    Only suffixes on the smaller side are tested, by checking whether the suffix ``depth`` positions ahead
    or behind has a rank on the other side.
    """
    lcp = np.append(suffix_array.lcp, 0)
    middle = np.flatnonzero(lcp)
    depths = lcp[middle]
    low = _find_previous_smaller(lcp, middle, depths)
    high = len(suffix_array.lcp) - _find_previous_smaller(
        lcp[::-1], len(suffix_array.lcp) - middle, depths + 1
    )
    is_left_smaller = middle - low <= high - middle
    smaller_start = np.where(is_left_smaller, low, middle)
    smaller_size = np.minimum(middle - low, high - middle)
    larger_start = np.where(is_left_smaller, middle, low)
    larger_end = np.where(is_left_smaller, high, middle)
    for chunk in slice_by_size(smaller_size, MAX_CELLS_PER_STEP):
        starts = suffix_array.order[
            concat_ranges(smaller_start[chunk], smaller_size[chunk])
        ]
        depth, rank_start, rank_end = (
            np.repeat(column[chunk], smaller_size[chunk])
            for column in (depths, larger_start, larger_end)
        )
        for shifted_starts in (starts + depth, starts - depth):
            ranks = suffix_array.ranks.take(shifted_starts, mode="clip")
            is_square = (rank_start <= ranks) & (ranks < rank_end)
            yield np.minimum(starts, shifted_starts)[is_square], depth[is_square]


def runs(symbols: np.ndarray) -> np.ndarray:
    """Return three rows, the start, length and smallest period of every maximal repetition of at least two periods.

    Each branching square is rotated left for as long as it remains a square. Longer squares that end at the same
    position and lie within that run only repeat its period, so they are merged into it without being rotated.
    """
    square_batches = [
        np.stack(squares)
        for squares in branching_squares(build_enhanced_suffix_array(symbols))
    ]
    starts, periods = np.concatenate(
        [np.empty((2, 0), np.int64), *square_batches], axis=1
    )
    end_order = np.lexsort((periods, starts + 2 * periods))
    starts = starts[end_order]
    periods = periods[end_order]
    run_batches = [np.empty((3, 0), np.int64)]
    while len(starts):
        is_shortest = run_starts(starts + 2 * periods)
        square_start = starts[is_shortest]
        period = periods[is_shortest]
        rotations = agreement(
            symbols, square_start - 1, square_start + period - 1, step=-1
        )
        run_batches.append(
            np.stack([square_start - rotations, rotations + 2 * period, period])
        )
        starts_before_run = (
            starts < (square_start - rotations)[np.cumsum(is_shortest) - 1]
        )
        starts = starts[starts_before_run]
        periods = periods[starts_before_run]
    all_runs = np.concatenate(run_batches, axis=1)
    return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]
