"""Bin packing on a histogram of lengths: dominance reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so a plan consists of patterns and their bin counts.
Plan size and running time depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout shared by ``bins`` bins. ``items`` holds (length, count) pairs in packing order."""

    items: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that hold exactly the given number of items of each length."""
    if not all(1 <= length <= capacity for length in length_counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(length_counts)] = list(length_counts.values())
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Apply the Martello-Toth reduction and return the fixed patterns and remaining item counts.

    ``counts[length]`` is the number of items of that length, and the last index is the capacity.
    Set A dominates set B if B can be partitioned into subsets that each fit in place of a distinct
    item of A. If a set containing an item dominates every feasible set containing that item, some
    optimal packing uses it as a bin. Removing items preserves dominance, so each dominant set is
    repeated as many times as the remaining counts allow.
    """
    counts, fixed_patterns, prev_n_fixed = counts.copy(), [], -1
    while len(fixed_patterns) > prev_n_fixed:
        prev_n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (dominant := _dominant_set(counts, length)):
                items = tuple(Counter(dominant).items())
                n_bins = min(
                    int(counts[size]) // n_per_bin for size, n_per_bin in items
                )
                for size, n_per_bin in items:
                    counts[size] -= n_per_bin * n_bins
                fixed_patterns.append(Pattern(items, n_bins))
    return fixed_patterns, counts


def _dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...]:
    """Return up to three lengths that dominate every bin with an item of ``length``, or ``()``."""
    residual = len(counts) - 1 - length
    other_counts = counts[: residual + 1].copy()
    other_counts[length : length + 1] -= 1
    # Candidate sets have at most three items, so three copies of each length are enough.
    candidates = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if largest == residual or len(candidates) == 1 or candidates[:2].sum() > residual:
        return length, largest
    if len(candidates) > 2 and candidates[:3].sum() <= residual:
        return ()

    # At most two more items fit. Pair each candidate with the longest later one that still fits.
    pair_indices = np.searchsorted(candidates, residual - candidates, "right") - 1
    has_pair = pair_indices > np.arange(len(candidates))
    shorter = candidates[has_pair]
    longer = candidates[pair_indices[has_pair]]
    undominated = shorter[shorter + longer > largest]
    if not len(undominated):
        return length, largest
    second = int(undominated.max())
    return (length, largest, second) if largest + second <= residual else ()


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Pack each item, longest first, into the fullest bin it fits in, or open a new bin."""
    capacity = len(counts) - 1
    patterns_by_residual: dict[int, list[Pattern]] = defaultdict(list)
    residuals: list[int] = []

    def add_pattern(pattern: Pattern, residual: int) -> None:
        patterns_by_residual[residual].append(pattern)
        insort(residuals, residual)

    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            best_fit_index = bisect_left(residuals, length)
            residual = (
                residuals.pop(best_fit_index)
                if best_fit_index < len(residuals)
                else capacity
            )
            best_fit = (
                patterns_by_residual[residual].pop()
                if residual < capacity
                else Pattern((), n_remaining)
            )
            # Once a bin receives an item, it stays the best fit until no more of that length fit.
            n_per_bin = min(residual // length, n_remaining)
            n_bins = min(best_fit.bins, n_remaining // n_per_bin)
            add_pattern(
                Pattern((*best_fit.items, (length, n_per_bin)), n_bins),
                residual - n_per_bin * length,
            )
            if best_fit.items and best_fit.bins > n_bins:
                add_pattern(Pattern(best_fit.items, best_fit.bins - n_bins), residual)
            n_remaining -= n_per_bin * n_bins
    return [
        pattern
        for residual in sorted(patterns_by_residual)
        for pattern in patterns_by_residual[residual]
    ]
