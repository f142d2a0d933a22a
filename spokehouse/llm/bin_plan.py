"""Bin packing on a histogram of lengths, whose size is bounded by the capacity regardless of the item count.

The reduction procedure of Martello and Toth (1990) first fixes bins of up to three items that dominate every other
feasible bin for their longest item. Some optimal packing contains those bins. Best fit decreasing packs the rest.
Both steps process items of equal length, and bins with identical contents, in bulk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """Equal-length items in ``bins`` consecutive bins, each holding ``per_bin`` contiguous items from ``offset``."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Assign all items to bins, given the item count per length from 1 to ``capacity``. Bin indices are zero-based."""
    fixed_bins, remaining_histogram = reduce_by_dominance(histogram, capacity)
    runs, next_bin = [], 0
    for lengths, num_bins in fixed_bins:
        runs += [
            PlacementRun(length, next_bin, num_bins, 1, sum(lengths[:index]))
            for index, length in enumerate(lengths)
        ]
        next_bin += num_bins
    return runs + best_fit_decreasing(remaining_histogram, capacity, next_bin)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Return the dominating bins as ``(lengths, num_bins)`` pairs, and the histogram of the remaining items.

    Removing items only eliminates alternatives, so a dominating bin can be repeated until its items run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a length of {length} does not fit between 1 and {capacity}"
            )
        counts[length] = count

    fixed_bins, previous_num_fixed = [], -1
    while previous_num_fixed < len(fixed_bins):
        previous_num_fixed = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                lengths := _find_dominating_bin(length, counts, capacity)
            ):
                num_bins = min(
                    int(counts[item_length]) // lengths.count(item_length)
                    for item_length in lengths
                )
                np.subtract.at(counts, list(lengths), num_bins)
                fixed_bins.append((lengths, num_bins))
    return fixed_bins, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominating_bin(
    length: int, counts: np.ndarray, capacity: int
) -> tuple[int, ...] | None:
    """Return a bin of up to three items that dominates all other bins for this item, or None if none is found."""
    free_space = capacity - length
    candidate_counts = counts[: free_space + 1].copy()
    candidate_counts[length : length + 1] -= 1
    candidate_lengths = np.flatnonzero(candidate_counts)
    if not len(candidate_lengths):
        return (length,)
    largest = int(candidate_lengths[-1])
    if largest == free_space:
        return length, largest

    # The checks below need at most three items of each length.
    items = np.repeat(
        candidate_lengths, np.minimum(candidate_counts[candidate_lengths], 3)
    )
    max_extra_items = np.count_nonzero(np.cumsum(items[:3]) <= free_space)
    if max_extra_items == 1:
        return length, largest
    if max_extra_items == 3:
        return None

    # Pair each item with the largest preceding item that still fits. These pairs dominate all other pairs.
    pair_indices = (
        np.minimum(
            items.searchsorted(free_space - items, side="right"), np.arange(len(items))
        )
        - 1
    )
    longer = items[pair_indices >= 0]
    shorter = items[pair_indices[pair_indices >= 0]]
    exceeds_largest = longer + shorter > largest
    if not exceeds_largest.any():
        return length, largest
    if longer[-1] == largest and shorter[exceeds_largest].max() <= shorter[-1]:
        return length, largest, int(shorter[-1])
    return None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, first_bin: int = 0
) -> list[PlacementRun]:
    """Assign each item, longest first, to the fullest bin it fits in, opening a new bin only if it fits in none."""
    empty_bin_range = (first_bin, sum(histogram.values()))
    ranges_by_free_space: dict[int, list[tuple[int, int]]] = defaultdict(
        list, {capacity: [empty_bin_range]}
    )
    runs = []
    for length in sorted(histogram, reverse=True):
        remaining_items = histogram[length]
        free_space = length
        while remaining_items:
            while not ranges_by_free_space.get(free_space):
                free_space += 1
            start_bin, available_bins = ranges_by_free_space[free_space].pop()
            # After receiving an item, a bin remains the best fit until it has no space for another.
            per_bin = min(free_space // length, remaining_items)
            num_bins = min(available_bins, remaining_items // per_bin)
            runs.append(
                PlacementRun(
                    length, start_bin, num_bins, per_bin, capacity - free_space
                )
            )
            remaining_items -= num_bins * per_bin
            ranges_by_free_space[free_space - per_bin * length].append(
                (start_bin, num_bins)
            )
            if num_bins < available_bins:
                ranges_by_free_space[free_space].append(
                    (start_bin + num_bins, available_bins - num_bins)
                )
    return runs
