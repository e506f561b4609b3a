"""Bin packing for one bounded group of lengths: best-fit decreasing, then local search to reduce the bin count.

The search swaps items between two underfull bins whenever that increases the sum of squared bin loads. This moves
tokens from lighter bins to heavier ones, until a light bin is empty and can be dropped (Falkenauer, 1996).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin with enough space, and return each item's bin index."""
    assignments = np.empty(len(lengths), np.int64)
    n_bins = 0
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if (index := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return assignments


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    counts = np.bincount(lengths, minlength=capacity + 2)
    suffix_counts, suffix_totals = (
        np.cumsum(values[::-1])[::-1]
        for values in (counts, counts * np.arange(len(counts)))
    )
    small_thresholds = np.arange(capacity // 2 + 1)
    large_thresholds = capacity - small_thresholds + 1
    volume_bounds = suffix_counts[large_thresholds] + np.ceil(
        (suffix_totals[small_thresholds] - suffix_totals[large_thresholds]) / capacity
    )
    return int(max(volume_bounds.max(), suffix_counts[capacity // 2 + 1]))


class SwapSearch:
    """Local search that improves an initial item-to-bin assignment by swapping items."""

    def __init__(self, lengths: np.ndarray, assignments: np.ndarray, capacity: int):
        self.capacity = capacity
        self.bound = bin_count_lower_bound(lengths, capacity)
        self.n_pieces = len(lengths)
        self.fill = np.bincount(assignments, lengths).astype(np.int64)
        # Add a zero-length dummy item to each bin, so a plain move can be treated as a swap with the dummy.
        self.lengths = np.append(lengths, np.zeros(len(self.fill), np.int64))
        self.bin_of = np.append(assignments, np.arange(len(self.fill)))

    def run(self) -> np.ndarray:
        """Swap items out of each underfull bin, lightest first, until no swap helps or the lower bound is reached.

        Every swap increases the sum of squared bin loads, so the search is guaranteed to terminate.
        """
        improved = True
        while improved:
            underfull = (self.fill > 0) & (self.fill < self.capacity)
            candidates = np.flatnonzero(underfull[self.bin_of])
            improved = False
            for source_bin in np.flatnonzero(underfull)[
                np.argsort(self.fill[underfull], kind="stable")
            ]:
                while np.count_nonzero(self.fill) > self.bound and self._exchange(
                    source_bin, candidates
                ):
                    improved = True
        return self.bin_of[: self.n_pieces]

    def _offers(self, items: np.ndarray) -> dict[int, Sequence[int]]:
        """Map each total length achievable with one or two of ``items`` to an item or pair with that length."""
        items_by_length = defaultdict(list)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            items_by_length[length].append(item)
        representatives = [
            (length, item)
            for length, group in items_by_length.items()
            for item in group[:2]
        ]
        pairs = {
            a + b: [first, second]
            for (a, first), (b, second) in combinations(representatives, 2)
        }
        return pairs | {length: [item] for length, item in representatives}

    def _exchange(self, source_bin: int, candidates: np.ndarray) -> bool:
        """Swap one or two items in ``source_bin`` for the highest-gain candidate; return False if none improves."""
        source_load = self.fill[source_bin]
        if not 0 < source_load < self.capacity:
            return False
        candidate_bins = self.bin_of[candidates]
        subsets_by_size = self._offers(
            candidates[(candidate_bins == source_bin) & (candidates < self.n_pieces)]
        )
        sizes = np.array(sorted(subsets_by_size))
        target_loads = self.fill[candidate_bins]
        incoming_sizes = self.lengths[candidates]
        # The gain is convex in the tokens moved, so only the largest and smallest feasible subsets need checking.
        cumulative_counts = np.cumsum(np.bincount(sizes, minlength=self.capacity + 1))
        largest_index = (
            cumulative_counts[incoming_sizes + self.capacity - target_loads] - 1
        )
        smallest_index = cumulative_counts[
            np.maximum(incoming_sizes - (self.capacity - source_load) - 1, 0)
        ]
        outgoing_sizes = sizes.take(
            np.stack([largest_index, smallest_index]), mode="clip"
        )
        delta = outgoing_sizes - incoming_sizes
        feasible = (
            (candidate_bins != source_bin)
            & (target_loads + delta <= self.capacity)
            & (source_load - delta <= self.capacity)
        )
        gain = feasible * delta * (target_loads + delta - source_load)
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= 0:
            return False
        incoming_item = candidates[best[1]]
        target_bin = candidate_bins[best[1]]
        self.bin_of[subsets_by_size[outgoing_sizes[best]]] = target_bin
        if incoming_item < self.n_pieces:
            self.bin_of[incoming_item] = source_bin
        self.fill[[source_bin, target_bin]] += (-delta[best], delta[best])
        return True


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items into bins and return each item's bin index. Lengths must be between 1 and ``capacity``."""
    return SwapSearch(lengths, best_fit_decreasing(lengths, capacity), capacity).run()
