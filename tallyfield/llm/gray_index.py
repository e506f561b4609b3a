"""Tree index over Gray-ordered 64-bit codes for finding pairs within a given Hamming distance.

Adjacent codes in Gray order share most of their bits. Each node stores the bits common to all codes in its subtree
that no ancestor already stores. A search accumulates the distance as it descends and prunes a subtree as soon as the
threshold is exceeded (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyfield.llm.batches import lengths_to_offsets

FAN_OUT = 4
SEARCH_BATCH = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary (Gray code) sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class TreeLevel(NamedTuple):
    """The nodes at one tree depth: each node's first leaf index, mask of stored bits, and values of those bits."""

    first_leaf: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray


class GrayIndex:
    """Index with one tree per cell; ``codes`` holds the sorted leaves. Codes in different cells are never compared."""

    def __init__(self, cells: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), cells))
        self.codes = codes = codes[order]
        _, cell_starts, self.root = np.unique(
            cells[order], return_index=True, return_inverse=True
        )
        offset_in_cell = np.arange(len(codes)) - cell_starts[self.root]
        spans = [1]
        while spans[-1] <= offset_in_cell.max():
            spans.append(spans[-1] * FAN_OUT)
        self.levels = []
        ancestor_mask = np.zeros_like(codes)
        for span in reversed(spans):
            first_leaf = np.flatnonzero(offset_in_cell % span == 0)
            common_mask = ~(
                np.bitwise_or.reduceat(codes, first_leaf)
                ^ np.bitwise_and.reduceat(codes, first_leaf)
            )
            mask = common_mask & ~ancestor_mask[first_leaf]
            self.levels.append(TreeLevel(first_leaf, mask, codes[first_leaf] & mask))
            ancestor_mask = np.repeat(
                common_mask, np.diff(first_leaf, append=len(codes))
            )
        self.first_child = [
            np.searchsorted(
                child_level.first_leaf, np.append(level.first_leaf, len(codes))
            )
            for level, child_level in pairwise(self.levels)
        ]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (leaf, earlier leaf) index pairs in the same cell and within ``max_distance``."""
        stack = [
            (
                0,
                np.arange(len(self.codes)),
                self.root,
                np.zeros(len(self.codes), np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > SEARCH_BATCH:
                stack.append((depth, *(column[SEARCH_BATCH:] for column in frontier)))
            leaf, node, distance = (column[:SEARCH_BATCH] for column in frontier)
            level = self.levels[depth]
            distance = distance + np.bitwise_count(
                (self.codes[leaf] & level.mask[node]) ^ level.pattern[node]
            )
            is_candidate = (distance <= max_distance) & (level.first_leaf[node] < leaf)
            leaf = leaf[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if depth == len(self.first_child):
                yield leaf, node
            elif len(leaf):
                start = self.first_child[depth][node]
                end = self.first_child[depth][node + 1]
                parent_idx = np.repeat(np.arange(len(leaf)), end - start)
                child = (
                    start[parent_idx]
                    + np.arange(len(parent_idx))
                    - lengths_to_offsets(end - start)[parent_idx]
                )
                stack.append((depth + 1, leaf[parent_idx], child, distance[parent_idx]))
