"""Regression trees over binned features: the arithmetic that boosting runs inside its tasks.

A tree is an array of nodes in the order in which they were made: the k-th split makes nodes 2k − 1 and 2k. A row
goes to the node after ``left`` if its bin of ``feature`` is at least ``cut``, else to ``left``. A leaf points to
itself with a cut that no bin reaches.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# ``rows`` counts all training rows of a leaf. The last three fields sum the sampled rows that a node was fitted to.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("feature", "cut", "left", "depth")]
    + [
        (name, "f8")
        for name in ("gain", "value", "rows", "gradient", "hessian", "sampled")
    ]
)
NO_CUT = 256
MIN_HESSIAN = 1e-3
MIN_GAIN = 1e-9

# So many histogram cells, or pairs of tree and row, are worked on at a time, so that they stay in the CPU's cache.
CELL_BATCH_SIZE = 2**14

# Gradient, hessian and rows, each by slot and by the bins of one feature after another. A cell sums its feature's bins
# up to its own, which is the lower side of a split there. Every node that a pass examines has one slot.
Histogram = np.ndarray


@dataclass(frozen=True)
class TreeSettings:
    """How trees are grown and added up.

    A tree always splits the leaf that gains most, at any depth up to ``max_depth``, until it has ``max_leaves``.
    Each tree sees ``feature_share`` of the features and ``row_share`` of the rows, the latter drawn anew
    every ``resample_every`` trees (0: all rows). ``l1`` and ``l2`` penalise leaf values. With a ``patience``,
    boosting stops after that many trees without a new lowest held-out deviance and keeps the best ones.
    Splits are sought between at most ``max_bins`` quantile bins of each feature.
    """

    learning_rate: float = 0.1
    max_depth: int = 5
    max_leaves: int = 31
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    row_share: float = 1.0
    resample_every: int = 1
    l1: float = 1e-8
    l2: float = 1.0
    min_gain: float = 0.0
    max_trees: int = 300
    patience: int | None = None
    seed: int = 42
    max_bins: int = 255

    def __post_init__(self) -> None:
        if self.max_trees < 1 or self.learning_rate <= 0:
            raise ValueError(
                "boosting needs at least one tree and a positive learning rate"
            )
        if self.max_leaves < 2 or self.max_depth < 1:
            raise ValueError("a tree must be allowed at least one split")
        if not 2 <= self.max_bins < NO_CUT:
            raise ValueError(f"max_bins must be from 2 to {NO_CUT - 1}")

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - np.minimum(np.maximum(gradient, -self.l1), self.l1)

    def newton_step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """The penalised step of leaves with these sums."""
        return self._shrunk(gradient) / (np.maximum(hessian, MIN_HESSIAN) + self.l2)

    def score(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """How much that step lowers the loss; a split gains its children's scores less its own."""
        score = np.abs(gradient)
        weight = hessian.clip(MIN_HESSIAN, np.inf)
        score -= self.l1
        score.clip(0.0, np.inf, out=score)
        score *= score
        weight += self.l2
        score /= weight
        return score


def route_to_leaves(
    splits: np.ndarray,
    bins: np.ndarray,
    node: np.ndarray | None = None,
    n_known: int = 1,
) -> np.ndarray:
    """The leaf of each row of ``bins``, going on from its ``node`` when the tree had ``n_known`` nodes, or the root.

    ``splits`` has three rows: the feature, cut and left child of every node. Each split compares a whole column of
    bytes, which is many times faster than looking up another feature for every row.
    """
    kind = np.min_scalar_type(splits.shape[1]).type
    node = np.zeros(len(bins), kind) if node is None else node.astype(kind)
    for parent, (feature, cut, left) in enumerate(splits.T.tolist()):
        if cut != NO_CUT and left >= n_known:
            step = (bins[:, feature] >= cut).view(np.uint8) + kind(left - parent)
            step *= (node == parent).view(np.uint8)
            node += step
    return node


def get_split_arrays(tree: np.ndarray) -> np.ndarray:
    """What :func:`route` needs of a tree."""
    return np.array([tree[field] for field in ("feature", "cut", "left")])


def predict_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``bins`` reaches."""
    return route_to_leaves(get_split_arrays(tree), bins)


def leaf_values(trees: Sequence[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """For each tree, the value of the leaf that each row of ``bins`` reaches.

    All trees descend a level at a time, which for the few rows of a scoring batch beats a step per split.
    """
    sizes = np.array([len(tree) for tree in trees])
    roots = sizes.cumsum() - sizes
    feature, cut, left, depth, value = (
        np.concatenate([tree[field] for tree in trees])
        for field in ("feature", "cut", "left", "depth", "value")
    )
    starts = feature.astype(np.intp) * len(bins)
    left = left + roots.repeat(sizes)
    cells = bins.T.ravel()
    last_left = (cut - 1).astype(np.uint8)
    rows = np.arange(len(bins))
    node = roots[:, None].repeat(len(bins), axis=1)
    for _ in range(depth[cut != NO_CUT].max(initial=-1) + 1):
        own = cells.take(starts.take(node, mode="clip") + rows, mode="clip")
        node = left.take(node, mode="clip") + (own > last_left.take(node, mode="clip"))
    return value.take(node, mode="clip")


def build_histogram(
    slots: np.ndarray,
    n_slots: int,
    columns: Iterable[np.ndarray],
    stats: tuple[np.ndarray, ...],
    sizes: np.ndarray,
) -> Histogram:
    """The histogram of the rows' gradient, hessian and number. ``columns`` has each feature's bins, of ``sizes``."""
    width = int(sizes.sum())
    starts = sizes.cumsum() - sizes
    # As the parts of a complex number, gradient and hessian are summed in one go.
    # The numbers are copied too: ``add.at`` is many times slower on an array whose type came out of a pickle.
    pairs = np.empty(len(slots), complex)
    n_rows = np.empty(len(slots))
    pairs.real, pairs.imag, n_rows[:] = stats
    sums = np.zeros((n_slots, width), complex)
    counts = np.zeros((n_slots, width))
    first_cells = slots * width
    cells = np.empty(len(slots), np.intp)
    for column, start in zip(columns, starts.tolist(), strict=True):
        np.add(first_cells, column, out=cells)
        np.add.at(sums.ravel()[start:], cells, pairs)
        np.add.at(counts.ravel()[start:], cells, n_rows)
    # Every feature's bins add up to the node's totals, so one running sum serves them all.
    for own in (sums, counts):
        own[:, starts[1:]] -= own[:, : sizes[0]].sum(axis=1, keepdims=True)
        own.cumsum(axis=1, out=own)
    return np.array([sums.real, sums.imag, counts])


def to_sparse_histogram(
    histogram: Histogram, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The occupied cells and the sums of each one's own bin, which take less room in a shuffle."""
    own = np.diff(histogram, prepend=0)
    own[..., sizes.cumsum()[:-1]] += histogram[..., -1:]
    cells = np.flatnonzero(own[2] > 0)
    return cells.astype(np.int32), own.reshape(3, -1).take(cells, axis=1)


def from_sparse_histogram(
    cells: np.ndarray, sums: np.ndarray, n_slots: int, sizes: np.ndarray
) -> Histogram:
    """The inverse of :func:`to_cells`."""
    own = np.zeros((3, n_slots, sizes.sum()))
    own.reshape(3, -1)[:, cells] = sums
    own[..., sizes.cumsum()[:-1]] -= own[..., : sizes[0]].sum(axis=2, keepdims=True)
    return own.cumsum(axis=2)


def add_sibling_histograms(
    scanned: Histogram, earlier: Histogram, parents: list[int]
) -> Histogram:
    """Add one slot for each slot: its sibling, as the parent's slot in ``earlier`` less its own."""
    both = np.empty((len(scanned), 2 * len(parents), scanned.shape[2]))
    both[:, : len(parents)] = scanned
    for slot, parent in enumerate(parents):
        np.subtract(
            earlier[:, parent], scanned[:, slot], out=both[:, len(parents) + slot]
        )
    return both


def _find_best_cells(
    low: Histogram, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Each slot's greatest gain and the first cell that has it."""
    totals = low[..., -1:]
    high = totals - low
    gains = settings.score(*low[:2])
    gains += settings.score(*high[:2])
    gains -= settings.score(*totals[:2])
    smaller = np.minimum(low[1:], high[1:], out=high[1:])
    gains *= (smaller[0] >= MIN_HESSIAN) & (smaller[1] >= settings.min_leaf_rows)
    best = gains.argmax(axis=1)
    return gains[np.arange(len(best)), best], best


def find_best_splits(
    histogram: Histogram, sizes: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """One row per slot: its best gain, that split's feature (by position) and cut, and the sums of both sides.

    Without an allowed split the gain is 0. Ties go to the first feature and the lowest cut.
    """
    _, n_slots, width = histogram.shape
    at_once = max(CELL_BATCH_SIZE // width, 1)
    starts = sizes.cumsum() - sizes
    found = (
        _find_best_cells(histogram[:, first : first + at_once], settings)
        for first in range(0, n_slots, at_once)
    )
    gain, best = map(np.concatenate, zip(*found))
    owner = np.searchsorted(starts, best, side="right") - 1
    low = histogram[:, np.arange(n_slots), best]
    return np.vstack(
        [gain, owner, best - starts[owner] + 1, low, histogram[..., -1] - low]
    ).T
