import pickle
from timeit import repeat

import numpy as np
from tallyfield.ml.trees import (
    NO_CUT,
    TreeSettings,
    find_best_splits,
    build_histogram,
    route_to_leaves,
    add_sibling_histograms,
)

SIZES = np.array([7, 1, 12])


def test_routes_rows_to_leaves_when_node_ids_exceed_uint8():
    rng, nodes = np.random.default_rng(1), [[0, NO_CUT, 0]]
    bins = rng.integers(0, 255, (400, 5)).astype(np.uint8)
    incremental_leaves = None
    for parent in range(200):
        n_nodes = len(nodes)
        nodes[parent] = [rng.integers(5), rng.integers(100, 155), n_nodes]
        nodes += [[0, NO_CUT, n_nodes], [0, NO_CUT, n_nodes + 1]]
        incremental_leaves = route_to_leaves(
            np.array(nodes).T, bins, incremental_leaves, n_nodes
        )

    def find_leaf(row, node=0):
        feature, cut, left = nodes[node]
        return (
            node if cut == NO_CUT else find_leaf(row, left + int(row[feature] >= cut))
        )

    assert (
        incremental_leaves.tolist()
        == route_to_leaves(np.array(nodes).T, bins).tolist()
        == list(map(find_leaf, bins))
    )


def test_histograms_are_cumulative_and_support_sibling_subtraction():
    rng = np.random.default_rng(2)
    columns = rng.integers(0, SIZES[:, None], (3, 300)).astype(np.uint8)
    slots = rng.integers(0, 2, 300)
    stats = np.array(
        [rng.integers(-9, 9, 300), rng.integers(1, 5, 300), np.ones(300)], float
    )

    def build_node_histogram(mask):
        return build_histogram(
            np.zeros(mask.sum(), np.intp), 1, columns[:, mask], stats[:, mask], SIZES
        )

    histograms = build_histogram(slots, 2, columns, stats, SIZES)
    left_masks = [
        column <= cut for column, size in zip(columns, SIZES) for cut in range(size)
    ]
    assert histograms[:, 1].T.tolist() == [
        stats[:, mask & (slots == 1)].sum(axis=1).tolist() for mask in left_masks
    ]
    assert (
        add_sibling_histograms(
            build_node_histogram(slots == 0), build_node_histogram(slots >= 0), [0]
        ).tolist()
        == histograms.tolist()
    )
    assert find_best_splits(
        build_node_histogram(slots < 0), SIZES, TreeSettings(l2=0.0)
    )[:, 0].tolist() == [0]


def test_build_histogram_does_not_slow_down_on_unpickled_arrays():
    slots = np.zeros(100_000, np.intp)
    columns = np.zeros((8, 100_000), np.uint8)
    stats = np.ones((3, 100_000))

    def time_histogram(row_stats):
        return min(
            repeat(
                lambda: build_histogram(slots, 1, columns, row_stats, np.ones(8, int)),
                number=1,
                repeat=5,
            )
        )

    assert time_histogram(pickle.loads(pickle.dumps(stats))) < 5 * time_histogram(stats)
