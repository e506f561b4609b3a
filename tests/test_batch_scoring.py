import numpy as np
import pytest

from tallyfield.ml import boosted_model
from tallyfield.ml.boosted_model import BoostedTrees, to_bins
from tallyfield.ml.trees import NO_CUT, NODE_DTYPE, TreeSettings, predict_leaves


def make_random_tree(rng, n_splits):
    nodes = [[0, NO_CUT, 0, 0]]
    for _ in range(n_splits):
        parent = rng.choice(
            [index for index, node in enumerate(nodes) if node[1] == NO_CUT]
        )
        left, depth = len(nodes), nodes[parent][3]
        nodes[parent] = [rng.integers(3), rng.integers(1, 255), left, depth]
        nodes += [[0, NO_CUT, left, depth + 1], [0, NO_CUT, left + 1, depth + 1]]
    return np.array(
        [(*node, 0, rng.normal() / 9, 7, 0, 0, 0) for node in nodes], NODE_DTYPE
    )


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(4)
    bin_edges = [np.linspace(0.01, 0.99, 254).tolist()] * 3
    trees = [make_random_tree(rng, n_splits) for n_splits in (0, 1, 140, *range(20))]
    return BoostedTrees(
        list("abc"), bin_edges, "poisson", TreeSettings(max_depth=20), 0.3, trees, []
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 2000])
def test_predict_deduplicates_rows_and_batches_trees(model, monkeypatch, n_distinct):
    features = np.tile(np.random.default_rng(5).random((n_distinct, 3)), (4, 1))
    bins = to_bins(features, model.edges)
    expected = np.exp(
        model.base
        + sum(tree["value"][predict_leaves(tree, bins)] for tree in model.trees)
    )

    original_fn = boosted_model.leaf_values
    row_counts = []
    monkeypatch.setattr(
        boosted_model,
        "leaf_values",
        lambda *args: row_counts.append(len(args[1])) or original_fn(*args),
    )
    assert model.predict(features).tolist() == expected.tolist()
    assert len(row_counts) <= 3 and max(row_counts) <= n_distinct
