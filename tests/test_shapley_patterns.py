import numpy as np

from tallyfield.ml import shapley
from tallyfield.ml.boosted_model import BoostedTrees
from tallyfield.ml.trees import NO_CUT, NODE_DTYPE, TreeSettings


def test_leaf_effects_are_computed_per_pattern_not_per_row(monkeypatch):
    # Build a chain of ten splits, each with a leaf as its left child.
    tree = np.zeros(21, NODE_DTYPE)
    tree["cut"], tree["left"], tree["value"], tree["rows"] = (
        NO_CUT,
        range(21),
        np.linspace(-1, 1, 21),
        7,
    )
    for depth, node in enumerate(range(0, 20, 2)):
        tree[node] = depth, 2, node + 1, depth, 1, 0, 0, 0, 0, 0
    bin_edges = [np.linspace(0.1, 0.9, 9).tolist()] * 10
    model = BoostedTrees(
        list("abcdefghij"),
        bin_edges,
        "poisson",
        TreeSettings(max_depth=10),
        0.0,
        [tree],
        [],
    )
    features = np.random.default_rng(1).random((3000, 10))
    per_row_shap = np.vstack(
        [shapley._explain(model, row[None]) for row in features[:50]]
    )

    original_leaf_effects = shapley._leaf_effects
    pattern_counts = []
    monkeypatch.setattr(
        shapley,
        "_leaf_effects",
        lambda *args: pattern_counts.append(args[2].shape[1])
        or original_leaf_effects(*args),
    )
    np.testing.assert_allclose(
        shapley._explain(model, features)[:50], per_row_shap, rtol=0, atol=1e-14
    )
    assert sorted(pattern_counts) == [
        2**path_length for path_length in (*range(1, 11), 10)
    ]
