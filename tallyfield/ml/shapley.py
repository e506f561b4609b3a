"""Exact Shapley (SHAP) values for boosted trees (Lundberg et al., 2020), computed per row on the executors.

A tree marginalises out an unknown feature by averaging its branches, weighted by training row count. A leaf's weight
is then a product with one factor per feature on its path: for a known feature, whether the row satisfies its split
conditions; otherwise, the fraction of training rows that do. The Shapley value of such a product is the integral of a
polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly with a few points.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column

from tallyfield.ml.boosted_model import BoostedTrees, deduplicate_binned_rows, to_bins
from tallyfield.ml.trees import NO_CUT
from tallyfield.operators.matrices import apply_matrix_udf

# Use large blocks: each one rebuilds every leaf's lookup table, which costs more than the lookups for an Arrow batch.
BLOCK_ROWS = 100_000


def base_value(model: BoostedTrees) -> float:
    """Return the expected score when no feature is known."""
    return model.base + sum(
        float(tree["value"] @ tree["rows"] / max(tree["rows"].sum(), 1))
        for tree in model.trees
    )


def contributions(model: BoostedTrees) -> Column:
    """Return an array column of per-feature contributions. Together with :func:`base_value` they sum to the score."""
    return apply_matrix_udf(partial(_explain, model), model.features, BLOCK_ROWS)


def _leaf_paths(tree: np.ndarray, columns: np.ndarray) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and a dict of (training row fraction, mask of matching rows) per feature on its path."""
    row_counts = tree["rows"].copy()
    for node_id in np.flatnonzero(tree["cut"] != NO_CUT)[::-1]:
        row_counts[node_id] = row_counts[tree["left"][node_id] :][:2].sum()
    nodes = tree[["feature", "cut", "left", "value"]].tolist()
    stack = [(0, {})]
    while stack:
        node_id, path = stack.pop()
        feature, cut, left, value = nodes[node_id]
        if cut != NO_CUT:
            fraction, path_mask = path.get(feature, (1.0, True))
            for child_id, branch_mask in (
                (left, columns[feature] < cut),
                (left + 1, columns[feature] >= cut),
            ):
                stack.append(
                    (
                        child_id,
                        path
                        | {
                            feature: (
                                fraction * row_counts[child_id] / row_counts[node_id],
                                path_mask & branch_mask,
                            )
                        },
                    )
                )
        elif path:
            yield value, path


def _leaf_effects(
    value: float, shares: Sequence[float], passes: np.ndarray, quadrature: tuple
) -> np.ndarray:
    """Compute a leaf's contribution to each feature on its path, for every column of ``passes``."""
    (points, weights), baseline = quadrature, np.array(shares)[:, None]
    delta = passes - baseline
    factors = baseline + points * delta
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return value * delta * (weights * leave_one_out_products).sum(axis=0)


def _explain(model: BoostedTrees, values: np.ndarray) -> np.ndarray:
    unique_bins, inverse_indices = deduplicate_binned_rows(to_bins(values, model.edges))
    columns = np.ascontiguousarray(unique_bins.T)
    points, weights = np.polynomial.legendre.leggauss(
        (model.settings.max_depth + 1) // 2
    )
    quadrature = (points[:, None, None] + 1) / 2, weights[:, None, None] / 2
    shap_values = np.zeros(columns.shape)
    for tree in model.trees:
        for value, path in _leaf_paths(tree, columns):
            fractions, path_masks = zip(*path.values())
            n_patterns = 2 ** len(path)
            if n_patterns >= len(unique_bins):
                shap_values[list(path)] += _leaf_effects(
                    value, fractions, np.array(path_masks), quadrature
                )
                continue
            # Rows differ only in which features' conditions they satisfy, so precompute each bit pattern and look it up.
            bit_positions = np.arange(
                len(path), dtype=np.min_scalar_type(n_patterns - 1)
            )[:, None]
            patterns = (
                (np.array(path_masks) << bit_positions)
                .sum(axis=0, dtype=bit_positions.dtype)
                .astype(np.intp)
            )
            lookup_tables = _leaf_effects(
                value,
                fractions,
                np.arange(n_patterns, dtype=bit_positions.dtype) >> bit_positions & 1,
                quadrature,
            )
            for feature, lookup_table in zip(path, lookup_tables):
                shap_values[feature] += lookup_table.take(patterns)
    return shap_values.T[inverse_indices]
