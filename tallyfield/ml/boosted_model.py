"""Fitted gradient-boosted trees: prediction, feature importance and persistence."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import batched
from math import inf, nextafter
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tallyfield.ml.trees import (
    CELL_BATCH_SIZE,
    NO_CUT,
    NODE_DTYPE,
    TreeSettings,
    leaf_values,
)
from tallyfield.operators.matrices import apply_matrix_udf
from tallyfield.sources.documents import write_document
from tallyfield.sources.tables import create_local_df


class Loss(NamedTuple):
    """A likelihood in canonical form. The per-row deviance is 2 * (cumulant(score) - label * score + saturated)."""

    link: Callable[[float], float]
    mean: Callable[[np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]
    cumulant: Callable[[np.ndarray], np.ndarray]
    leaf_step: Callable[[np.ndarray], np.ndarray]
    saturated: str


LOSSES = {
    "poisson": Loss(
        link=lambda mean: np.log(max(mean, 1e-12)),
        mean=np.exp,
        variance=lambda mean: mean,
        cumulant=np.exp,
        # The logarithm turns the Newton step into the exact minimiser, ln(observed / expected).
        leaf_step=lambda newton_step: np.log1p(np.maximum(newton_step, -0.95)),
        saturated="IF({label} > 0, {label} * ln({label}) - {label}, 0D)",
    ),
    "logistic": Loss(
        link=lambda mean: np.log(max(mean, 1e-40) / max(1 - mean, 1e-40)),
        mean=lambda score: (1 + np.tanh(score / 2)) / 2,
        variance=lambda mean: mean * (1 - mean),
        cumulant=lambda score: np.logaddexp(0, score),
        leaf_step=lambda newton_step: np.clip(newton_step, -4, 4),
        saturated="0D",
    ),
}


def to_bins(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's edges at or below it. The result is column-major."""
    columns = [
        np.searchsorted(feature_edges, column, side="right")
        for feature_edges, column in zip(edges, values.T, strict=True)
    ]
    return np.array(columns, np.uint8).T


def deduplicate_binned_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``bins`` and the inverse index. Duplicates get the same prediction from any tree."""
    row_bytes = np.ascontiguousarray(bins).view(f"V{bins.shape[1]}").ravel()
    _, first_indices, inverse_indices = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return np.asfortranarray(bins[first_indices]), inverse_indices


def sum_tree_predictions(trees: Sequence[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """Sum the leaf values of all trees for each row."""
    total = np.zeros(len(bins))
    for tree_batch in batched(trees, max(CELL_BATCH_SIZE // max(len(bins), 1), 1)):
        for values in leaf_values(tree_batch, bins):
            total += values
    return total


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble whose score is ``base`` plus a sum of trees. ``deviances`` is the mean holdout deviance per round."""

    features: list[str]
    edges: list[list[float]]
    loss: str
    settings: TreeSettings
    base: float
    trees: list[np.ndarray]
    deviances: list[float]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict the expected count or probability for each row of a feature matrix."""
        unique_bins, inverse_indices = deduplicate_binned_rows(
            to_bins(values, self.edges)
        )
        return LOSSES[self.loss].mean(
            self.base + sum_tree_predictions(self.trees, unique_bins)
        )[inverse_indices]

    def prediction(self) -> Column:
        """Return a column with the expected count or probability, resolving features by name."""
        return predictions([self])[0]

    def with_probability(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability of class 1, for a model with logistic loss."""
        return rows.withColumn(name, self.prediction())

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = np.zeros(len(self.features))
        for tree in self.trees:
            gains += np.bincount(tree["feature"], tree["gain"], len(gains))
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``tree`` (1-based) and ``node``, with its training row count, gradient and Hessian sums.

        The k-th split of a tree creates nodes 2k - 1, for values at or below its ``threshold``, and 2k. Only split
        nodes have a ``feature``, ``threshold`` and ``gain``, and only leaves have a ``value``.
        """
        rows = []
        for tree_id, tree in enumerate(self.trees, 1):
            parent_ids = {}
            for node_id, (
                feature,
                cut,
                left,
                _,
                gain,
                value,
                _,
                gradient,
                hessian,
                n_rows,
            ) in enumerate(tree.tolist()):
                node_fields = None, None, None, value
                if cut != NO_CUT:
                    parent_ids[left] = parent_ids[left + 1] = node_id
                    node_fields = (
                        self.features[feature],
                        nextafter(self.edges[feature][cut - 1], -inf),
                        gain,
                        None,
                    )
                rows.append(
                    (
                        tree_id,
                        node_id,
                        parent_ids.get(node_id),
                        int(n_rows),
                        gradient,
                        hessian,
                        *node_fields,
                    )
                )
        base_schema = "tree INT, node INT, parent_node INT, n_rows BIGINT, gradient DOUBLE, hessian DOUBLE"
        return create_local_df(
            spark,
            rows,
            f"{base_schema}, feature STRING, threshold DOUBLE, gain DOUBLE, value DOUBLE",
        )

    def to_document(self) -> dict[str, Any]:
        """Convert the model to a JSON-serialisable dict."""
        return {
            **vars(self),
            "settings": asdict(self.settings),
            "trees": [tree.tolist() for tree in self.trees],
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write :meth:`to_document` to ``<folder>/model.json``."""
        write_document(spark, f"{folder}/model.json", self.to_document())

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "BoostedTrees":
        """Load a model from :meth:`to_document` output. Missing node statistics default to zero."""
        trees = [
            np.array(
                [(*node, 0, 0, 0)[: len(NODE_DTYPE)] for node in nodes], NODE_DTYPE
            )
            for nodes in document["trees"]
        ]
        return cls(
            **{
                **document,
                "settings": TreeSettings(**document["settings"]),
                "trees": trees,
            }
        )


def predictions(models: Sequence[BoostedTrees]) -> Column:
    """Return an array column with one prediction per model. All models must use the same features."""

    def predict_all(values: np.ndarray) -> np.ndarray:
        return np.column_stack([model.predict(values) for model in models])

    return apply_matrix_udf(predict_all, models[0].features)
