"""Random forest cross-validation that evaluates several depths with one fit per fold.

MLlib grows a forest level by level, and its random draws at each level do not depend on the maximum depth. A shallow
forest is therefore a deeper one with the same data and seed, truncated and then pruned using MLlib's rule.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfield.operators.matrices import apply_matrix_udf
from tallyfield.session import concurrently, new_scratch_path


def _extract_tree_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[dict[int, Row]]:
    """Return each tree's nodes keyed by node ID. The root has ID 0."""
    model.save(model_path := new_scratch_path(spark, "forest"))
    fields = (
        f"nodeData.{name}"
        for name in ("id", "prediction", "impurityStats", "leftChild", "rightChild")
    )
    trees = defaultdict(dict)
    for node in (
        spark.read.parquet(f"{model_path}/data").select("treeID", *fields).collect()
    ):
        trees[node.treeID][node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def _pruned_leaf_votes(
    nodes: Mapping[int, Row], depth: int, node_id: int = 0
) -> tuple[list[list[float]], float | None]:
    """Return the class probabilities for each original leaf, left to right, after truncating the tree at ``depth``.

    Also return the predicted class if only one leaf remains. Sibling leaves with the same prediction are merged.
    """
    node, n_leaves = nodes[node_id], 1
    if node.leftChild >= 0:
        (left_votes, left_class), (right_votes, right_class) = (
            _pruned_leaf_votes(nodes, depth - 1, child)
            for child in (node.leftChild, node.rightChild)
        )
        if depth > 0 and (left_class is None or left_class != right_class):
            return left_votes + right_votes, None
        n_leaves = len(left_votes) + len(right_votes)
    total_weight = sum(node.impurityStats) or 1
    return [
        [weight / total_weight for weight in node.impurityStats]
    ] * n_leaves, node.prediction


def _predict_by_depth(votes: Sequence[np.ndarray], leaves: np.ndarray) -> np.ndarray:
    """Predict each row's class at each depth. Each tree's ``votes`` array is indexed by leaf, depth and class."""
    vote_totals = sum(
        tree_votes.take(leaf_ids, axis=0)
        for tree_votes, leaf_ids in zip(votes, leaves.T.astype(np.intp), strict=True)
    )
    return vote_totals.argmax(axis=2).astype(float)


def _accuracy_by_depth(
    forest: RandomForestClassifier,
    train: DataFrame,
    test: DataFrame,
    depths: Sequence[int],
) -> list:
    """Fit the forest once on ``train`` and return its accuracy on ``test`` at each of the ``depths``."""
    model = forest.fit(train, {forest.maxDepth: max(depths)})
    trees = _extract_tree_nodes(train.sparkSession, model)
    votes = [
        np.stack([_pruned_leaf_votes(nodes, depth)[0] for depth in depths], axis=1)
        for nodes in trees
    ]
    leaves_df = (
        model.setLeafCol("leaves")
        .transform(test)
        .withColumn("leaves", vector_to_array(F.col("leaves")))
    )
    predicted_classes = apply_matrix_udf(
        partial(_predict_by_depth, votes),
        [f"leaves[{tree_id}]" for tree_id in range(len(trees))],
    )
    predictions_df = leaves_df.select(
        F.col(forest.getLabelCol()).alias("label"), predicted_classes.alias("classes")
    )
    return list(
        predictions_df.selectExpr(
            *(f"avg(double(classes[{index}] = label))" for index in range(len(depths)))
        ).first()
    )


def cross_validate_forest(
    forest: RandomForestClassifier,
    df: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    n_folds: int,
) -> dict[tuple[int, int], float]:
    """Return the mean accuracy by depth and tree count, matching Spark's ``CrossValidator``, which fits each separately.

    The ``fold`` column must contain every value from 0 to ``n_folds - 1`` and no others.
    """
    if (
        fold_ids := {row.fold for row in df.select("fold").distinct().collect()}
    ) != set(range(n_folds)):
        raise ValueError(
            f"cross-validation needs rows in just the folds 0 to {n_folds - 1}, not in {fold_ids}"
        )
    forests = [forest.copy({forest.numTrees: n_trees}) for n_trees in tree_counts]
    splits = [
        (df.where(f"fold != {fold}"), df.where(f"fold = {fold}"))
        for fold in range(n_folds)
    ]
    fit_tasks = [
        partial(_accuracy_by_depth, estimator, train, test, depths)
        for train, test in splits
        for estimator in forests
    ]
    mean_accuracies = np.reshape(
        concurrently(df.sparkSession, fit_tasks), (n_folds, len(forests), len(depths))
    ).mean(axis=0)
    return dict(zip(product(depths, tree_counts), mean_accuracies.T.ravel().tolist()))
