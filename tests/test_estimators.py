import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tallyfield.ml.classification_metrics import (
    ROC_AUC_SQL,
    per_class_metrics,
    roc_curve,
)
from tallyfield.ml.classifiers import (
    fit_balanced_forest,
    fit_logistic,
    repartition_deterministically,
    with_feature_vector,
)
from tallyfield.ml.glm import fit_count_regression
from tallyfield.ml.pca import fit_pca
from tallyfield.ml.shapley import base_value, contributions
from tallyfield.ml.trees import TreeSettings
from tallyfield.session import materialize
from tallyfield.sources.tables import create_local_df
from tests.support import collect_by_key, reference_roc_auc

TREE_FEATURES = ["a", "b", "noise", "flat"]
TREE_SETTINGS = TreeSettings(
    max_depth=4, max_leaves=9, min_leaf_rows=15, row_share=0.8, max_trees=36, patience=8
)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(8)
    a, b, noise = rng.normal(size=(3, 3000))
    pdf = pd.DataFrame(
        {
            "id": range(3000),
            "a": a,
            "b": b,
            "noise": noise,
            "flat": 0.1,
            "copy": 3 * a - 1,
        }
    )
    pdf["size"] = rng.uniform(4, 8, 3000)
    pdf["counts"] = rng.poisson(
        rng.exponential(np.exp(pdf["size"] - 5 + 0.5 * a - 0.3 * b))
    )
    pdf["corner"] = rng.poisson(np.where((a > 0) & (np.abs(b) < 1), 6, 1))
    pdf["level"] = 4 + 2 * a - 0.5 * b + rng.normal(size=3000)
    pdf["rare"] = (a + b + 0.5 * rng.normal(size=3000) > 2).astype(int)
    return pdf.assign(fold=(pdf.id % 4 == 0).astype(int))


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table)


def poisson_deviance(counts, mean):
    return 2 * np.mean(counts * np.log(np.maximum(counts, 1) / mean) - counts + mean)


def test_negative_binomial_recovers_true_coefficients(rows):
    model = fit_count_regression(
        rows, ["a", "b", "flat"], "counts", "size", dispersion=1
    )
    assert model.converged
    assert np.divide(model.coefficients, model.scales) == pytest.approx(
        [0.5, -0.3, 0], abs=0.06
    )
    assert model.coefficients[2] == 0
    assert model.standard_errors[:2] == pytest.approx([0.022, 0.022], abs=0.004)


def test_poisson_regression_matches_mllib_with_collinear_feature(rows):
    model = fit_count_regression(
        rows, ["a", "b", "copy"], "counts", "size", dispersion=0
    )
    mllib = GeneralizedLinearRegression(
        family="poisson", labelCol="counts", offsetCol="size", tol=1e-10
    )
    features_df = with_feature_vector(rows, ["a", "b"])
    actual, expected = np.array(
        mllib.fit(features_df)
        .transform(features_df)
        .select(model.prediction(), "prediction")
        .collect()
    ).T
    assert actual == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize("label", ["IF(a > 1, 0, counts)", "0"])
def test_regression_predicts_near_zero_for_zero_count_groups(rows, label):
    separated_df = rows.selectExpr(
        "size", "double(a > 1) AS empty", f"{label} AS counts"
    )
    model = fit_count_regression(
        separated_df, ["empty"], "counts", "size", dispersion=1
    )
    assert (
        0
        <= max(
            row[0]
            for row in separated_df.where("empty = 1")
            .select(model.prediction())
            .collect()
        )
        < 1e-4
    )


def test_pca_matches_numpy_svd(rows, table):
    pca = fit_pca(rows, ["a", "b", "copy", "flat"], variance_kept=0.6)
    non_constant = table[["a", "b", "copy"]]
    _, singular_values, components = np.linalg.svd(
        (non_constant - non_constant.mean()) / non_constant.std(ddof=0),
        full_matrices=False,
    )
    assert pca.shares == pytest.approx(
        [singular_values[0] ** 2 / (singular_values**2).sum()]
    )
    assert pca.loadings == [
        pytest.approx([*components[0] * np.sign(components[0, 0]), 0])
    ]
    assert fit_pca(rows, ["flat"], variance_kept=0.85).loadings == []


def evict_cache_after_each_pass(spark, monkeypatch):
    original_collect = RDD.collectAsMap

    def collect_and_evict_cache(rdd):
        result = original_collect(rdd)
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        return result

    monkeypatch.setattr(RDD, "collectAsMap", collect_and_evict_cache)


def sequential_boosting(bins, counts, settings):
    """Return predictions from a reference Poisson booster that fits trees sequentially with exhaustive split search."""

    def fit_node(node_mask, mean, remaining_depth):
        def score(mask):
            return (counts - mean)[mask].sum() ** 2 / (mean[mask].sum() + settings.l2)

        left_masks = (
            node_mask & (column <= threshold)
            for column in bins.T
            for threshold in np.unique(column[node_mask])
        )
        valid_masks = [
            left
            for left in left_masks
            if min(left.sum(), (node_mask ^ left).sum()) >= settings.min_leaf_rows
        ]
        left = (
            max(
                valid_masks,
                key=lambda mask: score(mask) + score(node_mask ^ mask),
                default=None,
            )
            if remaining_depth
            else None
        )
        if left is not None and score(left) + score(node_mask ^ left) > score(
            node_mask
        ):
            return fit_node(left, mean, remaining_depth - 1) + fit_node(
                node_mask ^ left, mean, remaining_depth - 1
            )
        return node_mask * np.log1p(
            (counts - mean)[node_mask].sum() / (mean[node_mask].sum() + settings.l2)
        )

    mean = np.full(len(counts), counts.mean())
    for _ in range(settings.max_trees):
        mean = mean * np.exp(
            settings.learning_rate
            * fit_node(np.ones(len(counts), bool), mean, settings.max_depth)
        )
    return mean


def best_first_boosting(bins, counts, settings):
    """Return each tree's nodes as (row count, gain, value), re-evaluating all leaves and thresholds before each split."""
    mean, trees = np.full(len(counts), counts.mean()), []

    def score(mask):
        return (counts - mean)[mask].sum() ** 2 / mean[mask].sum()

    def find_best_split(node_mask):
        left_masks = (
            node_mask & (column <= threshold)
            for column in bins.T
            for threshold in np.unique(column[node_mask])
        )
        valid_masks = (
            left
            for left in left_masks
            if min(left.sum(), (node_mask ^ left).sum()) >= settings.min_leaf_rows
        )
        splits = (
            (score(left) + score(node_mask ^ left) - score(node_mask), left)
            for left in valid_masks
        )
        return max(splits, key=lambda split: split[0], default=(0, None))

    for _ in range(settings.max_trees):
        nodes, depths, gains = [np.ones(len(counts), bool)], [0], {}
        while len(nodes) - len(gains) < settings.max_leaves:
            leaves = [
                node
                for node in range(len(nodes))
                if node not in gains and depths[node] < settings.max_depth
            ]
            gain, left, node = max(
                ((*find_best_split(nodes[node]), node) for node in leaves),
                key=lambda split: split[0],
            )
            if gain <= 0:
                break
            gains[node] = gain
            nodes, depths = [*nodes, left, nodes[node] ^ left], depths + 2 * [
                depths[node] + 1
            ]
        steps = [
            np.log(counts[mask].sum() / mean[mask].sum()) * (node not in gains)
            for node, mask in enumerate(nodes)
        ]
        values = settings.learning_rate * np.array(steps)
        trees.append(
            [
                (mask.sum(), gains.get(node, 0), values[node])
                for node, mask in enumerate(nodes)
            ]
        )
        mean = mean * np.exp(values @ nodes)
    return trees


def test_forest_importances_match_impurity_decrease_of_saved_nodes(
    spark, rows, tmp_path
):
    forest = fit_balanced_forest(
        repartition_deterministically(rows, ["id"]), TREE_FEATURES, "rare", numTrees=5
    )
    forest.save(spark, str(tmp_path))
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{tmp_path}/trees/data").collect()
    }
    impurity = {
        key: 2 * np.prod(node.impurityStats) / sum(node.impurityStats)
        for key, node in nodes.items()
    }
    impurity_decrease = np.zeros(len(TREE_FEATURES))
    for (tree_id, node_id), node in nodes.items():
        if node.leftChild >= 0:
            child_impurity = (
                impurity[tree_id, node.leftChild] + impurity[tree_id, node.rightChild]
            )
            impurity_decrease[node.split.featureIndex] += (
                impurity[tree_id, node_id] - child_impurity
            )
    assert list(forest.gain_shares().values()) == pytest.approx(
        impurity_decrease / impurity_decrease.sum(), abs=1e-9
    )


def test_logistic_assigns_zero_probability_to_unseen_classes(rows):
    def fit_and_predict(train_df):
        model = fit_logistic(
            train_df, ["a"], "IF(a > 0, 'up', 'down')", ["never", "up", "down"]
        )
        return model.with_probabilities(rows.where("a > 2"), "p").first().p

    assert fit_and_predict(rows) == pytest.approx([0, 1, 0], abs=0.01)
    assert fit_and_predict(rows.where("a < 0")) == [0, 0, 1]
    assert fit_and_predict(rows.limit(0)) is None


def test_classifiers_score_after_session_uses_observation(spark):
    df = (
        spark.newSession().range(3000).selectExpr("randn(1) AS a", "int(a > 1) AS rare")
    )
    df.observe(Observation(), F.count("*")).collect()
    forest = fit_balanced_forest(df, ["a"], "rare", numTrees=2)
    logistic = fit_logistic(df, ["a"], "string(rare)", ["0", "1"])
    for scored_df in (
        forest.with_probability(df, "p"),
        logistic.with_probabilities(df, "p"),
    ):
        assert materialize(scored_df).count() == 3000


def test_roc_auc_gives_ties_half_credit(rows, table, any_size):
    curves_by_fold = roc_curve(
        rows, ["fold"], "round(a)", "rare = 1 AND fold = 0"
    ).groupBy("fold")
    auc_by_fold = dict(curves_by_fold.agg(F.expr(ROC_AUC_SQL)).collect())
    train = table[table.fold == 0]
    assert auc_by_fold == {
        0: pytest.approx(reference_roc_auc(train.a.round(), train.rare == 1)),
        1: None,
    }


def test_per_class_metrics_handle_never_predicted_class(spark):
    predictions_df = create_local_df(
        spark, [(0, 1), (1, 1), (1, 1)], "truth INT, guess INT"
    )
    metrics = collect_by_key(
        per_class_metrics(predictions_df, [], "truth", "guess", "array(0, 1)"), "class"
    )
    assert metrics[0][1:] == (0, 0, 1, 2, 0, 0, 0)
    assert metrics[1][1:] == (2, 1, 0, 0, pytest.approx(2 / 3), 1, 0.8)
