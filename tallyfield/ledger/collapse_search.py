"""Cross-validated hyperparameter search for the boosted collapse classifier, as a ``pyspark.ml`` model."""

from collections.abc import Sequence
from functools import partial
from math import isnan
from typing import Any

from pyspark.sql import DataFrame

from tallyfield.ledger.collapse_models import round_concentration
from tallyfield.ledger.dataset import N_FOLDS, POOL_FEATURES
from tallyfield.ledger.reserves import COLLAPSED
from tallyfield.ml.search import CrossValidationSearch, HoldoutSearchModel
from tallyfield.ml.stages import BoostedClassifier, RocEvaluator
from tallyfield.session import concurrently
from tallyfield.sources.tables import create_local_df

TREE_PARAM_GRID = tuple(
    {"max_trees": 100, "max_depth": depth, "min_leaf_rows": n}
    for depth in (2, 4)
    for n in (4, 20)
)


def tune_collapse_model(
    split_df: DataFrame,
    folder: str,
    param_grid: Sequence[dict[str, Any]] = TREE_PARAM_GRID,
) -> DataFrame:
    """Cross-validate each parameter set on the training split, then evaluate the reloaded models on the test split.

    All candidates are saved to ``<folder>/search``, which must not exist yet. ``best`` flags the highest mean ROC AUC
    across folds, so the test split does not affect model selection. An AUC is null unless both classes are present.
    """
    pools = round_concentration(split_df).selectExpr(
        "*", f"int(label = {COLLAPSED}) AS collapsed"
    )
    booster = BoostedClassifier(
        featureCols=list(POOL_FEATURES), labelCol="collapsed", balanced=True
    )
    evaluator = RocEvaluator(labelCol="collapsed")
    spark = split_df.sparkSession
    tuner = CrossValidationSearch(
        booster,
        [{booster.settings: settings} for settings in param_grid],
        [evaluator],
        "fold",
        N_FOLDS,
    )
    tuner.fit(pools.where("split = 'train'")).save(f"{folder}/search")

    search_model = HoldoutSearchModel.load(f"{folder}/search")
    test_df = pools.where("split = 'test'")
    test_aucs = concurrently(
        spark,
        [
            partial(evaluator.evaluate, trial.model.transform(test_df))
            for trial in search_model.tried
        ],
    )
    rows = []
    for index, (trial, test_auc) in enumerate(zip(search_model.tried, test_aucs)):
        ensemble = trial.model.stages[-1].trees
        tree_params = (
            ensemble.settings.max_depth,
            ensemble.settings.min_leaf_rows,
            len(ensemble.trees),
        )
        rows.append(
            (
                index + 1,
                *tree_params,
                *trial.metrics,
                None if isnan(test_auc) else test_auc,
                index == search_model.best,
            )
        )
    candidate_schema = "candidate INT, max_depth INT, min_leaf_rows INT, n_trees INT"
    return create_local_df(
        spark, rows, f"{candidate_schema}, cv_auc DOUBLE, test_auc DOUBLE, best BOOLEAN"
    )
