"""Train and compare three classifiers that predict pool collapse from first-day features."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.ledger.dataset import N_FOLDS, POOL_FEATURES
from tallyfield.ledger.reserves import COLLAPSED, SURVIVED
from tallyfield.ml.boosted_model import BoostedTrees
from tallyfield.ml.boosting import Candidate, fit_boosted_trees
from tallyfield.ml.classification_metrics import (
    ROC_AUC_SQL,
    per_class_metrics,
    roc_curve,
)
from tallyfield.ml.classifiers import (
    BalancedForest,
    fit_balanced_forest,
    repartition_deterministically,
)
from tallyfield.ml.trees import TreeSettings
from tallyfield.operators.profiling import union_all
from tallyfield.operators.ranking import top_k_rows
from tallyfield.session import concurrently, materialize
from tallyfield.sources.documents import records, write_document
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import create_local_df

FOREST_MODEL_NAME = "forest"
FOREST_PARAMS = {"numTrees": 200, "maxDepth": 10, "minInstancesPerNode": 2}
BOOSTER_SETTINGS = {
    "boost_shallow": TreeSettings(
        max_trees=100,
        max_depth=6,
        max_leaves=64,
        learning_rate=0.1,
        row_share=0.8,
        feature_share=1.0,
        min_leaf_rows=4,
        l1=0.01,
        min_gain=0.01,
    ),
    "boost_deep": TreeSettings(
        max_trees=200,
        max_depth=8,
        max_leaves=31,
        learning_rate=0.05,
        row_share=0.8,
        l1=0.1,
    ),
}
MODEL_NAMES = (FOREST_MODEL_NAME, *BOOSTER_SETTINGS)

NO_FOLD = -1


class FitKey(NamedTuple):
    """Identifies a fitted model by its name and held-out fold."""

    name: str
    held_out: int = NO_FOLD


FittedModels = Mapping[FitKey, BalancedForest | BoostedTrees]


def round_concentration(split_df: DataFrame) -> DataFrame:
    """Round ``concentration`` to seven significant digits, regardless of magnitude.

    Its low-order bits depend on floating-point summation order, which could change a tree split between runs.
    """
    return split_df.withColumn(
        "concentration",
        F.expr("try_cast(format_string('%.6e', concentration) AS DOUBLE)"),
    )


def fit_collapse_models(
    split_df: DataFrame, fit_keys: Sequence[FitKey]
) -> FittedModels:
    """Fit class-balanced models on the training split. All boosters share the same passes over the data."""
    train_df = round_concentration(split_df.where("split = 'train'")).selectExpr(
        "pair_address", "fold", *POOL_FEATURES, f"int(label = {COLLAPSED}) AS collapsed"
    )
    booster_keys = [key for key in fit_keys if key.name in BOOSTER_SETTINGS]
    forest_keys = [key for key in fit_keys if key.name == FOREST_MODEL_NAME]
    repartitioned_df = (
        repartition_deterministically(
            train_df, ["pair_address"], min_partition_rows=500
        )
        if forest_keys
        else None
    )

    def fit_boosters() -> FittedModels:
        candidates = [
            Candidate(BOOSTER_SETTINGS[key.name], key.held_out, balanced=True)
            for key in booster_keys
        ]
        return dict(
            zip(
                booster_keys,
                fit_boosted_trees(
                    train_df, POOL_FEATURES, "collapsed", "logistic", candidates, "fold"
                ),
            )
        )

    def fit_forest(key: FitKey) -> FittedModels:
        fold_train_df = repartitioned_df.where(f"fold != {key.held_out}")
        return {
            key: fit_balanced_forest(
                fold_train_df, POOL_FEATURES, "collapsed", **FOREST_PARAMS
            )
        }

    jobs = [
        *([fit_boosters] if booster_keys else []),
        *(partial(fit_forest, key) for key in forest_keys),
    ]
    return {
        key: model
        for fitted in concurrently(split_df.sparkSession, jobs)
        for key, model in fitted.items()
    }


def predict_collapse(split_df: DataFrame, models: FittedModels) -> DataFrame:
    """Return each model's ``p_collapse`` and ``predicted_label`` for its held-out fold, or for all pools if it has none."""

    def predict(key: FitKey) -> DataFrame:
        pools = (
            split_df
            if key.held_out == NO_FOLD
            else split_df.where(f"fold = {key.held_out}")
        )
        probabilities = models[key].with_probability(
            round_concentration(pools), "p_collapse"
        )
        key_columns = aliased_exprs(model=literal(key.name), held_out=str(key.held_out))
        return probabilities.select(
            *key_columns, "pair_address", "label", "split", "p_collapse"
        )

    prediction_expr = f"IF(p_collapse >= 0.5D, {COLLAPSED}, {SURVIVED})"
    return union_all(map(predict, models)).select(
        "*", *aliased_exprs(predicted_label=prediction_expr)
    )


def fit_save_and_predict(
    split_df: DataFrame, fit_keys: Sequence[FitKey], folder: str
) -> DataFrame:
    """Fit the models, save by name those trained on the full training split, and write and return all predictions."""
    spark = split_df.sparkSession
    models = fit_collapse_models(split_df, fit_keys)
    save_jobs = [
        partial(models[key].save, spark, f"{folder}/{key.name}")
        for key in fit_keys
        if key.held_out == NO_FOLD
    ]
    write_predictions = partial(
        write_table, predict_collapse(split_df, models), f"{folder}/predictions"
    )
    return concurrently(spark, [write_predictions, *save_jobs])[0]


def _summarize_roc_auc(roc_points: DataFrame) -> DataFrame:
    """Return each model's cross-validation ROC AUC (mean and standard deviation) and its test ROC AUC."""
    auc_df = roc_points.groupBy("model", "held_out").agg(
        *aliased_exprs(area=ROC_AUC_SQL)
    )
    cv_filter = f"FILTER (WHERE held_out != {NO_FOLD})"
    test_filter = f"FILTER (WHERE held_out = {NO_FOLD})"
    return auc_df.groupBy("model").agg(
        *aliased_exprs(
            cv_auc_mean=f"avg(area) {cv_filter}",
            cv_auc_deviation=f"stddev_pop(area) {cv_filter}",
            auc=f"max(area) {test_filter}",
        )
    )


def _compute_test_metrics(test_predictions: DataFrame) -> DataFrame:
    """Return each model's confusion matrix, precision and recall for the collapse class, plus macro-averaged metrics."""
    class_metrics = per_class_metrics(
        test_predictions,
        ["model"],
        "label",
        "predicted_label",
        f"array({COLLAPSED}, {SURVIVED})",
    )
    collapse_filter = f"FILTER (WHERE class = {COLLAPSED})"
    return class_metrics.groupBy("model").agg(
        *aliased_exprs(
            **{
                name: f"max({name}) {collapse_filter}"
                for name in ("tp", "fp", "fn", "tn")
            }
        ),
        *aliased_exprs(
            **{
                f"collapse_{name}": f"max({name}) {collapse_filter}"
                for name in ("precision", "recall")
            }
        ),
        *aliased_exprs(
            **{
                f"macro_{name}": f"avg({name})"
                for name in ("precision", "recall", "f1")
            }
        ),
    )


def compare_classifiers(split_df: DataFrame, folder: str) -> DataFrame:
    """Cross-validate and test all three models, saving them with their predictions, ROC points and metrics.

    Collapse is the positive class throughout, and ``best`` flags the model with the highest test ROC AUC.
    """
    spark = split_df.sparkSession
    n_pools = split_df.count()
    fit_keys = [
        FitKey(name, fold)
        for name in MODEL_NAMES
        for fold in (NO_FOLD, *range(N_FOLDS))
    ]
    holdout_predictions = fit_save_and_predict(split_df, fit_keys, folder).where(
        f"held_out != {NO_FOLD} OR split = 'test'"
    )
    roc_points = roc_curve(
        holdout_predictions, ["model", "held_out"], "p_collapse", f"label = {COLLAPSED}"
    )
    test_metrics = _compute_test_metrics(holdout_predictions.where("split = 'test'"))
    model_metrics = (
        create_local_df(
            spark,
            [(name, n_pools) for name in MODEL_NAMES],
            "model STRING, n_pools BIGINT",
        )
        .join(
            _summarize_roc_auc(write_table(roc_points, f"{folder}/roc_points")),
            "model",
            "left",
        )
        .join(test_metrics, "model", "left")
        .fillna(0, test_metrics.columns)
    )
    ranked = top_k_rows(
        model_metrics, len(MODEL_NAMES), [F.desc_nulls_last("auc"), "model"]
    )
    comparison = materialize(
        ranked.selectExpr(
            *"model n_pools cv_auc_mean cv_auc_deviation tp fp fn tn auc".split(),
            *"collapse_precision collapse_recall macro_precision macro_recall macro_f1".split(),
            "rank = 1 AS best",
        )
    )
    for metrics in records(comparison):
        write_document(spark, f"{folder}/{metrics['model']}/metrics.json", metrics)
    return comparison


def compute_feature_importances(spark: SparkSession, models: FittedModels) -> DataFrame:
    """Return each feature's normalized split gain per model, ranked by the mean across models."""
    importances = [models[FitKey(name)].gain_shares() for name in MODEL_NAMES]
    rows = [
        (feature, *(model_importances[feature] for model_importances in importances))
        for feature in POOL_FEATURES
    ]
    importance_df = create_local_df(
        spark,
        rows,
        ", ".join(["feature STRING", *(f"{name} DOUBLE" for name in MODEL_NAMES)]),
    )
    with_mean = importance_df.select(
        "*",
        *aliased_exprs(
            mean_importance=f"({' + '.join(MODEL_NAMES)}) / {len(MODEL_NAMES)}"
        ),
    )
    return top_k_rows(
        with_mean, len(POOL_FEATURES), [F.desc("mean_importance"), "feature"]
    ).select(*with_mean.columns, "rank")
