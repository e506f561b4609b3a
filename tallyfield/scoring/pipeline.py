"""A self-contained ``pyspark.ml`` pipeline that maps raw panel rows to risk tiers without a model registry."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import identifier
from tallyfield.ml.intervals import ResidualInterval
from tallyfield.ml.search import HoldoutSearch
from tallyfield.ml.stages import PoissonBooster, Stage, declare_param
from tallyfield.modelling.metrics import per_thousand
from tallyfield.modelling.packaging import CountEvaluator, preprocessing_stages
from tallyfield.modelling.selection import FeatureSelector
from tallyfield.modelling.table import (
    CANDIDATE_FEATURES,
    TRAIN_OR_VALIDATION,
    ROW_KEY,
    TRAIN,
    VALIDATION,
)
from tallyfield.modelling.tuning import TRIAL_STOPPING
from tallyfield.scoring.scorer import HIGH_RATE, MEDIUM_RATE, risk_tier_sql
from tallyfield.sources.documents import write_document

TREE_PARAM_GRID = tuple(
    {"max_depth": depth, "min_leaf_rows": n, **TRIAL_STOPPING}
    for depth in (3, 4)
    for n in (20, 80)
)


class RiskTier(Stage, Transformer, HasPredictionCol):
    """Transformer that adds the predicted ``rate`` per 1,000 of exposure and its risk ``tier``."""

    highRate = declare_param(
        "highRate", "the rate at which the high tier begins", TypeConverters.toFloat
    )
    mediumRate = declare_param(
        "mediumRate", "the rate at which the medium tier begins", TypeConverters.toFloat
    )
    defaults = {
        "highRate": HIGH_RATE,
        "mediumRate": MEDIUM_RATE,
        "predictionCol": "predicted",
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rate_expr = per_thousand(identifier(self["predictionCol"]))
        tier_expr = risk_tier_sql(rate_expr, self["highRate"], self["mediumRate"])
        return dataset.withColumns(
            {"rate": F.expr(rate_expr), "tier": F.expr(tier_expr)}
        )


def build_scorer_search(
    grid: Sequence[dict[str, Any]] = TREE_PARAM_GRID,
) -> HoldoutSearch:
    """Build a tree hyperparameter search, scored on the validation year by regional rank correlation, then rate MAE.

    Preprocessing, feature selection and trees are fitted on the training years. The validation year is used for early
    stopping and also contributes residuals to the prediction interval. The test year is held out entirely.
    """
    column_params = {"labelCol": "cases", "predictionCol": "predicted"}
    key_cols = list(ROW_KEY)
    selector = FeatureSelector(
        featureCols=[*CANDIDATE_FEATURES, "poverty_pc*"],
        target="1000D * cases / exposure",
        keyCols=key_cols,
        trainingRows=TRAIN,
    )
    booster = PoissonBooster(
        featureCols=["selected_*", "log_exposure"],
        trainingRows=TRAIN,
        stoppingRows=VALIDATION,
        **column_params,
    )
    stages = [
        *preprocessing_stages(TRAIN),
        selector,
        booster,
        ResidualInterval(keyCols=key_cols, **column_params),
        RiskTier(),
    ]
    evaluators = [CountEvaluator(metricName=name) for name in ("spearman", "rate_mae")]
    param_maps = [{booster.settings: settings} for settings in grid]
    return HoldoutSearch(
        Pipeline(stages=stages), param_maps, evaluators, TRAIN_OR_VALIDATION, VALIDATION
    )


def package_scorer(
    panel_df: DataFrame, folder: str, grid: Sequence[dict[str, Any]] = TREE_PARAM_GRID
) -> None:
    """Tune on a labelled panel. Save the best model to a new ``<folder>/scorer`` and all metrics to ``search.json``."""
    search_model = build_scorer_search(grid).fit(panel_df)
    search_model.bestModel.save(f"{folder}/scorer")
    write_document(
        panel_df.sparkSession, f"{folder}/search.json", search_model.to_document()
    )


def score_with_packaged_model(panel_df: DataFrame, folder: str) -> DataFrame:
    """Score raw half-year rows with the model saved by :func:`package_scorer`. The ``cases`` label is not required."""
    scored_df = PipelineModel.load(f"{folder}/scorer").transform(panel_df)
    return scored_df.select(
        *ROW_KEY, "parent", "exposure", "predicted", "low", "high", "rate", "tier"
    )
