"""Modelling jobs. ``source`` is a stored lake, its publication folder or a folder of raw sources.

If ``target`` is omitted, outputs are written to a new shared scratch folder. The two birth models require the
raw files.
"""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.ingest.queries import birth_records
from tallyfield.ml.trees import TreeSettings
from tallyfield.modelling.birth_exposure import BIRTH_COLUMNS, fit_birth_exposure_model
from tallyfield.modelling.birth_models import (
    caesarean_grid_search,
    fit_birth_weight_forest,
)
from tallyfield.modelling.count_model import (
    DEFAULT_TREE_SETTINGS,
    NEGBIN,
    POISSON,
    CountModel,
    fit_boosted,
    fit_regression,
)
from tallyfield.modelling.drivers import (
    rank_drivers_by_scope,
    compute_unit_contributions,
    write_driver_report,
)
from tallyfield.modelling.explanation import (
    attribute_predictions,
    summarize_attributions,
    rate_ratios,
)
from tallyfield.modelling.metrics import (
    calibration_by_decile,
    evaluate_counts,
    excess_rates,
    historical_mean_predictions,
)
from tallyfield.modelling.packaging import build_labelled_panel, package_count_model
from tallyfield.modelling.registry import CycleFolder
from tallyfield.modelling.robustness import (
    BACKTEST_YEARS,
    run_expanding_window_backtest,
    compare_unit_and_region_ranks,
    evaluate_register_sensitivity,
)
from tallyfield.modelling.table import (
    NULLABLE_FEATURES,
    TRAIN_OR_VALIDATION,
    OUTCOME_COLUMNS,
    RAW_FEATURES,
    ROW_KEY,
    TEST,
    TRAIN,
    Preprocessing,
    derive_model_rows,
    derive_outcomes,
    fill_nulls,
)
from tallyfield.modelling.weekly_forecast import fit_forecast, forecast_rows
from tallyfield.operators.distribution import medians
from tallyfield.operators.ranking import top_k_rows
from tallyfield.panels.derived import CENSUS_TABLES, COVARIATE_TABLES
from tallyfield.panels.lake import Lake, open_layers
from tallyfield.panels.weekly import weekly_panel
from tallyfield.session import new_scratch_path
from tallyfield.sources.documents import (
    read_document,
    records,
    utc_today,
    write_document,
)
from tallyfield.sources.parquet import write_table

_PREDICTION = (*ROW_KEY, "split", "cases", "predicted")


def _save_and_reload_preprocessing(
    rows: DataFrame, target: str | None
) -> Preprocessing:
    spark = rows.sparkSession
    path = f"{target or new_scratch_path(spark, 'components')}/preprocessing.json"
    write_document(spark, path, asdict(Preprocessing.fit(rows.where(TRAIN))))
    return Preprocessing.from_document(read_document(spark, path))


def _regression_predictions(
    spark: SparkSession, source: str, family: str, target: str | None
) -> DataFrame:
    df = derive_model_rows(spark, source)
    model = fit_regression(df.where(TRAIN), family)
    model.save(spark, target or new_scratch_path(spark, family))
    return model.predict(df).select(*_PREDICTION)


def _test_year_predictions(spark: SparkSession, source: str) -> DataFrame:
    df = derive_model_rows(spark, source)
    return fit_regression(df.where(TRAIN)).predict(df.where(TEST))


def _fit_and_save_trees(
    rows: DataFrame, target: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> CountModel:
    (model,) = fit_boosted(rows, Preprocessing.fit(rows.where(TRAIN)), [settings])
    model.save(rows.sparkSession, target)
    return model


def model_table(spark: SparkSession, source: str) -> DataFrame:
    """Build the modelling table with exposure, rate, a time-based split and nulls imputed with training medians."""
    df = derive_model_rows(spark, source)
    return fill_nulls(df, medians(df.where(TRAIN), NULLABLE_FEATURES)).selectExpr(
        *OUTCOME_COLUMNS, *RAW_FEATURES
    )


def poverty_components(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reduce the nine collinear poverty indices to principal components and save them."""
    return _save_and_reload_preprocessing(
        derive_model_rows(spark, source, CENSUS_TABLES), target
    ).poverty.to_frame(spark)


def poverty_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the saved poverty components to every row, including later years, without refitting."""
    df = derive_model_rows(spark, source, CENSUS_TABLES)
    preprocessing = _save_and_reload_preprocessing(df, target)
    scores_expr = f"posexplode(CAST(array({', '.join(preprocessing.poverty_scores)}) AS ARRAY<DOUBLE>)) AS (position, score)"
    return (
        preprocessing.apply(df)
        .selectExpr(*ROW_KEY, scores_expr)
        .selectExpr(*ROW_KEY, "position + 1 AS component", "score")
    )


def negbin_regression(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and save the negative binomial model of half-year cases, and predict every row."""
    return _regression_predictions(spark, source, NEGBIN, target)


def packaged_count_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Tune the preprocessing and negative binomial pipeline, save it, and score with the reloaded model."""
    layers = open_layers(spark, source)
    df = write_table(
        build_labelled_panel(layers.panel("cases", *COVARIATE_TABLES), layers.study),
        new_scratch_path(spark, "panel"),
    )
    return package_count_model(df, target or new_scratch_path(spark, "packaged"))


def poisson_regression(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and save the Poisson baseline of half-year cases, and predict every row."""
    return _regression_predictions(spark, source, POISSON, target)


def birth_exposure_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Model cases per 1,000 live births with birth indicators as features, smoothing where birth counts are low."""
    df = derive_model_rows(spark, source, ("births", *COVARIATE_TABLES), BIRTH_COLUMNS)
    return fit_birth_exposure_model(
        df, target or new_scratch_path(spark, "birth-exposure")
    )


def negbin_rate_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Fit the negative binomial model and return each feature's rate ratio (its multiplicative effect on the rate)."""
    return rate_ratios(
        spark, fit_regression(derive_model_rows(spark, source).where(TRAIN))
    )


def poisson_boosting(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit boosted Poisson trees with early stopping, save them with their deviance curve, and predict every row."""
    df = derive_model_rows(spark, source)
    model = _fit_and_save_trees(df, target or new_scratch_path(spark, "boosting"))
    return model.predict(df).selectExpr(
        *_PREDICTION, f"{len(model.predictor.trees)} AS n_trees"
    )


def best_first_trees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_leaves: int = 31,
    max_depth: int = 12,
    min_leaf_rows: int = 20,
) -> DataFrame:
    """Fit boosted trees with best-first (leaf-wise) growth and no sampling or regularisation, and list every node."""
    df = derive_model_rows(spark, source)
    target = target or new_scratch_path(spark, "best-first")
    tree_limits = {
        "max_leaves": max_leaves,
        "max_depth": max_depth,
        "min_leaf_rows": min_leaf_rows,
    }
    _fit_and_save_trees(
        df,
        target,
        replace(
            DEFAULT_TREE_SETTINGS, **tree_limits, feature_share=1.0, l1=0.0, l2=0.0
        ),
    )
    # Under Poisson loss, the hessian is the expected count and the gradient is observed minus expected cases.
    count_cols = aliased_exprs(
        cases="bigint(round(gradient + hessian))", expected="hessian"
    )
    nodes_df = CountModel.load(spark, target).predictor.nodes(spark)
    return nodes_df.select(
        *"tree node parent_node n_rows".split(),
        *count_cols,
        *"feature threshold gain value".split(),
    )


def weekly_case_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast each test-year week from earlier weeks with boosted trees, alongside a trailing-mean baseline."""
    layers = open_layers(spark, source)
    weekly_df = (
        layers.read("weekly")
        if isinstance(layers, Lake)
        else weekly_panel(layers.cases, layers.catalog)
    )
    features_df = write_table(
        forecast_rows(weekly_df, layers.study), new_scratch_path(spark, "forecast-rows")
    )
    model = fit_forecast(features_df)
    model.save(spark, target or new_scratch_path(spark, "forecast"))
    forecasts_df = features_df.where(TEST).withColumn("predicted", model.prediction())
    return forecasts_df.selectExpr(
        *"unit year week cases predicted".split(), "mean_of_52 AS trailing_mean"
    )


def tree_attribution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Explain every prediction of the boosted model as additive feature contributions, and save a summary."""
    df = derive_model_rows(spark, source)
    target = target or new_scratch_path(spark, "attribution")
    model = _fit_and_save_trees(df, target)
    attributions_df = attribute_predictions(df, model)
    write_document(
        spark,
        f"{target}/importance.json",
        records(summarize_attributions(attributions_df, model)),
    )
    return attributions_df


def regional_risk_drivers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Report which features drive the test year's predicted risk nationally, per region and per decile.

    ``model`` is the path to a saved boosted-tree model. If omitted, one is fitted with default settings and saved.
    """
    df = derive_model_rows(spark, source)
    target = target or new_scratch_path(spark, "drivers")
    if model is None:
        _fit_and_save_trees(df, model := f"{target}/model")
    contributions_df = write_table(
        compute_unit_contributions(df.where(TEST), CountModel.load(spark, model)),
        f"{target}/units",
    )
    drivers_df = write_table(
        rank_drivers_by_scope(contributions_df), f"{target}/drivers"
    )
    write_driver_report(contributions_df, drivers_df, f"{target}/report")
    return drivers_df


def count_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the per-unit historical mean baseline on the validation and test years."""
    return evaluate_counts(
        historical_mean_predictions(derive_outcomes(spark, source)), ["split"]
    )


def rolling_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Refit the regression on expanding windows and test whether its ranking of regions is stable."""
    study = open_layers(spark, source).study
    test_years = range(study.first_year + 1, study.test_year + 1)[
        -len(BACKTEST_YEARS) :
    ]
    return run_expanding_window_backtest(derive_model_rows(spark, source), test_years)


def excess_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compare each unit's observed rate in the test year with the rate predicted from its features."""
    return excess_rates(_test_year_predictions(spark, source))


def rate_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Check by decile of predicted rate whether the regression is calibrated and identifies vulnerable areas."""
    return calibration_by_decile(_test_year_predictions(spark, source))


def two_scale_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the 20 units with the highest predicted rate belong to regions that also rank highly."""
    return compare_unit_and_region_ranks(_test_year_predictions(spark, source))


def provider_coverage_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Measure how sensitive the regression's ranking is to the incomplete provider registers."""
    return evaluate_register_sensitivity(derive_model_rows(spark, source))


def delivery_grid_search(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Grid-search a random forest that predicts caesarean delivery from numeric and categorical columns."""
    return caesarean_grid_search(
        birth_records(spark, source), target or new_scratch_path(spark, "delivery")
    )


def birth_weight_forest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit a random forest to birth weight and report its held-out R-squared."""
    return fit_birth_weight_forest(
        birth_records(spark, source), target or new_scratch_path(spark, "birth-weight")
    )
