"""Feature attributions and rate ratios for count models. Results describe area-level risk, never individual risk."""

from math import exp

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import (
    array_of,
    double,
    literal,
    map_of,
    aliased_exprs,
)
from tallyfield.ml.shapley import base_value, contributions
from tallyfield.modelling.count_model import CountModel
from tallyfield.modelling.table import ROW_KEY
from tallyfield.session import materialize, repartition_across_tasks
from tallyfield.sources.tables import create_local_df

Z_SCORE_95 = 1.959964


def attribute_predictions(df: DataFrame, model: CountModel) -> DataFrame:
    """Return a boosted model's SHAP values, one per input row and feature.

    ``contribution`` is the feature's additive effect on ln(``predicted``), relative to ``base_value``.
    """
    trees = model.predictor
    features_df = model.preprocessing.apply(df).select(*ROW_KEY, *trees.features)
    # Co-locate each unit's periods so that a task computes SHAP values only once for their shared feature values.
    partitioned_df = repartition_across_tasks(features_df, "unit").sortWithinPartitions(
        "unit"
    )
    shap_df = materialize(
        partitioned_df.withColumns(
            {"effects": contributions(trees), "predicted": trees.prediction()}
        )
    )
    return shap_df.selectExpr(
        "*", "posexplode(effects) AS (position, contribution)"
    ).selectExpr(
        *ROW_KEY,
        f"{array_of(map(literal, trees.features))}[position] AS feature",
        f"{array_of(trees.features)}[position] AS feature_value",
        "contribution",
        f"{double(base_value(trees))} AS base_value",
        "predicted",
    )


def summarize_attributions(attributions_df: DataFrame, model: CountModel) -> DataFrame:
    """Return each feature's mean absolute contribution and share of total split gain, largest contribution first."""
    gain_shares_expr = map_of(
        {name: double(share) for name, share in model.predictor.gain_shares().items()}
    )
    means_df = attributions_df.groupBy("feature").agg(
        *aliased_exprs(mean_absolute_contribution="avg(abs(contribution))")
    )
    return means_df.select(
        "*", *aliased_exprs(gain_share=f"{gain_shares_expr}[feature]")
    ).orderBy(F.desc("mean_absolute_contribution"))


def rate_ratios(spark: SparkSession, model: CountModel) -> DataFrame:
    """Return the rate ratio for an increase of one standard deviation in each regression feature.

    ``low`` and ``high`` bound the 95% Wald interval, which assumes the model's variance is correctly specified. The
    ratio and both bounds are null for features that were constant in training.
    """
    regression, rows = model.predictor, []
    for name, scale, coefficient, std_error in zip(
        regression.features,
        regression.scales,
        regression.coefficients,
        regression.standard_errors,
    ):
        ratio_and_bounds = (
            (
                exp(min(coefficient + sign * Z_SCORE_95 * std_error, 700))
                if std_error
                else None
            )
            for sign in (0, -1, 1)
        )
        rows.append((name, scale if std_error else 0.0, coefficient, *ratio_and_bounds))
    schema = "feature STRING, deviation DOUBLE, coefficient DOUBLE, rate_ratio DOUBLE, low DOUBLE, high DOUBLE"
    return create_local_df(spark, rows, schema)
