"""Evaluation metrics for count predictions, focused on how well they rank geographic areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.modelling.table import ROW_KEY, TRAIN
from tallyfield.operators.association import spearman_by
from tallyfield.operators.distribution import value_distribution, quantile
from tallyfield.operators.ordered import add_row_numbers
from tallyfield.operators.ranking import top_k_per_key
from tallyfield.session import materialize

TOP_K = 50
METRICS = ("rate_mae", "spearman", f"precision_at_{TOP_K}", "log_r2")


def per_thousand(count_expr: str) -> str:
    """Return SQL that converts a count to a rate per 1,000 exposure, with exposure floored at 1."""
    return f"1000D * {count_expr} / greatest(exposure, 1)"


def evaluate_counts(
    df: DataFrame, keys: Sequence[str], places: int | None = 4
) -> DataFrame:
    """Compute ``n_rows`` and four metrics of ``predicted`` against ``cases`` per low-cardinality, non-null key.

    ``rate_mae`` is the mean absolute error of the rate. ``spearman`` is the rank correlation of the parents'
    mean observed and predicted rates. ``precision_at_50`` is the overlap between the top 50 rows by observed
    and by predicted rate. ``log_r2`` is R-squared on ln(1 + count). Negative predictions are clipped to 0.
    """
    keys, clipped_prediction = list(keys), "greatest(predicted, 0)"
    rate_cols = aliased_exprs(
        expected=clipped_prediction,
        observed_rate=per_thousand("cases"),
        predicted_rate=per_thousand(clipped_prediction),
    )
    rates_df = materialize(df.select(*keys, *ROW_KEY, "parent", "cases", *rate_cols))

    unexplained_variance = "avg(pow(ln(1 + cases) - ln(1 + expected), 2)) / nullif(var_pop(ln(1 + cases)), 0)"
    errors_df = rates_df.groupBy(*keys).agg(
        *aliased_exprs(
            n_rows="count(*)",
            rate_mae="avg(abs(observed_rate - predicted_rate))",
            log_r2=f"IF(min(cases) < max(cases), 1 - {unexplained_variance}, NULL)",
        )
    )
    # Cast to float to drop the low-order bits, which depend on summation order and would break true ties.
    parent_rates_df = rates_df.groupBy(*keys, "parent").agg(
        *aliased_exprs(
            observed="float(avg(observed_rate))", expected="float(avg(predicted_rate))"
        )
    )
    top_observed_df, top_predicted_df = (
        top_k_per_key(
            rates_df, keys, TOP_K, f"{name} DESC, {', '.join(ROW_KEY)}"
        ).select(*keys, *ROW_KEY)
        for name in ("observed_rate", "predicted_rate")
    )
    hits_df = (
        top_observed_df.join(top_predicted_df, [*keys, *ROW_KEY], "left_semi")
        .groupBy(*keys)
        .agg(*aliased_exprs(hits="count(*)"))
    )

    metric_exprs = dict(
        zip(
            METRICS,
            (
                "rate_mae",
                "spearman",
                f"coalesce(hits, 0) / least(n_rows, {TOP_K})",
                "log_r2",
            ),
        )
    )
    if places is not None:
        metric_exprs = {
            name: f"round({expr}, {places})" for name, expr in metric_exprs.items()
        }
    joined_df = errors_df.join(
        spearman_by(parent_rates_df, keys, "observed", "expected"), keys, "left"
    ).join(hits_df, keys, "left")
    return joined_df.select(*keys, "n_rows", *aliased_exprs(**metric_exprs))


def historical_mean_predictions(df: DataFrame) -> DataFrame:
    """Return the non-training rows with each unit's mean training count as the baseline ``predicted`` value."""
    unit_means_df = (
        df.where(TRAIN).groupBy("unit").agg(*aliased_exprs(predicted="avg(cases)"))
    )
    return (
        df.where(f"NOT {TRAIN}")
        .join(unit_means_df, "unit", "left")
        .fillna(0, ["predicted"])
    )


def excess_rates(predictions_df: DataFrame) -> DataFrame:
    """Compute each unit's observed minus predicted rate.

    Positive values indicate excess cases; negative values suggest under-reporting.
    """
    unit_rates_df = predictions_df.groupBy("unit", "parent").agg(
        *aliased_exprs(
            cases="sum(cases)",
            predicted="sum(predicted)",
            observed_rate="1000D * sum(cases) / sum(exposure)",
            predicted_rate="1000D * sum(predicted) / sum(exposure)",
        )
    )
    return unit_rates_df.select(
        "*", *aliased_exprs(excess="observed_rate - predicted_rate")
    )


def calibration_by_decile(
    predictions_df: DataFrame, vulnerable_quantile: float = 0.8
) -> DataFrame:
    """Compare observed and predicted cases in each ``decile`` of the predicted rate, where 10 is the highest.

    ``vulnerable_share`` is the fraction of rows whose observed rate exceeds the national ``vulnerable_quantile``.
    It rises with the decile in a useful model, and ``observed_to_predicted`` stays near 1 in a calibrated one.
    """
    rate_cols = aliased_exprs(
        observed_rate=per_thousand("cases"), predicted_rate=per_thousand("predicted")
    )
    rates_df = materialize(
        predictions_df.select(*ROW_KEY, "cases", "predicted", *rate_cols)
    )
    distribution_df = value_distribution(
        rates_df.selectExpr("observed_rate AS value"), []
    )
    threshold = distribution_df.selectExpr(quantile(vulnerable_quantile)).first()[0]
    ranked_df = add_row_numbers(
        rates_df, [], ["predicted_rate", *ROW_KEY], "position", "n_all"
    )
    return ranked_df.groupBy(
        *aliased_exprs(decile="int((position - 1) * 10 DIV n_all) + 1")
    ).agg(
        *aliased_exprs(
            n_rows="count(*)",
            cases="sum(cases)",
            predicted="sum(predicted)",
            observed_to_predicted="try_divide(sum(cases), sum(predicted))",
            mean_observed_rate="avg(observed_rate)",
            mean_predicted_rate="avg(predicted_rate)",
            vulnerable_share=f"avg(int(observed_rate > {double(threshold)}))",
        )
    )
