"""Distribution diagnostics for the half-year case counts, used to choose the model family."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.operators.distribution import (
    value_distribution,
    histogram,
    quantile,
    unpivot_columns,
)
from tallyfield.operators.profiling import expand_periods
from tallyfield.operators.ranking import top_k_rows

OVERDISPERSED, UNDERDISPERSED = 1.5, 0.9
INFLATED_ZERO_PCT, MODERATE_ZERO_PCT = 40, 25
EXTREME_RATE_THRESHOLD = 20

_PERCENTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99, "p999": 0.999}


def compute_count_diagnostics(outcomes_df: DataFrame) -> DataFrame:
    """Compute dispersion, excess zeros and outliers for ``cases`` and ``rate``, per year and overall.

    ``family`` is the distribution suggested by the dispersion, and ``zeros`` categorises the share of
    zero-count periods. Outliers are counts above p75 + 1.5 * (p75 - p50).
    """
    periods_df = expand_periods(outcomes_df.select("year", "cases", "rate"))
    distribution_df = value_distribution(
        unpivot_columns(periods_df, ["cases", "rate"], keep=["period"]),
        ["period", "feature"],
    )
    feature_percentiles_df = distribution_df.groupBy("period", "feature").agg(
        *aliased_exprs(**{name: quantile(q) for name, q in _PERCENTILES.items()})
    )
    percentiles_df = feature_percentiles_df.groupBy("period").agg(
        *aliased_exprs(
            **{
                name: f"max(IF(feature = 'cases', {name}, NULL))"
                for name in _PERCENTILES
            }
        ),
        *aliased_exprs(rate_p99="max(IF(feature = 'rate', p99, NULL))"),
    )
    # The percentiles are small enough to broadcast: one row per study year plus one overall.
    summary_df = (
        periods_df.join(F.broadcast(percentiles_df), "period")
        .groupBy(*percentiles_df.columns)
        .agg(
            *aliased_exprs(
                n_rows="count(*)",
                mean="avg(cases)",
                variance="var_samp(cases)",
                dispersion="try_divide(var_samp(cases), avg(cases))",
                max_cases="max(cases)",
                zero_pct="100D * count_if(cases = 0) / count(*)",
                n_outliers="count_if(cases > p75 + 1.5D * (p75 - p50))",
                n_extreme_rates=f"count_if(rate > {EXTREME_RATE_THRESHOLD})",
            )
        )
    )
    return summary_df.select(
        *"period n_rows mean variance dispersion max_cases".split(),
        *_PERCENTILES,
        *aliased_exprs(
            family=(
                f"CASE WHEN dispersion > {double(OVERDISPERSED)} THEN 'negbin' "
                f"WHEN dispersion < {double(UNDERDISPERSED)} THEN 'underdispersed' ELSE 'poisson' END"
            ),
            zero_pct="zero_pct",
            poisson_zero_pct="100 * exp(-mean)",
            zeros=(
                f"CASE WHEN zero_pct > {INFLATED_ZERO_PCT} THEN 'inflated' "
                f"WHEN zero_pct > {MODERATE_ZERO_PCT} THEN 'moderate' ELSE 'low' END"
            ),
        ),
        *"n_outliers rate_p99 n_extreme_rates".split(),
    )


def highest_rates(outcomes_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` half-year rows with the highest observed rate."""
    rates_df = outcomes_df.select(
        "unit", "parent", "year", "half", "cases", "exposure", "rate"
    )
    return top_k_rows(rates_df, k, [F.desc("rate"), "unit", "year", "half"])


def compute_count_histograms(outcomes_df: DataFrame, bins: int = 60) -> DataFrame:
    """Compute histograms of the counts, the log counts and the rate clipped at its 99th percentile."""
    rate_distribution_df = value_distribution(
        outcomes_df.selectExpr("rate AS value"), []
    )
    rate_cap = rate_distribution_df.selectExpr(quantile(0.99)).first()[0] or 0
    series_df = outcomes_df.select(
        "cases",
        *aliased_exprs(
            log_cases="ln(1 + cases)", clipped_rate=f"least(rate, {double(rate_cap)})"
        ),
    )
    return histogram(
        unpivot_columns(series_df, series_df.columns, name="series"), ["series"], bins
    )
