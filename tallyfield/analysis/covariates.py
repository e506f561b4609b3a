"""Missing-value, skewness and multicollinearity diagnostics for the panel's candidate covariates."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.ingest.census import POVERTY_COLUMNS
from tallyfield.operators.association import (
    variance_inflation_factors,
    rank_correlations,
)
from tallyfield.operators.distribution import aggregate_duplicate_rows, medians
from tallyfield.operators.profiling import describe_features
from tallyfield.panels.half_year import PROVIDER_COLUMNS
from tallyfield.session import concurrently, materialize
from tallyfield.sources.documents import collect_summaries, write_document

REGIME_COLUMNS = ("pandemic", "reform")
COVARIATE_COLUMNS = (
    *POVERTY_COLUMNS,
    *(
        "pct_rural",
        "pct_urban",
        "omission",
        "pct_subsidised",
        "pct_contributory",
        "pct_exception",
    ),
    *PROVIDER_COLUMNS,
    *REGIME_COLUMNS,
)
CONTINUOUS_COLUMNS = tuple(
    name for name in COVARIATE_COLUMNS if not name.startswith(("has_", *REGIME_COLUMNS))
)

REDUNDANCY_RHO_THRESHOLD = 0.85


def count_covariate_combinations(panel_df: DataFrame) -> DataFrame:
    """Return each distinct covariate combination and its count, ``n_rows``, over rows with a positive population."""
    covariates_df = panel_df.where("population > 0").selectExpr(
        *(f"double({name}) AS {name}" for name in COVARIATE_COLUMNS)
    )
    return materialize(aggregate_duplicate_rows(covariates_df, COVARIATE_COLUMNS))


def impute_medians(combinations_df: DataFrame) -> DataFrame:
    """Fill nulls in the output of :func:`count_covariate_combinations` with column medians weighted by ``n_rows``."""
    return combinations_df.fillna(
        medians(combinations_df, COVARIATE_COLUMNS, weight="n_rows")
    )


def compute_rank_correlations(imputed_df: DataFrame) -> DataFrame:
    """Compute the rank correlation ``rho`` of each covariate pair and flag highly correlated pairs as ``redundant``."""
    correlations_df = rank_correlations(imputed_df, COVARIATE_COLUMNS, weight="n_rows")
    rounded_df = correlations_df.select(
        *aliased_exprs(feature_a="a", feature_b="b", rho="round(correlation, 3)")
    )
    return rounded_df.select(
        "*",
        *aliased_exprs(
            redundant=f"coalesce(abs(rho) >= {double(REDUNDANCY_RHO_THRESHOLD)}, false)"
        ),
    )


def compute_vif(imputed_df: DataFrame) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each continuous covariate."""
    return variance_inflation_factors(imputed_df, CONTINUOUS_COLUMNS, weight="n_rows")


def write_covariate_report(panel_df: DataFrame, path: str) -> DataFrame:
    """Write the covariates' summary statistics, redundant pairs and VIFs, and return the summary statistics."""
    spark = panel_df.sparkSession
    combinations_df = count_covariate_combinations(panel_df)
    stats_df = materialize(
        describe_features(combinations_df, COVARIATE_COLUMNS, weight="n_rows")
    )
    imputed_df = combinations_df.fillna(
        {row.feature: row.p50 or 0.0 for row in stats_df.collect()}
    )
    correlations_df, vif_df = concurrently(
        spark,
        [
            lambda: compute_rank_correlations(imputed_df),
            lambda: compute_vif(imputed_df),
        ],
    )
    sections = {
        "features": stats_df,
        "redundant_pairs": correlations_df.where("redundant"),
        "variance_inflation": vif_df,
    }
    write_document(spark, path, collect_summaries(sections))
    return stats_df
