"""Reports and analyses. ``source`` is a stored lake, its publication folder or a folder of raw sources.

If ``target`` is omitted, reports are written to a new shared scratch folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfield.analysis import covariates, outbreaks, territory
from tallyfield.analysis.access import compute_referral_distances
from tallyfield.analysis.reporting import classify_reporting_patterns
from tallyfield.analysis.target import (
    compute_count_diagnostics,
    compute_count_histograms,
    highest_rates,
)
from tallyfield.modelling.table import derive_outcomes
from tallyfield.operators.profiling import repeated_keys
from tallyfield.panels.derived import CENSUS_TABLES, COVARIATE_TABLES
from tallyfield.panels.lake import Lake, open_layers
from tallyfield.panels.weekly import weekly_panel
from tallyfield.session import concurrently, materialize, new_scratch_path
from tallyfield.sources.documents import collect_summaries, utc_today, write_document
from tallyfield.sources.parquet import overwrite_year_partitions, write_table
from tallyfield.sources.tables import require_non_empty


def _load_unit_totals(spark: SparkSession, source: str, *table_names: str) -> DataFrame:
    return territory.aggregate_unit_totals(
        open_layers(spark, source).panel("cases", *table_names)
    )


def _load_imputed_covariates(spark: SparkSession, source: str) -> DataFrame:
    return covariates.impute_medians(
        covariates.count_covariate_combinations(
            open_layers(spark, source).panel(*COVARIATE_TABLES)
        )
    )


def annual_change(spark: SparkSession, source: str) -> DataFrame:
    """Compare yearly national cases and deaths with the official benchmark and the pre-pandemic baseline."""
    return territory.compute_yearly_change(
        open_layers(spark, source).panel("cases", "deaths")
    )


def top_parents_by_volume(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top ten regions by case count, with their deaths, unit count, poverty and rurality."""
    return territory.get_top_parents_by_cases(
        _load_unit_totals(spark, source, "deaths", *CENSUS_TABLES)
    )


def top_parents_by_rate(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top ten regions by case rate, among those above a minimum population."""
    return territory.get_top_parents_by_rate(
        _load_unit_totals(spark, source, *CENSUS_TABLES)
    )


def structural_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate poverty, rurality and care capacity with the case rate across units."""
    return territory.compute_covariate_correlations(
        _load_unit_totals(spark, source, *CENSUS_TABLES, "capacity")
    )


def suspicious_silence(spark: SparkSession, source: str) -> DataFrame:
    """Find high-poverty units above a minimum population that report almost no cases."""
    return territory.find_low_reporting_poor_units(
        _load_unit_totals(spark, source, *CENSUS_TABLES)
    )


def rate_by_capacity_score(spark: SparkSession, source: str) -> DataFrame:
    """Compare pooled case rates across delivery capacity scores."""
    return territory.compute_rates_by_capacity(
        _load_unit_totals(spark, source, "population", "capacity")
    )


def weekly_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the national weekly seasonality of cases and flag unusual weeks."""
    layers = open_layers(spark, source)
    return territory.compute_weekly_seasonality(layers.weeks, years=layers.study.years)


def territorial_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all seven territorial analyses on the stored panels and return the key metrics."""
    layers, target = open_layers(spark, source), target or new_scratch_path(
        spark, "territory"
    )
    if not isinstance(layers, Lake):
        panels = {
            "half_year": layers.panel("cases", "deaths", *CENSUS_TABLES, "capacity"),
            "weekly": weekly_panel(layers.cases, layers.catalog),
        }
        layers = Lake(spark, target)
        concurrently(
            spark,
            [
                partial(write_table, panel_df, layers.path(name))
                for name, panel_df in panels.items()
            ],
        )
    summary_path = f"{target}/summary.json"
    return territory.write_territorial_report(
        layers.panel(), layers.weeks, summary_path, layers.study.years
    )


def target_diagnostics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report overdispersion, excess zeros and outliers in the half-year counts, with the ten highest rates."""
    outcomes_df = derive_outcomes(spark, source)
    diagnostics_df = materialize(compute_count_diagnostics(outcomes_df))
    report = collect_summaries(
        {"diagnostics": diagnostics_df, "highest_rates": highest_rates(outcomes_df)}
    )
    write_document(
        spark, f"{target or new_scratch_path(spark, 'target')}/diagnostics.json", report
    )
    return diagnostics_df


def target_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of the half-year counts, the log counts and the clipped rate."""
    return compute_count_histograms(derive_outcomes(spark, source))


def feature_diagnostics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Profile every candidate covariate and write a report with the redundant pairs and variance inflation factors."""
    path = f"{target or new_scratch_path(spark, 'covariates')}/diagnostics.json"
    return covariates.write_covariate_report(
        open_layers(spark, source).panel(*COVARIATE_TABLES), path
    )


def feature_rank_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute rank correlations between all covariates and flag the redundant pairs."""
    return covariates.compute_rank_correlations(_load_imputed_covariates(spark, source))


def variance_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the variance inflation factor of each continuous covariate to measure multicollinearity."""
    return covariates.compute_vif(_load_imputed_covariates(spark, source))


def outbreak_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Alert on weeks in which a unit's cases spike above its own moving baseline."""
    layers = open_layers(spark, source)
    return outbreaks.detect_moving_baseline_alerts(
        layers.weeks, years=layers.study.years
    )


def seasonal_outbreak_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest alerts from a moving seasonal baseline at horizons of 2, 4 and 6 weeks."""
    layers = open_layers(spark, source)
    weekly_df = materialize(layers.weeks)
    model = outbreaks.fit_outbreak_model(
        layers.panel("population", "capacity"), weekly_df, layers.study.years
    )
    return outbreaks.backtest_alerts(model.baselines(weekly_df))


def reporting_pattern_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each unit's reporting as adequate, under-reporting, over-reporting or silent."""
    return classify_reporting_patterns(
        open_layers(spark, source).panel("cases", *CENSUS_TABLES)
    )


def referral_distance(spark: SparkSession, source: str) -> DataFrame:
    """Find every unit's nearest unit with a level-3 institution, and the distance to it."""
    layers = open_layers(spark, source)
    return compute_referral_distances(layers.catalog, layers.facilities)
