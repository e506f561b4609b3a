"""Silver and gold jobs that read a source folder. Without a ``target`` they write to a new shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.ingest.feed import read_feed, parse_reports
from tallyfield.panels.derived import ALL_PANEL_INPUTS, DerivedLayers
from tallyfield.panels.half_year import write_panel
from tallyfield.panels.lake import open_layers
from tallyfield.panels.silver import (
    reconcile_reports,
    silver_cases,
    write_silver,
    aggregate_by_grain,
)
from tallyfield.panels.validation import check_layers
from tallyfield.panels.weekly import weekly_panel
from tallyfield.session import concurrently, materialize, new_scratch_path
from tallyfield.sources.parquet import overwrite_year_partitions, write_table


def build_silver_cases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clamp_periods: bool = False,
) -> DataFrame:
    """Write the typed cases partitioned by year, then clean them and reconcile them with the catalogue."""
    layers = DerivedLayers(spark, source)
    target = target or new_scratch_path(spark, "silver")
    feed_df = overwrite_year_partitions(layers.feed, f"{target}/bronze")
    return write_silver(feed_df, layers.catalog, f"{target}/silver", clamp_periods)


def build_half_year_panel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the dense unit-by-half-year panel with cases, deaths, births and all covariates."""
    return write_panel(
        DerivedLayers(spark, source).panel(*ALL_PANEL_INPUTS),
        target or new_scratch_path(spark, "half-year"),
    )


def build_weekly_panel(
    spark: SparkSession, source: str, target: str | None = None, week_53: str = "drop"
) -> DataFrame:
    """Write the dense unit-by-week panel; ``week_53`` is 'drop', 'fold' (merge into week 52) or 'keep'."""
    layers = DerivedLayers(spark, source)
    panel_df = weekly_panel(layers.cases, layers.catalog, layers.births, week_53)
    return write_panel(panel_df, target or new_scratch_path(spark, "weekly"))


def validate_layers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the silver table and both panels, then run all validation rules against the written tables."""
    layers, target = DerivedLayers(spark, source), target or new_scratch_path(
        spark, "layers"
    )
    layers.cases, layers.births, n_units = concurrently(
        spark,
        [
            lambda: write_table(
                silver_cases(layers.feed, layers.catalog), f"{target}/silver"
            ),
            lambda: materialize(layers.births),
            layers.catalog.count,
        ],
    )
    half_year_df, weekly_df = concurrently(
        spark,
        [
            lambda: write_table(layers.panel(*ALL_PANEL_INPUTS), f"{target}/half_year"),
            lambda: write_table(
                weekly_panel(layers.cases, layers.catalog, layers.births),
                f"{target}/weekly",
            ),
        ],
    )
    return check_layers(layers.cases, half_year_df, weekly_df, n_units)


def multi_grain_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each unit's cleaned reports by year, half-year and week in one pass."""
    return aggregate_by_grain(open_layers(spark, source).feed)


def case_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile every case in the feed as either included in the panels or excluded with a reason.

    Reads the raw feed, because a stored lake no longer contains reports with pre-study or unparseable years.
    """
    return reconcile_reports(
        parse_reports(read_feed(spark, source)), DerivedLayers(spark, source).catalog
    )
