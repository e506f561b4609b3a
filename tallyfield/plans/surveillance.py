"""Weekly surveillance: incrementally score new weeks with the saved outbreak model and append to the alert log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfield.analysis.outbreaks import (
    WEEK_INDEX_SQL,
    YEAR_AND_WEEK_EXPRS,
    OutbreakModel,
    fit_outbreak_model,
    to_week_index,
)
from tallyfield.functions.calendar import FIRST_YEAR, LAST_YEAR, WEEKS_PER_YEAR
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import total
from tallyfield.operators.ranking import top_k_per_key
from tallyfield.panels.lake import Lake, open_layers
from tallyfield.panels.weekly import weekly_panel
from tallyfield.session import concurrently, materialize, new_scratch_path
from tallyfield.sources.documents import exists, read_document, write_document
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import create_empty_df

TOP_ALERT_COUNT = 10

_ALERT_SCHEMA = "unit BIGINT, parent BIGINT, cases BIGINT, baseline DOUBLE, severity DOUBLE, year INT, week INT"
_PROGRESS_FILE = "progress.json"


def _read_next_week(spark: SparkSession, log_path: str) -> int | None:
    path = f"{log_path}/{_PROGRESS_FILE}"
    return read_document(spark, path)["next_week"] if exists(spark, path) else None


def _get_logged_weeks(
    spark: SparkSession, model: OutbreakModel, log_path: str
) -> range:
    first_week = to_week_index(model.first_logged_year, 1, model.last_year)
    next_week = _read_next_week(spark, log_path)
    return range(first_week, first_week if next_week is None else next_week)


def _write_week_partitions(rows: DataFrame, path: str) -> None:
    writer = rows.hint("rebalance", "year", "week").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=["year", "week"], compression="zstd"
    )


def log_new_weeks(
    spark: SparkSession,
    model_path: str,
    panel_path: str,
    log_path: str,
    year: int,
    week: int,
) -> int:
    """Log alerts for all unprocessed weeks up to and including the given week, and return the number of weeks.

    The log starts at the model's ``first_logged_year``, which is 2021 in the default study.

    ``model_path`` and ``panel_path`` point to the saved outbreak model and weekly panel. Only the new weeks and the
    preceding year are read. A week is committed once the progress file advances past it. That file is written
    last, so a repeated or restarted run creates no duplicates and leaves committed weeks unchanged.
    """
    weekly_df = spark.read.parquet(panel_path)
    model = OutbreakModel.load(spark, model_path)
    # A year missing from the panel would otherwise be logged permanently as having no cases.
    last_year = model.last_year if weekly_df.where(f"year = {year}").isEmpty() else year
    new_weeks = range(
        _get_logged_weeks(spark, model, log_path).stop,
        to_week_index(year, week, last_year) + 1,
    )
    if new_weeks:
        scored_df = model.baselines(weekly_df, new_weeks, horizons=()).where(
            f"year > {model.first_year}"
        )
        severity_exprs = aliased_exprs(
            baseline="expected", severity="(cases - expected) / sqrt(expected)"
        )
        alerts_df = materialize(
            scored_df.where("alert").select(
                "unit", "parent", "cases", *severity_exprs, "year", "week"
            )
        )
        most_severe_df = top_k_per_key(
            alerts_df, ["year", "week"], TOP_ALERT_COUNT, "severity DESC, unit"
        )
        tables = {"alerts": alerts_df, "most_severe": most_severe_df}
        concurrently(
            spark,
            [
                partial(_write_week_partitions, df, f"{log_path}/{name}")
                for name, df in tables.items()
            ],
        )
        write_document(
            spark,
            f"{log_path}/{_PROGRESS_FILE}",
            {"next_week": new_weeks.stop, "last_year": year, "last_week": week},
        )
    return len(new_weeks)


def read_logged_alerts(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the alerts for all committed weeks."""
    if (next_week := _read_next_week(spark, log_path)) is None or not exists(
        spark, f"{log_path}/alerts"
    ):
        return create_empty_df(spark, _ALERT_SCHEMA)
    return (
        spark.read.schema(_ALERT_SCHEMA)
        .parquet(f"{log_path}/alerts")
        .where(f"{WEEK_INDEX_SQL} < {next_week}")
    )


def summarise_alerts_by_region(
    spark: SparkSession, model_path: str, log_path: str
) -> DataFrame:
    """Return unit and alert counts, alert case and baseline totals, and the top alert per logged week and region."""
    model = OutbreakModel.load(spark, model_path)
    regions_df = model.units.groupBy("parent").agg(*aliased_exprs(n_units="count(*)"))
    logged_weeks = _get_logged_weeks(spark, model, log_path)
    weeks_df = regions_df.selectExpr(
        "*",
        f"explode(sequence({logged_weeks.start - 1}, {logged_weeks.stop - 1})) AS t",
    )
    spine_df = weeks_df.where(f"t >= {logged_weeks.start}").select(
        *aliased_exprs(**YEAR_AND_WEEK_EXPRS), "parent", "n_units"
    )
    return (
        spine_df.join(
            read_logged_alerts(spark, log_path), ["year", "week", "parent"], "left"
        )
        .groupBy(*spine_df.columns)
        .agg(
            *aliased_exprs(
                n_alerts="count(unit)",
                alert_cases=total("cases"),
                alert_baseline=total("baseline"),
            ),
            *aliased_exprs(
                top_unit="min_by(unit, (-severity, unit))", top_severity="max(severity)"
            ),
        )
    )


def weekly_surveillance_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int | None = None,
    week: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Extend the alert log at ``target`` up to the given week, and summarise the whole log by region.

    ``year`` defaults to the last year of the source's study period. The outbreak model is fitted and saved only if
    the target has none. Without a ``target``, three runs are simulated in a scratch folder: one up to the previous
    week, one up to the given week, and a rerun of the given week.
    """
    end_weeks = [week] if target else [max(week - 1, 1), week, week]
    layers = open_layers(spark, source)
    target = target or new_scratch_path(spark, "surveillance")
    model_path = f"{target}/model"
    log_path = f"{target}/log"
    year = year or layers.study.last_year
    panel_path = (
        layers.path("weekly") if isinstance(layers, Lake) else f"{target}/weekly_panel"
    )
    if not isinstance(layers, Lake):
        years = range(FIRST_YEAR, max(year, LAST_YEAR) + 1)
        write_table(weekly_panel(layers.cases, layers.catalog, years=years), panel_path)
    if not OutbreakModel.is_saved(spark, model_path):
        half_year_df = layers.panel("population", "capacity")
        fit_outbreak_model(
            half_year_df, spark.read.parquet(panel_path), layers.study.years
        ).save(model_path)
    for end_week in end_weeks:
        log_new_weeks(spark, model_path, panel_path, log_path, year, end_week)
    return summarise_alerts_by_region(spark, model_path, log_path)
