"""The weekly panel: one row per catalogue unit and week, for outbreak detection and seasonality analysis."""

from pyspark.sql import DataFrame

from tallyfield.functions.calendar import (
    STUDY_YEARS,
    WEEKS_PER_YEAR,
    study_years_array,
    is_study_year,
    regime_flags,
)
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import rate
from tallyfield.ingest.births import BIRTHS_SCHEMA
from tallyfield.session import repartition_across_tasks
from tallyfield.sources.tables import create_empty_df

# Maps each week 53 policy to (SQL expression for the week a report is assigned to, number of weeks per year).
_WEEK_53_POLICIES = {
    "drop": ("week", WEEKS_PER_YEAR),
    "fold": (f"IF(week = 53, {WEEKS_PER_YEAR}, week)", WEEKS_PER_YEAR),
    "keep": ("week", 53),
}


def get_reported_weeks(
    reports: DataFrame, catalog: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Return the panel weeks that have a reported count: ``unit``, ``year``, ``week`` and summed ``cases``.

    Most weeks have no reports, so analyses that treat missing weeks as zero use this instead of the dense panel.
    """
    return _aggregate_weekly_cases(reports, years).join(
        catalog.select("unit"), "unit", "left_semi"
    )


def _aggregate_weekly_cases(
    reports: DataFrame,
    years: range,
    week_sql: str = "week",
    n_weeks: int = WEEKS_PER_YEAR,
) -> DataFrame:
    valid_df = reports.where(
        f"{is_study_year('year', years)} AND {week_sql} BETWEEN 1 AND {n_weeks} AND cases IS NOT NULL"
    )
    return valid_df.groupBy(
        "unit", *aliased_exprs(year="int(year)", week=f"int({week_sql})")
    ).agg(*aliased_exprs(cases="sum(cases)"))


def weekly_panel(
    reports: DataFrame,
    catalog: DataFrame,
    births: DataFrame | None = None,
    week_53: str = "drop",
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Build the panel with one row per catalogue unit, study year and week (1-52), spreading yearly births evenly.

    ``week_53`` is 'drop' to exclude that week, 'fold' to merge it into week 52, or 'keep' to give every year 53 weeks.

    Joins run at unit-year grain, with each year's reports collected into a map of at most 53 entries. Weeks are
    exploded afterwards, so the dense rows are never shuffled. Without ``births``, the birth columns are null.
    """
    if week_53 not in _WEEK_53_POLICIES:
        raise ValueError(f"week_53 must be one of {', '.join(_WEEK_53_POLICIES)}")
    week_sql, n_weeks = _WEEK_53_POLICIES[week_53]
    births = (
        create_empty_df(catalog.sparkSession, BIRTHS_SCHEMA)
        if births is None
        else births
    )
    cases_by_week_df = (
        _aggregate_weekly_cases(reports, years, week_sql, n_weeks)
        .groupBy("unit", "year")
        .agg(*aliased_exprs(by_week="map_from_entries(collect_list((week, cases)))"))
    )
    identity_columns = (
        "unit",
        "parent",
        "unit_name",
        "parent_name",
        "longitude",
        "latitude",
    )
    years = (
        catalog.selectExpr(
            *identity_columns, f"explode({study_years_array(years)}) AS year"
        )
        .join(cases_by_week_df, ["unit", "year"], "left")
        .join(births.select("unit", "year", "births"), ["unit", "year"], "left")
    )
    weeks_df = repartition_across_tasks(years, "unit").selectExpr(
        "*", f"explode(sequence(1, {n_weeks})) AS week"
    )
    cases_sql = "coalesce(reported, 0)"
    expected_births_sql = f"births / {n_weeks}"
    return weeks_df.selectExpr("*", "by_week[week] AS reported").select(
        *identity_columns,
        "year",
        "week",
        *aliased_exprs(
            cases=cases_sql, silent="int(reported IS NULL)", **regime_flags("year")
        ),
        "births",
        *aliased_exprs(
            expected_births=expected_births_sql,
            cases_per_1000_births=rate(cases_sql, expected_births_sql, per=1000),
        ),
    )
