"""Geographic and temporal case distribution, and its correlation with poverty, rurality and care capacity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.calendar import (
    PANDEMIC_YEARS,
    STUDY_YEARS,
    WEEKS_PER_YEAR,
    study_years_array,
)
from tallyfield.functions.expressions import case_when, literal, aliased_exprs
from tallyfield.functions.numbers import pearson, rate
from tallyfield.operators.ranking import top_k_rows
from tallyfield.session import materialize
from tallyfield.sources.documents import collect_summaries, write_document
from tallyfield.sources.tables import create_local_df

# Annual case counts published in the national health institute's bulletin.
OFFICIAL_CASES = {2019: 23488}

CORRELATED_PAIRS = {
    "poverty_rate": ("poverty_total", "rate"),
    "rural_rate": ("pct_rural", "rate"),
    "capacity_rate": ("capacity_score", "rate"),
    "poverty_cases": ("poverty_total", "cases"),
}

_UNIT_ATTRIBUTES = (
    "parent",
    "unit_name",
    "parent_name",
    "population",
    "poverty_total",
    "pct_rural",
    "capacity_score",
)


def _percent_change_sql(value: str, baseline: str) -> str:
    return f"try_divide(100 * ({value} - {baseline}), {baseline})"


def aggregate_unit_totals(panel_df: DataFrame) -> DataFrame:
    """Aggregate the half-year panel to one row per unit, summing cases and deaths over all periods."""
    return panel_df.groupBy("unit", *_UNIT_ATTRIBUTES).agg(
        *aliased_exprs(cases="sum(cases)", deaths="sum(deaths)")
    )


def compute_yearly_change(
    panel_df: DataFrame, benchmark: Mapping[int, int] = OFFICIAL_CASES
) -> DataFrame:
    """Return national cases and deaths per year, with an external benchmark and the change from the pre-pandemic mean."""
    measures = ("cases", "deaths")
    yearly_df = panel_df.groupBy("year").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in measures})
    )
    benchmark_sql = case_when(
        {f"year = {year}": str(cases) for year, cases in benchmark.items()},
        "bigint(NULL)",
    )
    # An unpartitioned window is safe here: the input has one row per study year.
    baselines = {
        f"{name}_baseline": f"avg(IF(year < {PANDEMIC_YEARS[0]}, {name}, NULL)) OVER ()"
        for name in measures
    }
    changes = {
        f"{name}_change_pct": _percent_change_sql(name, f"{name}_baseline")
        for name in measures
    }
    return yearly_df.select(
        "*", *aliased_exprs(benchmark=benchmark_sql, **baselines)
    ).select("*", *aliased_exprs(**changes))


def get_top_parents_by_cases(units_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` regions by case count, given the output of :func:`aggregate_unit_totals`."""
    parents_df = units_df.groupBy("parent", "parent_name").agg(
        *aliased_exprs(cases="sum(cases)", deaths="sum(deaths)", n_units="count(*)"),
        *aliased_exprs(mean_poverty="avg(poverty_total)", mean_rural="avg(pct_rural)"),
    )
    return top_k_rows(parents_df, k, [F.desc("cases"), "parent", "parent_name"])


def get_top_parents_by_rate(
    units_df: DataFrame, min_population: int = 50_000, k: int = 10
) -> DataFrame:
    """Return the top ``k`` regions above ``min_population`` by cases per 1,000 of half their population.

    Expects the output of :func:`aggregate_unit_totals`.
    """
    parents_df = (
        units_df.where("population IS NOT NULL")
        .groupBy("parent", "parent_name")
        .agg(
            *aliased_exprs(cases="sum(cases)", population="sum(population)"),
            *aliased_exprs(
                rate=rate("sum(cases)", "sum(population) / 2", per=1000),
                mean_poverty="avg(poverty_total)",
            ),
        )
    )
    return top_k_rows(
        parents_df.where(f"population > {min_population}"),
        k,
        [F.desc("rate"), "parent", "parent_name"],
    )


def compute_covariate_correlations(units_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair in ``CORRELATED_PAIRS`` across populated units.

    Expects the output of :func:`aggregate_unit_totals`.
    """
    rates_df = units_df.where("population > 0").select(
        "*", *aliased_exprs(rate=rate("cases", "population", per=1000))
    )
    pair_structs = ", ".join(
        f"struct({literal(name)} AS pair, count({x}, {y}) AS n_units, {pearson(x, y)} AS correlation)"
        for name, (x, y) in CORRELATED_PAIRS.items()
    )
    return rates_df.selectExpr(f"array({pair_structs}) AS pairs").selectExpr(
        "inline(pairs)"
    )


def find_low_reporting_poor_units(
    units_df: DataFrame,
    min_poverty: float = 70,
    min_population: int = 1000,
    max_cases: int = 5,
    k: int = 20,
) -> DataFrame:
    """Return the ``k`` poorest units above ``min_population`` that report at most ``max_cases`` cases.

    Expects the output of :func:`aggregate_unit_totals`.
    """
    low_reporting_df = units_df.where(
        f"poverty_total >= {min_poverty} AND population > {min_population} AND cases <= {max_cases}"
    )
    report_df = low_reporting_df.select(
        "unit", "unit_name", "parent_name", "poverty_total", "population", "cases"
    )
    return top_k_rows(
        report_df, k, [F.desc("poverty_total"), F.desc("population"), "unit"]
    )


def compute_rates_by_capacity(units_df: DataFrame) -> DataFrame:
    """Compute pooled cases per 1,000 people by capacity score, given the output of :func:`aggregate_unit_totals`."""
    return (
        units_df.where("population > 0")
        .groupBy("capacity_score")
        .agg(
            *aliased_exprs(
                n_units="count(*)", cases="sum(cases)", population="sum(population)"
            ),
            *aliased_exprs(rate=rate("sum(cases)", "sum(population)", per=1000)),
        )
    )


def compute_weekly_seasonality(
    weekly_df: DataFrame, threshold_pct: float = 15, years: range = STUDY_YEARS
) -> DataFrame:
    """Summarize national case totals by week number across years.

    A week is ``flagged`` if its mean deviates from the overall weekly mean by more than ``threshold_pct`` percent.
    ``weekly_df`` may be the dense weekly panel or only its reported weeks.
    """
    calendar_df = weekly_df.sparkSession.range(
        1, WEEKS_PER_YEAR + 1, numPartitions=1
    ).selectExpr(
        f"explode({study_years_array(years)}) AS year", "int(id) AS week", "0L AS cases"
    )
    zero_filled_df = weekly_df.select("year", "week", "cases").unionByName(calendar_df)
    totals_df = zero_filled_df.groupBy("year", "week").agg(
        *aliased_exprs(n="sum(cases)")
    )
    stats_df = totals_df.groupBy("week").agg(
        *aliased_exprs(
            mean_cases="avg(n)", deviation="stddev_samp(n)", max_cases="max(n)"
        )
    )
    # An unpartitioned window is safe here: the input has one row per week number.
    deviations_df = stats_df.select(
        "*",
        *aliased_exprs(
            deviation_pct=_percent_change_sql("mean_cases", "avg(mean_cases) OVER ()")
        ),
    )
    return deviations_df.select(
        "*",
        *aliased_exprs(
            flagged=f"coalesce(abs(deviation_pct) > {threshold_pct}, false)"
        ),
    )


def write_territorial_report(
    panel_df: DataFrame, weekly_df: DataFrame, path: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Write the full results of all seven analyses to one JSON document and return each row's key metric."""
    units_df = materialize(aggregate_unit_totals(panel_df))
    analyses = {
        "annual_change": (compute_yearly_change(panel_df), "year", "cases_change_pct"),
        "top_parents_by_volume": (get_top_parents_by_cases(units_df), "rank", "cases"),
        "top_parents_by_rate": (get_top_parents_by_rate(units_df), "rank", "rate"),
        "structural_correlation": (
            compute_covariate_correlations(units_df),
            "pair",
            "correlation",
        ),
        "suspicious_silence": (
            find_low_reporting_poor_units(units_df),
            "unit",
            "poverty_total",
        ),
        "rate_by_capacity_score": (
            compute_rates_by_capacity(units_df),
            "capacity_score",
            "rate",
        ),
        "weekly_seasonality": (
            compute_weekly_seasonality(weekly_df, years=years),
            "week",
            "deviation_pct",
        ),
    }
    summary = collect_summaries({name: df for name, (df, _, _) in analyses.items()})
    write_document(panel_df.sparkSession, path, summary)
    metric_rows = [
        (
            name,
            str(row[key_col]),
            None if row[metric_col] is None else float(row[metric_col]),
        )
        for name, (_, key_col, metric_col) in analyses.items()
        for row in summary[name]
    ]
    return create_local_df(
        panel_df.sparkSession, metric_rows, "section STRING, item STRING, value DOUBLE"
    )
