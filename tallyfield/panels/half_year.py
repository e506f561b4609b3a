"""The half-year panel: one row per catalogue unit and half-year, with outcomes and covariates.

Each input is aggregated to one row per unit before joining, so all joins are one-to-one on the same join key,
regardless of skew in the fact tables. Periods are exploded last, so the wide, dense rows are never shuffled.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from tallyfield.functions.calendar import (
    STUDY_YEARS,
    study_years_array,
    is_study_year,
    regime_flags,
)
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import rate, total
from tallyfield.ingest.births import BIRTH_INDICATORS, BIRTHS_SCHEMA
from tallyfield.ingest.census import POVERTY_COLUMNS
from tallyfield.session import repartition_across_tasks
from tallyfield.sources.documents import records, write_manifest
from tallyfield.sources.parquet import write_table

IDENTITY_COLUMNS = (
    "unit",
    "parent",
    "unit_name",
    "parent_name",
    "unit_type",
    "longitude",
    "latitude",
)

# Columns selected from each unit-level table, with the types used for null placeholders when the table is missing.
_COVARIATE_SCHEMAS = {
    "poverty": dict.fromkeys(POVERTY_COLUMNS, "DOUBLE"),
    "population": {
        "population": "BIGINT",
        "pct_rural": "DOUBLE",
        "pct_urban": "DOUBLE",
        "omission": "DOUBLE",
    },
    "enrolment": {
        "enrolled": "BIGINT",
        **dict.fromkeys(
            ("pct_subsidised", "pct_contributory", "pct_exception"), "DOUBLE"
        ),
    },
    "facilities": {
        **dict.fromkeys(
            (
                "facilities",
                "facilities_level1",
                "facilities_level2",
                "facilities_level3",
                "facilities_state",
            ),
            "BIGINT",
        ),
        **dict.fromkeys(("has_level3", "has_level2_or_3"), "INT"),
    },
    "capacity": {
        **dict.fromkeys(
            (
                "delivery_beds",
                "adult_icu_beds",
                "neonatal_icu_beds",
                "delivery_rooms",
                "surgery_rooms",
            ),
            "BIGINT",
        ),
        **dict.fromkeys(
            (
                "has_delivery_beds",
                "has_adult_icu_beds",
                "has_surgery_rooms",
                "capacity_score",
            ),
            "INT",
        ),
    },
}

# Zero-filled: a unit missing from the provider registers has no providers. Missing census values are unknown
# and stay null.
PROVIDER_COLUMNS = (*_COVARIATE_SCHEMAS["facilities"], *_COVARIATE_SCHEMAS["capacity"])


def _half_year_count_sql(event: str, half: str = "half") -> str:
    return f"{event}_by_period[years_before * 2 + {half} - 1]"


def _yearly_count_sql(event: str) -> str:
    first_half = _half_year_count_sql(event, "1")
    second_half = _half_year_count_sql(event, "2")
    return f"coalesce({first_half} + {second_half}, {first_half}, {second_half})"


_CASES_SQL = f"coalesce({_half_year_count_sql('cases')}, 0)"

_COLUMN_EXPRESSIONS = {
    **{name: name for name in (*IDENTITY_COLUMNS, "year", "half")},
    "cases": _CASES_SQL,
    "silent": f"int({_half_year_count_sql('cases')} IS NULL)",
    **regime_flags("year"),
    "births": "born.births",
    "expected_births": "born.births / 2",
    "cases_per_1000_births": rate(_CASES_SQL, "born.births / 2", per=1000),
    **{
        f"pct_{name}": rate(f"born.{name}", "born.births", per=100)
        for name in BIRTH_INDICATORS
    },
    "mean_age": "born.mean_age",
    "mean_visits": "born.mean_visits",
    "deaths": f"coalesce({_half_year_count_sql('deaths')}, 0)",
    "deaths_in_year": "coalesce(yearly_deaths, 0)",
    "deaths_per_100000_births": rate(
        "coalesce(yearly_deaths, 0)", "born.births", per=100_000
    ),
    "fatality_pct": rate("yearly_deaths", "yearly_cases", per=100),
    **{name: name for schema in _COVARIATE_SCHEMAS.values() for name in schema},
}
PANEL_COLUMNS = tuple(_COLUMN_EXPRESSIONS)


@dataclass(frozen=True)
class PanelInputs:
    """Input tables for the panel. All but the catalogue are optional; omitting one does not change the panel schema.

    ``cases`` and ``deaths`` are geocoded reports; the others are the bronze tables of the same name.
    """

    catalog: DataFrame
    cases: DataFrame | None = None
    deaths: DataFrame | None = None
    births: DataFrame | None = None
    poverty: DataFrame | None = None
    population: DataFrame | None = None
    enrolment: DataFrame | None = None
    facilities: DataFrame | None = None
    capacity: DataFrame | None = None


def half_year_panel(inputs: PanelInputs, years: range = STUDY_YEARS) -> DataFrame:
    """Build the panel with one row per catalogue unit, study year and half.

    A period with no non-null count gets 0 ``cases`` and is flagged ``silent``; a reported zero is not flagged. Births,
    the death ratios and the census, insurance and provider columns are repeated across the periods they cover.
    """
    units_df = inputs.catalog.selectExpr(*IDENTITY_COLUMNS)
    for name, schema in _COVARIATE_SCHEMAS.items():
        units_df = _left_join_on_unit(units_df, getattr(inputs, name), schema)
    for event, reports in (("cases", inputs.cases), ("deaths", inputs.deaths)):
        totals_df = (
            None if reports is None else _aggregate_by_period(reports, event, years)
        )
        units_df = _left_join_on_unit(
            units_df, totals_df, {f"{event}_by_period": "ARRAY<BIGINT>"}
        )
    births_df = None if inputs.births is None else births_by_year(inputs.births, years)
    units_df = _left_join_on_unit(
        units_df, births_df, {"births_by_year": f"MAP<INT, STRUCT<{BIRTHS_SCHEMA}>>"}
    )

    yearly_exprs = [
        f"{_yearly_count_sql(event)} AS yearly_{event}" for event in ("cases", "deaths")
    ]
    periods_df = (
        repartition_across_tasks(units_df.fillna(0, PROVIDER_COLUMNS), "unit")
        .selectExpr(
            "*", f"posexplode({study_years_array(years)}) AS (years_before, year)"
        )
        .selectExpr("*", "births_by_year[year] AS born", *yearly_exprs)
        .selectExpr("*", "explode(array(1, 2)) AS half")
    )
    return periods_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in _COLUMN_EXPRESSIONS.items())
    )


def _left_join_on_unit(
    units_df: DataFrame, right_df: DataFrame | None, schema: dict[str, str]
) -> DataFrame:
    if right_df is None:
        return units_df.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            ),
        )
    return units_df.join(right_df.selectExpr("unit", *schema), "unit", "left")


def _aggregate_by_period(reports: DataFrame, event: str, years: range) -> DataFrame:
    periods = product(years, (1, 2))
    sum_exprs = (
        f"sum(IF(year = {year} AND half = {half}, cases, NULL))"
        for year, half in periods
    )
    return reports.groupBy("unit").agg(
        *aliased_exprs(**{f"{event}_by_period": f"array({', '.join(sum_exprs)})"})
    )


def births_by_year(births: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Collect each unit's births into a map from study year to that year's row."""
    year_map_sql = "map_from_entries(collect_list(struct(year, struct(*))))"
    return (
        births.where(is_study_year("year", years))
        .groupBy("unit")
        .agg(*aliased_exprs(births_by_year=year_map_sql))
    )


def write_panel(panel: DataFrame, path: str, years: range = STUDY_YEARS) -> DataFrame:
    """Write a half-year or weekly panel and a manifest with its row count, ``silent`` share and birth coverage."""
    written_df = write_table(panel, path)
    metric_exprs = aliased_exprs(
        rows="count(*)",
        silent_rows=total("silent"),
        silent_share="avg(silent)",
        birth_coverage_pct=rate("count(births)", "count(*)", per=100),
    )
    write_manifest(
        written_df,
        path,
        years=[years[0], years[-1]],
        **records(written_df.agg(*metric_exprs))[0],
    )
    return written_df
