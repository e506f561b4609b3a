"""DuckDB reference query that defines the expected output of the daily load in tests."""

from tallyfield.functions.duckdb_sql import with_ctes
from tallyfield.ingest import duckdb_sql as bronze
from tallyfield.panels import duckdb_sql as panels

_TABLES = {
    "ingest_case_feed": (bronze.TYPED_CASES, "cases"),
    "ingest_death_feed": (bronze.TYPED_DEATHS, "cases"),
    "ingest_area_catalog": (bronze.INGEST_AREA_CATALOG, None),
    "ingest_poverty_sheet": (bronze.INGEST_POVERTY_SHEET, None),
    "ingest_population_sheet": (bronze.INGEST_POPULATION_SHEET, "population"),
    "ingest_enrolment": (bronze.INGEST_ENROLMENT, "enrolled"),
    "ingest_facilities": (bronze.INGEST_FACILITIES, "facilities"),
    "ingest_capacity": (bronze.INGEST_CAPACITY, "delivery_beds"),
    "ingest_births": (bronze.INGEST_BIRTHS, "births"),
    "build_silver_cases": (panels.BUILD_SILVER_CASES, "cases"),
    "build_half_year_panel": (panels.PANEL_WITHOUT_BIRTHS, "cases"),
    "build_weekly_panel": (panels.WEEKLY_PANEL_WITHOUT_BIRTHS, "cases"),
}

DAILY_REFRESH = with_ctes(
    "SELECT *, (SELECT bool_and(passed) FROM outcomes WHERE blocking) AS published FROM sizes",
    sizes=" UNION ALL ".join(
        f"SELECT '{job}' AS job, count(*) AS n_rows, "
        f"{f'coalesce(sum({measure}), 0)' if measure else 'NULL'}::BIGINT AS total FROM ({sql})"
        for job, (sql, measure) in _TABLES.items()
    ),
    outcomes=panels.VALIDATE_LAYERS,
)
