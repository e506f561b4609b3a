"""Ingest the weekly surveillance feed of severe cases and deaths per area and week."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import FIRST_YEAR
from tallyfield.functions.expressions import aliased_exprs_once, aliased_exprs
from tallyfield.functions.numbers import total, parse_integer
from tallyfield.operators.profiling import expand_periods, content_digest
from tallyfield.sources.documents import exists, records, write_manifest
from tallyfield.sources.json_files import read_json
from tallyfield.sources.parquet import read_year_partitions, overwrite_year_partitions
from tallyfield.sources.tables import SCHEMAS, read_table, require_non_empty

SEVERE_CASE_EVENT_CODE = 549
DEATH_EVENT_CODE = 550

PAGES_FOLDER = "case_report_pages"
# Each event type is fetched as a separate source.
FEED_SOURCES = {SEVERE_CASE_EVENT_CODE: "cases", DEATH_EVENT_CODE: "deaths"}

FEED_SCHEMA = (
    "event_code BIGINT, event_name STRING, week BIGINT, year BIGINT, parent BIGINT, unit BIGINT, "
    "parent_name STRING, unit_name STRING, cases BIGINT"
)


def read_feed(
    spark: SparkSession, source: str, event_code: int = SEVERE_CASE_EVENT_CODE
) -> DataFrame:
    """Read the raw, string-typed feed containing an event, from JSON pages if present, otherwise from Parquet."""
    pages_path = f"{source}/{PAGES_FOLDER}"
    if exists(spark, pages_path):
        return read_json(spark, pages_path, SCHEMAS["case_reports"])
    return read_table(spark, source, "case_reports", FEED_SOURCES[event_code])


def parse_reports(
    reports: DataFrame, event_code: int = SEVERE_CASE_EVENT_CODE
) -> DataFrame:
    """Parse one event's reports into typed columns. Unparseable numbers become null; duplicates are kept."""
    numeric_columns = {
        "week": "semana",
        "year": "ano",
        "parent": "cod_dpto_o",
        "unit": "cod_mun_o",
        "cases": "conteo",
    }
    parsed_df = reports.where(f"{parse_integer('cod_eve')} = {event_code}").select(
        "*",
        aliased_exprs_once(
            **{
                name: parse_integer(raw_column)
                for name, raw_column in numeric_columns.items()
            }
        ),
    )
    return parsed_df.selectExpr(
        f"{event_code}L AS event_code",
        "nombre_evento AS event_name",
        *("week", "year", "parent", "unit"),
        "departamento_ocurrencia AS parent_name",
        "municipio_ocurrencia AS unit_name",
        "cases",
    )


def parse_study_reports(
    reports: DataFrame,
    event_code: int = SEVERE_CASE_EVENT_CODE,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return the output of :func:`parse_reports` from ``first_year`` onwards."""
    return parse_reports(reports, event_code).where(f"year >= {first_year}")


def store_feed(
    reports: DataFrame,
    path: str,
    event_code: int = SEVERE_CASE_EVENT_CODE,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Write one event's reports partitioned by year. A partial re-fetch overwrites only the years it contains.

    A feed with no severe cases is treated as a failed fetch and fails the job. A feed with no deaths is
    plausible, so it is accepted.
    """
    condition = f"event_code = {event_code} AND year >= {first_year}"
    parsed_df = parse_study_reports(reports, event_code, first_year)
    table = overwrite_year_partitions(
        (
            parsed_df
            if event_code == DEATH_EVENT_CODE
            else require_non_empty(parsed_df, f"the feed with {condition}")
        ),
        path,
    )
    measure = "deaths" if event_code == DEATH_EVENT_CODE else "cases"
    agg_exprs = aliased_exprs(
        rows="count(*)",
        **{measure: total("cases")},
        digest=content_digest(table.columns),
    )
    stats_by_year = {
        row.pop("year"): row for row in records(table.rollup("year").agg(*agg_exprs))
    }
    overall_stats = stats_by_year.pop(None, {"rows": 0, measure: 0})
    write_manifest(
        table,
        path,
        filter=condition,
        **overall_stats,
        years=dict(sorted(stats_by_year.items())),
    )
    return table


def read_stored_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`store_feed`."""
    return read_year_partitions(spark, path, FEED_SCHEMA)


def summarize_deaths(deaths: DataFrame) -> DataFrame:
    """Count rows, deaths, null counts and distinct areas in the deaths table, per year and overall."""
    area_totals = deaths.groupBy("year", "parent", "unit").agg(
        *aliased_exprs(
            n_rows="count(*)",
            deaths="sum(cases)",
            n_null_counts="count_if(cases IS NULL)",
        )
    )
    return (
        expand_periods(area_totals, always_all=True)
        .groupBy("period")
        .agg(
            *aliased_exprs(
                n_rows=total("n_rows"),
                deaths=total("deaths"),
                n_null_counts=total("n_null_counts"),
                n_units="count(DISTINCT unit)",
                n_parents="count(DISTINCT parent)",
            )
        )
    )
