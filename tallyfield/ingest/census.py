"""Ingest poverty and population per unit from headerless census spreadsheets stored as rows of cells."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import aliased_exprs_once, literal, aliased_exprs
from tallyfield.functions.numbers import (
    parse_decimal,
    divide_half_even,
    total,
    parse_integer,
)
from tallyfield.functions.text import trim_whitespace
from tallyfield.ingest.catalog import CODES_PER_PARENT
from tallyfield.operators.distribution import medians
from tallyfield.operators.ranking import first_per_key
from tallyfield.session import concurrently
from tallyfield.sources.documents import records, write_manifest
from tallyfield.sources.parquet import write_table

# Zero-based cell position of each poverty index (the percentage of people with that basic need unmet).
POVERTY_CELL_POSITIONS = {
    "poverty_total": 4,
    "poverty_extreme": 5,
    "poverty_housing": 6,
    "poverty_services": 7,
    "poverty_crowding": 8,
    "poverty_schooling": 9,
    "poverty_dependency": 10,
    "poverty_urban": 11,
    "poverty_rural": 18,
}
POVERTY_COLUMNS = tuple(POVERTY_CELL_POSITIONS)


def _cell_sql(position: int) -> str:
    return f"get(cells, {position})"


def extract_sheet(
    cells_df: DataFrame,
    sheet: str,
    banner_rows: int,
    columns: Mapping[str, str],
    measure: str,
) -> DataFrame:
    """Extract one row per ``unit`` from a sheet, computing ``columns`` from its cells.

    Rows with a null unit or main ``measure`` are dropped, which removes totals and footnotes. A repeated
    unit is a correction, so deduplication keeps its last row.
    """
    data_rows = cells_df.where(f"sheet = {literal(sheet)} AND row_no >= {banner_rows}")
    required_exprs = {name: columns[name] for name in ("unit", measure)}
    optional_exprs = {
        name: sql for name, sql in columns.items() if name not in required_exprs
    }
    valid_df = data_rows.select("*", aliased_exprs_once(**required_exprs)).dropna(
        subset=list(required_exprs)
    )
    parsed_df = valid_df.select("*", aliased_exprs_once(**optional_exprs))
    return first_per_key(parsed_df, ["unit"], "workbook DESC, row_no DESC").selectExpr(
        *columns
    )


def extract_poverty_indices(cells_df: DataFrame) -> DataFrame:
    """Extract the nine poverty indices for each unit."""
    columns = {
        "unit": f"{parse_integer(_cell_sql(0))} * {CODES_PER_PARENT} + {parse_integer(_cell_sql(2))}",
        "parent": parse_integer(_cell_sql(0)),
        "parent_name": trim_whitespace(_cell_sql(1)),
        "unit_name": trim_whitespace(_cell_sql(3)),
        **{
            name: parse_decimal(_cell_sql(position))
            for name, position in POVERTY_CELL_POSITIONS.items()
        },
    }
    return extract_sheet(
        cells_df, "nbi", banner_rows=10, columns=columns, measure="poverty_total"
    )


def extract_population_counts(cells_df: DataFrame) -> DataFrame:
    """Extract each unit's population, rural and urban percentages, and census omission (undercount) rates."""
    population_columns = ("population", "population_urban", "population_rural")
    omission_columns = ("omission", "omission_urban", "omission_rural")
    columns = {
        "unit": parse_integer(_cell_sql(0)),
        "parent_name": trim_whitespace(_cell_sql(1)),
        "unit_name": trim_whitespace(_cell_sql(2)),
        **{
            name: parse_integer(_cell_sql(position))
            for position, name in enumerate(population_columns, 3)
        },
        **{
            name: parse_decimal(_cell_sql(position))
            for position, name in enumerate(omission_columns, 6)
        },
    }
    return extract_sheet(
        cells_df, "poblacion", banner_rows=9, columns=columns, measure="population"
    ).selectExpr(
        "unit",
        f"floor(unit / {CODES_PER_PARENT}) AS parent",
        *("parent_name", "unit_name", *population_columns),
        *(
            f"{divide_half_even(f'population_{zone}', 'greatest(population, 0)', places=3, per=100)} AS pct_{zone}"
            for zone in ("rural", "urban")
        ),
        *omission_columns,
    )


def write_poverty(cells_df: DataFrame, path: str) -> DataFrame:
    """Write the poverty indices sorted by unit. The manifest lists the five poorest units."""
    return _store(
        extract_poverty_indices(cells_df),
        path,
        "poverty_total",
        {"poorest": F.desc("poverty_total")},
    )


def write_population(cells_df: DataFrame, path: str) -> DataFrame:
    """Write the population counts sorted by unit. The manifest lists the five most and least rural units."""
    ranking_orders = {
        "most_rural": F.desc("pct_rural"),
        "least_rural": F.asc("pct_rural"),
    }
    return _store(
        extract_population_counts(cells_df),
        path,
        "pct_rural",
        ranking_orders,
        population=total("population"),
    )


def _store(
    df: DataFrame,
    path: str,
    measure: str,
    ranking_orders: Mapping[str, Column],
    **total_exprs: str,
) -> DataFrame:
    table = write_table(df, path, sorted_by=["unit"])
    stats_sql = f"struct(avg({measure}) AS mean, min({measure}) AS minimum, max({measure}) AS maximum)"
    summary = table.agg(
        *aliased_exprs(
            rows="count(*)",
            parents="count(DISTINCT parent)",
            **{measure: stats_sql},
            **total_exprs,
        )
    )
    non_null_df = table.select("unit", "unit_name", "parent_name", measure).where(
        f"{measure} IS NOT NULL"
    )
    (stats,), median, top_units = concurrently(
        table.sparkSession,
        [
            lambda: records(summary),
            lambda: medians(table, [measure])[measure],
            lambda: {
                name: records(non_null_df.orderBy(order, "unit").limit(5))
                for name, order in ranking_orders.items()
            },
        ],
    )
    stats[measure]["median"] = None if stats[measure]["mean"] is None else median
    write_manifest(table, path, units=stats["rows"], **stats, **top_units)
    return table
