"""Ingest the area catalogue. A unit is a small area within a parent region; unit = parent × 1000 + local code."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import parse_decimal_comma, parse_integer
from tallyfield.functions.text import zero_pad
from tallyfield.operators.ranking import first_per_key
from tallyfield.sources.documents import write_manifest
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import require_non_empty

CODES_PER_PARENT = 1000


def area_catalog(areas: DataFrame) -> DataFrame:
    """Return one row per unit with numeric keys, zero-padded codes, names and coordinates."""
    parsed_df = areas.select(
        "*",
        *aliased_exprs(
            unit=parse_integer("cod_mpio"), parent=parse_integer("cod_dpto")
        ),
    )
    valid_df = parsed_df.where("unit IS NOT NULL AND parent IS NOT NULL")
    return first_per_key(valid_df, ["unit"], "cod_mpio").select(
        "unit",
        "parent",
        *aliased_exprs(
            unit_code=zero_pad("unit", 5),
            parent_code=zero_pad("parent", 2),
            unit_name="nom_mpio",
            parent_name="dpto",
            unit_type="tipo_municipio",
            longitude=parse_decimal_comma("longitud"),
            latitude=parse_decimal_comma("latitud"),
        ),
    )


def store_catalog(areas: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored catalogue. Fails without writing if the source is empty."""
    table = write_table(
        area_catalog(require_non_empty(areas, "the area catalogue")), path
    )
    write_manifest(table, path, rows=table.count())
    return table
