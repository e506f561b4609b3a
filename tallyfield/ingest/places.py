"""Resolve free-text place names to catalogue codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import case_when, literal, aliased_exprs
from tallyfield.functions.text import normalize_name
from tallyfield.ingest.catalog import CODES_PER_PARENT

# Maps normalised district names to unit codes. Registers may list a district as either a parent or a unit.
DISTRICT_UNIT_CODES = {"ZARANDUA D C": 20001, "ZARANDUA": 20001, "PUERTO ILVANO": 94001}

# Maps normalised (unit, parent) short names to unit codes, for places the catalogue lists by their full name.
SHORT_NAME_UNIT_CODES = {("TORVE", "QUELMARA"): 20004}


def resolve_places(
    places: DataFrame,
    catalog: DataFrame,
    districts: Mapping[str, int] = DISTRICT_UNIT_CODES,
    short_names: Mapping[tuple[str, str], int] = SHORT_NAME_UNIT_CODES,
) -> DataFrame:
    """Add normalised forms of ``unit_name`` and ``parent_name``, the matched ``unit`` and the match ``method``.

    Catalogue matches take precedence, then district overrides, then short-name aliases. No rows are
    duplicated or dropped. To avoid join skew, aggregate by the raw names first, which reduces a hot key
    to one row per spelling.
    """
    join_keys = {
        "unit_folded": normalize_name("unit_name"),
        "parent_folded": normalize_name("parent_name"),
    }
    valid_units = catalog.where(f"unit % {CODES_PER_PARENT} != 0")
    lookup_df = (
        valid_units.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(*aliased_exprs(catalog_unit="min(unit)"))
    )

    def district_unit_sql(name_column: str) -> str:
        return case_when(
            {
                f"{name_column} = {literal(name)}": str(unit)
                for name, unit in districts.items()
            }
        )

    alias_branches = {
        f"unit_folded = {literal(name)} AND parent_folded = {literal(parent)}": str(
            unit
        )
        for (name, parent), unit in short_names.items()
    }
    match_rules = {
        "catalog": "catalog_unit",
        "parent_override": district_unit_sql("parent_folded"),
        "unit_override": district_unit_sql("unit_folded"),
        "alias": case_when(alias_branches),
    }
    match_exprs = aliased_exprs(
        unit=f"coalesce({', '.join(match_rules.values())})",
        method=case_when(
            {
                f"{unit_sql} IS NOT NULL": literal(method)
                for method, unit_sql in match_rules.items()
            },
            "'unmatched'",
        ),
    )
    return (
        places.withColumns(join_keys)
        .join(lookup_df, list(join_keys), "left")
        .select(*places.columns, *join_keys, *match_exprs)
    )
