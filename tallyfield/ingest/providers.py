"""Ingest health institutions and installed capacity per unit from registers that identify places by name only."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import total, parse_integer
from tallyfield.functions.text import normalize_name
from tallyfield.ingest.places import resolve_places
from tallyfield.session import materialize
from tallyfield.sources.documents import records, write_manifest
from tallyfield.sources.parquet import write_table

IS_ENABLED_INSTITUTION = "clpr_codigo = '1' AND habilitado = 'SI'"

# Predicate that an enabled institution's register row must satisfy to be included in each count.
FACILITY_CONDITIONS = {
    "facilities": "true",
    **{f"facilities_level{level}": f"level = {level}" for level in (1, 2, 3)},
    "facilities_state": "ese = 'SI'",
    "facilities_public": "naju_nombre = 'Pública'",
    "facilities_private": "naju_nombre = 'Privada'",
}

# Predicate on the normalised group and description that defines each capacity type.
CAPACITY_CONDITIONS = {
    "delivery_beds": "kind = 'CAMAS' AND description = 'ATENCION DEL PARTO'",
    "adult_icu_beds": "kind = 'CAMAS' AND description LIKE 'CUIDADO INTENSIVO ADULTO%'",
    "neonatal_icu_beds": "kind = 'CAMAS' AND description LIKE 'CUIDADO INTENSIVO NEONATAL%'",
    "child_icu_beds": "kind = 'CAMAS' AND description LIKE 'CUIDADO INTENSIVO PEDIATRICO%'",
    "neonatal_intermediate_beds": "kind = 'CAMAS' AND description LIKE '%INTERMEDIO NEONATAL%'",
    "delivery_rooms": "kind = 'SALAS' AND description = 'PARTOS'",
    "surgery_rooms": "kind = 'SALAS' AND description IN ('QUIROFANO', 'SALA DE CIRUGIA')",
    "procedure_rooms": "kind = 'SALAS' AND description = 'PROCEDIMIENTOS'",
    "ambulances": "kind = 'AMBULANCIAS' AND description = 'MEDICALIZADA'",
}
FLAGGED_CAPACITY_COLUMNS = (
    "delivery_beds",
    "adult_icu_beds",
    "neonatal_icu_beds",
    "delivery_rooms",
    "surgery_rooms",
)
SCORED_CAPACITY_COLUMNS = ("delivery_beds", "adult_icu_beds", "surgery_rooms")

_FACILITY_PLACE_COLUMNS = {"unit_name": "muni_nombre", "parent_name": "depa_nombre"}
_CAPACITY_PLACE_COLUMNS = {"unit_name": "municipio", "parent_name": "departamento"}


def resolve_place_spellings(
    facilities: DataFrame, capacity: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each distinct place name spelling in the two registers with its row count and match result."""
    place_names = facilities.select(
        *aliased_exprs(**_FACILITY_PLACE_COLUMNS)
    ).unionByName(capacity.select(*aliased_exprs(**_CAPACITY_PLACE_COLUMNS)))
    return resolve_places(
        place_names.groupBy("unit_name", "parent_name").agg(
            *aliased_exprs(n_rows="count(*)")
        ),
        catalog,
    )


def count_facilities(facilities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count enabled institutions per unit by level and ownership, excluding those with no matching unit."""
    return _aggregate_facilities_by_unit(_resolve_facility_places(facilities, catalog))


def aggregate_capacity(capacity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum beds, rooms and ambulances per unit and add a ``capacity_score`` (0 to 3) for complicated deliveries."""
    return _aggregate_capacity_by_unit(_resolve_capacity_places(capacity, catalog))


def write_facilities(facilities: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`count_facilities`. The manifest records the number of unmatched institutions."""
    resolved_df = materialize(_resolve_facility_places(facilities, catalog))
    return _store(
        _aggregate_facilities_by_unit(resolved_df), resolved_df, "facilities", path
    )


def write_capacity(capacity: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`aggregate_capacity`. The manifest records the number of unmatched rows."""
    resolved_df = materialize(_resolve_capacity_places(capacity, catalog))
    return _store(_aggregate_capacity_by_unit(resolved_df), resolved_df, "n_rows", path)


def _resolve_facility_places(facilities: DataFrame, catalog: DataFrame) -> DataFrame:
    parsed_df = facilities.select(
        "*",
        *aliased_exprs(
            **_FACILITY_PLACE_COLUMNS,
            level=parse_integer("nivel"),
            counts=IS_ENABLED_INSTITUTION,
        ),
    )
    count_exprs = {
        name: f"count_if(counts AND {condition})"
        for name, condition in FACILITY_CONDITIONS.items()
    }
    return resolve_places(
        parsed_df.groupBy(*_FACILITY_PLACE_COLUMNS).agg(
            *aliased_exprs(n_rows="count(*)", **count_exprs)
        ),
        catalog,
    )


def _aggregate_facilities_by_unit(resolved_df: DataFrame) -> DataFrame:
    matched_df = resolved_df.where("unit IS NOT NULL AND facilities > 0")
    unit_totals = matched_df.groupBy("unit").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in FACILITY_CONDITIONS})
    )
    return unit_totals.select(
        "*",
        *aliased_exprs(
            has_level3="int(facilities_level3 > 0)",
            has_level2_or_3="int(facilities_level2 + facilities_level3 > 0)",
        ),
    )


def _resolve_capacity_places(capacity: DataFrame, catalog: DataFrame) -> DataFrame:
    item_columns = {
        "kind": "nom_grupo_capacidad",
        "description": "nom_descripcion_capacidad",
    }
    grouped = capacity.groupBy(
        *aliased_exprs(**_CAPACITY_PLACE_COLUMNS, **item_columns)
    )
    item_totals = grouped.agg(
        *aliased_exprs(
            n_rows="count(*)",
            quantity=total(parse_integer("num_cantidad_capacidad_instalada")),
        )
    )
    return resolve_places(
        item_totals.withColumns(
            {name: normalize_name(name) for name in ("kind", "description")}
        ),
        catalog,
    )


def _aggregate_capacity_by_unit(resolved_df: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum(IF({condition}, quantity, 0))"
        for name, condition in CAPACITY_CONDITIONS.items()
    }
    unit_totals = (
        resolved_df.where("unit IS NOT NULL")
        .groupBy("unit")
        .agg(*aliased_exprs(**sum_exprs))
    )
    return unit_totals.select(
        "*",
        *aliased_exprs(
            **{f"has_{name}": f"int({name} > 0)" for name in FLAGGED_CAPACITY_COLUMNS}
        ),
        *aliased_exprs(
            capacity_score=" + ".join(
                f"int({name} > 0)" for name in SCORED_CAPACITY_COLUMNS
            )
        ),
    )


def _store(
    unit_totals: DataFrame,
    resolved_df: DataFrame,
    eligible_count_column: str,
    path: str,
) -> DataFrame:
    table = write_table(unit_totals, path)
    count_exprs = aliased_exprs(
        raw_rows=total("n_rows"),
        kept_rows=total(f"IF(unit IS NULL, 0, {eligible_count_column})"),
        unmatched_rows=total(f"IF(unit IS NULL, {eligible_count_column}, 0)"),
    )
    write_manifest(table, path, **records(resolved_df.agg(*count_exprs))[0])
    return table
