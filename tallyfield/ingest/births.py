"""Ingest birth counts and risk indicators per unit and year."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import STUDY_YEARS
from tallyfield.functions.expressions import aliased_exprs, is_in
from tallyfield.functions.numbers import divide_half_even
from tallyfield.ingest.birth_files import (
    describe_files,
    detected_fields_sql,
    compute_file_checksums,
    parse_records,
)
from tallyfield.session import concurrently, materialize
from tallyfield.sources.documents import exists, write_manifest
from tallyfield.sources.json_files import write_json
from tallyfield.sources.parquet import (
    read_evolving_year_partitions,
    overwrite_year_partitions,
)
from tallyfield.sources.staged_lines import read_staged_lines
from tallyfield.sources.tables import SCHEMAS, create_empty_df, read_table

log = logging.getLogger(__name__)

STAGING_FOLDER = "birth_files"

# Codes and labels that identify each birth category in the source files.
CAESAREAN_CODES = ("2", "C", "CESAREA", "CESÁREA")
RURAL = ("3", "RURAL DISPERSO", "RURAL_DISPERSO", "RURAL DISPERSA")
SUBSIDISED_CODES = ("2", "SUBSIDIADO", "SUB")
INDIGENOUS_CODES = ("1", "INDIGENA", "INDÍGENA")
AFRO = ("2", "3", "4", "5", "NEGRO", "AFRO", "PALENQUERO", "RAIZAL", "MULATO")

BIRTH_INDICATORS = {
    "births_under15": "age < 15",
    "births_15_to_19": "age BETWEEN 15 AND 19",
    "births_from35": "age >= 35",
    "births_four_visits": "visits >= 4",
    "births_caesarean": is_in("delivery", CAESAREAN_CODES),
    "births_rural": is_in("zone", RURAL),
    "births_subsidised": is_in("scheme", SUBSIDISED_CODES),
    "births_indigenous": is_in("ethnicity", INDIGENOUS_CODES),
    "births_afro": is_in("ethnicity", AFRO),
    "births_low_weight": "weight > 0 AND weight < 2500",
    "births_preterm": "gestation > 0 AND gestation < 37",
}
_COUNT_COLUMNS = ("births", *BIRTH_INDICATORS)

BIRTHS_SCHEMA = ", ".join(
    [
        "unit BIGINT",
        "year INT",
        *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
        "mean_age DOUBLE",
        "mean_visits DOUBLE",
    ]
)


def read_birth_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw lines from the staging folder, falling back to the ``birth_lines`` table, then an empty DataFrame."""
    staging_path = f"{source}/{STAGING_FOLDER}"
    if exists(spark, staging_path):
        return read_staged_lines(spark, staging_path)
    if exists(spark, f"{source}/birth_lines.parquet"):
        return read_table(spark, source, "birth_lines")
    return create_empty_df(spark, SCHEMAS["birth_lines"])


def aggregate_birth_indicators(births: DataFrame) -> DataFrame:
    """Compute total births, births by risk factor, mean age and mean visits per unit and year."""
    return (
        births.where("unit IS NOT NULL")
        .groupBy("unit", "year")
        .agg(
            *aliased_exprs(
                births="count(*)",
                **{
                    name: f"count_if({condition})"
                    for name, condition in BIRTH_INDICATORS.items()
                },
                mean_age=divide_half_even("sum(age)", "count(age)", places=2),
                mean_visits=divide_half_even("sum(visits)", "count(visits)", places=2),
            )
        )
    )


def write_births(
    lines: DataFrame, path: str, dry_run: bool = False, years: range = STUDY_YEARS
) -> DataFrame:
    """Overwrite the year partitions covered by the staged files.

    Nothing is written on a dry run or if no file is loadable. The manifest records births per year and
    file counts per status. The per-file metadata (year, row count, detected fields, checksum and skip
    reason) grows with the input, so Spark writes it as JSON Lines to ``_files``.
    """
    files = materialize(describe_files(lines, years))
    indicators = aggregate_birth_indicators(parse_records(lines, files))
    status_counts = dict(files.groupBy("status").count().collect())
    log.info("birth files by status: %s", status_counts)
    if dry_run or "loaded" not in status_counts:
        return indicators

    file_metadata = files.join(compute_file_checksums(lines), "file_name").select(
        "file_name",
        "status",
        "year",
        "sha256",
        *aliased_exprs(rows="n_records", detected_fields=detected_fields_sql()),
    )
    table = overwrite_year_partitions(indicators, path)
    yearly_totals, _ = concurrently(
        lines.sparkSession,
        [
            table.groupBy("year").sum("births").collect,
            lambda: write_json(file_metadata, f"{path}/_files"),
        ],
    )
    write_manifest(
        table, path, births_per_year=dict(sorted(yearly_totals)), files=status_counts
    )
    return table


def read_stored_births(spark: SparkSession, path: str) -> DataFrame:
    """Read the births table, allowing for schema evolution across years. Missing count columns default to 0."""
    if not exists(spark, path):
        return create_empty_df(spark, BIRTHS_SCHEMA)
    return read_evolving_year_partitions(
        spark, path, BIRTHS_SCHEMA, defaults=dict.fromkeys(_COUNT_COLUMNS, 0)
    )
