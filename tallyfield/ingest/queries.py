"""Ingest jobs that read from a source folder. If ``target`` is omitted, they write to a new shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.ingest.birth_files import build_file_inventory, parse_records
from tallyfield.ingest.births import read_birth_lines, write_births
from tallyfield.ingest.catalog import area_catalog, store_catalog
from tallyfield.ingest.census import write_population, write_poverty
from tallyfield.ingest.enrolment import store_enrolment
from tallyfield.ingest.feed import (
    DEATH_EVENT_CODE,
    summarize_deaths,
    read_feed,
    store_feed,
)
from tallyfield.ingest.providers import (
    resolve_place_spellings,
    write_capacity,
    write_facilities,
)
from tallyfield.session import new_scratch_path
from tallyfield.sources.tables import read_table


def ingest_case_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the feed's severe cases partitioned by year and return the stored table."""
    return store_feed(
        read_feed(spark, source), target or new_scratch_path(spark, "cases")
    )


def ingest_death_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the feed's deaths partitioned by year and return a summary of the stored table."""
    reports = read_feed(spark, source, DEATH_EVENT_CODE)
    return summarize_deaths(
        store_feed(
            reports, target or new_scratch_path(spark, "deaths"), DEATH_EVENT_CODE
        )
    )


def ingest_area_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the area catalogue with numeric keys, zero-padded codes and parsed coordinates."""
    return store_catalog(
        read_table(spark, source, "areas"), target or new_scratch_path(spark, "catalog")
    )


def ingest_poverty_sheet(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the nine census poverty indices for each unit."""
    return write_poverty(
        read_table(spark, source, "census_cells"),
        target or new_scratch_path(spark, "poverty"),
    )


def ingest_population_sheet(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each unit's census population, rural percentage and omission rate."""
    return write_population(
        read_table(spark, source, "census_cells"),
        target or new_scratch_path(spark, "population"),
    )


def ingest_enrolment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each unit's latest insurance enrolment by scheme."""
    return store_enrolment(
        read_table(spark, source, "enrolment"),
        target or new_scratch_path(spark, "enrolment"),
    )


def ingest_facilities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write counts of enabled health institutions per unit by level and ownership."""
    catalog = area_catalog(read_table(spark, source, "areas"))
    facilities = read_table(spark, source, "facilities")
    return write_facilities(
        facilities, catalog, target or new_scratch_path(spark, "facilities")
    )


def ingest_capacity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each unit's bed, room and ambulance totals and its capacity score."""
    catalog = area_catalog(read_table(spark, source, "areas"))
    return write_capacity(
        read_table(spark, source, "capacity"),
        catalog,
        target or new_scratch_path(spark, "capacity"),
    )


def ingest_births(
    spark: SparkSession, source: str, target: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Write birth counts and risk indicators per unit and year from the staged birth files."""
    return write_births(
        read_birth_lines(spark, source),
        target or new_scratch_path(spark, "births"),
        dry_run,
    )


def birth_file_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return the checksum, detected CSV dialect, year and load status of each staged birth file."""
    return build_file_inventory(read_birth_lines(spark, source))


def birth_records(spark: SparkSession, source: str) -> DataFrame:
    """Parse the birth records from all loadable staged files into one typed DataFrame."""
    return parse_records(read_birth_lines(spark, source))


def resolve_area_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the catalogue match result for each place name spelling in the provider registers."""
    catalog = area_catalog(read_table(spark, source, "areas"))
    return resolve_place_spellings(
        read_table(spark, source, "facilities"),
        read_table(spark, source, "capacity"),
        catalog,
    )
