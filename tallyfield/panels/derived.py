"""Layers computed directly from a source folder, for jobs that run without a persisted lake."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import StudyConfig
from tallyfield.ingest.birth_files import describe_files, parse_records
from tallyfield.ingest.births import aggregate_birth_indicators, read_birth_lines
from tallyfield.ingest.catalog import area_catalog
from tallyfield.ingest.census import extract_population_counts, extract_poverty_indices
from tallyfield.ingest.enrolment import get_latest_enrolment
from tallyfield.ingest.feed import DEATH_EVENT_CODE, read_feed, parse_study_reports
from tallyfield.ingest.providers import aggregate_capacity, count_facilities
from tallyfield.panels.half_year import PanelInputs, half_year_panel
from tallyfield.panels.silver import select_geocoded_reports
from tallyfield.panels.weekly import get_reported_weeks
from tallyfield.session import concurrently
from tallyfield.sources.tables import read_table

CENSUS_TABLES = ("poverty", "population")
COVARIATE_TABLES = (*CENSUS_TABLES, "enrolment", "facilities", "capacity")
ALL_PANEL_INPUTS = ("cases", "deaths", "births", *COVARIATE_TABLES)


class DerivedLayers:
    """Lazily built bronze tables and panels. Only the raw tables needed for the requested output are read."""

    def __init__(
        self, spark: SparkSession, source: str, study: StudyConfig = StudyConfig()
    ):
        self.spark = spark
        self.source = source
        self.study = study

    def _raw(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.source, table_name)

    @cached_property
    def catalog(self) -> DataFrame:
        return area_catalog(self._raw("areas"))

    @cached_property
    def feed(self) -> DataFrame:
        return parse_study_reports(
            read_feed(self.spark, self.source), first_year=self.study.first_year
        )

    @cached_property
    def cases(self) -> DataFrame:
        return select_geocoded_reports(self.feed)

    @cached_property
    def deaths(self) -> DataFrame:
        return select_geocoded_reports(
            parse_study_reports(
                read_feed(self.spark, self.source, DEATH_EVENT_CODE),
                DEATH_EVENT_CODE,
                self.study.first_year,
            )
        )

    @cached_property
    def births(self) -> DataFrame:
        lines_df = read_birth_lines(self.spark, self.source)
        return aggregate_birth_indicators(
            parse_records(lines_df, describe_files(lines_df, self.study.years))
        )

    @cached_property
    def poverty(self) -> DataFrame:
        return extract_poverty_indices(self._raw("census_cells"))

    @cached_property
    def population(self) -> DataFrame:
        return extract_population_counts(self._raw("census_cells"))

    @cached_property
    def enrolment(self) -> DataFrame:
        return get_latest_enrolment(self._raw("enrolment"))

    @cached_property
    def facilities(self) -> DataFrame:
        return count_facilities(self._raw("facilities"), self.catalog)

    @cached_property
    def capacity(self) -> DataFrame:
        return aggregate_capacity(self._raw("capacity"), self.catalog)

    @cached_property
    def weeks(self) -> DataFrame:
        return get_reported_weeks(self.cases, self.catalog, self.study.years)

    def panel(self, *input_names: str) -> DataFrame:
        """Build the half-year panel from the named inputs; columns from omitted inputs are null or zero."""
        catalog = self.catalog
        input_dfs = concurrently(
            self.spark, [partial(getattr, self, name) for name in input_names]
        )
        return half_year_panel(
            PanelInputs(catalog, **dict(zip(input_names, input_dfs))), self.study.years
        )
