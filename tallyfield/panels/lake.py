"""Storage layout of the bronze, silver and gold tables under a root folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import StudyConfig, is_study_year
from tallyfield.ingest.births import read_stored_births
from tallyfield.ingest.feed import read_stored_feed
from tallyfield.panels.derived import DerivedLayers
from tallyfield.sources.documents import exists, read_document

TABLE_FOLDERS = {
    "cases": "bronze/cases",
    "deaths": "bronze/deaths",
    "catalog": "bronze/catalog",
    "poverty": "bronze/poverty",
    "population": "bronze/population",
    "enrolment": "bronze/enrolment",
    "facilities": "bronze/facilities",
    "capacity": "bronze/capacity",
    "births": "bronze/births",
    "silver": "silver/cases",
    "half_year": "gold/half_year_panel",
    "weekly": "gold/weekly_panel",
}
YEARLY_TABLE_READERS = {
    "cases": read_stored_feed,
    "deaths": read_stored_feed,
    "births": read_stored_births,
}

CURRENT_RELEASE_FILE = "current.json"
STUDY_FILE = "study.json"


@dataclass(frozen=True)
class Lake:
    """The tables stored under ``root``, addressed by their names in ``TABLE_FOLDERS``."""

    spark: SparkSession
    root: str

    @classmethod
    def published(cls, spark: SparkSession, folder: str) -> "Lake":
        """Open the latest release in a publication folder. A release is always complete and has passed validation."""
        return cls(
            spark,
            f"{folder}/{read_document(spark, f'{folder}/{CURRENT_RELEASE_FILE}')['release']}",
        )

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{TABLE_FOLDERS[table_name]}"

    def read(self, table_name: str) -> DataFrame:
        """Read a stored table. The births table is empty if it was never staged."""
        if table_name in YEARLY_TABLE_READERS:
            return YEARLY_TABLE_READERS[table_name](self.spark, self.path(table_name))
        return self.spark.read.parquet(self.path(table_name))

    @property
    def study(self) -> StudyConfig:
        """The study period and split from the lake's config file, or the defaults if there is none."""
        config_path = f"{self.root}/{STUDY_FILE}"
        return (
            StudyConfig(**read_document(self.spark, config_path))
            if exists(self.spark, config_path)
            else StudyConfig()
        )

    def _gold(self, table_name: str) -> DataFrame:
        """Read a gold panel filtered to the study years, since an incomplete run may have written other years."""
        return self.read(table_name).where(is_study_year("year", self.study.years))

    @property
    def catalog(self) -> DataFrame:
        return self.read("catalog")

    @property
    def feed(self) -> DataFrame:
        return self.read("cases")

    @property
    def facilities(self) -> DataFrame:
        return self.read("facilities")

    @property
    def weeks(self) -> DataFrame:
        return (
            self._gold("weekly")
            .where("silent = 0")
            .select("unit", "year", "week", "cases")
        )

    def panel(self, *input_names: str) -> DataFrame:
        """Read the stored half-year panel. It always includes all inputs; Parquet prunes the unused columns."""
        return self._gold("half_year")


def open_layers(spark: SparkSession, folder: str) -> Lake | DerivedLayers:
    """Open the layers in ``folder``, detecting whether it is a publication folder, a lake or a raw source folder."""
    if exists(spark, f"{folder}/{CURRENT_RELEASE_FILE}"):
        return Lake.published(spark, folder)
    lake = Lake(spark, folder)
    return (
        lake if exists(spark, lake.path("half_year")) else DerivedLayers(spark, folder)
    )
