"""Jobs that read the run log from a source folder."""

from pyspark.sql import DataFrame, SparkSession
from tallyfield.session import new_scratch_path
from tallyfield.sources.csv_files import read_csv
from tallyfield.sources.tables import SCHEMAS, read_table


def multiline_csv_scan(
    spark: SparkSession, source: str, range_bytes: int | None = None
) -> DataFrame:
    """Read a CSV export of the run log in parallel byte ranges, handling multiline error messages."""
    return read_csv(
        spark, source, SCHEMAS["model_runs"], multi_line=True, range_bytes=range_bytes
    )
