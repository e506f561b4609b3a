"""Read JSON feeds and write JSON exports."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.sources.documents import require_safe_to_overwrite

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json(
    spark: SparkSession, path: str | list[str], schema: str, multi_line: bool = False
) -> DataFrame:
    """Read JSON files with an explicit schema. A malformed file fails the job.

    Each line contains one record or an array of records. With ``multi_line``, each file contains one such value.
    """
    return spark.read.json(path, schema=schema, multiLine=multi_line, mode="FAILFAST")


def write_json(rows: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as JSON Lines, preserving null fields and microsecond precision."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.json(
        path, mode="overwrite", ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT
    )
