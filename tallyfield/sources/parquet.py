"""Read and write ZSTD-compressed Parquet tables, with sorting, year partitioning and schema evolution."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.sources.documents import require_safe_to_overwrite


def write_table(rows: DataFrame, path: str, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. Sorting enables file skipping on the sort keys."""
    spark = rows.sparkSession
    output_df = rows.orderBy(*sorted_by) if sorted_by else rows
    output_df.write.parquet(
        require_safe_to_overwrite(spark, path), mode="overwrite", compression="zstd"
    )
    return spark.read.schema(rows.schema).parquet(path)


def overwrite_year_partitions(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``year=`` partitions present in ``rows`` and return the full table.

    The load is idempotent. Rows are not repartitioned by year first, as that would send an entire
    year through a single task. Rows with a null year are dropped.
    """
    writer = rows.where("year IS NOT NULL").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="year", compression="zstd")
    return read_year_partitions(rows.sparkSession, path, rows.schema)


def read_year_partitions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a year-partitioned table with the declared types and column order. Year filters prune partitions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_type).parquet(path).selectExpr(*struct_type.names)


def read_evolving_year_partitions(
    spark: SparkSession, path: str, schema: str, defaults: Mapping[str, int]
) -> DataFrame:
    """Read year partitions whose files differ in columns and column order into a fixed schema.

    Columns are resolved by name against ``schema``, which avoids merging footers up front. Missing values
    use their default, or null. The year comes from the file's own column, falling back to its directory name.
    """
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    column_exprs = {
        name: f"coalesce({name}, {defaults[name]})" if name in defaults else name
        for name in df.columns
    }
    partition_year = "regexp_extract(_metadata.file_path, '[/=]([0-9]+)/[^/]+$', 1)"
    column_exprs["year"] = (
        f"coalesce(year, try_cast({partition_year} AS {dict(df.dtypes)['year']}))"
    )
    return df.select(*aliased_exprs(**column_exprs))
