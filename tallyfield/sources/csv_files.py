"""Lossless CSV I/O with a header, preserving whitespace, quotes, line breaks, nulls and empty strings."""

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfield.functions.expressions import identifier, literal
from tallyfield.session import concurrently, new_scratch_path
from tallyfield.sources.csv_ranges import CsvFiles
from tallyfield.sources.documents import require_safe_to_overwrite
from tallyfield.sources.json_files import TIMESTAMP_FORMAT
from tallyfield.sources.parquet import write_table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is null and a quoted one is an empty string. Spark only distinguishes them when
# nullValue is non-empty, so use a sentinel made of Unicode noncharacters, which no export contains.
_NULL_MARKER = f"{chr(0xFDD0)}null{chr(0xFDD1)}"

# Candidate types for schema inference, narrowest first, with the regex their values must match.
_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?[0-9]{1,18}",
    "DOUBLE": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity",
    "BOOLEAN": r"(?i)true|false",
    "TIMESTAMP": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9:.]+(Z|[+-][0-9:]+)?)?",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as a directory of CSV files."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", timestampFormat=TIMESTAMP_FORMAT
    )


def _build_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multi_line,
        nullValue=_NULL_MARKER,
        positiveInf="Infinity",
        negativeInf="-Infinity",
        enforceSchema=False,
        mode="FAILFAST",
    )


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline fields without parsing the CSV, by looking for lines with an odd number of quotes."""
    quoted_lines = spark.read.text(path, lineSep="\n").where("""contains(value, '"')""")
    return (
        quoted_lines.where(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
        ).count()
        > 0
    )


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their declared types. Invalid values raise an error regardless of ANSI mode."""

    def cast_expr(name: str, dtype: str) -> str:
        error_expr = (
            f"raise_error(concat({literal(f'{name} must be {dtype}, not ')}, {name}))"
        )
        return f"coalesce(try_cast({name} AS {dtype}), IF({name} IS NULL, NULL, {error_expr})) AS {name}"

    return raw_df.selectExpr(
        *(
            cast_expr(identifier(field.name), field.dataType.simpleString())
            for field in schema
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read CSV files with the given schema, or as strings. A header mismatch or malformed row fails the job.

    Large uncompressed files are split across tasks: by Spark if there are no multiline fields, otherwise into byte
    ranges of ``range_bytes``. Set ``multi_line`` explicitly to skip the scan that detects multiline fields.
    """
    multi_line = (
        has_quoted_line_breaks(spark, path) if multi_line is None else multi_line
    )
    native_df = _build_reader(spark, multi_line).csv(path, schema)
    if not multi_line or (files := CsvFiles.at(spark, path)).any_compressed:
        return native_df
    return _cast_to_schema(
        files.records(native_df.columns, range_bytes), native_df.schema
    )


def _infer_column_type(column: str) -> str:
    """Build an aggregate expression that returns the narrowest type fitting every value of a string column."""
    value = identifier(column)
    when_clauses = (
        f"WHEN bool_and({value} RLIKE {literal(rf'\A(?:{pattern})\z')} "
        f"AND (try_cast({value} AS {dtype}) IS NOT NULL OR {value} IS NULL)) THEN '{dtype}'"
        for dtype, pattern in _TYPE_PATTERNS.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE 'STRING' END"


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    keep_as_text: Collection[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files, inferring types from all rows. Use ``keep_as_text`` for codes that only look numeric.

    The files are parsed once and staged as Parquet in the shared directory for inference and all later scans.
    """
    raw_df = write_table(
        read_csv(spark, path, multi_line=multi_line), new_scratch_path(spark, "csv")
    )
    infer_cols = [column for column in raw_df.columns if column not in keep_as_text]
    dtypes = (
        dict(
            zip(
                infer_cols,
                raw_df.selectExpr(*map(_infer_column_type, infer_cols)).first(),
            )
        )
        if infer_cols
        else {}
    )
    return raw_df.withColumns(
        {
            column: F.col(identifier(column)).cast(dtype)
            for column, dtype in dtypes.items()
        }
    )


def convert_to_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    target: str,
    multi_line: bool | None = None,
) -> DataFrame:
    """Convert CSV files to Parquet and return the result, validated against a separate source row count."""
    csv_df = read_csv(spark, path, schema, multi_line)
    parquet_df, n_read = concurrently(
        spark, [lambda: write_table(csv_df, target), csv_df.count]
    )
    if n_read != (n_written := parquet_df.count()):
        raise RuntimeError(
            f"{path} has {n_read} rows but its copy {target} has {n_written}"
        )
    return parquet_df
