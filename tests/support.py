"""Helpers for comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfield.sources.tables import SCHEMAS, create_local_df


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def reference_roc_auc(scores: Iterable[float], labels: Iterable[bool]) -> float:
    """Compute ROC AUC by brute force, comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def make_raw_table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with a raw table's schema from partial rows, filling missing columns with null."""
    names = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_local_df(
        spark,
        [[row.get(column) for column in names] for row in rows],
        SCHEMAS[table_name],
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the raw Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    rows = zip(
        *(
            [_normalize_value(value) for value in table[name].to_pylist()]
            for name in names
        )
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows in any order, within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names), (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    names = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, names), _sorted_rows(expected, names)
    ):
        if actual_row != expected_row:
            mismatches = {
                name: pair
                for name, *pair in zip(names, actual_row, expected_row)
                if not _values_match(*pair)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"
