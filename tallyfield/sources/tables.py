"""The raw source tables and their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfield.sources.json_files import read_json
from tallyfield.sources.paged import get_landed_path


def _string_schema(names: str) -> str:
    return ", ".join(f"{name} STRING" for name in names.split())


_LOG_POSITION_SCHEMA = "block_timestamp TIMESTAMP, block_number BIGINT, transaction_hash STRING, log_index BIGINT"

SCHEMAS = {
    "areas": _string_schema(
        "cod_mpio cod_dpto nom_mpio dpto tipo_municipio longitud latitud"
    ),
    "case_reports": _string_schema(
        "cod_eve nombre_evento semana ano cod_dpto_o cod_mun_o departamento_ocurrencia municipio_ocurrencia conteo"
    ),
    "census_cells": "workbook STRING, sheet STRING, row_no BIGINT, cells ARRAY<STRING>",
    "enrolment": _string_schema(
        "coddepto codmunicipio departamento municipio idregimen ano mes numpersonas"
    ),
    "facilities": _string_schema(
        "codigo_habilitacion clpr_codigo habilitado nivel muni_nombre depa_nombre ese naju_nombre"
    ),
    "capacity": _string_schema(
        "municipio departamento nom_grupo_capacidad nom_descripcion_capacidad num_cantidad_capacidad_instalada"
    ),
    "birth_lines": "file_name STRING, line_no BIGINT, raw_line BINARY",
    "pools": (
        "pair_address STRING, batch_no BIGINT, token0 STRING, token1 STRING, token0_decimals BIGINT, "
        "token1_decimals BIGINT, token_address STRING, creation_time TIMESTAMP, block_number BIGINT, "
        "transaction_hash STRING, pair STRING, estrato STRING, pool_creator STRING"
    ),
    "tokens": (
        "token_address STRING, token_creator STRING, token_creation_tx STRING, token_creation_block BIGINT, "
        "token_creation_timestamp TIMESTAMP"
    ),
    "pool_events": (
        "event_type STRING, pair_address STRING, sender STRING, to_address STRING, "
        f"amount0_or_reserve0_hex STRING, amount1_or_reserve1_hex STRING, {_LOG_POSITION_SCHEMA}"
    ),
    "transfers": f"token_address STRING, from_address STRING, to_address STRING, value DOUBLE, {_LOG_POSITION_SCHEMA}",
    "model_runs": (
        "run_id STRING, experiment_id BIGINT, dataset_cycle STRING, family STRING, status STRING, "
        "start_time TIMESTAMP, end_time TIMESTAMP, val_spearman DOUBLE, test_spearman DOUBLE, "
        "test_precision DOUBLE, test_mae DOUBLE, test_r2 DOUBLE, champion_since TIMESTAMP, error_text STRING"
    ),
}


class EmptySourceError(RuntimeError):
    """Raised when a source has no rows, to avoid overwriting good data with an empty table."""


def read_table(
    spark: SparkSession, source: str, name: str, fetched_as: str | None = None
) -> DataFrame:
    """Read a raw table from its landed JSON pages, falling back to the ``<name>.parquet`` file or folder."""
    if landed_path := get_landed_path(spark, source, fetched_as or name):
        return read_json(spark, landed_path, SCHEMAS[name]).drop("page")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise :class:`EmptySourceError` if it has no rows."""
    if df.isEmpty():
        raise EmptySourceError(f"no rows in {description}")
    return df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as model coefficients. Reading it triggers no Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty, typed placeholder for a missing source. The optimizer eliminates outer joins to it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
