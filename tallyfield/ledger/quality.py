"""Profiling and integrity checks for the raw ledger tables, before deduplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.functions.numbers import finite_or_null, total
from tallyfield.ledger.tables import Ledger
from tallyfield.operators.joins import find_orphan_keys
from tallyfield.operators.profiling import (
    profile_columns,
    union_all,
    compute_value_frequencies,
)
from tallyfield.session import concurrently
from tallyfield.sources.csv_files import convert_to_parquet, read_csv_inferred
from tallyfield.sources.reports import write_report
from tallyfield.sources.tables import SCHEMAS

LOG_ENTITY_COLUMNS = {"pool_events": "pair_address", "transfers": "token_address"}

# About a month of blocks.
BLOCK_WINDOW = (11_500_000, 11_700_000)


def _with_table_name(table: str, df: DataFrame) -> DataFrame:
    return df.select(*aliased_exprs(table_name=literal(table)), "*")


def find_orphaned_references(ledger: Ledger) -> DataFrame:
    """Return each referenced ``address`` missing from its parent table, with the orphaned row count, per ``rule``."""
    foreign_keys = {
        "pool_without_token": (ledger.pools, ledger.tokens, "lower(token_address)"),
        "event_without_pool": (ledger.pool_events, ledger.pools, "pair_address"),
        "transfer_without_pool": (ledger.transfers, ledger.pools, "token_address"),
    }
    return union_all(
        find_orphan_keys(
            child_df.select(*aliased_exprs(address=key)),
            parent_df.select(*aliased_exprs(address=key)),
            "address",
        ).select(*aliased_exprs(rule=literal(rule)), "*")
        for rule, (child_df, parent_df, key) in foreign_keys.items()
    )


def count_category_values(pools: DataFrame, events: DataFrame) -> DataFrame:
    """Compute value frequencies for pool stratum, event type and token decimals."""
    stack_expr = "stack(3, 'estrato', estrato, 'decimals', string(token0_decimals), 'decimals', string(token1_decimals))"
    values = pools.selectExpr(f"{stack_expr} AS (subject, value)").union(
        events.selectExpr("'event_type'", "event_type")
    )
    return compute_value_frequencies(values, "subject", "value")


def profile_exports(
    spark: SparkSession,
    export_dir: str,
    report_path: str,
    multi_line: bool | None = None,
) -> DataFrame:
    """Profile every column of the CSV exports in ``<export_dir>/<table>`` and return the profile.

    Types are inferred, except that addresses and hashes remain strings even when they look numeric.
    The report also includes the output of :func:`count_category_values` and :func:`find_orphaned_references`.
    """

    def read_export(table: str) -> DataFrame:
        string_columns = [
            field.name
            for field in StructType.fromDDL(SCHEMAS[table])
            if field.dataType == StringType()
        ]
        return read_csv_inferred(
            spark, f"{export_dir}/{table}", string_columns, multi_line
        )

    ledger = Ledger(
        *concurrently(spark, [partial(read_export, table) for table in Ledger._fields])
    )
    profiles = [
        _with_table_name(name, profile_columns(df))
        for name, df in ledger._asdict().items()
    ]
    sections = {
        "columns": union_all(profiles),
        "value_counts": count_category_values(ledger.pools, ledger.pool_events),
        "orphans": find_orphaned_references(ledger),
    }
    return write_report(sections, report_path, keep="columns")


def compute_token_sketches(transfers: DataFrame) -> DataFrame:
    """Compute each token's exact row count and block range, with approximate distinct counts and value quantiles.

    Distinct counts are accurate to about 1% and quantiles to 0.1% of rank. The sketches are mergeable, so each
    task shuffles at most a few kilobytes per token, even for hot keys.
    """
    distinct_columns = {
        "n_senders": "from_address",
        "n_receivers": "to_address",
        "n_transactions": "transaction_hash",
    }
    approx_distinct_template = "hll_sketch_estimate(hll_sketch_agg(xxhash64({}), 13))"
    token_stats = transfers.groupBy("token_address").agg(
        *aliased_exprs(
            n_rows="count(*)",
            min_block="min(block_number)",
            max_block="max(block_number)",
        ),
        *aliased_exprs(
            **{
                name: approx_distinct_template.format(column)
                for name, column in distinct_columns.items()
            }
        ),
        *aliased_exprs(
            levels=f"percentile_approx({finite_or_null('value')}, array(0.5D, 0.95D, 0.99D), 1000)"
        ),
    )
    return token_stats.select(
        "*", *aliased_exprs(p50="levels[0]", p95="levels[1]", p99="levels[2]")
    ).drop("levels")


def compute_block_coverage(
    log_df: DataFrame, entity_col: str, block_window: tuple[int, int] = BLOCK_WINDOW
) -> DataFrame:
    """Return one row with a log's block range and its row and distinct entity counts, overall and in ``block_window``."""
    entity_stats = log_df.groupBy(entity_col).agg(
        *aliased_exprs(n="count(*)", low="min(block_number)", high="max(block_number)"),
        *aliased_exprs(
            in_window=f"count_if(block_number BETWEEN {block_window[0]} AND {block_window[1]})"
        ),
    )
    return entity_stats.agg(
        *aliased_exprs(
            n_rows=total("n"),
            min_block="min(low)",
            max_block="max(high)",
            n_entities=f"count({entity_col})",
        ),
        *aliased_exprs(
            window_rows=total("in_window"),
            window_entities=f"count(IF(in_window > 0, {entity_col}, NULL))",
        ),
    )


def convert_logs(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    multi_line: bool | None = None,
    block_window: tuple[int, int] = BLOCK_WINDOW,
) -> DataFrame:
    """Convert the CSV exports of both logs to Parquet and return :func:`compute_block_coverage` for each output."""

    def convert_table(table: str) -> DataFrame:
        parquet_df = convert_to_parquet(
            spark,
            f"{export_dir}/{table}",
            SCHEMAS[table],
            f"{output_dir}/{table}.parquet",
            multi_line,
        )
        return _with_table_name(
            table,
            compute_block_coverage(parquet_df, LOG_ENTITY_COLUMNS[table], block_window),
        )

    return union_all(
        concurrently(
            spark, [partial(convert_table, table) for table in LOG_ENTITY_COLUMNS]
        )
    )
