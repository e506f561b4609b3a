"""Running aggregates over series of any length.

A window function processes each key in a single task, which fails for hot keys or when there is no key.
This module instead range-partitions the rows evenly and scans each range independently. Only a key that
crosses a range boundary needs one summary row from each of its other ranges.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.session import materialize

RANGE_ID_COLUMN = "_range"

Measure = tuple[Literal["sum", "max", "min"], str]

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def _parse_sort_term(term: str) -> Column:
    expr = term.removesuffix(" DESC")
    return F.expr(expr) if expr == term else F.expr(expr).desc()


def assign_range_ids(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order``, whose SQL terms may end in ' DESC', and add the partition ID as ``_range``.

    Spark picks the boundaries by sampling, so the result is materialized to keep them the same for every reader.
    """
    ranged_df = df.repartitionByRange(*map(_parse_sort_term, order))
    return materialize(
        ranged_df.selectExpr("*", f"spark_partition_id() AS {RANGE_ID_COLUMN}")
    )


def repartition_by_range_id(df: DataFrame, n_ranges: int) -> DataFrame:
    """Put each range in its own partition; hash partitioning would make some ranges collide."""
    return df.repartitionById(max(n_ranges, 1), RANGE_ID_COLUMN)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates per key, in ``order``, up to and including each row.

    ``measures`` maps a new column to (function, SQL expression); ``totals`` maps a new column to an expression
    that is summed over all rows of the key. The order should be unique within a key, so aggregate ties first.
    """
    totals = totals or {}
    ranged_df = assign_range_ids(df, [*keys, *order])
    n_ranges = ranged_df.rdd.getNumPartitions()
    range_window = f"PARTITION BY {', '.join([RANGE_ID_COLUMN, *keys])}"
    running_window = (
        f"{range_window} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    partial_df = repartition_by_range_id(ranged_df, n_ranges).selectExpr(
        "*",
        *(
            f"{func}({expr}) OVER ({running_window}) AS {name}"
            for name, (func, expr) in measures.items()
        ),
        *(
            f"sum({expr}) OVER ({range_window}) AS {name}"
            for name, expr in totals.items()
        ),
    )
    if n_ranges <= 1:
        return partial_df.drop(RANGE_ID_COLUMN)

    # Only the first and last key of a range can cross a boundary, so this broadcasts at most two rows per range.
    offsets_df = F.broadcast(_compute_range_offsets(ranged_df, keys, measures, totals))
    join_condition = " AND ".join(
        f"{column} <=> _other.{column}" for column in [RANGE_ID_COLUMN, *keys]
    )
    return partial_df.join(offsets_df, F.expr(join_condition), "left").select(
        *df.columns,
        *aliased_exprs(
            **{
                name: _MERGE_TEMPLATES[func].format(name, f"_other.{name}")
                for name, (func, _) in measures.items()
            }
        ),
        *aliased_exprs(**{name: f"coalesce(_other.{name}, {name})" for name in totals}),
    )


def _compute_range_offsets(
    ranged_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each range of a multi-range key, aggregate ``measures`` over preceding ranges and ``totals`` over all."""
    range_aggregates_df = ranged_df.groupBy(RANGE_ID_COLUMN, *keys).agg(
        *aliased_exprs(
            **{name: f"{func}({expr})" for name, (func, expr) in measures.items()}
        ),
        *aliased_exprs(**{name: f"sum({expr})" for name, expr in totals.items()}),
    )
    key_window = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{key_window} ORDER BY {RANGE_ID_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = range_aggregates_df.selectExpr(
        RANGE_ID_COLUMN,
        *keys,
        f"count(*) OVER ({key_window}) AS _pieces",
        *(
            f"{func}({name}) OVER ({preceding_window}) AS {name}"
            for name, (func, _) in measures.items()
        ),
        *(f"sum({name}) OVER ({key_window}) AS {name}" for name in totals),
    )
    return offsets_df.where("_pieces > 1").selectExpr("struct(*) AS _other")


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_number_col: str,
    count_col: str,
) -> DataFrame:
    """Add the 1-based row number within each key as ``row_number_col`` and the key's row count as ``count_col``."""
    return add_running_aggregates(
        df, keys, order, {row_number_col: ("sum", "1")}, totals={count_col: "1"}
    )


def forward_asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
) -> DataFrame:
    """Match each distinct (keys, ``left_on``) to the smallest ``right_on`` strictly greater than it, or null.

    Both sides are unioned and scanned in descending order, so the cost scales with the sum of their sizes
    rather than the product.
    """
    combined_df = left_df.selectExpr(*keys, left_on, "false AS _is_mark").unionByName(
        right_df.selectExpr(*keys, f"{right_on} AS {left_on}", "true AS _is_mark")
    )
    running_min = {right_on: ("min", f"IF(_is_mark, {left_on}, NULL)")}
    matched_df = add_running_aggregates(
        combined_df.distinct(), keys, [f"{left_on} DESC", "_is_mark"], running_min
    )
    return matched_df.where("NOT _is_mark").drop("_is_mark")
