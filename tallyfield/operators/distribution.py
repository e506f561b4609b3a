"""Exact quantiles, ranks and histograms.

Spark's ``percentile`` holds all distinct values of a group in one task. This module instead counts each
value, which collapses heavy ties, and computes cumulative counts over range partitions. Any quantile or
rank is then a simple aggregate or projection of that table.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import (
    array_of,
    identifier,
    literal,
    aliased_exprs,
)
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.ordered import add_running_aggregates

MID_RANK = "below + (n + 1) / 2"


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns to long format: ``keep``, the column name and its ``value`` as a double."""
    values_sql = array_of(f"double({identifier(column)})" for column in columns)
    exploded_df = df.selectExpr(*keep, f"posexplode({values_sql}) AS (_column, value)")
    return exploded_df.selectExpr(
        *keep, f"{array_of(map(literal, columns))}[_column] AS {name}", "value"
    )


def value_distribution(
    df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the cumulative frequency table of non-null ``value`` for each key.

    Each distinct value has its count ``n``, the count of rows ``below`` it and the key's ``total``.
    ``weight`` is the integer number of observations that a row represents.
    """
    counts_df = (
        df.where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*aliased_exprs(n=f"sum({weight})"))
    )
    cumulative_df = add_running_aggregates(
        counts_df, keys, ["value"], {"through": ("sum", "n")}, totals={"total": "n"}
    )
    return cumulative_df.selectExpr(
        *keys, "value", "n", "through - n AS below", "total"
    )


def quantile(level: float | Fraction) -> str:
    """Return a SQL aggregate for the linearly interpolated quantile of a :func:`value_distribution`.

    The position uses integer arithmetic, so a quantile that falls on a value equals it exactly.
    """
    fraction = Fraction(level).limit_denominator(10_000)
    scaled_position = f"(total - 1) * {fraction.numerator}"
    lower, upper = (
        f"max(IF(below <= {scaled_position} DIV {fraction.denominator} + {offset}, value, NULL))"
        for offset in (0, 1)
    )
    return f"({lower} + ({upper} - {lower}) * (max({scaled_position} % {fraction.denominator}) / {fraction.denominator}))"


def bin_index_sql(edges: str, max_edges: int) -> str:
    """Return SQL counting the ``edges`` at or below ``value``, unrolled so that Spark can use codegen."""
    return " + ".join(
        [
            "0",
            *(
                f"IF(value >= get({edges}, {index}), 1, 0)"
                for index in range(max_edges)
            ),
        ]
    )


def medians(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> dict[str, float]:
    """Return the exact median of each column, or 0 for a column with no non-null values."""
    long_df = unpivot_columns(
        df.selectExpr("*", f"{weight} AS _weight"), columns, keep=["_weight"]
    )
    medians_df = (
        value_distribution(long_df, ["feature"], "_weight")
        .groupBy("feature")
        .agg(*aliased_exprs(median=quantile(0.5)))
    )
    return dict.fromkeys(columns, 0.0) | dict(medians_df.collect())


def aggregate_duplicate_rows(
    df: DataFrame, columns: Sequence[str], sums: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with ``n_rows`` and the given sums.

    Covariates repeat in every period of a panel, so this shrinks it severalfold before more expensive steps.
    """
    sum_exprs = {name: f"sum({expr})" for name, expr in (sums or {}).items()}
    return df.groupBy(*columns).agg(*aliased_exprs(n_rows="count(*)", **sum_exprs))


def histogram(df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Count ``value`` in equal-width bins from each key's minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last bin also includes the maximum. If a key's values are
    constant, its range is padded by 0.5 on each side.
    """
    keys = list(keys)
    values_df = df.where("value IS NOT NULL").select(*keys, "value")
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    bounds_df = values_df.groupBy(*keys).agg(
        *aliased_exprs(low=f"min(value) - {padding}", high=f"max(value) + {padding}")
    )

    def edge_sql(index: str) -> str:
        return f"IF({index} = {bins}, high, low + ({index}) * ((high - low) / {bins}))"

    # Floating-point division can be off by one bin at an edge, so correct it against the output edges.
    estimated_bin = (
        f"int(least(floor(try_divide(value - low, high - low) * {bins}), {bins - 1}))"
    )
    corrected_bin = f"guess - int(value < {edge_sql('guess')}) + int(guess < {bins - 1} AND value >= {edge_sql('guess + 1')})"
    binned_df = lookup_join(values_df, bounds_df, keys).selectExpr(
        "*", f"{estimated_bin} AS guess"
    )
    counts_df = binned_df.groupBy(
        *keys, "low", "high", *aliased_exprs(bin=corrected_bin)
    ).count()
    count_maps_df = counts_df.groupBy(*keys, "low", "high").agg(
        *aliased_exprs(counts="map_from_entries(collect_list((bin, count)))")
    )
    return count_maps_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).select(
        *keys,
        "bin",
        *aliased_exprs(
            lower_edge=edge_sql("bin"),
            upper_edge=edge_sql("bin + 1"),
            n_rows="coalesce(counts[bin], 0)",
        ),
    )
