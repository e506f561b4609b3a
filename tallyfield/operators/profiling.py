"""Data profiling: column profiles, numeric summaries, duplicate keys and content digests."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import identifier, literal, aliased_exprs
from tallyfield.functions.numbers import rate, total
from tallyfield.functions.text import pack_hex, unpack_hex
from tallyfield.operators.distribution import (
    aggregate_duplicate_rows,
    value_distribution,
    quantile,
    unpivot_columns,
)
from tallyfield.session import materialize
from tallyfield.sources.tables import create_local_df

SKEWNESS_THRESHOLD = 2

# String casts that preserve equality: adding zero turns -0.0 into 0.0, and epoch microseconds avoid DST ambiguity.
_CANONICAL_STRING_SQL = {
    "float": "string({} + 0)",
    "double": "string({} + 0)",
    "timestamp": "string(unix_micros({}))",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def expand_periods(df: DataFrame, always_all: bool = False) -> DataFrame:
    """Emit each row twice: once with its year as ``period`` and once with the period 'all'.

    ``always_all`` adds a row of nulls to 'all', so that a summary includes that period even for empty input.
    """
    periods_df = df.selectExpr("*", "explode(array(string(year), 'all')) AS period")
    if always_all:
        return periods_df.unionByName(
            df.sparkSession.sql("SELECT 'all' AS period"), allowMissingColumns=True
        )
    return periods_df


def content_digest(columns: Sequence[str]) -> str:
    """Return a SQL aggregate for an order-independent digest of the rows, as 64 hex digits.

    Two 64-bit hashes per row are summed without overflow, so duplicate rows never cancel out. The digest
    detects changes but does not protect against deliberate collisions.
    """
    sorted_columns = sorted(columns)
    hash_inputs = ", ".join(
        f"{identifier(name)} IS NULL, {identifier(name)}" for name in sorted_columns
    )
    hash_sums = ", ".join(
        total(f"CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(28, 0))")
        for seed in (1, 2)
    )
    return f"sha2(concat_ws('|', {literal(','.join(sorted_columns))}, count(*), {hash_sums}), 256)"


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``n_rows`` and content ``digest``."""
    return df.agg(*aliased_exprs(n_rows="count(*)", digest=content_digest(df.columns)))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_rows``, treating nulls as equal."""
    return aggregate_duplicate_rows(df, keys).where("n_rows > 1")


def compute_value_frequencies(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return each value's count (``n_values``) and percentage (``pct``) within a small, fixed set of groups."""
    counts_df = materialize(
        df.groupBy(group_col, value_col).agg(*aliased_exprs(n_values="count(*)"))
    )
    totals_df = counts_df.groupBy(group_col).agg(*aliased_exprs(n_all="sum(n_values)"))
    joined_df = counts_df.join(F.broadcast(totals_df), group_col)
    return joined_df.select(
        group_col, value_col, "n_values", *aliased_exprs(pct="100D * n_values / n_all")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: type, null count, exact distinct count and most frequent value.

    ``top_value`` is set for string columns only; ties go to the lexicographically smallest value.
    """
    string_casts = ", ".join(
        _CANONICAL_STRING_SQL.get(dtype, "string({})").format(identifier(name))
        for name, dtype in df.dtypes
    )
    long_df = df.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
    packed_counts_df = long_df.groupBy(
        "position", *aliased_exprs(packed=pack_hex("value"))
    ).count()
    counts_df = packed_counts_df.select(
        "position", "count", *aliased_exprs(value=unpack_hex("packed"))
    )
    # Group by frequency first, leaving only a few rows per column to search for the most frequent value.
    frequencies_df = counts_df.groupBy(
        "position", "count", *aliased_exprs(known="value IS NOT NULL")
    ).agg(*aliased_exprs(n_values="count(*)", least_value="min(value)"))
    stats_df = frequencies_df.groupBy("position").agg(
        *aliased_exprs(
            n_rows="sum(count * n_values)",
            n_null="sum(IF(known, 0, count))",
            n_distinct="sum(IF(known, n_values, 0))",
            top_value="max_by(least_value, count) FILTER (WHERE known)",
            top_count="max(IF(known, count, 0))",
        )
    )
    schema_df = create_local_df(
        df.sparkSession,
        [(position, name, dtype) for position, (name, dtype) in enumerate(df.dtypes)],
        "position INT, column_name STRING, inferred_type STRING",
    )
    return (
        schema_df.join(stats_df, "position", "left")
        .fillna(0)
        .select(
            "column_name",
            "inferred_type",
            "n_rows",
            "n_null",
            "n_distinct",
            *aliased_exprs(
                null_pct=f"coalesce({rate('n_null', 'n_rows', 100)}, 0D)",
                distinct_pct=f"coalesce({rate('n_distinct', 'n_rows', 100)}, 0D)",
                top_value="IF(inferred_type = 'string', top_value, NULL)",
            ),
            "top_count",
        )
    )


def describe_features(
    df: DataFrame, features: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Summarise each numeric ``feature``: missing rate, distinct count, spread, exact percentiles and sample skewness."""
    long_df = unpivot_columns(
        df.selectExpr("*", f"{weight} AS _weight"), features, keep=["_weight"]
    )
    non_null_count = "sum(IF(value IS NULL, 0, _weight))"
    base_stats_df = long_df.groupBy("feature").agg(
        *aliased_exprs(
            n_values=non_null_count,
            missing_pct=f"100D * (sum(_weight) - {non_null_count}) / sum(_weight)",
            mean=f"try_divide(sum(_weight * value), {non_null_count})",
        )
    )
    # base_stats_df has one row per feature, so it is safe to broadcast.
    distribution_df = value_distribution(long_df, ["feature"], "_weight").join(
        F.broadcast(base_stats_df), "feature"
    )
    distribution_stats_df = distribution_df.groupBy("feature").agg(
        *aliased_exprs(
            n_distinct="count(*)", minimum="min(value)", maximum="max(value)"
        ),
        *aliased_exprs(p5=quantile(0.05), p50=quantile(0.5), p95=quantile(0.95)),
        *aliased_exprs(
            m2="IF(count(*) = 1, 0, sum(n * pow(value - mean, 2)) / sum(n))"
        ),
        *aliased_exprs(m3="sum(n * pow(value - mean, 3)) / sum(n)"),
    )
    raw_skewness = (
        "m3 / pow(m2, 1.5) * sqrt(n_values * (n_values - 1D)) / (n_values - 2)"
    )
    skewness = f"CASE WHEN n_values < 3 THEN NULL WHEN m2 = 0 THEN 0D ELSE round({raw_skewness}, 3) END"
    return base_stats_df.join(distribution_stats_df, "feature", "left").selectExpr(
        "feature",
        "n_values",
        "coalesce(n_distinct, 0) AS n_distinct",
        "missing_pct",
        "mean",
        "sqrt(try_divide(m2 * n_values, n_values - 1)) AS deviation",
        *"minimum p5 p50 p95 maximum".split(),
        f"{skewness} AS skew",
        f"coalesce(abs({skewness}) > {SKEWNESS_THRESHOLD}, false) AS skewed",
    )
