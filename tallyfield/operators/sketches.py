"""Compact, mergeable summaries of numeric series for drift detection and profiling without rescanning the data.

A summary holds a KLL sketch (Karnin, Lang and Liberty, 2016), whose size grows only logarithmically with the count,
plus the exact count, min, max and moments. Each task pre-aggregates its own rows, so a period of any size shuffles one
sketch per task. KLL is randomized, so estimates may differ between runs, within their error bounds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import array_of, double, aliased_exprs
from tallyfield.functions.numbers import finite_or_null
from tallyfield.operators.distribution import bin_index_sql
from tallyfield.operators.drift import PSI_THRESHOLD, stability_term
from tallyfield.session import materialize

# At this size a sketch takes about 100 kB, is exact up to 4,096 values, and has a rank error under 0.1% with 99%
# confidence. Sampling it at ``QUANTILE_RESOLUTION`` evenly spaced ranks adds another 0.05%.
SKETCH_SIZE = 4096
QUANTILE_RESOLUTION = 2000

SUMMARY_SCHEMA = "n BIGINT, low DOUBLE, high DOUBLE, mean DOUBLE, variance DOUBLE, third_moment DOUBLE, sketch BINARY"


def build_summaries(
    df: DataFrame, keys: Sequence[str], sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Build one summary per key from its finite ``value`` rows, using population central moments."""
    finite_df = df.where(f"{finite_or_null('value')} IS NOT NULL").select(
        *keys, *aliased_exprs(value="value + 0D")
    )
    return finite_df.groupBy(*keys).agg(
        *aliased_exprs(
            n="count(*)",
            low="min(value)",
            high="max(value)",
            mean="avg(value)",
            variance="var_pop(value)",
        ),
        *aliased_exprs(
            third_moment="coalesce(skewness(value) * pow(var_pop(value), 1.5), 0D)"
        ),
        *aliased_exprs(sketch=f"kll_sketch_agg_double(value, {sketch_size})"),
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's summaries into a single summary of all the underlying values."""
    key_window = f"OVER (PARTITION BY {', '.join(keys)})"
    centred_df = summaries.select(
        "*",
        *aliased_exprs(
            shift=f"mean - sum(n * mean) {key_window} / sum(n) {key_window}"
        ),
    )
    return centred_df.groupBy(*keys).agg(
        *aliased_exprs(
            n="sum(n)", low="min(low)", high="max(high)", mean="sum(n * mean) / sum(n)"
        ),
        *aliased_exprs(variance="sum(n * (variance + shift * shift)) / sum(n)"),
        *aliased_exprs(
            third_moment="sum(n * (third_moment + 3 * shift * variance + pow(shift, 3))) / sum(n)"
        ),
        *aliased_exprs(sketch="kll_merge_agg_double(sketch)"),
    )


def merge_cumulative_summaries(
    summaries: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """For each period, merge the summaries of all earlier periods, if any; ``inclusive`` adds the period itself.

    A series has one summary per calendar period, so the window size is bounded by the number of periods,
    regardless of data volume.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame_clause = f"ROWS BETWEEN {'CURRENT ROW' if inclusive else '1 FOLLOWING'} AND UNBOUNDED FOLLOWING"
    windowed_df = summaries.select(
        "*",
        *aliased_exprs(
            _later=f"collect_list({period_col}) OVER ({partition_clause} ORDER BY {period_col} {frame_clause})"
        ),
    )
    return merge_summaries(
        windowed_df.drop(period_col).selectExpr(
            "*", f"explode(_later) AS {period_col}"
        ),
        [*keys, period_col],
    )


def _quantiles_sql(probabilities: Sequence[float]) -> str:
    return f"kll_sketch_get_quantile_double(sketch, {array_of(map(double, probabilities))})"


def describe_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact count, min, max, mean, sample standard deviation and skewness, and approximate p5/p50/p95."""
    skewness_sql = "IF(n > 2 AND low < high, try_divide(third_moment, pow(variance, 1.5)) * sqrt(n * (n - 1D)) / (n - 2), NULL)"
    return summaries.select(
        "*", *aliased_exprs(at=_quantiles_sql([0.05, 0.5, 0.95]))
    ).select(
        *keys,
        *aliased_exprs(n_values="n", minimum="low", maximum="high", mean="mean"),
        *aliased_exprs(
            deviation="sqrt(try_divide(variance * n, n - 1))",
            skew=skewness_sql,
            p5="at[0]",
            p50="at[1]",
            p95="at[2]",
        ),
    )


def _sketch_to_weighted_points(
    summaries: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Sample each sketch at evenly spaced ranks, with integer weights in ``weight_col`` that sum to the exact count.

    Each point represents a range of the sorted values and takes the first of them, so short series are exact.
    """
    probabilities = [
        (i + 1e-6) / QUANTILE_RESOLUTION for i in range(QUANTILE_RESOLUTION)
    ]
    points_df = summaries.selectExpr(
        *keys, "n", f"posexplode({_quantiles_sql(probabilities)}) AS (point, value)"
    )
    weight_sql = f"n * (point + 1) DIV {QUANTILE_RESOLUTION} - n * point DIV {QUANTILE_RESOLUTION}"
    return points_df.select(
        *keys, "value", *aliased_exprs(**{weight_col: weight_sql})
    ).where(f"{weight_col} > 0")


def compare_summaries(
    baseline: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    n_bins: int = 10,
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute drift metrics for each key present in both inputs, with one row per baseline quantile ``bin``.

    A bin spans from its ``lower_edge`` (null for the first bin) up to the next edge. The baseline and current counts
    each sum to their exact total. A bin with equal edges is empty and excluded from ``psi``; ``ks`` is the maximum
    distance between the two CDFs. No key has more than ``2 * QUANTILE_RESOLUTION`` rows in any step.
    """
    keys, baseline = list(keys), materialize(baseline)
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    baseline_exprs = aliased_exprs(
        n_baseline="n", edges=_quantiles_sql([i / n_bins for i in range(1, n_bins)])
    )
    matched_df = baseline.select(*keys, *baseline_exprs).join(
        current.select(*keys, *aliased_exprs(n_current="n")), keys
    )
    point_dfs = _sketch_to_weighted_points(
        baseline, keys, "in_baseline"
    ), _sketch_to_weighted_points(current, keys, "in_current")
    points_df = (
        point_dfs[0]
        .unionByName(point_dfs[1], allowMissingColumns=True)
        .fillna(0, ["in_baseline", "in_current"])
    )

    cdf_exprs = (
        f"sum(in_{side}) OVER ({partition_clause} ORDER BY value) / n_{side}"
        for side in ("baseline", "current")
    )
    cdf_gaps_df = points_df.join(matched_df, keys).select(
        "*", *aliased_exprs(gap="abs({} - {})".format(*cdf_exprs))
    )
    bin_counts_df = cdf_gaps_df.groupBy(
        *keys, *aliased_exprs(bin=bin_index_sql("edges", n_bins - 1))
    ).agg(
        *aliased_exprs(
            baseline_count="sum(in_baseline)",
            current_count="sum(in_current)",
            gap="max(gap)",
        )
    )
    all_bins_df = matched_df.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin"
    ).select(
        "*",
        *aliased_exprs(
            lower_edge="get(edges, bin - 1)", n_bins="size(array_distinct(edges)) + 1"
        ),
    )
    histogram_df = all_bins_df.join(bin_counts_df, [*keys, "bin"], "left").fillna(
        0, ["baseline_count", "current_count"]
    )
    psi_term_sql = f"IF(lower_edge = get(edges, bin), 0D, {stability_term('baseline_count', 'current_count')})"
    metrics_df = histogram_df.select(
        *keys,
        *"bin n_baseline n_current lower_edge baseline_count current_count".split(),
        *aliased_exprs(
            psi=f"sum({psi_term_sql}) OVER ({partition_clause})",
            ks=f"max(gap) OVER ({partition_clause})",
        ),
    )
    return metrics_df.select("*", *aliased_exprs(drifted=f"psi >= {double(threshold)}"))
