"""Measures of association: Pearson and Spearman correlation, variance inflation factors and mutual information."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.functions.numbers import pearson
from tallyfield.operators.distribution import (
    MID_RANK,
    bin_index_sql,
    value_distribution,
    unpivot_columns,
)
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.matrices import compute_moments
from tallyfield.operators.ranking import top_k_rows
from tallyfield.session import materialize
from tallyfield.sources.tables import create_local_df

COLLINEAR_R2_THRESHOLD = 0.999
SEVERE_VIF_THRESHOLD = 10
MODERATE_VIF_THRESHOLD = 5


def linear_correlations(
    rows: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair ``a`` < ``b``; null if either column is constant."""
    columns = sorted(columns)
    moments = compute_moments(rows, columns, weight)
    corr_matrix = moments.correlation
    has_variance = moments.varies
    pairs = [
        (
            columns[i],
            columns[j],
            int(moments.n),
            float(corr_matrix[i, j]) if has_variance[i] and has_variance[j] else None,
        )
        for i, j in combinations(range(len(columns)), 2)
    ]
    return create_local_df(
        rows.sparkSession,
        pairs,
        "a STRING, b STRING, n_rows BIGINT, correlation DOUBLE",
    )


def mid_ranks(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return ``keys``, ``_weight`` and each of ``columns`` ranked within its key. Ties get their average rank."""
    indexed_df = rows.selectExpr(
        *keys, *columns, f"{weight} AS _weight", "monotonically_increasing_id() AS _row"
    )
    long_df = unpivot_columns(
        materialize(indexed_df), columns, keep=[*keys, "_row", "_weight"]
    )
    group_keys = [*keys, "feature"]
    rank_lookup_df = value_distribution(long_df, group_keys, "_weight").selectExpr(
        *group_keys, "value", f"{MID_RANK} AS _rank"
    )
    pivot_exprs = {
        name: f"max(IF(feature = {literal(name)}, _rank, NULL))" for name in columns
    }
    ranked_df = lookup_join(long_df, rank_lookup_df, [*group_keys, "value"])
    return (
        ranked_df.groupBy(*keys, "_row", "_weight")
        .agg(*aliased_exprs(**pivot_exprs))
        .drop("_row")
    )


def rank_correlations(
    rows: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute pairwise Spearman correlations, with the same output schema as :func:`linear_correlations`."""
    return linear_correlations(
        mid_ranks(rows, columns, weight=weight), columns, "_weight"
    )


def spearman_by(rows: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute the ``spearman`` correlation of two columns per key; null if either column is constant."""
    return (
        mid_ranks(rows, [x, y], keys)
        .groupBy(*keys)
        .agg(*aliased_exprs(spearman=pearson(x, y)))
    )


def variance_inflation_factors(
    rows: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute each ``feature``'s variance inflation factor ``vif`` and its severity ``level``.

    The VIF is 1 / (1 - R^2) from regressing the feature on the others. A feature that is almost perfectly
    collinear with the others gets level 'infinite' and a null VIF.
    """
    corr_matrix = compute_moments(rows, columns, weight).correlation
    vif_rows = []
    for index, name in enumerate(columns):
        others_mask = np.arange(len(columns)) != index
        coefficients = np.linalg.lstsq(
            corr_matrix[np.ix_(others_mask, others_mask)],
            corr_matrix[others_mask, index],
            rcond=1e-13,
        )[0]
        r_squared = float(coefficients @ corr_matrix[others_mask, index])
        vif_rows.append(
            (name, None if r_squared >= COLLINEAR_R2_THRESHOLD else 1 / (1 - r_squared))
        )
    level_expr = (
        f"CASE WHEN vif IS NULL THEN 'infinite' WHEN vif > {SEVERE_VIF_THRESHOLD} THEN 'severe' "
        f"WHEN vif > {MODERATE_VIF_THRESHOLD} THEN 'moderate' ELSE 'low' END"
    )
    return create_local_df(
        rows.sparkSession, vif_rows, "feature STRING, vif DOUBLE"
    ).select("*", *aliased_exprs(level=level_expr))


def rank_by_mutual_information(
    rows: DataFrame, features: Sequence[str], target_col: str, num_bins: int = 10
) -> DataFrame:
    """Return each ``feature``'s mutual ``information`` with the target in nats, with its ``n_bins`` and ``rank``.

    Columns are discretised into equal-frequency bins with ties kept in the same bin, so the measure captures
    both linear and non-linear dependence and is invariant to the scale of either column.
    """
    distribution_df = value_distribution(
        unpivot_columns(rows, [*features, target_col]), ["feature"]
    )
    bin_starts_df = distribution_df.groupBy(
        "feature", F.expr(f"{num_bins} * below DIV total")
    ).agg(*aliased_exprs(start="min(value)"))
    # The result is small: one row per column, with at most one lower edge per bin.
    bin_edges_df = materialize(
        bin_starts_df.groupBy("feature").agg(
            *aliased_exprs(starts="collect_list(start)")
        )
    )

    target_edges = (
        bin_edges_df.where(f"feature = {literal(target_col)}").select("starts").scalar()
    )
    features_struct = F.struct(*features).alias("own")
    with_target_df = rows.select(
        features_struct, F.col(target_col).alias("value"), target_edges.alias("starts")
    )
    binned_target_df = with_target_df.select(
        "own.*", *aliased_exprs(_target_bin=bin_index_sql("starts", num_bins))
    )
    joint_counts_df = (
        unpivot_columns(binned_target_df, features, keep=["_target_bin"])
        .join(F.broadcast(bin_edges_df), "feature")
        .groupBy(
            "feature",
            *aliased_exprs(y="_target_bin", x=bin_index_sql("starts", num_bins)),
        )
        .count()
    )
    with_marginals_df = joint_counts_df.select(
        "*",
        *aliased_exprs(
            n="sum(count) OVER (PARTITION BY feature)",
            n_x="sum(count) OVER (PARTITION BY feature, x)",
            n_y="sum(count) OVER (PARTITION BY feature, y)",
        ),
    )
    mutual_info_df = with_marginals_df.groupBy("feature").agg(
        *aliased_exprs(
            n_bins="max(x)",
            information="sum(count / n * ln(double(count) * n / (double(n_x) * n_y)))",
        )
    )
    ranked_df = top_k_rows(
        mutual_info_df, len(features), [F.round("information", 12).desc(), "feature"]
    )
    return ranked_df.select("feature", "n_bins", "information", "rank")
