"""In-memory and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.operators.joins import lookup_join
from tallyfield.session import materialize


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the edges into ``roots`` in place; ``roots`` maps each node to the smallest node in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parent_df = (
        edges_df.groupBy("node")
        .agg(*aliased_exprs(least="min(parent)"))
        .withColumnRenamed("node", "parent")
    )
    return lookup_join(edges_df, min_parent_df, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parent_df = edges_df.groupBy("node").agg(*aliased_exprs(least="min(parent)"))
    return edges_df.join(min_parent_df, "node").selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_stats_df = endpoints_df.groupBy("id").agg(
        *aliased_exprs(is_child="bool_or(is_child)", n_links="count(*)")
    )
    return node_stats_df.where("is_child AND n_links > 1").count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the ``root`` of its component. Roots themselves have no row.

    The root is the smallest node. The number of iterations is logarithmic in the component size, and no task has to
    hold a whole component (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    oriented_edges_df = (
        edges_df.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    parents_df = materialize(oriented_edges_df.distinct())
    while not _is_star_forest(parents_df):
        parents_df = materialize(_small_star(_large_star(parents_df)).distinct())
    return parents_df.withColumnRenamed("parent", "root")
