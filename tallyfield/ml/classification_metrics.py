"""Exact ROC curves and per-class metrics, computed for any number of models or folds at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.operators.ordered import add_running_aggregates

# Aggregate expression for the area under a ROC curve. Ties count as half; null unless both classes are present.
ROC_AUC_SQL = (
    "try_divide(sum(new_fp * (tp - new_tp / 2)), max(double(positives) * negatives))"
)


def roc_curve(
    df: DataFrame, keys: Sequence[str], score_expr: str, positive_condition: str
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tpr`` and ``fpr`` at or above each distinct score (``threshold``), per key."""
    threshold_counts_df = df.groupBy(*keys, *aliased_exprs(threshold=score_expr)).agg(
        *aliased_exprs(
            new_tp=f"count_if({positive_condition})",
            new_fp=f"count_if(NOT ({positive_condition}))",
        )
    )
    running_sums = {"tp": ("sum", "new_tp"), "fp": ("sum", "new_fp")}
    curve_df = add_running_aggregates(
        threshold_counts_df,
        keys,
        ["threshold DESC"],
        running_sums,
        totals={"positives": "new_tp", "negatives": "new_fp"},
    )
    return curve_df.select(
        "*",
        *aliased_exprs(
            tpr="try_divide(tp, positives)", fpr="try_divide(fp, negatives)"
        ),
    )


def per_class_metrics(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str, classes: str
) -> DataFrame:
    """Compute confusion counts, ``precision``, ``recall`` and ``f1`` per key and ``class`` in the SQL array ``classes``.

    A metric is 0 when its denominator is 0.
    """
    confusion_df = df.groupBy(
        *keys, *aliased_exprs(actual=actual, predicted=predicted)
    ).count()
    outcome_ops = {
        "tp": ("=", "="),
        "fp": ("!=", "="),
        "fn": ("=", "!="),
        "tn": ("!=", "!="),
    }
    sum_exprs = {
        name: f"sum(IF(actual {a} class AND predicted {p} class, count, 0))"
        for name, (a, p) in outcome_ops.items()
    }
    counts_df = (
        confusion_df.selectExpr("*", f"explode({classes}) AS class")
        .groupBy(*keys, "class")
        .agg(*aliased_exprs(**sum_exprs))
    )
    ratios = {
        "precision": "tp, tp + fp",
        "recall": "tp, tp + fn",
        "f1": "2 * tp, 2 * tp + fp + fn",
    }
    return counts_df.select(
        "*",
        *aliased_exprs(
            **{
                name: f"coalesce(try_divide({operands}), 0D)"
                for name, operands in ratios.items()
            }
        ),
    )
