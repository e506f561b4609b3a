"""Logistic regression baseline for pool activity class, evaluated on the most recently created pools."""

from functools import partial

from pyspark.sql import DataFrame

from tallyfield.functions.calendar import utc_month_index
from tallyfield.functions.expressions import (
    array_of,
    literal,
    map_of,
    aliased_exprs,
    is_in,
)
from tallyfield.functions.numbers import signed_log
from tallyfield.ledger.dataset import POOL_FEATURES
from tallyfield.ledger.tables import STRATA, deduplicate_pools
from tallyfield.ml.classification_metrics import (
    ROC_AUC_SQL,
    per_class_metrics,
    roc_curve,
)
from tallyfield.ml.classifiers import fit_logistic
from tallyfield.session import concurrently, materialize

TEST_MONTHS = 5

_LOW, _REST = STRATA["low"], "other"
_CLASSES = list(STRATA.values())
_BINARY_CLASS_EXPR = f"IF(estrato = {literal(_LOW)}, estrato, {literal(_REST)})"


def _split_by_time(dataset: DataFrame, pools: DataFrame) -> DataFrame:
    """Split pools with a known class by creation time, holding out the last five calendar months for testing."""
    pool_classes = deduplicate_pools(pools).select(
        "pair_address",
        "estrato",
        *aliased_exprs(month=utc_month_index("creation_time")),
    )
    labelled_df = materialize(
        dataset.join(pool_classes.where(is_in("estrato", _CLASSES)), "pair_address")
    )
    (last_month,) = labelled_df.selectExpr("coalesce(max(month), 0)").first()
    return labelled_df.select(
        "*",
        *aliased_exprs(
            split=f"IF(month > {last_month - TEST_MONTHS}, 'test', 'train')"
        ),
    )


def predict_strata(dataset: DataFrame, pools: DataFrame) -> DataFrame:
    """Fit binary and three-class models and score each pool with a known class.

    ``p_binary`` is the one-vs-rest probability of the lowest class. Features are signed-log transformed because
    they span many orders of magnitude.
    """
    split_df = _split_by_time(dataset, pools)
    fit = partial(
        fit_logistic,
        split_df.where("split = 'train'"),
        [signed_log(name) for name in POOL_FEATURES],
    )
    binary_model, multiclass_model = concurrently(
        split_df.sparkSession,
        [
            partial(fit, _BINARY_CLASS_EXPR, [_LOW, _REST]),
            partial(fit, "estrato", _CLASSES),
        ],
    )
    return multiclass_model.with_probabilities(
        binary_model.with_probabilities(split_df, "binary"), "shares"
    ).selectExpr(
        *"pair_address estrato split".split(),
        "binary[0] AS p_binary",
        *(f"shares[{index}] AS p_{name}" for index, name in enumerate(STRATA)),
        f"{array_of(map(literal, _CLASSES))}[array_position(shares, array_max(shares)) - 1] AS predicted",
    )


def evaluate_stratum_predictions(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, macro F1, macro ROC AUC and per-class metrics for both models on the test split."""
    test_df = predictions.where("split = 'test' AND predicted IS NOT NULL")
    binary_columns = aliased_exprs(
        model="'binary'",
        actual=_BINARY_CLASS_EXPR,
        predicted=f"IF(p_binary >= 0.5D, {literal(_LOW)}, {literal(_REST)})",
        shares=map_of({_LOW: "p_binary", _REST: "1 - p_binary"}),
    )
    multiclass_columns = aliased_exprs(
        model="'three_class'",
        actual="estrato",
        predicted="predicted",
        shares=map_of({value: f"p_{name}" for name, value in STRATA.items()}),
    )
    test_predictions = test_df.select(*binary_columns).unionByName(
        test_df.select(*multiclass_columns)
    )

    keys = ["model", "class"]
    one_vs_rest = test_predictions.selectExpr(
        "model", "actual", "explode(shares) AS (class, share)"
    )
    class_aucs = (
        roc_curve(one_vs_rest, keys, "share", "actual = class")
        .groupBy(*keys)
        .agg(*aliased_exprs(auc=ROC_AUC_SQL))
    )
    class_metrics = per_class_metrics(
        test_predictions,
        ["model"],
        "actual",
        "predicted",
        array_of(map(literal, [*_CLASSES, _REST])),
    )
    return (
        class_metrics.join(class_aucs, keys)
        .groupBy("model")
        .agg(
            *aliased_exprs(
                accuracy="sum(tp) / sum(tp + fn)",
                macro_f1="avg(f1)",
                macro_auc="avg(auc)",
            ),
            *aliased_exprs(
                classes="sort_array(collect_list(struct(class, precision, recall, f1, auc)))"
            ),
        )
    )
