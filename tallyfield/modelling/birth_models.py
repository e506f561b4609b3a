"""Random forest models trained on individual birth records."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from tallyfield.functions.expressions import double, aliased_exprs, is_in
from tallyfield.ingest.births import CAESAREAN_CODES
from tallyfield.ml.classifiers import (
    SummaryFreeForest,
    repartition_deterministically,
    with_feature_vector,
)
from tallyfield.ml.forest_search import cross_validate_forest
from tallyfield.operators.sampling import SEED, random_fold, uniform
from tallyfield.session import materialize
from tallyfield.sources.documents import write_document
from tallyfield.sources.tables import require_non_empty, create_local_df

RECORD_KEY = ("file_name", "line_no")
TEST_FRACTION = 0.25
N_FOLDS = 5

_SPLIT = f"IF({uniform(RECORD_KEY)} < {double(TEST_FRACTION)}, 'test', 'train')"


def _fit_encoding(
    train_df: DataFrame, numeric_cols: list[str], categorical_cols: list[str]
) -> PipelineModel:
    """Fit a pipeline that one-hot encodes categorical columns and assembles the feature vector.

    Null is its own category. Unseen values get the last index, which the encoder drops, so they encode as all zeros.
    """
    filled_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("filled", "index", "flags")
    )
    # Parsed categories are upper-case, so the lower-case null placeholder cannot collide with one.
    fill_exprs = ", ".join(
        f"coalesce({name}, 'unknown') AS {name}_filled" for name in categorical_cols
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {fill_exprs} FROM __THIS__"),
        StringIndexer(
            inputCols=filled_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=numeric_cols + one_hot_cols, outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def caesarean_grid_search(
    births_df: DataFrame,
    folder: str,
    depths: Sequence[int] = (1, 2, 3, 10),
    tree_counts: Sequence[int] = (10, 11),
) -> DataFrame:
    """Cross-validate random forests that predict caesarean delivery, and save the best model with its encoding stages.

    Returns one row per hyperparameter combination. Only the best has a ``test_accuracy``, measured on a 25% holdout.
    """
    numeric_cols = ["age", "weight", "gestation"]
    categorical_cols = ["zone", "scheme", "ethnicity"]
    valid_df = births_df.dropna(subset=["delivery", *numeric_cols]).select(
        *RECORD_KEY,
        *numeric_cols,
        *categorical_cols,
        *aliased_exprs(
            label=f"double({is_in('delivery', CAESAREAN_CODES)})",
            split=_SPLIT,
            fold=random_fold(RECORD_KEY, N_FOLDS),
        ),
    )
    partitioned_df = require_non_empty(
        repartition_deterministically(valid_df, RECORD_KEY),
        "the births with a known delivery",
    )
    train_df = partitioned_df.where("split = 'train'")
    test_df = partitioned_df.where("split = 'test'")
    encoder = _fit_encoding(train_df, numeric_cols, categorical_cols)

    forest = SummaryFreeForest(seed=SEED)
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    param_grid = list(product(sorted(depths), sorted(tree_counts)))
    encoded_df = materialize(
        encoder.transform(train_df).select("features", "label", "fold")
    )
    cv_scores = cross_validate_forest(forest, encoded_df, depths, tree_counts, N_FOLDS)
    best_params = max(param_grid, key=cv_scores.get)

    best_forest = forest.fit(
        encoded_df, dict(zip((forest.maxDepth, forest.numTrees), best_params))
    )
    model = PipelineModel([*encoder.stages, best_forest])
    model.write().overwrite().save(f"{folder}/model")
    test_accuracy = evaluator.evaluate(model.transform(test_df))
    n_records = partitioned_df.count()
    results = [
        (
            *params,
            n_records,
            cv_scores[params],
            params == best_params,
            test_accuracy if params == best_params else None,
        )
        for params in param_grid
    ]
    schema = "max_depth INT, n_trees INT, n_records BIGINT, cv_accuracy DOUBLE, best BOOLEAN, test_accuracy DOUBLE"
    return create_local_df(births_df.sparkSession, results, schema)


def fit_birth_weight_forest(
    births_df: DataFrame, folder: str, n_trees: int = 100, max_depth: int = 6
) -> DataFrame:
    """Predict birth weight from gestation, maternal age and prenatal visits. ``test_r2`` is the holdout R-squared."""
    features = ["gestation", "age", "visits"]
    valid_df = births_df.where("weight > 0 AND gestation > 0").dropna(subset=features)
    split_df = valid_df.select(
        *RECORD_KEY, "weight", *features, *aliased_exprs(split=_SPLIT)
    )
    features_df = with_feature_vector(
        require_non_empty(
            repartition_deterministically(split_df, RECORD_KEY),
            "the births with a known weight",
        ),
        features,
    )
    params = {
        "numTrees": n_trees,
        "maxDepth": max_depth,
        "featureSubsetStrategy": "all",
        "seed": SEED,
    }
    forest = RandomForestRegressor(
        labelCol="weight", predictionCol="predicted", **params
    )
    model = forest.fit(features_df.where("split = 'train'"))
    model.write().overwrite().save(f"{folder}/model")

    predictions_df = materialize(
        model.transform(features_df).select(*RECORD_KEY, "weight", "split", "predicted")
    )
    r2_expr = "1 - try_divide(avg(pow(weight - predicted, 2)), var_pop(weight))"
    test_r2 = predictions_df.where("split = 'test'").selectExpr(r2_expr).first()[0]
    write_document(
        births_df.sparkSession,
        f"{folder}/report.json",
        {"features": features, **params, "test_r2": test_r2},
    )
    return predictions_df.select("*", *aliased_exprs(test_r2=double(test_r2)))
