from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator

from tallyfield.ml.classifiers import SummaryFreeForest, with_feature_vector
from tallyfield.ml.forest_search import cross_validate_forest
from tallyfield.session import materialize


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(1500, 4)), columns=list("abcd"))
    label = pdf.a * pdf.b + pdf.c / 2 + rng.normal(size=len(pdf)) > 0.3
    labelled_df = spark.createDataFrame(
        pdf.assign(label=label.astype(float), fold=pdf.index % 2)
    )
    return materialize(
        with_feature_vector(labelled_df, list("abcd"))
        .select("features", "label", "fold")
        .coalesce(2)
    )


def test_matches_cross_validator_while_fitting_only_max_depth(rows, monkeypatch):
    forest = SummaryFreeForest(seed=7)
    depths = (1, 2, 3, 6)
    tree_counts = (3, 4)
    grid = list(product(depths, tree_counts))
    reference_cv = CrossValidator(
        estimator=forest,
        estimatorParamMaps=[
            {forest.maxDepth: depth, forest.numTrees: n_trees}
            for depth, n_trees in grid
        ],
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        foldCol="fold",
        parallelism=8,
    ).fit(rows)

    original_fit = SummaryFreeForest._fit
    fitted_depths = []
    monkeypatch.setattr(
        SummaryFreeForest,
        "_fit",
        lambda self, df: fitted_depths.append(self.getMaxDepth())
        or original_fit(self, df),
    )
    assert cross_validate_forest(forest, rows, depths, tree_counts, 2) == dict(
        zip(grid, reference_cv.avgMetrics)
    )
    assert fitted_depths == [6] * 4


def test_empty_fold_raises(rows):
    with pytest.raises(ValueError, match="folds 0 to 2"):
        cross_validate_forest(SummaryFreeForest(), rows, [1], [2], 3)
