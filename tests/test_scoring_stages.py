import json
from math import isnan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import TrainValidationSplit

from tallyfield.ledger.queries import packaged_collapse_model
from tallyfield.ml import stages
from tallyfield.ml.intervals import ResidualInterval
from tallyfield.ml.search import CrossValidationSearch, HoldoutSearchModel
from tallyfield.ml.stages import BoostedClassifier, RocEvaluator
from tallyfield.scoring.queries import packaged_risk_scores
from tallyfield.session import materialize

FEATURES = ["x", "y", "noise"]


@pytest.fixture(scope="module")
def table():
    """Synthetic data labelled by the interaction of ``x`` and ``y``, with 10% label noise. Some rows are in no CV fold."""
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=FEATURES).assign(
        key=range(600), fold=np.arange(600) % 4
    )
    return pdf.assign(
        label=(((pdf.x > 0) & (pdf.y > 0)) ^ (rng.random(600) < 0.1)).astype(int)
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(spark.createDataFrame(table).coalesce(2))


@pytest.fixture
def fits(monkeypatch):
    """Record the number of models fitted by each call to ``fit_boosted_trees``."""
    batch_sizes = []
    original_fit = stages.fit_boosted_trees
    monkeypatch.setattr(
        stages,
        "fit_boosted_trees",
        lambda *args: batch_sizes.append(len(args[4])) or original_fit(*args),
    )
    return batch_sizes


def make_depth_grid(booster):
    return [
        {booster.settings: {"max_trees": 1, "max_depth": depth, "feature_share": 1.0}}
        for depth in (1, 2)
    ]


def reference_auc(scores, labels):
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_cross_validation_batches_fits_and_matches_separate_fits(rows, table, fits):
    booster = BoostedClassifier(featureCols=FEATURES, balanced=True)
    cv_model = CrossValidationSearch(
        booster, make_depth_grid(booster), [RocEvaluator()], "nullif(fold, 3)", 2
    ).fit(rows)
    assert (fits, cv_model.best) == ([6], 1)
    fold_aucs = []
    for fold in (0, 1):
        fold_model = booster.fit(
            rows.where(f"fold != {fold}"), make_depth_grid(booster)[1]
        )
        holdout = table[table.fold == fold]
        fold_aucs.append(
            reference_auc(
                fold_model.trees.predict(holdout[FEATURES].to_numpy()),
                holdout.label.to_numpy(),
            )
        )
    assert cv_model.tried[1].metrics == pytest.approx([np.mean(fold_aucs)])
    assert (
        cv_model.bestModel.stages[0]["fitted"]
        == booster.fit(rows, make_depth_grid(booster)[1])["fitted"]
    )
    with pytest.raises(ValueError, match="fixed number of trees"):
        CrossValidationSearch(
            booster, [{booster.settings: {"patience": 5}}], [RocEvaluator()], "fold", 2
        ).fit(rows)


def test_mllib_tuning_batches_fits_and_evaluators_agree_on_auc(rows, fits):
    booster = BoostedClassifier(featureCols=FEATURES, threshold=0.3)
    evaluator = BinaryClassificationEvaluator()
    evaluator.setRawPredictionCol("probability")
    tuner = TrainValidationSplit(
        estimator=booster,
        estimatorParamMaps=make_depth_grid(booster),
        evaluator=evaluator,
        seed=1,
    )
    scored_df = tuner.fit(rows).transform(rows)
    assert fits == [2, 1]
    assert RocEvaluator().evaluate(scored_df) == pytest.approx(
        evaluator.evaluate(scored_df)
    )
    assert {
        (row.prediction, row.probability[1] >= 0.3) for row in scored_df.collect()
    } == {(0, False), (1, True)}
    assert isnan(RocEvaluator().evaluate(scored_df.where("label = 1")))


def test_fit_batches_candidates_by_feature_set_and_ignores_unlabelled_rows(rows, fits):
    booster = BoostedClassifier(
        settings={"max_trees": 1, "max_depth": 1}, labelCol="known"
    )
    grid = [{booster.featureCols: [name]} for name in "xyx"]
    models = booster.fit(
        rows.selectExpr("*", "IF(fold = 0, NULL, label) AS known"), grid
    )
    assert fits == [2, 1] and [model.trees.features for model in models] == [
        ["x"],
        ["y"],
        ["x"],
    ]
    assert models[0].trees.trees[0]["sampled"][0] == 450


def test_residual_interval_matches_percentiles_of_clipped_draws(rows):
    predictions_df = rows.selectExpr(
        "key", "label", "IF(key = 0, NULL, abs(x)) AS prediction"
    )
    model = ResidualInterval(keyCols=["key"], nDraws=50).fit(predictions_df)
    assert len(model["draws"]) == 50
    null_row, *scored_rows = (
        model.transform(predictions_df, {model.coverage: 0.5}).orderBy("key").collect()
    )
    assert (null_row.low, null_row.high) == (None, None)
    for row in scored_rows:
        samples = np.maximum(row.prediction + np.array(model["draws"]), 0)
        assert [row.low, row.high] == pytest.approx(np.percentile(samples, [25, 75]))
    no_residuals_df = (
        ResidualInterval(keyCols=["key"], trainingRows="false")
        .fit(predictions_df)
        .transform(predictions_df)
    )
    assert no_residuals_df.where("low != prediction OR high != prediction").isEmpty()


def test_collapse_model_is_selected_by_cv_auc_and_generalises_to_test_pools(
    spark, source, tmp_path
):
    report = packaged_collapse_model(spark, source, str(tmp_path)).collect()
    best = max(report, key=lambda row: row.cv_auc)
    assert [row for row in report if row.best] == [best] and len(report) == 4
    assert best.cv_auc > 0.6 and best.test_auc > 0.6
    assert (
        HoldoutSearchModel.load(f"{tmp_path}/search")
        .bestModel.stages[0]
        .trees.settings.max_depth
        == best.max_depth
    )
