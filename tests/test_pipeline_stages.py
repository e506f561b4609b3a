import json
from math import isnan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator

from tallyfield.functions.calendar import StudyConfig
from tallyfield.ml.search import HoldoutSearch, HoldoutSearchModel
from tallyfield.ml.stages import CountRegressor, MedianImputer, PoissonBooster
from tallyfield.modelling.count_model import fit_regression
from tallyfield.modelling.packaging import (
    CountEvaluator,
    Exposure,
    build_labelled_panel,
)
from tallyfield.modelling.queries import packaged_count_model
from tallyfield.modelling.table import ROW_KEY, TRAIN
from tallyfield.panels.derived import COVARIATE_TABLES, DerivedLayers
from tallyfield.session import materialize


@pytest.fixture(scope="module")
def panel(spark, source):
    return materialize(DerivedLayers(spark, source).panel("cases", *COVARIATE_TABLES))


@pytest.fixture(scope="module")
def packaged(spark, source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("packaged")
    report = packaged_count_model(spark, source, str(output_dir)).collect()
    return output_dir, report, HoldoutSearchModel.load(f"{output_dir}/search")


@pytest.fixture(scope="module")
def planted(spark):
    """Generate synthetic counts whose rate doubles per unit increase in ``x``, with some ``x`` values missing."""
    rng = np.random.default_rng(3)
    units = np.arange(600)
    x = units % 12 / 4 + rng.normal(0, 0.1, 600)
    population = rng.integers(2_000, 9_000, 600)
    cases = rng.poisson(population / 2 * 0.001 * 2**x)
    covariates = {
        "x": np.where(units % 50, x, np.nan),
        "noise": rng.normal(size=600),
        "population": population,
    }
    key_columns = {
        "unit": units,
        "parent": units % 12,
        "year": 2020 + units // 300,
        "half": 1,
    }
    return spark.createDataFrame(
        pd.DataFrame(key_columns | covariates | {"cases": cases})
    ).coalesce(2)


def predictions(df):
    return {
        tuple(row[:-1]): row.predicted
        for row in df.select(*ROW_KEY, "predicted").collect()
    }


def test_reloaded_pipeline_on_raw_rows_matches_standalone_regression(
    packaged, panel, model_rows
):
    model = PipelineModel.load(f"{packaged[0]}/search/candidates/2")
    assert (
        model.stages[-1].regression.dispersion == 1
        and model.stages[-1].regression.converged
    )
    assert not panel.where(
        "population > 0 AND (omission IS NULL OR poverty_rural IS NULL)"
    ).isEmpty()
    actual = predictions(model.transform(panel.where("cases >= 0").drop("cases")))
    assert actual == pytest.approx(
        predictions(fit_regression(model_rows.where(TRAIN)).predict(model_rows)),
        rel=1e-7,
    )
    single_unit = predictions(
        model.transform(
            panel.where(f"unit = {min(actual)[0]}").select(*reversed(panel.columns))
        )
    )
    assert len(single_unit) == 14 and single_unit.items() <= actual.items()


def test_report_is_reproducible_from_saved_models(spark, packaged, panel):
    output_dir, report, search_model = packaged
    for row, candidate in zip(report, search_model.tried, strict=True):
        scored = candidate.model.transform(
            build_labelled_panel(panel, StudyConfig())
        ).toPandas()
        train = scored[scored.split == "train"]
        assert row.n_train == len(train)
        residuals = (train.cases - train.predicted) / (
            1 + row.dispersion * train.predicted
        )
        assert [residuals.sum(), residuals @ train.pct_rural] == pytest.approx(
            [0, 0], abs=1e-4
        )
        for split, prefix in (("validation", "val"), ("test", "test")):
            holdout = scored[scored.split == split]
            rates = 1000 * holdout[["cases", "predicted"]].div(
                holdout.exposure.clip(lower=1), axis=0
            )
            spearman = rates.groupby(holdout.parent).mean().rank().corr().iloc[0, 1]
            expected = [
                holdout.predicted.sum(),
                spearman,
                (rates.cases - rates.predicted).abs().mean(),
            ]
            assert [
                row[f"{prefix}_{name}"] for name in ("predicted", "spearman", "mae")
            ] == pytest.approx(expected)

    best = min(report, key=lambda row: (-row.val_spearman, row.val_mae, row.dispersion))
    assert [row.dispersion for row in report] == [0.25, 0.5, 1, 2] and [
        row for row in report if row.best
    ] == [best]
    assert json.loads((output_dir / "search/candidates.json").read_text())[
        "best"
    ] == report.index(best)
    saved_predictions = predictions(spark.read.parquet(f"{output_dir}/predictions"))
    assert saved_predictions == predictions(
        search_model.transform(panel.where("cases >= 0"))
    )


def test_stages_support_mllib_pipelines_tuning_and_unfitted_persistence(
    planted, tmp_path
):
    regressor = CountRegressor(
        labelCol="cases",
        offsetCol="log_exposure",
        predictionCol="predicted",
        dispersion=0,
    )
    sql_stage = SQLTransformer(statement="SELECT *, x / 2 AS half_x FROM __THIS__")
    Pipeline(
        stages=[Exposure(), MedianImputer(inputCols=["x"]), sql_stage, regressor]
    ).save(f"{tmp_path}/pipeline")
    pipeline = Pipeline.load(f"{tmp_path}/pipeline")
    param_grid = [
        {pipeline.getStages()[-1].featureCols: [name]} for name in ("noise", "half_*")
    ]
    evaluator = CountEvaluator(metricName="rate_mae")
    validator = CrossValidator(
        estimator=pipeline, estimatorParamMaps=param_grid, evaluator=evaluator
    )
    folds_df = planted.selectExpr("*", "int(year - 2020) AS fold")
    regression = (
        validator.setNumFolds(2)
        .setFoldCol("fold")
        .fit(folds_df)
        .bestModel.stages[-1]
        .regression
    )
    assert regression.features == ["half_x"]
    assert regression.coefficients[0] / regression.scales[0] == pytest.approx(
        2 * np.log(2), abs=0.08
    )


def test_search_fits_shared_stages_once_and_only_on_training_rows(
    planted, monkeypatch, tmp_path
):
    original_fit, row_counts = MedianImputer._fit, []
    monkeypatch.setattr(
        MedianImputer,
        "_fit",
        lambda stage, df: row_counts.append(df.count()) or original_fit(stage, df),
    )
    booster = PoissonBooster(
        featureCols=["x", "log_exposure"], labelCol="cases", predictionCol="predicted"
    )
    pipeline = Pipeline(stages=[Exposure(), MedianImputer(inputCols=["x"]), booster])
    param_grid = [
        {booster.settings: {"max_trees": n, "max_depth": 2, "learning_rate": 0.5}}
        for n in (1, 5, 5)
    ]
    search = HoldoutSearch(
        pipeline,
        param_grid,
        [CountEvaluator(metricName="rate_mae")],
        "year = 2020",
        "year = 2021",
    )
    search_model = search.fit(planted)
    assert (row_counts, search_model.best) == ([300], 1)
    assert search_model.bestModel.stages[1]["medians"]["x"] == pytest.approx(
        planted.toPandas().x[:300].median()
    )
    search_model.bestModel.save(f"{tmp_path}/model")
    reloaded = PipelineModel.load(f"{tmp_path}/model")
    assert predictions(reloaded.transform(planted)) == predictions(
        search_model.transform(planted)
    )
    with pytest.raises(ValueError, match="own stages"):
        HoldoutSearch(
            pipeline,
            [{CountRegressor().dispersion: 1.0}],
            search.evaluators,
            "true",
            "true",
        ).fit(planted)


def test_undefined_metric_is_nan_and_ranks_last(planted):
    constant_df = Exposure().transform(planted).selectExpr("*", "0D AS predicted")
    assert isnan(CountEvaluator().evaluate(constant_df)) and isnan(
        CountEvaluator().evaluate(constant_df.limit(0))
    )
    search = HoldoutSearch(
        Pipeline(),
        [],
        [CountEvaluator(), CountEvaluator(metricName="rate_mae")],
        "",
        "",
    )
    worst_first = [[None, 0], [-1, 5], [0.5, 2], [0.5, 1]]
    assert sorted(worst_first, key=search._rank) == worst_first[::-1]
