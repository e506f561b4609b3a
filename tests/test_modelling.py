import json

import numpy as np
import pandas as pd
import pytest

from tallyfield.modelling import duckdb_sql, queries
from tallyfield.modelling.birth_exposure import (
    BIRTH_COLUMNS,
    BIRTH_FEATURES,
    fit_birth_exposure_model,
)
from tallyfield.modelling.count_model import CountModel
from tallyfield.modelling.metrics import evaluate_counts
from tallyfield.modelling.table import CANDIDATE_FEATURES, ROW_KEY
from tallyfield.panels.duckdb_sql import BUILD_HALF_YEAR_PANEL
from tallyfield.panels.half_year import PROVIDER_COLUMNS
from tallyfield.sources.tables import create_local_df
from tests.support import run_sql

KEY_COLUMNS = list(ROW_KEY)


@pytest.fixture(scope="module")
def table(source):
    """Build the reference model table, including the poverty principal components, without Spark."""
    pdf = (
        run_sql(duckdb_sql.MODEL_TABLE, source)
        .to_pandas()
        .sort_values(KEY_COLUMNS, ignore_index=True)
    )
    poverty = pdf.filter(like="poverty_")
    train_mask = pdf.split == "train"
    scaled = (poverty - poverty[train_mask].mean()) / poverty[train_mask].std(ddof=0)
    _, singular_values, components = np.linalg.svd(
        scaled[train_mask], full_matrices=False
    )
    n_components = (
        np.searchsorted(
            np.cumsum(singular_values**2) / np.sum(singular_values**2), 0.85
        )
        + 1
    )
    for i, component in enumerate(components[:n_components], 1):
        pdf[f"poverty_pc{i}"] = (scaled * component).sum(axis=1) * np.sign(
            component[np.abs(component).argmax()]
        )
    return pdf


@pytest.fixture(scope="module")
def features(table):
    return [*CANDIDATE_FEATURES, *table.filter(like="poverty_pc")]


@pytest.fixture
def run(spark, source, model_rows, monkeypatch):
    """Return a function that runs a job on the source tables, reusing the model rows across tests."""
    monkeypatch.setattr(queries, "derive_model_rows", lambda *args: model_rows)

    def run_job(job, **options):
        pdf = job(spark, source, **options).toPandas()
        return (
            pdf.sort_values(KEY_COLUMNS, ignore_index=True)
            if set(KEY_COLUMNS) <= set(pdf)
            else pdf
        )

    return run_job


def reference_negbin_predictions(table, features, train_mask):
    """Return predictions from a negative binomial model (dispersion 1) fitted with textbook IRLS."""
    non_constant = table[
        [name for name in features if table[name][train_mask].nunique() > 1]
    ]
    design = (
        ((non_constant - non_constant.mean()) / non_constant.std())
        .assign(constant=1.0)
        .to_numpy()
    )
    x = design[train_mask]
    cases = table.cases[train_mask].to_numpy()
    offset = table.log_exposure[train_mask].to_numpy()
    mean = cases + 0.5
    for _ in range(60):
        weight = np.sqrt(mean / (1 + mean))
        beta = np.linalg.lstsq(
            x * weight[:, None], (np.log(mean) - offset + cases / mean - 1) * weight
        )[0]
        mean = np.exp(offset + x @ beta)
    return np.exp(table.log_exposure + design @ beta)


def reference_metrics(pdf, predicted):
    counts = pd.DataFrame({"seen": pdf.cases, "foreseen": predicted[pdf.index]})
    rates = 1000 * counts.div(pdf.exposure.clip(1), axis=0)
    log_cases = np.log1p(pdf.cases)
    return {
        "rate_mae": (rates.seen - rates.foreseen).abs().mean(),
        "spearman": rates.groupby(pdf.parent).mean().corr("spearman").seen.foreseen,
        "log_r2": 1
        - ((log_cases - np.log1p(predicted[pdf.index])) ** 2).mean()
        / log_cases.var(ddof=0),
    }


@pytest.fixture(scope="module")
def tested(table, features):
    return table.assign(
        predicted=reference_negbin_predictions(table, features, table.split == "train")
    ).query("split == 'test'")


def test_metrics_clip_predictions_and_are_null_for_constants(spark):
    outcomes = [
        ("varied", 5, -1.0),
        ("varied", 10, 10.0),
        ("varied", 15, 20.0),
        ("flat", 2, 1.0),
        ("flat", 2, 3.0),
    ]
    rows = [(unit, *row) for unit, row in enumerate(outcomes)]
    df = create_local_df(
        spark, rows, "unit INT, name STRING, cases INT, predicted DOUBLE"
    )
    predictions_df = df.selectExpr(
        "*", "unit AS parent", "2022 AS year", "1 AS half", "1000D AS exposure"
    )
    actual = sorted(evaluate_counts(predictions_df, ["name"]).collect())
    assert actual == [
        ("flat", 2, 1, None, 1, None),
        ("varied", 3, 3.3333, 1, 1, -5.7036),
    ]


def test_poverty_components_and_scores(run, table):
    loadings = run(queries.poverty_components)
    components = loadings.pivot(
        index="feature", columns="component", values="loading"
    ).to_numpy()
    assert components.T @ components == pytest.approx(
        np.eye(components.shape[1]), abs=1e-12
    )
    assert (loadings.groupby("component").cumulative_share.max() >= 0.85).sum() == 1
    scores = run(queries.poverty_scores).pivot(
        index=KEY_COLUMNS, columns="component", values="score"
    )
    np.testing.assert_allclose(scores, table.filter(like="poverty_pc"), atol=1e-9)


@pytest.mark.parametrize(
    ("job", "dispersion"),
    [(queries.negbin_regression, 1), (queries.poisson_regression, 0)],
)
def test_regressions_satisfy_score_equations(
    spark, run, table, features, tmp_path, job, dispersion
):
    predicted = run(job, target=str(tmp_path)).predicted
    residuals = ((table.cases - predicted) / (1 + dispersion * predicted)).where(
        table.split == "train", 0
    )
    assert (table[features].assign(constant=1).T @ residuals).abs().max() < 1e-5
    assert CountModel.load(spark, str(tmp_path)).predictor.converged


def test_rate_ratios_match_predictions(run, table, features):
    ratios = run(queries.negbin_rate_ratios).set_index("feature")
    by_year = (
        reference_negbin_predictions(table, features, table.split == "train")
        .groupby(table.year)
        .sum()
    )
    pandemic = ratios.loc["pandemic"]
    assert pandemic.rate_ratio ** (1 / pandemic.deviation) == pytest.approx(
        by_year[2020] / by_year[2019]
    )
    assert pandemic.low < pandemic.rate_ratio < pandemic.high
    assert np.isnan(ratios.rate_ratio["reform"])


def test_excess_rate(run, tested):
    sums = tested.groupby("unit")[["cases", "predicted", "exposure"]].sum()
    actual = run(queries.excess_rate).set_index("unit").sort_index()
    np.testing.assert_allclose(
        actual.excess, 1000 * (sums.cases - sums.predicted) / sums.exposure, atol=1e-6
    )


def test_calibration_deciles(run, tested):
    sorted_pdf = tested.assign(foreseen=tested.predicted / tested.exposure).sort_values(
        ["foreseen", *KEY_COLUMNS]
    )
    sorted_pdf["vulnerable"] = sorted_pdf.rate > sorted_pdf.rate.quantile(0.8)
    deciles = sorted_pdf.groupby(np.arange(len(sorted_pdf)) * 10 // len(sorted_pdf))
    actual = run(queries.rate_calibration).sort_values("decile")
    assert actual.cases.tolist() == deciles.cases.sum().tolist()
    np.testing.assert_allclose(actual.predicted, deciles.predicted.sum(), rtol=1e-6)
    np.testing.assert_allclose(actual.vulnerable_share, deciles.vulnerable.mean())


def test_two_scale_ranking(run, tested):
    def rank_by_predicted_rate(area_column):
        sums = tested.groupby(area_column)[["predicted", "exposure"]].sum()
        return (
            (sums.predicted / sums.exposure).sort_values(ascending=False).index.tolist()
        )

    actual = run(queries.two_scale_ranking).sort_values("rank")
    assert actual.unit.tolist() == rank_by_predicted_rate("unit")[:20]
    assert actual.parent_rank.tolist() == [
        rank_by_predicted_rate("parent").index(parent) + 1 for parent in actual.parent
    ]


def test_provider_coverage_sensitivity(run, table, features, tested):
    non_provider_features = [name for name in features if name not in PROVIDER_COLUMNS]
    expected = reference_metrics(
        tested,
        reference_negbin_predictions(
            table, non_provider_features, table.split == "train"
        ),
    )
    actual = run(queries.provider_coverage_sensitivity).set_index("scenario")
    assert actual.loc["without_providers"][list(expected)].to_dict() == pytest.approx(
        expected, abs=1e-4
    )
    assert actual.agreement["as_is"] == pytest.approx(1)
    assert actual.agreement["without_providers"] < actual.agreement["listed_units_only"]


def test_backtest_refits_on_prior_years(run, table, features):
    actual = run(queries.rolling_backtest).set_index("test_year")
    assert sorted(actual.index) == [2019, 2020, 2021, 2022]
    for year, row in actual.iterrows():
        expected = reference_metrics(
            table[table.year == year],
            reference_negbin_predictions(table, features, table.year < year),
        )
        assert row[list(expected)].to_dict() == pytest.approx(expected, abs=1e-6)
        assert (row.n_train, row.n_test) == (
            (table.year < year).sum(),
            (table.year == year).sum(),
        )
        assert row.spearman_cv == pytest.approx(
            actual.spearman.std() / abs(actual.spearman.mean())
        )
        assert row.unstable == (row.spearman_cv > 0.15)


def test_boosting_beats_mean_baseline_and_attributions_sum_to_log_prediction(
    run, table, features, tmp_path
):
    def poisson_deviance(pdf, mean):
        return np.mean(pdf.cases * np.log(pdf.cases.clip(1) / mean) - pdf.cases + mean)

    predictions = run(queries.poisson_boosting)
    validation = predictions.query("split == 'validation'")
    baseline = predictions.query("split == 'train'").cases.mean()
    assert (
        poisson_deviance(validation, validation.predicted)
        < poisson_deviance(validation, baseline) / 2
    )

    attributions = run(queries.tree_attribution, target=str(tmp_path))
    sums = (
        attributions.groupby([*KEY_COLUMNS, "base_value"])
        .contribution.sum()
        .reset_index()
    )
    np.testing.assert_allclose(
        sums.base_value + sums.contribution, np.log(predictions.predicted), atol=1e-9
    )
    feature_values = attributions.pivot(
        index=KEY_COLUMNS, columns="feature", values="feature_value"
    )
    np.testing.assert_allclose(feature_values[features], table[features], atol=1e-9)
    assert not attributions.query("feature == 'reform'").contribution.any()
    assert sum(
        row["gain_share"]
        for row in json.loads((tmp_path / "importance.json").read_text())
    ) == pytest.approx(1)


def test_birth_model_satisfies_score_equations_and_smooths_small_units(
    spark, source, table, features, tmp_path
):
    actual = queries.birth_exposure_model(spark, source, str(tmp_path)).toPandas()
    panel = run_sql(BUILD_HALF_YEAR_PANEL, source).to_pandas().dropna(subset="births")
    rows_with_births = table[[*KEY_COLUMNS, *features]].merge(
        panel[[*KEY_COLUMNS, *BIRTH_FEATURES]]
    )
    assert len(actual) == len(rows_with_births)
    train = actual.merge(rows_with_births, on=KEY_COLUMNS).query("split == 'train'")
    design = (
        train[[*features, *BIRTH_FEATURES]]
        .fillna(train[list(BIRTH_FEATURES)].median())
        .assign(intercept=1)
    )
    np.testing.assert_allclose(
        (train.cases - train.predicted) / (1 + train.predicted) @ design, 0, atol=1e-4
    )

    exposure = actual.expected_births.clip(lower=1)
    mean, variance = (actual.cases / exposure).agg(["mean", "var"])
    beta = mean / (variance - mean / exposure.mean())
    smoothed = 1000 * (mean * beta + actual.cases) / (beta + exposure)
    np.testing.assert_allclose(
        actual.stable_rate,
        smoothed.mask(actual.births >= 50, 2000 * actual.cases / actual.births),
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["offset_source"], report["rows_without_births"]) == (
        "births",
        len(table) - len(actual),
    )
    assert {row["split"] for row in report["metrics"]} == {"validation", "test"}


def test_falls_back_to_population_model_without_births(spark, model_rows, tmp_path):
    df = model_rows.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in BIRTH_COLUMNS)
    )
    assert fit_birth_exposure_model(df, str(tmp_path)).isEmpty()
    assert CountModel.load(spark, str(tmp_path)).predictor.offset == "log_exposure"
    assert json.loads((tmp_path / "report.json").read_text())[
        "offset_source"
    ].startswith("population")
