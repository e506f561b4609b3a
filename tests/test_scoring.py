import json

import numpy as np
import pytest

from tallyfield.modelling.count_model import POISSON, RESIDUALS, fit_regression
from tallyfield.modelling.registry import CHALLENGER, NoChampionError, Registry
from tallyfield.modelling.table import TRAIN
from tallyfield.scoring import queries
from tallyfield.scoring.scorer import (
    Scorer,
    select_requested_units,
    risk_tier_sql,
    score_by_alias,
)
from tallyfield.scoring.views import SearchQuery, search_page
from tallyfield.sources.tables import create_local_df


@pytest.fixture(scope="module")
def model(model_rows, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_regression(model_rows.where(TRAIN)).save_with_residuals(model_rows, model_dir)
    return model_dir


@pytest.fixture(scope="module")
def scores(spark, source):
    return queries.score_units(spark, source).toPandas().set_index("unit").sort_index()


@pytest.fixture(scope="module")
def by_rate(scores):
    return scores.assign(shown=-scores.rate.round(4)).sort_values(["shown", "unit"])


@pytest.fixture
def run(spark, source, model, model_rows, monkeypatch):
    """Run a job with the saved model, reusing the model rows across tests."""
    monkeypatch.setattr(queries, "derive_model_rows", lambda *args: model_rows)
    return lambda job, **options: job(spark, source, model, **options).toPandas()


def test_tier_lower_bounds_are_inclusive(spark):
    rates_df = create_local_df(
        spark, [(0.79,), (0.8,), (1.49,), (1.5,), (None,)], "rate DOUBLE"
    )
    tiers = [row[0] for row in rates_df.selectExpr(risk_tier_sql("rate")).collect()]
    assert tiers == ["low", "medium", "medium", "high", None]


def test_scores_are_latest_predictions_with_bootstrap_intervals(
    spark, model, model_rows, scores
):
    scorer = Scorer.load(spark, model)
    latest = (
        scorer.model.predict(model_rows.where("year = 2022 AND half = 1"))
        .toPandas()
        .sort_values("unit")
    )
    np.testing.assert_allclose(
        scores.rate, 1000 * latest.predicted / latest.exposure.clip(1)
    )

    def compute_percentiles(residuals, levels):
        return np.percentile(
            np.maximum(scores.predicted.to_numpy()[:, None] + residuals, 0),
            levels,
            axis=1,
        )

    np.testing.assert_allclose(
        scores[["low", "high"]].T, compute_percentiles(scorer.draws, [5, 95]), atol=1e-7
    )
    bounds = compute_percentiles(
        spark.read.parquet(f"{model}/{RESIDUALS}").toPandas().residual.to_numpy(),
        [0.5, 15, 85, 99.5],
    )
    assert (
        scores.low.between(*bounds[:2]).all() and scores.high.between(*bounds[2:]).all()
    )
    assert set(scores.n_draws) == {200}

    no_draws = (
        Scorer(scorer.model, draws=[]).score(select_requested_units(model_rows)).first()
    )
    assert (no_draws.low, no_draws.high, no_draws.n_draws) == (
        no_draws.predicted,
        no_draws.predicted,
        0,
    )


def test_score_units_filters_by_year_and_skips_unknown_units(run, scores):
    unit_code = scores.unit_code.iloc[0]
    result = run(
        queries.score_units, year=2018, unit_codes=[unit_code, "00000", "x' OR 1=1"]
    )
    assert result[["unit_code", "year"]].to_numpy().tolist() == [[unit_code, 2018]]


def test_ranks_units_nationally_and_by_parent(run, by_rate):
    ranked = run(queries.rank_units)
    assert (
        ranked.dropna().sort_values("national_rank").unit.tolist()
        == by_rate.index[:10].tolist()
    )
    parent_ranks = by_rate.groupby("parent").cumcount() + 1
    assert (
        ranked.set_index("unit").parent_rank.to_dict()
        == parent_ranks[parent_ranks <= 10].to_dict()
    )
    regions = run(queries.top_units_by_parent).set_index("parent").sort_index()
    expected = by_rate[:200].groupby("parent").rate.agg(["size", "mean"])
    np.testing.assert_allclose(regions[["n_units", "mean_rate"]], expected)


def test_history_includes_units_that_cannot_be_scored(run, scores):
    history = run(queries.unit_history)
    latest = history[history.is_latest].set_index("unit").sort_index()
    np.testing.assert_allclose(
        latest.rate_high, scores.high * scores.rate / scores.predicted
    )
    missing = history[~history.available]
    assert set(history.groupby("unit").size()) == {7} and len(missing) > 0
    assert missing[["rate", "tier", "rate_low"]].isna().all(axis=None)
    assert not missing[["has_interval", "is_latest"]].any(axis=None)


def test_compare_models_with_and_without_challenger(
    spark, source, run, model_rows, scores, tmp_path
):
    comparison = queries.compare_models(spark, source).toPandas().sort_values("unit")
    poisson = (
        fit_regression(model_rows.where(TRAIN), POISSON)
        .predict(select_requested_units(model_rows))
        .toPandas()
    )
    np.testing.assert_allclose(
        comparison.delta_cases,
        poisson.set_index("unit").predicted - scores.predicted,
        atol=1e-6,
    )
    champion_only = run(queries.compare_models, challenger=str(tmp_path)).sort_values(
        "unit"
    )
    assert champion_only.champion_tier.tolist() == scores.tier.tolist()
    assert champion_only.filter(regex="challenger|delta").isna().all(axis=None)


def test_search_matches_literally_and_sorts_ignoring_case_and_accents(spark, any_size):
    units = [
        (1, "Zulia", 1.00004),
        (2, "Ábrego", 1.00001),
        (3, "San 100%", 2.0),
        (4, "amalfi", 0.5),
    ]
    scored_df = create_local_df(
        spark, units, "unit INT, unit_name STRING, rate DOUBLE"
    ).selectExpr(
        "*",
        "string(unit) AS unit_code",
        "unit % 2 AS parent",
        "'Norte' AS parent_name",
        f"{risk_tier_sql('rate')} AS tier",
    )

    def search(**options):
        return [
            row.unit
            for row in sorted(search_page(scored_df, SearchQuery(**options)).collect())
        ]

    assert search(sort_by="unit_name") == [2, 4, 3, 1]
    assert search(sort_by="rate") == [4, 1, 2, 3]
    assert search(text=" % NORTE ") == search(parent=1, tier="high") == [3]
    assert search(text="abrego") == []


def test_search_requests_are_batched(run, scores):
    pages = (
        run(queries.search_scored_units)
        .groupby("request")
        .agg(n=("n_matches", "max"), last=("position", "max"))
    )
    assert pages.n[2] == (scores.tier == "low").sum()
    assert pages.n[3] == pages["last"][3] == (scores.parent == 20).sum()


def test_challenger_is_registered_promoted_and_rolled_back(
    spark, source, model_rows, scores, tmp_path
):
    with pytest.raises(NoChampionError, match="no champion"):
        score_by_alias(select_requested_units(model_rows), str(tmp_path))
    rollout = (
        queries.challenger_rollout(spark, source, str(tmp_path))
        .toPandas()
        .set_index(["stage", "unit"])
    )
    champion_only, registered, promoted, rolled_back = (
        rollout.loc[stage].sort_index() for stage in (1, 2, 3, 4)
    )
    champion_scores = champion_only[
        ["champion_cases", "champion_low", "champion_high", "champion_rate"]
    ]
    np.testing.assert_allclose(
        champion_scores, scores[["predicted", "low", "high", "rate"]], atol=1e-8
    )
    assert champion_only.filter(regex="challenger|delta").isna().all(axis=None)
    np.testing.assert_array_equal(
        registered.delta_cases, registered.challenger_cases - registered.champion_cases
    )
    np.testing.assert_array_equal(
        promoted.filter(like="champion"), registered.filter(like="challenger")
    )
    assert (
        registered.delta_rate.all()
        and not promoted.delta_rate.any()
        and rolled_back.equals(registered)
    )

    changes = [
        (change["previous"], change["new"])
        for change in json.loads((tmp_path / "rollout.json").read_text())
    ]
    assert changes == [(None, 1), (None, 2), (1, 2), (2, 1)]
    comparison = (
        queries.compare_models(spark, source, champion=str(tmp_path))
        .toPandas()
        .sort_values("unit")
    )
    np.testing.assert_allclose(comparison.delta_cases, registered.delta_cases)
    with pytest.raises(LookupError, match="no earlier version"):
        Registry(spark, str(tmp_path)).roll_back(CHALLENGER)
