import json

import numpy as np
import pandas as pd
import pytest

from tallyfield.functions.calendar import StudyConfig
from tallyfield.modelling import queries
from tallyfield.modelling.count_model import CountModel
from tallyfield.modelling.explanation import attribute_predictions
from tallyfield.modelling.table import TEST, TRAIN
from tallyfield.modelling.weekly_forecast import FORECAST_FEATURES, forecast_rows
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def grown(spark, source, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("trees"))
    return model_dir, queries.best_first_trees(spark, source, model_dir).collect()


def score(node):
    return (node.cases - node.expected) ** 2 / node.expected


def test_exported_nodes_reproduce_fitted_model(spark, model_rows, grown):
    model = CountModel.load(spark, grown[0])
    train = model.preprocessing.apply(model.predict(model_rows.where(TRAIN))).toPandas()
    cases, predicted = train.cases.to_numpy(), np.full(len(train), train.cases.mean())
    for tree_id in range(1, len(model.predictor.trees) + 1):
        nodes = sorted(node for node in grown[1] if node.tree == tree_id)
        node_masks, depths = [np.ones(len(train), bool)], [0]
        for left, right in zip(nodes[1::2], nodes[2::2], strict=True):
            parent = nodes[left.parent_node]
            goes_left = train[parent.feature].to_numpy() <= parent.threshold
            node_masks += [
                node_masks[parent.node] & goes_left,
                node_masks[parent.node] & ~goes_left,
            ]
            depths += 2 * [depths[parent.node] + 1]
            assert parent.gain == pytest.approx(
                score(left) + score(right) - score(parent), abs=1e-6
            )
            split_node_ids = {node.parent_node for node in nodes[: left.node]}
            assert parent.gain == max(
                node.gain or 0
                for node in nodes[: left.node]
                if node.node not in split_node_ids
            )
        node_totals = [
            (mask.sum(), cases @ mask, predicted @ mask) for mask in node_masks
        ]
        np.testing.assert_allclose(
            [(node.n_rows, node.cases, node.expected) for node in nodes],
            node_totals,
            rtol=1e-7,
        )
        leaves = [node for node in nodes if node.feature is None]
        assert (
            len(leaves) == 31
            and max(depths) <= 12
            and min(leaf.n_rows for leaf in leaves) >= 20
        )
        assert all(
            np.sign(leaf.value) == np.sign(leaf.cases - leaf.expected)
            for leaf in leaves
        )
        predicted = predicted * np.exp(
            sum(leaf.value * node_masks[leaf.node] for leaf in leaves)
        )
    np.testing.assert_allclose(predicted, train.predicted)
    assert len(model.predictor.deviances) == min(len(model.predictor.trees) + 25, 300)


def test_risk_drivers_match_mean_attributions_of_saved_model(
    spark, source, model_rows, grown, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "fit_boosted", pytest.fail)
    drivers = queries.regional_risk_drivers(
        spark, source, str(tmp_path), grown[0]
    ).toPandas()
    model = CountModel.load(spark, grown[0])
    test_df = model_rows.where(TEST)
    contributions = (
        attribute_predictions(test_df, model)
        .toPandas()
        .pivot_table("contribution", "unit", "feature")
    )
    rates_df = model.predict(test_df).selectExpr(
        "unit", "parent", "1000 * predicted / greatest(exposure, 1) AS rate"
    )
    units = rates_df.toPandas().groupby("unit").mean().sort_values(["rate", "unit"])
    units = units.assign(nation=0, decile=1 + 10 * np.arange(len(units)) // len(units))
    assert len(drivers) == (1 + 10 + units.parent.nunique()) * len(
        contributions.columns
    )
    for (scope, group_id), group in (
        drivers.set_index("feature").sort_index().groupby(["scope", "group_id"])
    ):
        group_units = units[units[scope] == group_id]
        group_contributions = contributions.loc[group_units.index]
        assert set(group.n_units) == {len(group_units)}
        np.testing.assert_allclose(group.mean_rate, group_units.rate.mean())
        np.testing.assert_allclose(
            group[["mean_contribution", "mean_magnitude"]].T,
            [group_contributions.mean(), group_contributions.abs().mean()],
        )
        np.testing.assert_allclose(
            group.base_value + group.mean_contribution.sum(), group.mean_log_predicted
        )
        ranks = group.mean_magnitude.drop("log_exposure").rank(
            method="first", ascending=False
        )
        assert group["rank"].dropna().to_dict() == ranks.to_dict()

    report = json.loads((tmp_path / "report/report.json").read_text())
    assert [unit["unit"] for unit in report["lowest_units"]] == units.index[:5].tolist()
    assert report["highest_units"][0]["contributions"] == pytest.approx(
        contributions.loc[units.index[-1]].to_dict()
    )
    top_features = (
        drivers.query("scope == 'parent' and rank == 1")
        .set_index("group_id")
        .feature.to_dict()
    )
    assert (
        dict(
            spark.read.json(f"{tmp_path}/report/regions")
            .select("parent", "feature")
            .collect()
        )
        == top_features
    )


def test_forecast_features_use_earlier_weeks_only(spark):
    def compute_features(last_week_cases):
        weekly_df = spark.range(60).selectExpr(
            *(
                "7 AS unit",
                "1 AS parent",
                "int(2016 + id DIV 52) AS year",
                "int(id % 52 + 1) AS week",
                "0 AS pandemic",
            ),
            f"CASE id WHEN 59 THEN {last_week_cases} WHEN 57 THEN -3 ELSE id END AS cases",
        )
        rows = collect_by_key(forecast_rows(weekly_df, StudyConfig()), "week")
        assert sorted(rows) == list(range(1, 9))
        return [rows[8][name] for name in FORECAST_FEATURES]

    history = pd.Series([*range(57), 0, 58])
    rolling_means = [history[-window:].mean() for window in (4, 13, 52)]
    expected = [
        58,
        0,
        *rolling_means,
        history[7:11].mean(),
        (rolling_means[0] + 0.5) / (rolling_means[2] + 0.5),
        8,
        0,
    ]
    assert compute_features(0) == compute_features(999) == pytest.approx(expected)
