import json

import pandas as pd
import pytest

from tallyfield.analysis.outbreaks import OutbreakModel, to_week_index
from tallyfield.functions.calendar import StudyConfig
from tallyfield.modelling.count_model import fit_regression
from tallyfield.modelling.table import ROW_KEY, TRAIN, derive_outcomes
from tallyfield.panels.duckdb_sql import GEOCODED_CASES
from tallyfield.plans import study_years
from tallyfield.plans.study_years import StoredStudy, roll_study_year
from tallyfield.plans.surveillance import weekly_surveillance_run
from tests.support import run_sql

KEY_COLUMNS = list(ROW_KEY)


def files(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.suffix in (".parquet", ".json")
    }


@pytest.fixture(scope="module")
def rolled(spark, source, tmp_path_factory):
    """Start a study, inject a failure while rolling it forward to 2023, then retry."""
    folder = tmp_path_factory.mktemp("study")
    StoredStudy(spark, str(folder)).start(source)
    initial_mtimes = (
        files(folder / "gold")
        | files(folder / "periods")
        | files(folder / "surveillance")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(study_years, "fit_regression", None)
        roll_study_year(spark, source, str(folder))
    assert (
        derive_outcomes(spark, str(folder)).selectExpr("max(year)").first()[0] == 2022
    )
    return (
        folder,
        initial_mtimes,
        roll_study_year(spark, source, str(folder))
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index(),
    )


def test_rollover_shifts_split_and_refits_only_the_new_model(
    source, model_rows, rolled
):
    result = rolled[2]
    assert result.groupby("year").split.unique().map(list).tolist() == [
        ["train"]
    ] * 6 + [["validation"], ["test"]]
    expected_cases = run_sql(
        f"SELECT unit, year, half, sum(cases)::INT AS n FROM ({GEOCODED_CASES}) GROUP BY ALL",
        source,
    )
    assert (
        result.cases.tolist()
        == expected_cases.to_pandas()
        .set_index(KEY_COLUMNS)
        .n.reindex(result.index)
        .fillna(0)
        .tolist()
    )
    assert result.query("year == 2023").cases.sum() > 0

    old_predictions = (
        fit_regression(model_rows.where(TRAIN))
        .predict(model_rows)
        .toPandas()
        .set_index(KEY_COLUMNS)
        .predicted
    )
    assert result.previous_predicted[old_predictions.index].tolist() == pytest.approx(
        old_predictions.tolist()
    )
    train = result[result.split == "train"]
    gradients = [
        ((train.cases - mean) / (1 + mean)).sum()
        for mean in (train.predicted, train.previous_predicted)
    ]
    assert abs(gradients[0]) < 1e-5 < abs(gradients[1])


def test_alerts_use_saved_outbreak_model_after_rollover(spark, rolled):
    folder, _, result = rolled
    weekly_df = StoredStudy(spark, str(folder)).weeks
    scored_weeks = range(to_week_index(2021, 1), to_week_index(2023, 52, 2023) + 1)
    alerts = (
        OutbreakModel.load(spark, f"{folder}/surveillance/model")
        .baselines(weekly_df, scored_weeks)
        .toPandas()
    )
    expected = (
        alerts.assign(half=1 + (alerts.week > 26))
        .groupby(KEY_COLUMNS)
        .alert.sum()
        .reindex(result.index)
    )
    pd.testing.assert_series_equal(result.n_alerts, expected, check_names=False)
    summary_df = weekly_surveillance_run(
        spark, str(folder), f"{folder}/surveillance", 2023, 52
    ).where("year = 2023")
    assert summary_df.selectExpr("count(DISTINCT week)").first()[0] == 52
    with pytest.raises(ValueError, match="no week 1 of 2024"):
        weekly_surveillance_run(spark, str(folder), f"{folder}/surveillance", 2024, 1)


def test_rollover_reports_new_period_preserves_existing_files_and_is_idempotent(
    spark, source, rolled
):
    folder, initial_mtimes, result = rolled
    period_dir = folder / "periods/2023-2022-2023"
    mtimes_before_rerun = files(folder)
    rules = {
        rule["rule"]: rule
        for rule in json.loads((period_dir / "validation.json").read_text())
    }
    n_units = run_sql("FROM areas", source).num_rows
    for rule, rows_per_unit in (("half_year_rows", 16), ("weekly_rows", 8 * 52)):
        assert (
            rules[rule]["observed"]
            == rules[rule]["threshold"]
            == rows_per_unit * n_units
        )
    row_counts = {
        row["model"]: row["n_rows"]
        for row in json.loads((period_dir / "metrics.json").read_text())
    }
    assert row_counts == dict.fromkeys(
        ("refitted", "previous"), sum(result.split == "test")
    )

    assert roll_study_year(spark, source, str(folder)).count() == len(result)
    assert (
        initial_mtimes.items() <= mtimes_before_rerun.items()
        and files(folder) == mtimes_before_rerun
    )
    with pytest.raises(ValueError, match="already runs to 2023"):
        roll_study_year(spark, source, str(folder), 2022)


def test_split_years_must_be_ordered_and_within_study_period():
    assert StudyConfig.ending(2024) == StudyConfig(
        2024, 2023, 2024
    ) and StudyConfig.ending(2024, test_year=2022) == StudyConfig(2024)
    for years in ((2023, 2023, 2023), (2023, 2022, 2024), (2017, 2016, 2017)):
        with pytest.raises(ValueError, match="in that order"):
            StudyConfig(*years)
