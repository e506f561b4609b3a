import numpy as np
import pandas as pd
import pytest

from tallyfield.analysis.outbreaks import OutbreakModel, detect_moving_baseline_alerts
from tallyfield.analysis.queries import territorial_report, weekly_seasonality
from tallyfield.modelling.queries import rolling_backtest
from tallyfield.panels.lake import Lake
from tallyfield.plans.study_years import start_study
from tallyfield.plans.surveillance import weekly_surveillance_run

YEARS = range(2015, 2019)


@pytest.fixture(scope="module")
def early(spark, source, tmp_path_factory):
    """The lake and report of a study that starts before the default study period and ends within it."""
    study_dir = str(tmp_path_factory.mktemp("early"))
    return (
        Lake(spark, study_dir),
        start_study(spark, source, study_dir, YEARS[0], YEARS[-1])
        .orderBy("year")
        .collect(),
    )


def test_panels_and_split_cover_only_the_study_period(early, model_rows):
    lake, report = early
    assert [(row.year, row.split) for row in report] == list(
        zip(YEARS, ["train", "train", "validation", "test"])
    )
    n_units = lake.catalog.count()
    panel_df = lake.panel()
    for table, periods_per_year in (("half_year", 2), ("weekly", 52)):
        assert dict(
            lake.read(table).groupBy("year").count().collect()
        ) == dict.fromkeys(YEARS, periods_per_year * n_units)
    assert not panel_df.where("year = 2015 AND cases > 0").isEmpty()
    columns = ["unit", "year", "half", "cases"]
    assert (
        model_rows.where("year <= 2018")
        .select(columns)
        .exceptAll(panel_df.select(columns))
        .isEmpty()
    )


def test_jobs_use_the_study_period_of_their_source(spark, early):
    lake, _ = early
    means = lake.read("weekly").select("week", "cases").toPandas().groupby(
        "week"
    ).cases.sum() / len(YEARS)
    seasonality = weekly_seasonality(spark, lake.root).orderBy("week").toPandas()
    assert seasonality.mean_cases.tolist() == pytest.approx(means.tolist())
    report_rows = (
        territorial_report(spark, lake.root)
        .where("section = 'weekly_seasonality'")
        .collect()
    )
    assert {int(row.item): row.value for row in report_rows} == pytest.approx(
        dict(100 * (means / means.mean() - 1))
    )
    assert sorted(
        row.test_year for row in rolling_backtest(spark, lake.root).collect()
    ) == [2016, 2017, 2018]


def test_alert_log_covers_final_study_years_and_rejects_later_years(spark, early):
    lake = early[0]
    output_dir = f"{early[0].root}/surveillance"
    summary_df = weekly_surveillance_run(spark, lake.root, output_dir)
    alerts_df = (
        OutbreakModel.load(spark, f"{output_dir}/model")
        .baselines(lake.weeks)
        .where("alert AND year >= 2017")
    )
    expected = dict(alerts_df.groupBy("year").count().collect())
    assert dict(
        summary_df.groupBy("year").sum("n_alerts").collect()
    ) == expected and set(expected) == {2017, 2018}
    with pytest.raises(ValueError, match="no week 1 of 2021"):
        weekly_surveillance_run(spark, lake.root, output_dir, 2021, 1)


def test_start_study_rejects_folder_with_different_study(spark, source, early):
    with pytest.raises(ValueError, match="already holds"):
        start_study(spark, source, early[0].root)


def test_alerts_are_invariant_to_study_start_year(spark):
    index = pd.MultiIndex.from_product(
        [[1, 2], range(3), range(1, 53)], names=["unit", "since", "week"]
    )
    pdf = index.to_frame(index=False)
    pdf["cases"] = np.random.default_rng(9).negative_binomial(
        1, np.where(pdf.week < 20, 0.1, 0.3)
    )
    series_df = spark.createDataFrame(pdf)
    units_df = spark.range(1, 3).selectExpr("id AS unit", "'all' AS stratum")

    def collect_alerts(first_year):
        years = range(first_year, first_year + 3)
        weekly_df = series_df.selectExpr("*", f"since + {first_year} AS year")
        seasonal_df = (
            OutbreakModel.fit(weekly_df, units_df, years=years)
            .baselines(weekly_df)
            .where("alert")
        )
        alerts_by_column = {
            "baseline": detect_moving_baseline_alerts(weekly_df, years=years),
            "expected": seasonal_df,
        }
        return [
            sorted(
                map(
                    tuple,
                    df.selectExpr(
                        "unit", f"year - {first_year}", "week", f"round({column}, 6)"
                    ).collect(),
                )
            )
            for column, df in alerts_by_column.items()
        ]

    expected = collect_alerts(2016)
    assert all(expected) and collect_alerts(2014) == expected == collect_alerts(2024)
