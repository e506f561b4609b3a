from tallyfield.analysis.outbreaks import OutbreakModel
from tallyfield.sources.tables import create_local_df
from tests.support import collect_by_key, get_physical_plan


def test_missing_weeks_are_generated_after_last_window_operator(spark):
    reports = [(1, 2016, 1, 3), (1, 2017, 2, 5), (1, 2022, 52, 7)]
    weekly_df = create_local_df(
        spark, reports, "unit BIGINT, year INT, week INT, cases BIGINT"
    )
    units_df = create_local_df(
        spark, [(1, "rural"), (2, "rural")], "unit BIGINT, stratum STRING"
    )
    baselines_df = OutbreakModel.fit(weekly_df, units_df).baselines(weekly_df)
    plan = get_physical_plan(baselines_df)
    assert plan.index("Generate") < min(plan.index("Window"), plan.index("Sort "))
    actual = collect_by_key(baselines_df, "unit", "year", "week")
    assert len(actual) == 2 * 6 * 52 and sum(row.cases for row in actual.values()) == 12
    assert [actual[1, 2022, week].cases_in_2 for week in (49, 50, 51)] == [0, 7, None]
    assert [actual[1, 2017, week].dispersion for week in (1, 2, 3)] == [3, 1, 5]
