import numpy as np
import pandas as pd

from tallyfield.analysis.outbreaks import OutbreakModel
from tallyfield.plans.surveillance import (
    log_new_weeks,
    read_logged_alerts,
    weekly_surveillance_run,
)
from tallyfield.sources.documents import read_document, write_document

KEY_COLUMNS = ["year", "week", "parent"]


def test_incremental_runs_match_full_batch_and_do_not_rewrite_logged_weeks(
    spark, source, tmp_path
):
    def get_mtimes(directory):
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / directory).rglob("*.parquet")
        }

    model_path, panel_path, log_path = (
        f"{tmp_path}/{name}" for name in ("model", "weekly_panel", "log")
    )
    initial = (
        weekly_surveillance_run(spark, source, str(tmp_path), 2021, 30)
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    initial_mtimes = get_mtimes("log") | get_mtimes("model")
    progress = read_document(spark, f"{log_path}/progress.json")
    assert log_new_weeks(spark, model_path, panel_path, log_path, 2022, 3) == 25
    # Simulate that run failing just before its final step, the progress update.
    write_document(spark, f"{log_path}/progress.json", progress)
    actual = (
        weekly_surveillance_run(spark, source, str(tmp_path))
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    assert log_new_weeks(spark, model_path, panel_path, log_path, 2022, 52) == 0
    assert initial_mtimes.items() <= (get_mtimes("log") | get_mtimes("model")).items()
    pd.testing.assert_frame_equal(actual.loc[initial.index], initial)

    scored = (
        OutbreakModel.load(spark, model_path)
        .baselines(spark.read.parquet(panel_path))
        .where("year >= 2021")
        .toPandas()
    )
    alerts = scored[scored.alert].eval(
        "severity = (cases - expected) / expected ** 0.5"
    )
    ranked = alerts.sort_values(["severity", "unit"], ascending=[False, True])
    assert (
        read_logged_alerts(spark, log_path).count()
        == actual.n_alerts.sum()
        == len(alerts)
    )
    assert actual.n_units.to_dict() == scored.groupby(KEY_COLUMNS).size().to_dict()
    assert (
        actual.top_unit.dropna().to_dict()
        == ranked.groupby(KEY_COLUMNS).unit.first().to_dict()
    )
    expected = alerts.groupby(KEY_COLUMNS).agg(
        {"cases": "sum", "expected": "sum", "severity": "max"}
    )
    np.testing.assert_allclose(
        actual.dropna()[["alert_cases", "alert_baseline", "top_severity"]], expected
    )
    most_severe = (
        spark.read.parquet(f"{log_path}/most_severe")
        .select("year", "week", "unit")
        .collect()
    )
    top_alerts = ranked.groupby(["year", "week"]).head(10)
    assert sorted(most_severe) == sorted(
        zip(top_alerts.year, top_alerts.week, top_alerts.unit)
    )
