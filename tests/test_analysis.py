import statistics
from fractions import Fraction

import numpy as np
import pytest

from tallyfield.analysis import queries
from tallyfield.analysis.access import compute_referral_distances
from tallyfield.analysis.covariates import CONTINUOUS_COLUMNS
from tallyfield.analysis.outbreaks import (
    OutbreakModel,
    backtest_alerts,
    detect_moving_baseline_alerts,
)
from tallyfield.analysis.reporting import classify_reporting_patterns
from tallyfield.panels.duckdb_sql import PANEL_WITHOUT_BIRTHS
from tallyfield.sources.tables import create_local_df
from tests.support import collect_by_key, run_sql


def make_weekly_df(spark, series):
    """Build a DataFrame of weekly case counts, omitting zero-count weeks as the source feed does."""
    rows = [
        (unit, 2016 + t // 52, t % 52 + 1, int(n))
        for unit, counts in enumerate(series)
        for t, n in enumerate(counts)
        if n
    ]
    return create_local_df(spark, rows, "unit BIGINT, year INT, week INT, cases BIGINT")


def test_moving_baseline_alerts_match_exact_arithmetic(spark):
    rng = np.random.default_rng(6)
    at_threshold = [0, 0, 0, 1, 2, 2, 2, 4]
    with_corrections = [-3] * 7 + [0, 0]
    series = [
        *rng.poisson([[0.1], [1], [9]], (3, 364)).tolist(),
        at_threshold,
        with_corrections,
        [2] * 7 + [3],
        [0, 9],
    ]
    expected = {}
    for unit, counts in enumerate(series):
        for t in range(7, len(counts)):
            window = [Fraction(n) for n in counts[t - 7 : t]]
            excess = counts[t] - statistics.mean(window)
            variance = statistics.variance(window)
            if excess > 0 and excess**2 > 9 * variance:
                expected[unit, 2016 + t // 52, t % 52 + 1] = (
                    pytest.approx(excess / variance**0.5) if variance else None
                )
    actual = collect_by_key(
        detect_moving_baseline_alerts(make_weekly_df(spark, series)),
        "unit",
        "year",
        "week",
    )
    assert {key: row.severity for key, row in actual.items()} == expected
    assert {unit for unit, _, _ in actual} == {0, 1, 2, 4, 5}


def test_seasonal_baseline_has_no_lookahead_and_detects_injected_outbreaks(spark):
    angle = 2 * np.pi * (np.arange(364) % 52 + 1) / 52
    mean = np.tile(4 * (1 + 0.6 * np.cos(angle)), (12, 1))
    for unit in range(12):
        mean[unit, 70 + 20 * unit : 80 + 20 * unit] *= 4
    mean[0] = 0
    series = np.random.default_rng(7).poisson(mean)
    units_df = spark.range(12).selectExpr("id AS unit", "'one' AS stratum")
    weekly_df = make_weekly_df(spark, series)
    baselines_df = OutbreakModel.fit(weekly_df, units_df).baselines(weekly_df)
    baselines_pdf = baselines_df.toPandas()
    assert len(baselines_pdf) == 12 * 312

    harmonics = np.column_stack(
        [trig_fn(k * angle) for k in (1, 2) for trig_fn in (np.cos, np.sin)]
    )
    for row in baselines_pdf.sample(300, random_state=0).itertuples():
        start = (row.year - 2016) * 52
        t = start + row.week - 1
        history = series[:, :start].sum(axis=0)
        seasonality = 1 + harmonics[:52] @ (
            2 * history @ harmonics[:start] / (history.sum() + 520)
        )
        window = series[row.unit, t - 52 : t]
        level = (window.sum() + 0.5) / 52
        assert row.expected == pytest.approx(level * seasonality[t % 52])
        assert row.expected_in_4 == pytest.approx(
            level * seasonality[np.arange(t + 1, t + 5) % 52].sum()
        )
        assert row.dispersion == pytest.approx(
            max(1, window.var(ddof=1) / window.mean()) if window.any() else 1
        )
        assert (
            np.isnan(row.cases_in_4)
            if t >= 360
            else row.cases_in_4 == series[row.unit, t + 1 : t + 5].sum()
        )

    scores = collect_by_key(backtest_alerts(baselines_df), "stratum", "horizon")
    for horizon in (2, 4, 6):
        labeled_pdf = baselines_pdf.dropna(subset=f"cases_in_{horizon}")
        is_outbreak = labeled_pdf[f"outbreak_in_{horizon}"].astype(bool)
        score = scores["all", horizon]
        assert score.precision == pytest.approx(is_outbreak[labeled_pdf.alert].mean())
        assert score.recall == pytest.approx(labeled_pdf.alert[is_outbreak].mean())
        assert score.lift > 3


def test_seasonal_backtest_runs_on_source_tables(spark, source):
    scores = queries.seasonal_outbreak_backtest(spark, source).toPandas()
    overall = scores[scores.stratum == "all"]
    strata = scores[scores.stratum != "all"]
    assert (
        overall.set_index("horizon").n_hits.to_dict()
        == strata.groupby("horizon").n_hits.sum().to_dict()
    )
    assert (overall.lift > 1).all()


def test_classifies_reporting_patterns(spark):
    units = {
        "silent": (1000, 0),
        "under_reporting": (10_000, 5),
        "over_reporting": (1000, 90),
        "adequate, too small to tell": (100, 3),
        "adequate, no census": (None, 500),
        **{f"adequate, peer {index}": (10_000, 100 + index) for index in range(9)},
    }
    rows = [
        (index, 5, name, "P", population, 30.0, 60.0, cases, int(cases == 0))
        for index, (name, (population, cases)) in enumerate(units.items())
    ]
    unit_ddl = (
        "unit INT, parent INT, unit_name STRING, parent_name STRING, population INT"
    )
    panel_df = create_local_df(
        spark,
        rows,
        f"{unit_ddl}, poverty_total DOUBLE, pct_rural DOUBLE, cases INT, silent INT",
    )
    actual = dict(
        classify_reporting_patterns(panel_df).select("unit_name", "pattern").collect()
    )
    assert actual == {name: name.split(",")[0] for name in units}


def test_variance_inflation_matches_least_squares_reference(spark, source):
    panel = (
        run_sql(PANEL_WITHOUT_BIRTHS, source)
        .to_pandas()
        .query("population > 0")[list(CONTINUOUS_COLUMNS)]
    )
    panel = panel.fillna(panel.median()).astype(float)
    actual = collect_by_key(queries.variance_inflation(spark, source), "feature")
    assert len(actual) == 26
    for name, row in actual.items():
        predictors = panel.assign(**{name: 1.0})
        unexplained = (
            panel[name] - predictors @ np.linalg.lstsq(predictors, panel[name])[0]
        ).var() / panel[name].var()
        assert row.vif == (
            None if unexplained <= 0.001 else pytest.approx(1 / unexplained, rel=1e-6)
        )


def test_referral_distances_match_brute_force_search_worldwide(spark, any_size):
    rng = np.random.default_rng(12)
    edge_cases = [(10, 179.9), (10, -179.9), (90, 0), (10, -179.9), (89.9, 170)]
    coords = np.concatenate(
        [
            edge_cases,
            rng.uniform((-90, -180), (90, 180), (200, 2)),
            rng.normal(5, 0.1, (200, 2)),
        ]
    )
    level3_units = [1, 3, 4, *range(5, len(coords), 4)]
    rows = [(unit, unit // 10, *point) for unit, point in enumerate(coords.tolist())]
    schema = "unit BIGINT, parent BIGINT, latitude DOUBLE, longitude DOUBLE"
    catalog_df = create_local_df(
        spark, [*rows, (-1, 0, 91.0, 0.0), (-2, 0, 0.0, None)], schema
    )
    facilities_df = create_local_df(
        spark,
        [(0, 0), *((unit, 1) for unit in [-1, *level3_units])],
        "unit BIGINT, has_level3 INT",
    )
    actual = collect_by_key(
        compute_referral_distances(catalog_df, facilities_df), "unit"
    )

    latitudes, longitudes = np.radians(coords[level3_units]).T
    for unit, (latitude, longitude) in enumerate(np.radians(coords)):
        longitude_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        distances = (
            2
            * 6371
            * np.arcsin(
                np.sqrt(np.sin((latitudes - latitude) / 2) ** 2 + longitude_term)
            )
        )
        nearest = unit if unit in level3_units else level3_units[distances.argmin()]
        assert actual[unit][2:] == (
            nearest,
            nearest // 10,
            pytest.approx(distances.min(), abs=1e-6),
        )
    assert actual[-1][2:] == actual[-2][2:] == (None, None, None)
    assert (
        compute_referral_distances(catalog_df, facilities_df.limit(0))
        .dropna()
        .isEmpty()
    )
