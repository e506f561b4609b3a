import pytest

from tallyfield.ingest.births import BIRTHS_SCHEMA
from tallyfield.ingest.catalog import area_catalog
from tallyfield.ingest.duckdb_sql import TYPED_REPORTS
from tallyfield.ingest.feed import FEED_SCHEMA
from tallyfield.panels.half_year import PanelInputs, half_year_panel
from tallyfield.panels.queries import case_reconciliation
from tallyfield.panels.silver import (
    select_geocoded_reports,
    reconcile_reports,
    silver_cases,
)
from tallyfield.panels.validation import ValidationError, check_layers, require_valid
from tallyfield.panels.weekly import weekly_panel
from tallyfield.sources.tables import create_local_df
from tests.support import collect_by_key, make_raw_table, run_sql


def make_feed_df(spark, *reports):
    rows = [
        (549, "case", week, year, parent, unit, "feed", "feed", n)
        for parent, unit, year, week, n in reports
    ]
    return create_local_df(spark, rows, FEED_SCHEMA)


@pytest.fixture(scope="module")
def catalog(spark):
    names = {"nom_mpio": "listed", "dpto": "listed"}
    rows = [
        {"cod_mpio": code, "cod_dpto": code[:2], **names} for code in ("94001", "05001")
    ]
    return area_catalog(make_raw_table(spark, "areas", rows))


@pytest.fixture(scope="module")
def feed(spark):
    return make_feed_df(
        spark,
        (94, 94001, 2016, 1, 1),
        (94, 94663, 2016, 1, 2),
        (94, 94001, 2016, 53, 5),
        (94, 94001, 2017, 2, 0),
        (94, 94001, 2018, 2, None),
        (94, 94001, 2023, 2, 10),
        (5, 5999, 2016, 1, 20),
        (1, 94001, 2016, 1, 30),
        (None, 94001, 2016, 1, 40),
        (5, 5000, 2016, 1, 50),
    )


@pytest.fixture(scope="module")
def births(spark):
    return create_local_df(
        spark, [(94001, 2016, 104, *[26] * 11, 25.0, None)], BIRTHS_SCHEMA
    )


def test_silver_drops_non_geocoded_reports_and_keeps_orphans(feed, catalog, any_size):
    counts_df = (
        silver_cases(feed, catalog).groupBy("unit", "unit_name", "orphan").count()
    )
    assert sorted(counts_df.collect()) == [
        (5999, "feed", True, 1),
        (94001, "listed", False, 6),
    ]


def test_reconciliation_assigns_each_case_to_one_category(feed, catalog):
    assert dict(
        reconcile_reports(feed, catalog).groupBy("fate").sum("cases").collect()
    ) == {
        "both_panels": 3,
        "half_year_panel_only": 5,
        "outside_study_years": 10,
        "not_in_catalog": 20,
        "abroad": 30,
        "unknown_parent": 40,
        "unknown_unit": 50,
    }


def test_half_year_panel(spark, feed, catalog, births):
    deaths_df = select_geocoded_reports(
        make_feed_df(spark, (94, 94001, 2016, 40, 2), (94, 94001, 2017, 1, 1))
    )
    panel_df = half_year_panel(
        PanelInputs(catalog, select_geocoded_reports(feed), deaths_df, births)
    )
    rows = collect_by_key(panel_df, "unit", "year", "half")
    assert len(rows) == 28
    first_half = rows[94001, 2016, 1]
    assert (
        first_half.cases,
        first_half.deaths,
        first_half.deaths_in_year,
        first_half.fatality_pct,
    ) == (3, 0, 2, 25)
    assert (first_half.expected_births, first_half.pct_births_preterm) == (52, 25)
    assert (first_half.facilities, first_half.population) == (0, None)
    assert [rows[94001, year, 1].silent for year in (2017, 2018, 2019)] == [0, 1, 1]
    assert rows[94001, 2017, 1].fatality_pct is None
    assert half_year_panel(PanelInputs(catalog)).dtypes == panel_df.dtypes


def test_weekly_panel_is_dense_and_has_no_week_53(feed, catalog, births):
    rows = collect_by_key(
        weekly_panel(select_geocoded_reports(feed), catalog, births),
        "unit",
        "year",
        "week",
    )
    assert len(rows) == 2 * 364
    assert {key: row.cases for key, row in rows.items() if not row.silent} == {
        (94001, 2016, 1): 3,
        (94001, 2017, 2): 0,
    }
    assert rows[94001, 2016, 1][-3:] == (104, 2, 1500)
    assert rows[94001, 2017, 2][-3:] == (None, None, None)


@pytest.mark.parametrize(("week_53", "last_week"), [("fold", 52), ("keep", 53)])
def test_week_53_can_be_merged_into_week_52_or_kept(
    spark, catalog, births, week_53, last_week
):
    feed_df = make_feed_df(
        spark,
        *(
            (94, 94001, 2016, week, n)
            for week, n in [(52, 1), (53, 5), (54, 20), (None, 30)]
        )
    )
    rows = collect_by_key(
        weekly_panel(select_geocoded_reports(feed_df), catalog, births, week_53),
        "unit",
        "year",
        "week",
    )
    assert len(rows) == 2 * 7 * last_week
    cases_by_week = {row.week: row.cases for row in rows.values() if not row.silent}
    assert cases_by_week == {"fold": {52: 6}, "keep": {52: 1, 53: 5}}[week_53]
    assert sum(row.expected_births or 0 for row in rows.values()) == pytest.approx(104)
    with pytest.raises(ValueError, match="drop, fold, keep"):
        weekly_panel(feed_df, catalog, week_53="other")


def test_clamp_periods_caps_quarter_and_month_at_year_end(spark, catalog):
    feed_df = make_feed_df(
        spark, *((94, 94001, 2016, week, 1) for week in (1, 52, 53, None))
    )
    rows = collect_by_key(silver_cases(feed_df, catalog, clamp_periods=True), "week")
    periods = {week: (row.quarter, row.month) for week, row in rows.items()}
    assert periods == {1: (1, 1), 52: (4, 12), 53: (4, 12), None: (None, None)}


def test_validation_error_lists_failed_blocking_rules(feed, catalog, births):
    silver_df = silver_cases(feed, catalog)
    panel_df = (
        half_year_panel(PanelInputs(catalog, silver_df))
        .drop("poverty_total")
        .fillna(9, ["population"])
    )
    results_df = check_layers(
        silver_df, panel_df, weekly_panel(silver_df, catalog, births), n_units=2
    )
    with pytest.raises(
        ValidationError,
        match="failed: facility_coverage, missing_columns, poverty_coverage$",
    ):
        require_valid(results_df)
    require_valid(results_df.where("passed OR NOT blocking"))


def test_reconciliation_totals_match_raw_severe_cases(spark, source):
    summary = case_reconciliation(spark, source).toPandas()
    raw = run_sql(TYPED_REPORTS, source).to_pandas().query("event_code == 549")
    assert (summary.n_reports.sum(), summary.cases.sum()) == (len(raw), raw.cases.sum())
    assert (
        summary.n_reports[summary.fate == "unreadable_year"].sum()
        == raw.year.isna().sum()
        > 0
    )
