import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyfield.analysis.queries import territorial_report
from tallyfield.functions.calendar import StudyConfig
from tallyfield.ingest.queries import ingest_births
from tallyfield.panels.derived import ALL_PANEL_INPUTS, DerivedLayers
from tallyfield.panels.lake import Lake
from tallyfield.plans import refresh
from tests.support import assert_tables_equal, collect_by_key

HEALTH_TABLES = (
    "areas",
    "case_reports",
    "census_cells",
    "enrolment",
    "facilities",
    "capacity",
)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_release_uses_run_study_period_and_rerun_rejects_changed_config(
    spark, source, tmp_path
):
    lake_path = str(tmp_path)
    study = StudyConfig.ending(2023, first_year=2015)
    job_results = collect_by_key(
        refresh.daily_refresh(spark, source, lake_path, None, "monday", 2015, 2023),
        "job",
    )
    release = Lake.published(spark, f"{lake_path}/published")
    assert release.study == Lake(spark, lake_path).study == study
    assert (
        job_results["build_weekly_panel"].n_rows
        == 9 * 52 * job_results["ingest_area_catalog"].n_rows
    )
    assert release.weeks.selectExpr("min(year)", "max(year)").first() == (2015, 2023)
    assert_tables_equal(
        release.panel().toArrow(),
        DerivedLayers(spark, source, study).panel(*ALL_PANEL_INPUTS).toArrow(),
    )

    assert (
        collect_by_key(
            refresh.daily_refresh(spark, source, lake_path, run_id="monday"), "job"
        )
        == job_results
    )
    for folder, last_year in ((source, 2022), (f"{tmp_path}/elsewhere", 2023)):
        with pytest.raises(ValueError, match="new run id"):
            refresh.daily_refresh(
                spark, folder, lake_path, run_id="monday", last_year=last_year
            )


def test_published_births_are_byte_identical_and_include_file_manifest(
    spark, source, tmp_path
):
    def read_birth_files(lake):
        root = Path(lake.path("births"))
        return {
            path.relative_to(root): path.read_bytes()
            for path in root.rglob("[!.]*")
            if path.is_file()
        }

    lake = Lake(spark, f"{tmp_path}/lake")
    ingest_births(spark, source, lake.path("births"))
    refresh.publish(lake, f"{tmp_path}/published", "monday")
    published_files = read_birth_files(Lake.published(spark, f"{tmp_path}/published"))
    assert published_files == read_birth_files(lake)
    assert any(path.match("_files/*.json") for path in published_files)


def test_report_from_raw_sources_materializes_dense_weekly_panel(
    spark, source, tmp_path
):
    territorial_report(spark, source, str(tmp_path))
    lake = Lake(spark, str(tmp_path))
    assert lake.read("weekly").count() == 26 * lake.read("half_year").count() > 0
