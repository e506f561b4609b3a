"""Daily pipeline: load raw sources into the bronze, silver and gold layers, then validate and publish them."""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.calendar import StudyConfig
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import total
from tallyfield.ingest import queries as ingest
from tallyfield.ingest.births import read_birth_lines, write_births
from tallyfield.ingest.feed import (
    DEATH_EVENT_CODE,
    SEVERE_CASE_EVENT_CODE,
    read_feed,
    store_feed,
)
from tallyfield.ingest.providers import write_capacity, write_facilities
from tallyfield.panels.derived import COVARIATE_TABLES
from tallyfield.panels.half_year import PanelInputs, half_year_panel, write_panel
from tallyfield.panels.lake import CURRENT_RELEASE_FILE, STUDY_FILE, TABLE_FOLDERS, Lake
from tallyfield.panels.silver import select_geocoded_reports, write_silver
from tallyfield.panels.validation import check_layers
from tallyfield.panels.weekly import weekly_panel
from tallyfield.session import concurrently, new_scratch_path
from tallyfield.sources.documents import (
    exists,
    records,
    run_once,
    utc_today,
    write_document,
)
from tallyfield.sources.tables import read_table, create_local_df
from tallyfield.sources.task_files import copy_folders, qualify_path


class LoadJob(NamedTuple):
    """A load step: ``write`` saves its table to a path, and ``measure`` is the column summed as a control total."""

    name: str
    table: str
    measure: str | None
    write: Callable[[str], object]


def _build_stages(lake: Lake, source: str, years: range) -> list[list[LoadJob]]:
    """Group the load jobs into stages in dependency order. A job depends only on tables from earlier stages."""
    spark, read = lake.spark, lake.read

    def bind_source(
        job: Callable[[SparkSession, str, str], DataFrame],
    ) -> Callable[[str], DataFrame]:
        return partial(job, spark, source)

    def load_births(path: str) -> None:
        write_births(read_birth_lines(spark, source), path, years=years)

    def load_feed(event_code: int, path: str) -> None:
        store_feed(read_feed(spark, source, event_code), path, event_code, years[0])

    def load_facilities(path: str) -> None:
        write_facilities(read_table(spark, source, "facilities"), read("catalog"), path)

    def load_capacity(path: str) -> None:
        write_capacity(read_table(spark, source, "capacity"), read("catalog"), path)

    def build_silver(path: str) -> None:
        write_silver(read("cases"), read("catalog"), path)

    def build_half_year(path: str) -> None:
        bronze_dfs = {
            name: read(name) for name in ("catalog", "births", *COVARIATE_TABLES)
        }
        inputs = PanelInputs(
            cases=read("silver"),
            deaths=select_geocoded_reports(read("deaths")),
            **bronze_dfs,
        )
        write_panel(half_year_panel(inputs, years), path, years)

    def build_weekly(path: str) -> None:
        write_panel(
            weekly_panel(read("silver"), read("catalog"), read("births"), years=years),
            path,
            years,
        )

    return [
        [
            LoadJob("ingest_births", "births", "births", load_births),
            LoadJob(
                "ingest_case_feed",
                "cases",
                "cases",
                partial(load_feed, SEVERE_CASE_EVENT_CODE),
            ),
            LoadJob(
                "ingest_death_feed",
                "deaths",
                "cases",
                partial(load_feed, DEATH_EVENT_CODE),
            ),
            LoadJob(
                "ingest_area_catalog",
                "catalog",
                None,
                bind_source(ingest.ingest_area_catalog),
            ),
            LoadJob(
                "ingest_poverty_sheet",
                "poverty",
                None,
                bind_source(ingest.ingest_poverty_sheet),
            ),
            LoadJob(
                "ingest_population_sheet",
                "population",
                "population",
                bind_source(ingest.ingest_population_sheet),
            ),
            LoadJob(
                "ingest_enrolment",
                "enrolment",
                "enrolled",
                bind_source(ingest.ingest_enrolment),
            ),
        ],
        [
            LoadJob("ingest_facilities", "facilities", "facilities", load_facilities),
            LoadJob("ingest_capacity", "capacity", "delivery_beds", load_capacity),
            LoadJob("build_silver_cases", "silver", "cases", build_silver),
        ],
        [
            LoadJob("build_half_year_panel", "half_year", "cases", build_half_year),
            LoadJob("build_weekly_panel", "weekly", "cases", build_weekly),
        ],
    ]


def _run_job(lake: Lake, job: LoadJob) -> dict:
    job.write(lake.path(job.table))
    agg_exprs = aliased_exprs(
        n_rows="count(*)", total=total(job.measure) if job.measure else "bigint(NULL)"
    )
    return {"job": job.name, **records(lake.read(job.table).agg(*agg_exprs))[0]}


def validate_lake(lake: Lake) -> DataFrame:
    """Run every validation rule against the stored tables and return the results."""
    layer_dfs = map(lake.read, ("silver", "half_year", "weekly"))
    return check_layers(*layer_dfs, lake.read("catalog").count(), lake.study.years)


def publish(lake: Lake, folder: str, run_id: str) -> dict:
    """Copy all layers to a new release, then update the release pointer so readers never see a partial copy."""
    spark = lake.spark
    pointer = {"release": f"releases/{run_id}"}
    release = Lake(spark, f"{folder}/{pointer['release']}")
    existing_tables = [
        table for table in TABLE_FOLDERS if exists(spark, lake.path(table))
    ]
    copy_folders(
        spark, {lake.path(table): release.path(table) for table in existing_tables}
    )
    write_document(spark, f"{release.root}/{STUDY_FILE}", asdict(lake.study))
    write_document(spark, f"{folder}/{CURRENT_RELEASE_FILE}", pointer)
    return pointer


def daily_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    published: str | None = None,
    run_id: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Load a source folder into the lake at ``target`` and publish it if every blocking rule passes.

    Returns each table's row count and control total, and whether the tables were ``published`` (by default to
    ``<target>/published``). Completed steps are recorded under ``run_id``, which defaults to the current UTC date,
    so an interrupted run resumes with the remaining steps. A new ``run_id`` triggers a full reload; reusing one
    with a different source or study period raises ``ValueError``.

    The lake keeps its study period (initially 2016 to 2022) until a run overrides ``first_year`` or ``last_year``.
    A new last year becomes the test year. Each release stores its period, and downstream jobs use that period.
    """
    lake, run_id = (
        Lake(spark, target or new_scratch_path(spark, "lake")),
        run_id or utc_today(),
    )

    def make_step(name: str, action: Callable[[], object]) -> Callable:
        return partial(
            run_once, spark, f"{lake.root}/runs/{run_id}/{name}.json", action
        )

    source_uri = qualify_path(spark, source)
    settings = make_step(
        "settings",
        lambda: {
            "source": source_uri,
            "study": asdict(lake.study.moved(first_year, last_year)),
        },
    )()
    study, table_stats = StudyConfig(**settings["study"]), []
    if settings["source"] != source_uri or study.moved(first_year, last_year) != study:
        raise ValueError(
            f"run {run_id} was begun on {settings['source']} for {study}; other settings need a new run id"
        )
    for stage in _build_stages(lake, source, study.years):
        table_stats += concurrently(
            spark, [make_step(job.name, partial(_run_job, lake, job)) for job in stage]
        )
    make_step(
        "period",
        partial(write_document, spark, f"{lake.root}/{STUDY_FILE}", asdict(study)),
    )()
    rule_results = make_step("validate_layers", lambda: records(validate_lake(lake)))()
    is_valid = all(result["passed"] for result in rule_results if result["blocking"])
    if is_valid:
        make_step(
            "publish",
            partial(publish, lake, published or f"{lake.root}/published", run_id),
        )()
    rows = [
        (stats["job"], stats["n_rows"], stats["total"], is_valid)
        for stats in table_stats
    ]
    return create_local_df(
        spark, rows, "job STRING, n_rows BIGINT, total BIGINT, published BOOLEAN"
    )
