"""Run any job from the command line: ``python -m tallyfield <job> <source> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallyfield.plans.model_cycle import retrain_and_promote
from tallyfield.plans.refresh import daily_refresh
from tallyfield.plans.study_years import roll_study_year, start_study
from tallyfield.plans.surveillance import weekly_surveillance_run
from tallyfield.session import build_session
from tallyfield.sources.csv_files import write_csv
from tallyfield.sources.json_files import write_json
from tallyfield.sources.parquet import write_table

JobRegistry = dict[str, Callable[..., DataFrame]]

SCHEDULED_JOBS = (
    daily_refresh,
    retrain_and_promote,
    weekly_surveillance_run,
    start_study,
    roll_study_year,
)
JOB_PACKAGES = (
    "ingest",
    "panels",
    "analysis",
    "modelling",
    "scoring",
    "experiments",
    "ledger",
    "streaming",
)
WRITERS = {"parquet": write_table, "csv": write_csv, "json": write_json}

# argparse settings for each supported job parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
}


def jobs_of(package: str) -> JobRegistry:
    """Return the public functions of a package's ``queries`` module, keyed by name."""
    module = import_module(f"tallyfield.{package}.queries")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def jobs() -> JobRegistry:
    """Return all scheduled jobs and package jobs, keyed by name."""
    scheduled_jobs = {job.__name__: job for job in SCHEDULED_JOBS}
    return scheduled_jobs | {
        name: job for package in JOB_PACKAGES for name, job in jobs_of(package).items()
    }


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's optional parameters as options."""
    parser = argparse.ArgumentParser(prog="tallyfield", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument(
            "--output",
            help="write the result to this folder instead of showing its first rows",
        )
        subparser.add_argument("--format", choices=WRITERS, default="parquet")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            param_type = parameter.annotation
            if isinstance(param_type, UnionType):
                (param_type,) = set(get_args(param_type)) - {NoneType}
            if param_type in _ARGPARSE_KWARGS_BY_TYPE:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **_ARGPARSE_KWARGS_BY_TYPE[param_type],
                )
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Parse the arguments, run the job and write or show its result."""
    options = vars(build_parser(offered).parse_args(argv))
    job, source, output, file_format = (
        options.pop(name) for name in ("job", "source", "output", "format")
    )
    result_df = job(
        SparkSession.getActiveSession() or build_session(), source, **options
    )
    if output:
        WRITERS[file_format](result_df, output)
    else:
        result_df.show(50, truncate=40)
