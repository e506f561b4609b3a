"""Check that each job with a DuckDB reference query returns the same rows and avoids cross joins in its plans."""

from importlib import import_module

import pytest

from tallyfield.cli import jobs
from tests.support import assert_tables_equal, get_physical_plan, run_sql

SQL_MODULES = [
    import_module(f"tallyfield.{package}.duckdb_sql")
    for package in (
        "ingest",
        "panels",
        "plans",
        "analysis",
        "modelling",
        "experiments",
        "ledger",
    )
]
JOB_SQL_CASES = [
    pytest.param(job, getattr(module, name.upper()), id=name)
    for name, job in jobs().items()
    for module in SQL_MODULES
    if hasattr(module, name.upper())
]


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
def test_job_matches_reference_sql(spark, source, monkeypatch, job, sql):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    result_df = job(spark, source)
    assert_tables_equal(result_df.toArrow(), run_sql(sql, source))
    for plan in [*plans, get_physical_plan(result_df)]:
        assert not any(
            node in plan
            for node in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "BatchEvalPython",
            )
        )
