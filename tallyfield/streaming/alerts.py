"""Alerts on a stream of training runs, based on event time rather than processing time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.experiments.gates import FINISHED
from tallyfield.functions.expressions import aliased_exprs
from tallyfield.session import materialize
from tallyfield.streaming.runner import StreamJob

STALE_THRESHOLD_DAYS = (14, 21)


def update_failure_alerts(
    job: StreamJob, window_duration: str = "24 hours", slide_duration: str = "1 hour"
) -> DataFrame:
    """Update the failed-run counts per experiment and UTC-aligned sliding window, omitting windows with no failures."""
    failures_df = job.read("model_runs").where(
        "status = 'FAILED' AND end_time IS NOT NULL"
    )
    counts_df = failures_df.groupBy(
        "experiment_id", F.window("end_time", window_duration, slide_duration)
    ).agg(*aliased_exprs(n_failures="count(*)", last_failure="max(end_time)"))
    alerts_df = counts_df.selectExpr(
        "experiment_id", "window.end AS window_end", "n_failures", "last_failure"
    )
    return job.keep_current(alerts_df, ["experiment_id", "window_end"])


def update_stale_experiments(job: StreamJob) -> DataFrame:
    """Update each experiment's last success and flag it if older than 14 or 21 days, as of the latest event time."""
    latest_df = (
        job.read("model_runs")
        .groupBy("experiment_id")
        .agg(
            *aliased_exprs(
                last_success=f"max(IF({FINISHED}, end_time, NULL))",
                last_seen="max(greatest(start_time, end_time))",
            )
        )
    )
    stored_df = materialize(job.keep_current(latest_df, ["experiment_id"]))
    idle_expr = "(unix_micros(as_of) - unix_micros(last_success)) / 1e6"
    flags = {
        f"stale_{days}_days": f"coalesce({idle_expr} > {timedelta(days).total_seconds()}, true)"
        for days in STALE_THRESHOLD_DAYS
    }
    as_of_df = stored_df.select(
        "experiment_id",
        "last_success",
        stored_df.selectExpr("max(last_seen)").scalar().alias("as_of"),
    )
    return as_of_df.select("*", *aliased_exprs(idle_seconds=idle_expr, **flags))
