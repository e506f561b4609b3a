"""Streaming jobs. ``source`` is the landing directory for the Parquet files of one raw table.

Pass the same ``target`` on every call: it holds the checkpoint and the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.session import new_scratch_path
from tallyfield.streaming.alerts import update_failure_alerts, update_stale_experiments
from tallyfield.streaming.breaches import update_breach_alerts
from tallyfield.streaming.closing_windows import WindowedFailureAlerts
from tallyfield.streaming.runner import StreamJob
from tallyfield.streaming.totals import update_case_totals, update_event_counts


def _create_stream_job(
    spark: SparkSession, source: str, target: str | None
) -> StreamJob:
    return StreamJob(spark, source, target or new_scratch_path(spark, "stream"))


def stream_case_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update half-year case totals per unit from weekly reports, including late arrivals."""
    return update_case_totals(_create_stream_job(spark, source, target))


def stream_ledger_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count pool events per pool and month from a stream with late and duplicate events."""
    return update_event_counts(_create_stream_job(spark, source, target))


def stream_failure_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Emit hourly alerts for experiments with a failed run in the trailing 24 hours."""
    return update_failure_alerts(_create_stream_job(spark, source, target))


def stream_late_corrections(
    spark: SparkSession, source: str, target: str | None = None, ended: bool = False
) -> DataFrame:
    """Emit each failure window once when it closes, using bounded state, and record late failures as corrections.

    If the stream has ``ended``, the windows that are still open are closed too.
    """
    alerts = WindowedFailureAlerts(_create_stream_job(spark, source, target))
    if ended:
        alerts.close_all()
    else:
        alerts.catch_up()
    return alerts.totals()


def stream_stale_experiments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flag experiments that have had no successful run for 14 or 21 days."""
    return update_stale_experiments(_create_stream_job(spark, source, target))


def stream_sustained_breach(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Alert when an experiment's best current score stays below 0.3 for at least 30 minutes."""
    return update_breach_alerts(_create_stream_job(spark, source, target))
