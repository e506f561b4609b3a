"""Failure alerts with bounded state: each window is published once, and late failures are recorded as corrections.

The watermark trails the latest end time of any run by a short grace period. When it passes a window's end, the window's
count is appended to the alerts and evicted from the state, which therefore holds about a day of windows however long
the stream runs. Spark silently drops failures for closed windows, so all runs are also sent directly to the sink, which
tracks the same watermark and writes those failures to the corrections table.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.session import concurrently, materialize
from tallyfield.sources.documents import exists, read_document, write_document
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import create_empty_df
from tallyfield.streaming.runner import StreamJob, to_interval_string

# By default Spark still adds late rows to a window during the micro-batch that evicts it. That behaviour exists to
# support chained stateful operators, which this query does not use.
_STRICT_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

_MILLISECOND = timedelta(milliseconds=1)
_WINDOW = "experiment_id BIGINT, window_end TIMESTAMP"
_TABLES = {
    "alerts": f"{_WINDOW}, n_published BIGINT, last_failure TIMESTAMP",
    "corrections": f"{_WINDOW}, run_id STRING, end_time TIMESTAMP",
}


class BatchProgress(NamedTuple):
    """The last committed batch ID, and the maximum event time in milliseconds over all events and over runs only."""

    batch: int = -1
    clock: int = 0
    last_run: int = 0


@dataclass(frozen=True)
class WindowedFailureAlerts:
    """Counts each experiment's failed runs in sliding windows of length ``trailing`` and slide interval ``every``.

    After each batch, windows that ended at least ``grace`` before the latest end time seen are closed. Do not change
    these three durations while the job's target is in use.
    """

    job: StreamJob
    trailing: timedelta = timedelta(hours=24)
    every: timedelta = timedelta(hours=1)
    grace: timedelta = timedelta(minutes=10)

    def catch_up(self) -> list[StreamingQueryProgress]:
        """Process all pending files, and return Spark's progress reports for the latest batches."""
        runs_df = self.job.read("model_runs").select(
            "run_id", "experiment_id", "status", "end_time"
        )
        ticks_df = self.job.spark.readStream.schema("clock BIGINT").json(
            f"{self.job.target}/ticks/*.json"
        )
        combined_df = runs_df.unionByName(
            ticks_df.select(*aliased_exprs(end_time="timestamp_millis(clock)")),
            allowMissingColumns=True,
        )
        events_df = combined_df.where("end_time IS NOT NULL")
        # Use explode because a filter would be pushed below the watermark, so that only failures would advance it.
        failure_filter = F.expr(
            "explode(array_repeat(true, IF(status = 'FAILED', 1, 0)))"
        )
        failures_df = events_df.withWatermark(
            "end_time", to_interval_string(self.grace)
        ).select("*", failure_filter)
        counts_df = failures_df.groupBy("experiment_id", self._windows()).agg(
            *aliased_exprs(n_published="count(*)", last_failure="max(end_time)")
        )
        closed_windows_df = counts_df.selectExpr(
            "experiment_id", "window.end AS window_end", "n_published", "last_failure"
        )
        stream_df = closed_windows_df.unionByName(events_df, allowMissingColumns=True)
        return self.job.catch_up(stream_df, self._store, "append", _STRICT_WATERMARK)

    def close_all(self) -> list[StreamingQueryProgress]:
        """Process pending files, then advance the watermark just past every open window, as at the end of the stream."""
        progress_reports = self.catch_up()
        tick_ms = (
            self._progress().last_run + (self.trailing + self.grace) // _MILLISECOND
        )
        write_document(
            self.job.spark,
            f"{self.job.target}/ticks/{tick_ms}.json",
            {"clock": tick_ms},
        )
        return progress_reports + self.catch_up()

    def alerts(self) -> DataFrame:
        """Return the closed windows with failures, as originally published."""
        return self._table("alerts")

    def corrections(self) -> DataFrame:
        """Return one row per late failure and window that had closed before it arrived."""
        return self._table("corrections")

    def totals(self) -> DataFrame:
        """Return the published, late and total failure counts for each closed window with failures."""
        keys = ("experiment_id", "window_end")
        published_df = self.alerts().selectExpr(
            *keys, "n_published", "0L AS n_corrected"
        )
        combined_df = published_df.union(
            self.corrections().selectExpr(*keys, "0L", "1L")
        )
        totals_df = combined_df.groupBy(*keys).agg(
            *aliased_exprs(
                n_published="sum(n_published)", n_corrected="sum(n_corrected)"
            )
        )
        return totals_df.selectExpr("*", "n_published + n_corrected AS n_failures")

    def _windows(self) -> Column:
        return F.window(
            "end_time",
            to_interval_string(self.trailing),
            to_interval_string(self.every),
        )

    def _progress(self) -> BatchProgress:
        spark = self.job.spark
        path = f"{self.job.target}/progress.json"
        return (
            BatchProgress(**read_document(spark, path))
            if exists(spark, path)
            else BatchProgress()
        )

    def _table(self, name: str) -> DataFrame:
        spark = self.job.spark
        path = f"{self.job.target}/{name}"
        if not exists(spark, path):
            return create_empty_df(spark, _TABLES[name])
        df = spark.read.schema(f"{_TABLES[name]}, batch BIGINT").parquet(path)
        return df.where(f"batch <= {self._progress().batch}").drop("batch")

    def _store(self, batch_df: DataFrame, number: int) -> None:
        """Write a micro-batch and commit it to the progress file. Replaying a committed batch only rebuilds its state."""
        batch_df = materialize(batch_df)
        previous = self._progress()
        if number <= previous.batch:
            return
        watermark = (
            f"timestamp_millis({max(previous.clock - self.grace // _MILLISECOND, 0)}L)"
        )
        is_late_failure = f"status = 'FAILED' AND end_time < {watermark}"
        event_time_ms = "unix_millis(end_time)"
        stats = batch_df.select(
            *aliased_exprs(
                alerts="count(n_published)", corrections=f"count_if({is_late_failure})"
            ),
            *aliased_exprs(clock=f"greatest(max({event_time_ms}), {previous.clock}L)"),
            *aliased_exprs(
                last_run=f"greatest(max(IF(status IS NULL, NULL, {event_time_ms})), {previous.last_run}L)"
            ),
        ).first()
        late_df = (
            batch_df.where(is_late_failure)
            .select("*", self._windows())
            .where(f"window.end <= {watermark}")
        )
        tables = {
            "alerts": batch_df.where("n_published > 0").select(*batch_df.columns[:4]),
            "corrections": late_df.selectExpr(
                "experiment_id", "window.end AS window_end", "run_id", "end_time"
            ),
        }
        outputs = {
            f"{self.job.target}/{name}/batch={number}": df
            for name, df in tables.items()
            if stats[name]
        }
        concurrently(
            batch_df.sparkSession,
            [partial(write_table, df, path) for path, df in outputs.items()],
        )
        updated = BatchProgress(number, stats.clock, stats.last_run)
        write_document(
            self.job.spark, f"{self.job.target}/progress.json", updated._asdict()
        )
