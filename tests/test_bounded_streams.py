from datetime import UTC, datetime, timedelta
from itertools import count

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tallyfield.streaming import breach_state, breaches, closing_windows, queries
from tallyfield.streaming.breach_state import BREACH, CONTINUED, REPLAY, BreachTracker
from tallyfield.streaming.closing_windows import WindowedFailureAlerts
from tallyfield.streaming.runner import StreamJob
from tests.support import make_raw_table

START = datetime(2023, 3, 1, tzinfo=UTC)


def at(**span):
    return START + timedelta(**span)


def collect_sorted_rows(df):
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/target", files_per_batch=1
    )


def append_to_inbox(job, *runs):
    make_raw_table(job.spark, "model_runs", runs).coalesce(1).write.parquet(
        job.inbox, mode="append"
    )


def make_ended_run(status, run_id="run", **span):
    return {
        "run_id": run_id,
        "experiment_id": 1 if status == "FAILED" else 2,
        "status": status,
        "end_time": at(**span),
    }


def test_closed_windows_are_evicted_from_state_and_late_failures_become_corrections(
    job,
):
    alerts = WindowedFailureAlerts(job, trailing=timedelta(hours=4))
    append_to_inbox(
        job,
        make_ended_run("FAILED", "first", minutes=30),
        make_ended_run("FINISHED", hours=2, minutes=10),
    )
    append_to_inbox(
        job,
        make_ended_run("FAILED", "partly late", minutes=45),
        make_ended_run("KILLED", hours=3, minutes=10, microseconds=-1),
    )
    append_to_inbox(
        job,
        make_ended_run("FAILED", "just in time", hours=2, minutes=59),
        make_ended_run("FINISHED", hours=5, minutes=30),
    )
    open_window_counts = [
        progress.stateOperators[0].numRowsTotal for progress in alerts.catch_up()
    ]
    assert open_window_counts == [4, 2, 4, 1]
    assert collect_sorted_rows(alerts.corrections()) == [
        (1, at(hours=hour), "partly late", at(minutes=45)) for hour in (1, 2)
    ]
    expected = [(1, 1, 2), (1, 1, 2), (3, 0, 3), (3, 0, 3), (1, 0, 1)]
    assert collect_sorted_rows(alerts.totals()) == [
        (1, at(hours=hour), *counts) for hour, counts in enumerate(expected, 1)
    ]


def test_output_is_exactly_once_when_crashing_before_or_after_batch_commit(
    job, monkeypatch
):
    def crash_after_writing(*args):
        original_write(*args)
        raise InterruptedError

    original_write = closing_windows.write_document
    append_to_inbox(
        job, make_ended_run("FAILED"), make_ended_run("FINISHED", hours=10, minutes=30)
    )
    published = collect_sorted_rows(
        queries.stream_late_corrections(job.spark, job.inbox, job.target)
    )
    append_to_inbox(job, make_ended_run("FAILED", minutes=5))
    for failing_write, n_visible in ((None, 0), (crash_after_writing, 10)):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(closing_windows, "write_document", failing_write)
            WindowedFailureAlerts(job).catch_up()
        assert WindowedFailureAlerts(job).corrections().count() == n_visible
    totals = collect_sorted_rows(
        queries.stream_late_corrections(job.spark, job.inbox, job.target, ended=True)
    )
    assert published == [(1, at(hours=hour), 1, 0, 1) for hour in range(1, 11)]
    assert totals == [
        (1, at(hours=hour), 1 + (hour > 10), hour <= 10, 2) for hour in range(1, 25)
    ]


def test_history_is_read_only_for_readings_older_than_grace_period(job, monkeypatch):
    def process_readings(*readings):
        defaults = {"status": "FINISHED", "family": "a"}
        fields = ("experiment_id", "end_time", "test_spearman")
        append_to_inbox(
            job,
            *(
                defaults | dict(zip(fields, (experiment_id, at(minutes=end), score)))
                for experiment_id, end, score in readings
            ),
        )
        return [
            (start, end, min_score)
            for _, start, _, end, min_score in collect_sorted_rows(
                breaches.update_breach_alerts(job)
            )
        ]

    def count_buffered_readings():
        state_df = (
            job.spark.read.format("statestore")
            .load(f"{job.target}/checkpoint")
            .where("key.experiment_id = 1")
        )
        return state_df.selectExpr("size(value.groupState.recent)").first()[0]

    with monkeypatch.context() as patch:
        patch.setattr(breaches, "_replay", None)
        patch.setattr(breaches, "_resume", None)
        assert process_readings((1, 0, 0.2), (1, 38, 0.1), (1, 40, 0.25)) == [
            (START, None, 0.1)
        ]
        assert (
            process_readings((1, 35, 0.9)) == [(START, at(minutes=35), 0.2)]
            and count_buffered_readings() == 3
        )
        assert (
            process_readings((2, 90, 0.9))[1:] == [(at(minutes=38), None, 0.1)]
            and count_buffered_readings() == 0
        )
    assert process_readings((1, 36, 0.15))[1:] == [(at(minutes=36), None, 0.1)]
    assert process_readings((1, 70, 0.05), (1, 95, 0.5))[1:] == [
        (at(minutes=36), at(minutes=95), 0.05)
    ]


class FakeGroupState:
    """Minimal stub of Spark's GroupState for the state update function. The watermark never advances."""

    exists = hasTimedOut = False

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, timestamp_ms):
        assert timestamp_ms > 0


def reference_breaches(readings):
    intervals, start = {}, None
    for now in sorted({time for time, _, _ in readings}):
        best_score = max(
            {
                family: score for time, score, family in sorted(readings) if time <= now
            }.values()
        )
        if best_score < 0.3:
            start = now if start is None else start
            intervals[start] = None, min(
                best_score, intervals.get(start, (None, best_score))[1]
            )
        elif start is not None:
            intervals[start], start = (now, intervals[start][1]), None
    return intervals


READINGS = st.tuples(
    st.integers(1, 9), st.sampled_from([0.0, 0.1, 0.2, 0.3]), st.sampled_from("ab")
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(READINGS, min_size=1, max_size=3), max_size=7), st.integers(0, 8)
)
def test_incremental_breaches_match_full_recompute_after_every_batch(batches, grace_us):
    state, history, table = FakeGroupState(), [], {}
    for time_offset, batch in zip(count(0, 4), batches):
        history += (readings := [(time + time_offset, *rest) for time, *rest in batch])
        pdfs = [
            pd.DataFrame([reading], columns=["time", "score", "family"])
            for reading in readings
        ]
        for changes in breach_state._update_group_state(
            (1,), pdfs, state, 0.3, timedelta(microseconds=grace_us)
        ):
            for _, change_type, start, end, min_score in changes.itertuples(
                index=False
            ):
                if change_type == REPLAY:
                    finalized = {
                        key: breach
                        for key, breach in table.items()
                        if breach[0] is not None and breach[0] < start
                    }
                    assert (
                        finalized.items()
                        <= (table := reference_breaches(history)).items()
                    )
                elif change_type == CONTINUED:
                    (open_start,) = (
                        key for key, breach in table.items() if breach[0] is None
                    )
                    table[open_start] = end, min(min_score, table[open_start][1])
                elif change_type == BREACH:
                    table[start] = end, min_score
                else:
                    del table[start]
        assert table == reference_breaches(history)


def test_buffer_overflow_falls_back_to_distributed_replay(monkeypatch):
    monkeypatch.setattr(breach_state, "MAX_RECENT", 50)
    tracker = BreachTracker(0.3)
    readings = pd.DataFrame({"time": range(5, 95), "score": 0.1, "family": "a"})
    assert breach_state._apply_readings(tracker, [readings[:40], readings[40:]]) == [
        (REPLAY, 5, None, None)
    ]
    assert (tracker.recent, tracker.holding) == ([], {"a": (94, 0.1, "a")})
