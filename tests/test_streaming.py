from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyfield.sources.keyed_table import KeyedTable
from tallyfield.streaming import queries
from tests.support import make_raw_table

START = datetime(2023, 3, 1, tzinfo=UTC)


def at(**span):
    return START + timedelta(**span)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new input file, restart the job from its checkpoint and return the stored rows."""

    def run_batch(job, table, rows):
        make_raw_table(spark, table, rows).coalesce(1).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        stored_rows = (
            job(spark, f"{tmp_path}/inbox", f"{tmp_path}/state").toArrow().to_pylist()
        )
        return sorted(tuple(row.values()) for row in stored_rows)

    return run_batch


def test_batch_replayed_after_crash_is_counted_once(deliver, monkeypatch):
    def make_report(year, cases, unit="94001"):
        return {
            "cod_eve": "549",
            "ano": year,
            "semana": "3",
            "cod_dpto_o": "94",
            "cod_mun_o": unit,
            "conteo": cases,
        }

    def run_totals(*reports):
        return deliver(queries.stream_case_totals, "case_reports", reports)

    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, changes, version):
        original_upsert(table, changes, version)
        raise InterruptedError

    assert run_totals(make_report("2022", "2"), make_report("2022", "9", "94000")) == [
        (94001, 2022, 1, 1, 2)
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        run_totals(make_report("2022", "3", "94663"))
    assert run_totals(make_report("2016", "N/D")) == [
        (94001, 2016, 1, 1, 0),
        (94001, 2022, 1, 2, 5),
    ]


def test_events_are_deduplicated_across_restarts(deliver):
    def make_event(block, event_type, days=0):
        position = {
            "block_number": block,
            "log_index": 0,
            "block_timestamp": at(days=days),
        }
        return {"pair_address": "0xp", "event_type": event_type, **position}

    deliver(
        queries.stream_ledger_counts,
        "pool_events",
        [make_event(5, "sync"), make_event(5, "sync"), make_event(900, "burn", 400)],
    )
    late_events = [make_event(5, "sync"), make_event(4, "mint"), make_event(3, "Sync")]
    counts = deliver(queries.stream_ledger_counts, "pool_events", late_events)
    assert counts == [
        ("0xp", "2023-03", 3, 1, 1, 0, 5),
        ("0xp", "2024-04", 1, 0, 0, 1, 900),
    ]


def test_failure_alerts_cover_24_hours_even_for_late_events(deliver):
    def run_alerts(*runs):
        rows = [
            {"experiment_id": 1, "status": status, "end_time": end}
            for status, end in runs
        ]
        return deliver(queries.stream_failure_alerts, "model_runs", rows)

    run_alerts(
        ("FAILED", at(hours=23, minutes=30)), ("FAILED", None), ("KILLED", at(days=50))
    )
    counts = [
        (window_end, n_failures)
        for _, window_end, n_failures, _ in run_alerts(("FAILED", START))
    ]
    assert counts == [(at(hours=hour), 2 if hour == 24 else 1) for hour in range(1, 48)]


def test_experiments_become_stale_as_global_event_time_advances(deliver):
    def run_staleness_check(experiment_id, status, start, end):
        rows = [
            {
                "experiment_id": experiment_id,
                "status": status,
                "start_time": start,
                "end_time": end,
            }
        ]
        return [
            row[3:]
            for row in deliver(queries.stream_stale_experiments, "model_runs", rows)
        ]

    assert run_staleness_check(1, "FINISHED", START, START) == [(0, False, False)]
    assert run_staleness_check(2, "FAILED", START, at(days=14)) == [
        (1_209_600, False, False),
        (None, True, True),
    ]
    assert run_staleness_check(2, "RUNNING", at(days=14, seconds=0.5), None)[0] == (
        1_209_600.5,
        True,
        False,
    )


def test_open_breaches_fire_in_later_batch_and_late_runs_retract_them(deliver):
    def run_alerts(*runs):
        common_fields = {"status": "FINISHED", "family": "a"}
        rows = [
            common_fields
            | {
                "experiment_id": experiment_id,
                "end_time": at(minutes=end),
                "test_spearman": score,
            }
            for experiment_id, end, score in runs
        ]
        return deliver(queries.stream_sustained_breach, "model_runs", rows)

    assert run_alerts((1, 0, 0.2), (1, 20, 0.1)) == []
    assert run_alerts((2, 30, None)) == [(1, START, at(minutes=30), None, 0.1)]
    assert run_alerts((1, 10, 0.3), (1, 50, 0.9)) == [
        (1, at(minutes=20), at(minutes=50), at(minutes=50), 0.1)
    ]


def test_batch_reads_only_affected_bucket_and_writes_only_changed_rows(
    spark, deliver, tmp_path
):
    def run_alerts(experiment_id, *readings):
        common_fields = {
            "experiment_id": experiment_id,
            "status": "FINISHED",
            "family": "a",
        }
        rows = [
            common_fields | {"end_time": at(minutes=end), "test_spearman": score}
            for end, score in readings
        ]
        return [
            (row[0], row[3])
            for row in deliver(queries.stream_sustained_breach, "model_runs", rows)
        ]

    assert run_alerts(1, (0, 0.1), (40, 0.9)) == [(1, at(minutes=40))]
    # Corrupt the first experiment's log so that any attempt to read it fails.
    for file in tmp_path.glob("state/readings/*/*/*.parquet"):
        file.write_bytes(b"garbled")
    run_alerts(2, (0, 0.1), (35, 0.9), (50, 0.2))
    assert run_alerts(2, (90, 0.9)) == [
        (1, at(minutes=40)),
        (2, at(minutes=35)),
        (2, at(minutes=90)),
    ]
    assert (
        spark.read.parquet(str(max(tmp_path.glob("state/table/version=*")))).count()
        == 1
    )
    assert run_alerts(2, (33, 0.9)) == [
        (1, at(minutes=40)),
        (2, at(minutes=33)),
        (2, at(minutes=90)),
    ]
    assert (
        spark.read.parquet(str(max(tmp_path.glob("state/table/version=*")))).count()
        == 1
    )
