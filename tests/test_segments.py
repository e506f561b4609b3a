import json
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest

from tallyfield.ledger import queries, tables
from tallyfield.session import concurrently
from tallyfield.sources.segments import (
    LOAD,
    NEW_ROWS,
    SEGMENT,
    SegmentStore,
    TableLayout,
)
from tallyfield.sources.tables import create_local_df
from tests.support import make_raw_table

LOG_LAYOUT = TableLayout(
    "block BIGINT, line INT, note STRING", ("block", "line"), "block"
)


def rows(*blocks):
    return [(block, 0, f"note {block}") for block in blocks]


def add(store, *loads, only_new=False):
    return store.append(
        (
            ("log", create_local_df(store.spark, rows(*blocks), LOG_LAYOUT.schema))
            for blocks in loads
        ),
        only_new,
    )


def get_input_folders(df):
    return {Path(file).parent for file in df.inputFiles()}


def collect_block_numbers(df):
    return sorted(row.block for row in df.collect())


def get_part_kinds(store):
    return sorted(part.kind for part in store.manifest().parts["log"])


@pytest.fixture
def overtaken_by(monkeypatch):
    """Run a concurrent writer to completion after the next writer has written its rows but before it commits."""
    original_commit = SegmentStore._commit

    def inject_writer(concurrent_writer):
        def delayed_commit(store, change):
            monkeypatch.setattr(SegmentStore, "_commit", original_commit)
            concurrent_writer()
            return original_commit(store, change)

        monkeypatch.setattr(SegmentStore, "_commit", delayed_commit)

    return inject_writer


@pytest.fixture
def store(spark, tmp_path):
    segment_store = SegmentStore(
        spark, str(tmp_path), {"log": LOG_LAYOUT}, range_width=10
    )
    add(segment_store, [-1, 1, 1, 9], [9, 10, 12], [], [12, 35])
    return segment_store


def test_compaction_deduplicates_rows_and_skips_unchanged_segments(store):
    assert sorted(store.read("log").collect()) == rows(-1, 1, 9, 10, 12, 35)
    store.compact()
    parts_before = store.manifest().parts["log"]
    part_bounds = [(part.ranges, part.low, part.high) for part in parts_before]
    assert part_bounds == [([-1], -1, -1), ([0], 1, 9), ([1], 10, 12), ([3], 35, 35)]

    reopened = SegmentStore(store.spark, store.folder, store.tables)
    add(reopened, [2, 9, 35, 36])
    add(reopened, [2, 3, 3], only_new=True)
    assert sorted(reopened.read("log").collect()) == rows(
        -1, 1, 2, 3, 9, 10, 12, 35, 36
    )
    reopened.compact()
    parts_after = reopened.manifest().parts["log"]
    assert sorted(reopened.read("log").collect()) == rows(
        -1, 1, 2, 3, 9, 10, 12, 35, 36
    )
    assert [old == new for old, new in zip(parts_before, parts_after, strict=True)] == [
        True,
        False,
        True,
        False,
    ]
    # Six loads were compacted or empty, and two segments were replaced.
    assert len(reopened.unreferenced()) == 8
    reopened.compact()
    assert (
        reopened.manifest().parts["log"] == parts_after
        and len(reopened.unreferenced()) == 8
    )


def test_range_read_prunes_non_overlapping_parts(store):
    def read_range(low, high):
        range_df = store.read("log", (low, high))
        return sorted(row.block for row in range_df.collect()), len(
            get_input_folders(range_df)
        )

    assert [read_range(0, 8), read_range(9, 11), read_range(36, 99)] == [
        ([1], 1),
        ([9, 10], 2),
        ([], 0),
    ]
    store.compact()
    assert [read_range(10, 34), read_range(13, 34)] == [([10, 12], 1), ([], 0)]


def test_compaction_is_atomic_and_keeps_existing_readers_valid(store, monkeypatch):
    manifest_before = store.manifest()
    snapshot_df = store.read("log")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SegmentStore, "_commit", None)
        store.compact()
    assert store.manifest() == manifest_before and any(
        "segments-" in folder for folder in store.unreferenced()
    )
    store.compact()
    assert {part.kind for part in store.manifest().parts["log"]} == {SEGMENT}
    assert (
        sorted(store.read("log").collect())
        == sorted(snapshot_df.collect())
        == rows(-1, 1, 9, 10, 12, 35)
    )


def test_ledger_auto_compacts_as_payloads_arrive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LOADS", 1)
    (input_dir := tmp_path / "payloads").mkdir()
    folder_counts = []
    for month in range(3):
        events = [
            {"block_number": block, "log_index": 0, "transaction_hash": "0xa"}
            for block in (month, month + 1)
        ]
        (input_dir / f"{month}.json").write_text(json.dumps({"events": events}))
        folder_counts.append(
            len(
                get_input_folders(
                    tables.merge_payloads(
                        spark, str(input_dir), f"{tmp_path}/ledger"
                    ).pool_events
                )
            )
        )
    assert folder_counts == [1, 1, 2]
    assert queries.compact_ledger_loads(spark, f"{tmp_path}/ledger").collect() == [
        ("pool_events", 0, 4, 0, 3, 1, 1)
    ]
    with pytest.raises(FileNotFoundError):
        queries.compact_ledger_loads(spark, str(input_dir))


@pytest.mark.parametrize("only_new", [False, True])
def test_compaction_preserves_concurrent_append(store, overtaken_by, only_new):
    overtaken_by(lambda: add(store, [2, 9, 50], only_new=only_new))
    store.compact()
    assert collect_block_numbers(store.read("log")) == [-1, 1, 2, 9, 10, 12, 35, 50]
    assert get_part_kinds(store) == [NEW_ROWS if only_new else LOAD, *[SEGMENT] * 4]


def test_compaction_retries_on_remaining_loads_after_commit_conflict(
    store, overtaken_by
):
    overtaken_by(lambda: (store.compact(), add(store, [2, 9])))
    store.compact()
    assert (
        collect_block_numbers(store.read("log")) == [-1, 1, 2, 9, 10, 12, 35]
        and get_part_kinds(store) == [SEGMENT] * 4
    )


def test_concurrent_appends_do_not_duplicate_rows(spark, tmp_path, overtaken_by):
    store = SegmentStore(spark, str(tmp_path), {"log": LOG_LAYOUT}, range_width=10)
    overtaken_by(lambda: (add(store, [1, 2], only_new=True), store.compact()))
    add(store, [2, 3], [20, 21], [21, 22], only_new=True)
    assert collect_block_numbers(store.read("log")) == [1, 2, 3, 20, 21, 22]
    assert get_part_kinds(store) == [LOAD, LOAD, NEW_ROWS, SEGMENT]


def test_concurrent_initial_loads_require_same_range_width(
    spark, tmp_path, overtaken_by
):
    narrow_store, wide_store = (
        SegmentStore(spark, str(tmp_path), {"log": LOG_LAYOUT}, width)
        for width in (10, 100)
    )
    overtaken_by(lambda: add(narrow_store, [15]))
    with pytest.raises(ValueError, match="ranges of 10"):
        add(wide_store, [15, 16])
    assert collect_block_numbers(wide_store.read("log")) == [15]


def test_concurrent_writers_lose_no_rows_and_version_diffs_match_added_rows(store):
    writers = [
        partial(add, store, range(start, start + 8), only_new=start % 2 == 0)
        for start in (0, 5, 10, 15)
    ]
    concurrently(store.spark, [store.compact, *writers, store.compact])
    snapshots = [
        collect_block_numbers(store.read("log", version=version))
        for version in range(store.manifest().version + 1)
    ]
    assert snapshots[0] == [] and snapshots[-1] == [-1, *range(23), 35]
    for version, blocks in enumerate(snapshots):
        assert len(blocks) == len(set(blocks))
        assert (
            sorted(blocks + collect_block_numbers(store.added("log", version)))
            == snapshots[-1]
        )
    assert (
        sorted(snapshots[1] + collect_block_numbers(store.added("log", 1, 3)))
        == snapshots[3]
    )


def test_incremental_read_does_not_scan_history(store):
    start_version = store.manifest().version
    add(store, [9, 11], only_new=True)
    store.compact()
    added_df = store.added("log", start_version)
    assert (
        collect_block_numbers(added_df) == [11]
        and len(get_input_folders(added_df)) == 1
    )
    # Only the empty load is not referenced by any version.
    assert (
        len(store.unreferenced(keep_from=start_version)) == 1
        and len(store.unreferenced()) == 5
    )
    with pytest.raises(ValueError, match="versions 0 to 3"):
        store.added("log", 4)


def test_ledger_reports_late_rows_and_supports_time_travel(spark, tmp_path):
    def append_events(*events):
        records = [
            {
                "block_number": block,
                "log_index": 0,
                "block_timestamp": datetime(2021, month, 1, tzinfo=UTC),
            }
            for block, month in events
        ]
        return store.append(
            [("pool_events", make_raw_table(spark, "pool_events", records))]
        )

    def collect_changes(*versions):
        changes_df = queries.ledger_changes(spark, store.folder, *versions)
        return sorted(changes_df.select("month", "n_rows", "n_late").collect())

    store = tables.get_ledger_store(spark, str(tmp_path))
    first_version = append_events((1, 1), (20, 2))
    _ = append_events((2, 1), (2, 1), (20, 2), (21, 2), (30, 3))
    assert collect_changes(first_version) == [
        ("2021-01", 1, 1),
        ("2021-02", 1, 0),
        ("2021-03", 1, 0),
    ]
    assert collect_changes(0, first_version) == [("2021-01", 1, 0), ("2021-02", 1, 0)]
    assert [
        tables.Ledger.read(spark, store.folder, version).pool_events.count()
        for version in (first_version, None)
    ] == [2, 5]
