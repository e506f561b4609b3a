import math
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from tallyfield.session import shared_folder
from tallyfield.sources.csv_files import (
    convert_to_parquet,
    read_csv_inferred,
    write_csv,
)
from tallyfield.sources.documents import read_document, run_once, write_document
from tallyfield.sources.json_files import write_json
from tallyfield.sources.keyed_table import KeyedTable
from tallyfield.sources.parquet import (
    read_evolving_year_partitions,
    overwrite_year_partitions,
    write_table,
)
from tallyfield.sources.staged_lines import read_staged_lines
from tallyfield.sources.tables import create_empty_df, create_local_df
from tests.support import get_physical_plan, settings


def fake_session(master, folder):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": folder})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(fake_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_session("yarn", None))


def test_write_document_overwrites_and_run_once_skips_completed_steps(spark, tmp_path):
    path = str(tmp_path / "new" / "note.json")
    with pytest.raises(FileNotFoundError):
        read_document(spark, path)
    assert run_once(spark, path, lambda: {"año": 1}) == {"año": 1}
    assert run_once(spark, path, pytest.fail) == {"año": 1}
    write_document(spark, path, [2])
    assert read_document(spark, path) == [2]


@pytest.mark.parametrize("write", [write_table, write_csv, write_json])
def test_writers_only_overwrite_previous_output(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(3), str(tmp_path / "table"))
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for protected_path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(protected_path))
    assert notes_file.read_text() == "keep me"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge-case strings.
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        '"',
        '""',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "#hash",
        "null",
        "🙂" * 3000,
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1] * 2
    timestamp = datetime(2021, 3, 4, 5, 6, 7, 123456, UTC)
    schema = "text STRING, number DOUBLE, moment TIMESTAMP, code STRING, last STRING"
    df = create_local_df(
        spark,
        [(text, x, timestamp, "007", text) for text, x in zip(texts, numbers)],
        schema,
    )
    csv_path = str(tmp_path / "export")
    write_csv(df, csv_path)
    inferred_df = read_csv_inferred(spark, csv_path, keep_as_text=["code"])
    assert inferred_df.dtypes == df.dtypes
    for result_df in (
        inferred_df,
        convert_to_parquet(spark, csv_path, schema, str(tmp_path / "copy")),
    ):
        assert sorted(map(repr, result_df.collect())) == sorted(map(repr, df.collect()))


def test_large_csv_is_split_across_tasks(spark, tmp_path):
    log_df = spark.range(5000, numPartitions=1).selectExpr(
        "id", """concat('say "', id, '", then stop') AS note"""
    )
    write_csv(log_df, f"{tmp_path}/export")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        parquet_df = convert_to_parquet(
            spark, f"{tmp_path}/export", "id BIGINT, note STRING", f"{tmp_path}/copy"
        )
    assert len(parquet_df.inputFiles()) > 4
    assert sorted(parquet_df.collect()) == log_df.collect()


def test_load_overwrites_only_matching_year_partitions(spark, tmp_path):
    def load(*rows):
        return sorted(
            overwrite_year_partitions(
                create_local_df(spark, rows, "year BIGINT, note STRING"), str(tmp_path)
            ).collect()
        )

    load((2020, "early"), (2021, "early"), (None, "undated"))
    files_2020 = sorted(tmp_path.glob("year=2020/*"))
    for _ in range(2):
        assert load((2021, "late"), (2021, "late")) == [
            (2020, "early"),
            (2021, "late"),
            (2021, "late"),
        ]
    assert sorted(tmp_path.glob("year=2020/*")) == files_2020


def test_schema_evolution_matches_columns_by_name(spark, tmp_path):
    write_table(
        create_local_df(spark, [(1, 0.5)], "unit INT, mean DOUBLE"),
        f"{tmp_path}/year=2016",
    )
    write_table(
        create_local_df(spark, [(7, 2018, 2)], "n INT, year INT, unit INT"),
        f"{tmp_path}/year=2017",
    )
    merged_df = read_evolving_year_partitions(
        spark,
        str(tmp_path),
        "unit INT, year INT, n INT, mean DOUBLE",
        defaults={"n": 0},
    )
    assert sorted(merged_df.collect()) == [(1, 2016, 0, 0.5), (2, 2018, 7, None)]


def test_join_with_empty_df_is_eliminated_from_plan(spark):
    joined_df = spark.range(3).join(
        create_empty_df(spark, "id BIGINT, births BIGINT"), "id", "left"
    )
    assert joined_df.dtypes == [("id", "bigint"), ("births", "bigint")]
    assert "Join" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("prefix", ["", "_", "."])
def test_staged_lines_preserve_bytes_and_line_numbers_across_splits(
    spark, tmp_path, monkeypatch, prefix
):
    files = {
        f"{prefix}big año+1.csv": [
            b"\xef\xbb\xbfhead",
            *(b"line %d" % number for number in range(400)),
            b"",
            b"end",
        ],
        f"{prefix}empty.csv": [b""],
        f"{prefix}latin.txt": [b"A\xd1O", b"CES\xc1REA"],
    }
    for (name, lines), line_end in zip(files.items(), (b"\n", b"", b"\r\n")):
        (tmp_path / name).write_bytes(line_end.join(lines))
    monkeypatch.setattr("tallyfield.sources.staged_lines.RANGE_BYTES", 700)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        rows = sorted(read_staged_lines(spark, str(tmp_path)).collect())
    assert [row[:3] for row in rows] == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines)
    ]
    content = b"".join((tmp_path / name).read_bytes() for name in files)
    assert b"".join(row.raw_line + row.line_end for row in rows) == content


def test_keyed_table_handles_replayed_upserts_and_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id INT, n INT", ["id"], snapshot_every=2)
    assert table.read().isEmpty()
    for version, rows in [
        (0, [(1, 1), (2, 1)]),
        (1, [(2, 5)]),
        (1, [(2, 5)]),
        (2, [(3, 1), (1, 4)]),
        (3, [(3, 2)]),
    ]:
        table.upsert(create_local_df(spark, rows, table.schema), version)
    write_table(
        create_local_df(spark, [(1, 99)], table.schema), f"{tmp_path}/version=4"
    )
    assert table.versions() == [2, 3]
    assert sorted(table.read().collect()) == [(1, 4), (2, 5), (3, 2)]
    assert sorted(table.read(before=1).collect()) == [(1, 1), (2, 1)]
