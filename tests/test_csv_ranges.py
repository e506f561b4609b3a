import gzip
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfield.experiments.queries import multiline_csv_scan
from tallyfield.sources import csv_ranges
from tallyfield.sources.csv_files import read_csv, write_csv
from tallyfield.sources.tables import read_table
from tests.support import assert_tables_equal, get_physical_plan

SCHEMA = "id BIGINT, note STRING"

# Synthetic edge-case values. Some mimic the header or additional CSV records.
NOTES = [
    None,
    "",
    '"',
    '""\n""',
    "\r",
    "a\r\nb\r",
    "id,note\n7,x\n",
    '1,"2"\n3,"',
    " é🙂 ",
    "\n" * 70 + "long",
    "plain",
]


def encode_csv(records, line_end="\n"):
    def encode_field(text):
        skip_quoting = text and not set(text) & set(',"\r\n')
        return (
            ""
            if text is None
            else text if skip_quoting else '"' + text.replace('"', '""') + '"'
        )

    return "".join(
        ",".join(map(encode_field, record)) + line_end for record in records
    ).encode()


CONTENT = encode_csv(
    [("id", "note"), *((str(number), note) for number, note in enumerate(NOTES))]
)
FIELDS = st.none() | st.text('a,"\n\r é\N{BYTE ORDER MARK}', max_size=5)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(FIELDS, FIELDS), max_size=5),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_parses_each_record_exactly_once_for_any_range_size(
    tmp_path_factory, records, line_end, omit_final_newline
):
    content = encode_csv([("a", "b"), *records], line_end).removesuffix(
        line_end.encode() * omit_final_newline
    )
    (file := tmp_path_factory.getbasetemp() / "ranges.csv").write_bytes(content)
    for size in range(1, len(content) + 2):
        offsets = range(0, len(content), size)
        ranges = [
            {
                "path": f"file:{file}",
                "start": offset,
                "quotes_before": content[:offset].count(b'"'),
            }
            for offset in offsets
        ]
        batches = csv_ranges._parse_ranges(
            [pa.RecordBatch.from_pylist(ranges)], ["a", "b"], size
        )
        assert [
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        ] == records


@pytest.mark.parametrize("range_bytes", [1, 7, 64, None])
def test_multi_file_range_read_matches_native_spark_reader(
    spark, tmp_path, monkeypatch, as_if_large, range_bytes
):
    monkeypatch.setattr(csv_ranges, "READ_AHEAD_BYTES", 5)
    for name, content in {
        "a": CONTENT,
        "b": b"\xef\xbb\xbf" + CONTENT,
        "header": b"id,note",
        "empty": b"",
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    (tmp_path / "whole.csv.gz").write_bytes(gzip.compress(CONTENT))
    native_df = read_csv(spark, f"{tmp_path}/*.gz", SCHEMA, multi_line=True)
    assert "MapInArrow" not in get_physical_plan(
        native_df
    ) and native_df.collect() == list(enumerate(NOTES))
    actual = read_csv(
        spark, f"{tmp_path}/*.csv", SCHEMA, range_bytes=range_bytes
    ).collect()
    assert Counter(actual) == Counter(2 * list(enumerate(NOTES)))


def test_single_file_export_is_read_in_multiple_partitions(spark, source, tmp_path):
    runs_df = read_table(spark, source, "model_runs")
    write_csv(runs_df.coalesce(1), f"{tmp_path}/export")
    actual_df = multiline_csv_scan(spark, f"{tmp_path}/export", range_bytes=10_000)
    assert (
        actual_df.dtypes == runs_df.dtypes
        and actual_df.selectExpr("spark_partition_id()").distinct().count() > 1
    )
    assert_tables_equal(actual_df.toArrow(), runs_df.toArrow())


# Synthetic malformed files and their expected error messages.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b'id,note\n1,"never\nclosed\n', "ends inside a quoted field"),
        (b"note,id\n1,2\n", "the header"),
        (b"id,note\n1,a,b\n", "Expected 2 columns"),
        (b"id,note\none,a\n", "must be bigint"),
    ],
)
def test_malformed_file_fails_the_job(spark, tmp_path, content, complaint):
    (tmp_path / "runs.csv").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), SCHEMA, multi_line=True).collect()
