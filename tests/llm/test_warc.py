"""Tests for WARC archives and the capture index. All pages and URLs defined here are synthetic."""

import gzip
import re
import shutil
from collections import Counter
from hashlib import sha1
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from tallyfield.llm import queries
from tallyfield.llm.capture_index import (
    add_capture_sequence,
    loser_tree_merge,
    merge_capture_index,
    url_key,
)
from tallyfield.llm.warc import fetch_records, read_archive, write_archive
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    generate_text,
    collect_row_counts,
    read_table_rows,
    with_conflicting_columns,
)

DIGEST_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAGES = [
    *((key, f"http://a.example/{key}", "é" * 500) for key in (1, 2, 3, 3, None)),
    *((key, "http://a.example/", "x" * 999) for key in (4, 5)),
    (6, None, None),
    (
        7,
        "http://b.example/ñ \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (8, "", generate_text(8, 100_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def reference_records(rows):
    records = Counter()
    for key, _, html in rows:
        payload = (html or "").encode()
        max_key = max(
            other_key
            for other_key, _, other_html in rows
            if other_html == html and other_key is not None
        )
        type_and_ref = (
            ("revisit", max_key)
            if len(payload) >= 1000 and key not in (max_key, None)
            else ("response", None)
        )
        records[key, len(payload), sha1(payload).hexdigest(), *type_and_ref] += 1
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "new archive"
    write_archive(
        make_pages_df(spark, PAGES).coalesce(2), str(folder), file_bytes=1_000
    )
    return folder


def test_edge_case_pages_round_trip_by_scan_and_by_offset(spark, archive):
    captures_df = read_archive(spark, str(archive), payloads=True)
    assert collect_row_counts(captures_df, *DIGEST_COLUMNS) == reference_records(PAGES)
    expected_payloads = Counter(
        (key, None if key in (1, 2) else (html or "").encode())
        for key, _, html in PAGES
    )
    assert collect_row_counts(captures_df, "page_id", "payload") == expected_payloads
    assert collect_row_counts(
        fetch_records(captures_df, str(archive))
    ) == collect_row_counts(captures_df)


def test_files_are_standard_gzip_and_revisits_reference_their_response(archive):
    files = [gzip.decompress(path.read_bytes()) for path in archive.glob("*.warc.gz")]
    assert len(files) > 2 and all(
        file.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for file in files
    )
    (referenced_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", b"".join(files)))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + referenced_id in b"".join(files)


def test_ignores_orphan_files_and_detects_truncation(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    file = next(archive_copy.glob("*.warc.gz"))
    shutil.copy(file, archive_copy / "lost-attempt.warc.gz")
    assert read_archive(spark, str(archive_copy)).count() == len(PAGES)
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(make_pages_df(spark, PAGES), str(archive_copy))
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archive(spark, str(archive_copy)).count()


def test_empty_input_creates_empty_archive_and_index(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert merge_capture_index(read_archive(spark, str(tmp_path))).isEmpty()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(chain(*runs))


def test_equivalent_urls_normalize_to_same_key():
    url_variants = [
        "https://WWW.Shop.example:443/A/?y=2&x=1#top",
        "http://me@shop.example/a?x=1&y=2",
    ]
    assert set(map(url_key, url_variants)) == {"example,shop)/a?x=1&y=2"}
    assert [url_key(url) for url in ("http://a.example:8080", "", "#\n")] == [
        "example,a:8080)/",
        ")/",
        ")/",
    ]


def test_merged_index_orders_capture_history_despite_url_skew(
    spark, tmp_path, any_size
):
    url_expr = "concat('http://h', IF(id % 2 = 0, 0, id % 37), '.example/')"
    pages_df = spark.range(600).selectExpr(
        "id AS page_id", f"{url_expr} AS url", "repeat('x', 1000) AS html"
    )
    write_archive(
        pages_df,
        str(tmp_path),
        fetched_at="timestamp_seconds(86400 * (page_id * 7 % 101))",
    )
    index_df = merge_capture_index(
        read_archive(spark, str(tmp_path)), run_rows=25, range_rows=60
    )
    rows = add_capture_sequence(index_df).orderBy("key_range", "position").collect()
    keys = [(row.url_key, row.date, row.page_id) for row in rows]
    assert (
        keys == sorted(set(keys))
        and len(keys) == 600
        and keys[0][1] == "1970-01-01T00:00:00Z"
    )
    assert max(Counter(row.key_range for row in rows).values()) < 150
    assert [(row.capture_no, row.n_captures) for row in rows[:308]] == [
        (number, 308) for number in range(1, 309)
    ]
    assert Counter(row.refers_to for row in rows) == {599: 599, None: 1}


def test_duplicate_captures_are_distributed_across_key_ranges(spark, tmp_path):
    write_archive(
        make_pages_df(
            spark, [(None, None, "same")] * 900 + [(1, "http://a.example/", "other")]
        ),
        str(tmp_path),
    )
    index_df = merge_capture_index(read_archive(spark, str(tmp_path)), range_rows=60)
    range_sizes = collect_row_counts(index_df, "key_range")
    assert range_sizes.total() == 901 and max(range_sizes.values()) < 200


def test_sample_pages_round_trip(spark, source):
    pages = read_table_rows(source, "pages", "page_id", "url", "html")
    assert collect_row_counts(
        queries.warc_round_trip(spark, source), *DIGEST_COLUMNS
    ) == reference_records(pages)
