"""Read and write WARC archives of pages, deduplicating payloads with revisit records.

Tasks stream records directly to the archive directory, on any file system that Arrow supports. Each task attempt
writes its own files, and only those in the manifest that Spark commits at the end belong to the archive, so failed or
retried tasks cannot add duplicate records.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.llm.batches import SLICE_BYTES, slice_batches
from tallyfield.llm.warc_records import (
    WarcRecord,
    compress_record,
    header,
    escape_uri,
    read_records,
)
from tallyfield.operators.joins import lookup_join
from tallyfield.session import repartition_across_tasks
from tallyfield.sources.task_files import resolve_filesystem, qualify_path

MANIFEST_FILE = "files.parquet"
TARGET_FILE_BYTES = 256 * 2**20
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_CAPTURE_WITH_PAYLOAD_SCHEMA = _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))


def _record_id(page: dict) -> str:
    """Return a deterministic record id, so that a revisit can reference its response before it is written."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '{page_id} {date} {url}'.format(**page))}>"


def _build_page_record(page: dict, gzip_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": page["date"],
        "WARC-Target-URI": escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return compress_record(
        fields, http_header if original else http_header + payload, gzip_level
    )


def _build_warcinfo_record(file_name: str, date: str, gzip_level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(
        fields, b"software: tallyfield\r\nformat: WARC File Format 1.1\r\n", gzip_level
    )


def _with_revisit_targets(
    pages: DataFrame, fetched_at: str, min_revisit_bytes: int
) -> DataFrame:
    """Add an ``original`` column with the page that each row revisits, or null. Payloads are compared by SHA-256."""
    utc_expr = f"timestampadd(SECOND, unix_seconds(timestamp({fetched_at})), TIMESTAMP_NTZ '1970-01-01')"
    hashed_df = pages.select(
        *aliased_exprs(
            page_id="bigint(page_id)",
            date=f"""coalesce(date_format({utc_expr}, "yyyy-MM-dd'T'HH:mm:ss'Z'"), {literal(UNKNOWN_DATE)})""",
            url=f"coalesce(nullif(url, ''), {literal(UNKNOWN_URL)})",
            payload="binary(coalesce(html, ''))",
        )
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    eligible_df = hashed_df.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    originals_df = eligible_df.groupBy("content").agg(
        *aliased_exprs(original="max(struct(page_id, date, url))", n_pages="count(*)")
    )
    joined_df = lookup_join(
        hashed_df,
        originals_df.where("n_pages > 1").drop("n_pages"),
        ["content"],
        "left",
    )
    original_expr = "IF(page_id < original.page_id, original, NULL) AS original"
    return joined_df.selectExpr("page_id", "date", "url", "payload", original_expr)


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: str = "NULL",
    min_revisit_bytes: int = 1000,
    file_bytes: int = TARGET_FILE_BYTES,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive, and return its file manifest.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id is written as a response
    and the rest as revisits. Rows tied for that id, and rows with a null id, are responses. Null HTML becomes an empty
    payload, a missing URL becomes ``about:blank``, and a null ``fetched_at`` (a SQL expression) becomes the Unix epoch.
    A page is never split across records, regardless of its length.
    Fails if ``folder`` already contains an archive.
    """
    folder = qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(folder)
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_page in rows:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            with file_system.open_output_stream(
                f"{root}/{file_name}", compression=None, buffer_size=2**20
            ) as file:
                n_bytes = file.write(
                    _build_warcinfo_record(file_name, first_page["date"], gzip_level)
                )
                for page in chain([first_page], rows):
                    n_bytes += file.write(_build_page_record(page, gzip_level))
                    n_records += 1
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    _with_revisit_targets(pages, fetched_at, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/{MANIFEST_FILE}")
    return list_archive_files(pages.sparkSession, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's manifest: the name, capture count and size of each file."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST_FILE}")


def _parse_capture(record: WarcRecord) -> dict:
    fields = record.fields
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    is_response = fields["warc-type"] == "response"
    if is_response and hashlib.sha1(record.payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "payload_digest": digest.hex(),
        "payload_bytes": (
            len(record.payload)
            if is_response
            else int(record.http_headers["content-length"])
        ),
        "refers_to": refers_to,
        "payload": record.payload if is_response else None,
    }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += row["length"] + len(row["payload"] or b"")
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Read one row per response or revisit, with its location in the archive and optionally a response's ``payload``.

    Every payload is verified against its digest, and a corrupt file raises an error. For a revisit, ``payload_bytes``
    and the hexadecimal SHA-1 ``payload_digest`` describe the original payload that it references.
    """
    folder, schema = qualify_path(spark, folder), (
        _CAPTURE_WITH_PAYLOAD_SCHEMA if payloads else _CAPTURE_SCHEMA
    )

    def read_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = resolve_filesystem(folder)
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            with file_system.open_input_stream(
                f"{root}/{file_name}", compression=None, buffer_size=2**20
            ) as file:
                for offset, length, record in read_records(file):
                    if record.fields["warc-type"] in ("response", "revisit"):
                        yield _parse_capture(record) | {
                            "file": file_name,
                            "offset": offset,
                            "length": length,
                        }

    files_df = list_archive_files(spark, folder)
    partitioned_df = files_df.repartition(max(files_df.count(), 1))
    return partitioned_df.mapInArrow(
        lambda batches: _to_record_batches(read_captures(batches), schema),
        from_arrow_schema(schema),
    )


def fetch_records(locations_df: DataFrame, folder: str) -> DataFrame:
    """Read only the records at each ``file`` and ``offset``, in the schema of :func:`read_archive` with payloads."""
    folder, schema = (
        qualify_path(locations_df.sparkSession, folder),
        _CAPTURE_WITH_PAYLOAD_SCHEMA,
    )

    def read_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = resolve_filesystem(folder)
        for file_name, locations in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with file_system.open_input_file(f"{root}/{file_name}") as file:
                for location in locations:
                    file.seek(location["offset"])
                    _, length, record = next(read_records(file))
                    yield _parse_capture(record) | location | {"length": length}

    sorted_df = repartition_across_tasks(
        locations_df.select("file", "offset"), "file"
    ).sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(read_captures(batches), schema),
        from_arrow_schema(schema),
    )
