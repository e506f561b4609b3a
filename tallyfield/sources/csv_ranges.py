"""Parallel reader for CSV files with multiline quoted fields, split by byte range.

Spark reads such a file in a single task, because local context cannot tell whether a line break ends a record. Quote
parity can: embedded quotes are doubled, so a line break is inside a field if and only if an odd number of quotes
precede it. The first pass counts the quotes in each range, a prefix sum gives the parity at each range's start, and the
second pass parses the records that follow each range's line breaks. Quote and line feed bytes never occur inside a
multibyte UTF-8 character, so a range can start at any offset.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import identifier
from tallyfield.operators.ordered import add_running_aggregates
from tallyfield.session import materialize
from tallyfield.sources.task_files import resolve_filesystem

MIN_RANGE_BYTES = 4 * 2**20
MAX_RANGE_BYTES = 32 * 2**20
TASK_BYTES = 128 * 2**20
READ_AHEAD_BYTES = 2**16

_IS_COMPRESSED = r"path RLIKE r'(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"


def _open_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each byte range with its open file, positioned at the start of the range."""
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        file_system, location = resolve_filesystem(byte_range["path"])
        with file_system.open_input_file(location) as file:
            file.seek(byte_range["start"])
            yield byte_range, file


def _count_quotes(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            file.read(range_bytes).count(b'"') for _, file in _open_ranges([batch])
        ]
        yield batch.append_column("n_quotes", pa.array(counts, pa.int64()))


def _find_next_record_offset(data: bytes, n_quotes: int) -> int | None:
    """Return the offset after the first unquoted line feed, given the number of quotes preceding ``data``."""
    start = 0
    while (end := data.find(b"\n", start)) >= 0:
        n_quotes = n_quotes + data.count(b'"', start, end)
        start = end + 1
        if n_quotes % 2 == 0:
            return start
    return None


def _read_range_records(own: dict, file: pa.NativeFile, range_bytes: int) -> bytes:
    """Read the records that follow a line feed in the byte range ``own``, or that start the file.

    The last record may extend far past the end of the range.
    """
    data = file.read(range_bytes)
    start = _find_next_record_offset(data, own["quotes_before"]) if own["start"] else 0
    if start is None:
        return b""
    # Keep the preceding line feed so that a BOM at the start of the first field is not mistaken for the file's BOM.
    chunks = [data[max(start - 1, 0) :]]
    n_quotes = data.count(b'"', start)
    while chunk := file.read(READ_AHEAD_BYTES):
        if (end := _find_next_record_offset(chunk, n_quotes)) is not None:
            return b"".join([*chunks, chunk[:end]])
        chunks.append(chunk)
        n_quotes += chunk.count(b'"')
    if n_quotes % 2:
        raise ValueError(
            f"{own['path']} ends inside a quoted field, or has a quote outside one"
        )
    return b"".join([*chunks, b"\n"])


def _parse_ranges(
    batches: Iterator[pa.RecordBatch], names: Sequence[str], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    convert_opts = csv.ConvertOptions(
        column_types=dict.fromkeys(names, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    for byte_range, file in _open_ranges(batches):
        data = _read_range_records(byte_range, file, range_bytes)
        if not data.strip(b"\r\n"):
            continue
        read_opts = csv.ReadOptions(
            column_names=names, block_size=len(data) + 1, use_threads=False
        )
        table = csv.read_csv(
            pa.BufferReader(data),
            read_opts,
            csv.ParseOptions(newlines_in_values=True),
            convert_opts,
        )
        if byte_range["start"] == 0:
            header, table = [
                column[0].as_py() or "" for column in table.columns
            ], table[1:]
            if list(map(str.lower, header)) != list(map(str.lower, names)):
                raise ValueError(
                    f"the header of {byte_range['path']} is {header}, not {names}"
                )
        yield from (batch for batch in table.to_batches() if len(batch))


@dataclass(frozen=True)
class CsvFiles:
    """A set of UTF-8 CSV files with headers. Fields containing quotes must themselves be quoted (RFC 4180)."""

    listing: DataFrame
    n_bytes: int
    largest: int
    any_compressed: bool

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """List the files that Spark would read from a path or glob pattern, without opening them."""
        listing = (
            spark.read.format("binaryFile")
            .load(path)
            .where("length > 0")
            .select("path", "length")
        )
        n_bytes, largest, compressed = listing.selectExpr(
            "sum(length)", "max(length)", f"any({_IS_COMPRESSED})"
        ).first()
        return cls(listing, n_bytes or 0, largest or 0, bool(compressed))

    def records(
        self, names: Sequence[str], range_bytes: int | None = None
    ) -> DataFrame:
        """Read all records as strings, skipping blank lines.

        An unquoted empty field is null and a quoted one is an empty string. The result does not depend on
        ``range_bytes``, which by default is sized to use all cores.
        """
        n_cores = self.listing.sparkSession.sparkContext.defaultParallelism
        if range_bytes is None:
            range_bytes = min(
                max(ceil(self.n_bytes / n_cores), MIN_RANGE_BYTES), MAX_RANGE_BYTES
            )
        if range_bytes < 1:
            raise ValueError("a range needs at least one byte")
        n_tasks = max(
            1,
            min(n_cores, ceil(self.n_bytes / range_bytes)),
            self.n_bytes // TASK_BYTES,
        )

        def distribute(ranges: DataFrame) -> DataFrame:
            partition_id = F.expr(
                f"int(pmod(hash(path) + start DIV {range_bytes}, {n_tasks}))"
            )
            return ranges.repartitionById(n_tasks, partition_id)

        ranges = distribute(
            self.listing.selectExpr(
                "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
            )
        )
        if self.largest <= range_bytes:
            ranges = ranges.selectExpr("*", "0 AS quotes_before")
        else:
            count_quotes = partial(_count_quotes, range_bytes=range_bytes)
            quote_counts = materialize(
                ranges.mapInArrow(
                    count_quotes, "path STRING, start BIGINT, n_quotes BIGINT"
                )
            )
            prefix_sums = add_running_aggregates(
                quote_counts, ["path"], ["start"], {"so_far": ("sum", "n_quotes")}
            )
            ranges = distribute(
                prefix_sums.selectExpr(
                    "path", "start", "so_far - n_quotes AS quotes_before"
                )
            )
        schema = ", ".join(f"{identifier(name)} STRING" for name in names)
        return ranges.mapInArrow(
            partial(_parse_ranges, names=list(names), range_bytes=range_bytes), schema
        )
