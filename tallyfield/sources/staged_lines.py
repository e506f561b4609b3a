"""Read text files of unknown encoding into a DataFrame of numbered binary lines."""

import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.operators.joins import lookup_join
from tallyfield.session import materialize
from tallyfield.sources.documents import list_file_sizes
from tallyfield.sources.tables import create_local_df
from tallyfield.sources.task_files import resolve_filesystem, qualify_path

RANGE_BYTES = 64 * 2**20

_SPLIT_SCHEMA = "file_name STRING, file_size BIGINT, split_start BIGINT"


def _read_lines_in_range(path: str, start: int, end: int) -> Iterator[bytes]:
    file_system, location = resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_file(location), 2**20) as file:
        file.seek(max(start - 1, 0))
        offset = start and start - 1 + len(file.readline())
        while offset < end and (line := file.readline()):
            offset += len(line)
            yield line.removesuffix(b"\n")


def _read_skipped_files(
    spark: SparkSession, folder: str, file_sizes: dict[str, int]
) -> DataFrame:
    """Read the files that Spark's readers skip, split by byte range. An empty file yields one empty line."""
    folder, split_size = qualify_path(spark, folder), RANGE_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            name, size, start = split.values()
            split_lines = (
                _read_lines_in_range(f"{folder}/{name}", start, start + split_size)
                if size
                else [b""]
            )
            for lines in batched(split_lines, 10_000):
                yield pa.record_batch(
                    {key: [value] * len(lines) for key, value in split.items()}
                    | {"line": lines}
                )

    splits = [
        (name, size, start)
        for name, size in file_sizes.items()
        for start in range(0, max(size, 1), split_size)
    ]
    return (
        create_local_df(spark, splits, _SPLIT_SCHEMA)
        .repartition(len(splits))
        .mapInArrow(read_splits, f"{_SPLIT_SCHEMA}, line BINARY")
    )


def _read_lines_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line without its line feed, preserving order within each file split."""
    lines_df = spark.read.text(folder, lineSep="\n", pathGlobFilter="[^._]*").select(
        *aliased_exprs(
            file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))",
            file_size="_metadata.file_size",
            split_start="_metadata.file_block_start",
            line="binary(value)",
        )
    )
    skipped_files = {
        name: size
        for name, size in list_file_sizes(spark, folder).items()
        if name.startswith((".", "_")) or name.endswith("._COPYING_") or not size
    }
    return (
        lines_df.unionByName(_read_skipped_files(spark, folder, skipped_files))
        if skipped_files
        else lines_df
    )


def read_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder, including hidden ones, as ``file_name``, ``line_no``, ``raw_line`` and ``line_end``.

    Concatenating the lines and their endings reproduces each file byte for byte. Line numbers start at 0. Large files
    are split across tasks: lines are numbered within each split, then offset by the line count of the preceding splits.
    """
    lines_df = materialize(
        _read_lines_by_split(spark, folder).selectExpr(
            "*", "monotonically_increasing_id() AS position"
        )
    )
    split_stats_df = lines_df.groupBy("file_name", "file_size", "split_start").agg(
        *aliased_exprs(
            first_position="min(position)",
            n_lines="count(*)",
            n_bytes="sum(length(line) + 1)",
        )
    )
    offsets_df = split_stats_df.select(
        "file_name",
        "split_start",
        *aliased_exprs(
            shift="sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - n_lines - first_position",
            last_no="sum(n_lines) OVER (PARTITION BY file_name) - 1",
            # The size difference detects a BOM stripped by the reader (+3) and a missing trailing newline (-1).
            surplus="file_size - sum(n_bytes) OVER (PARTITION BY file_name)",
        ),
    )
    numbered_df = lookup_join(
        lines_df, offsets_df, ["file_name", "split_start"]
    ).selectExpr("*", "position + shift AS line_no")
    bom = "IF(surplus > 0 AND line_no = 0, X'EFBBBF', X'')"
    line_feed = "IF(surplus IN (-1, 2) AND line_no = last_no, X'', X'0A')"
    content = "IF(endswith(line, X'0D'), substring(line, 1, length(line) - 1), line)"
    line_end = f"concat(IF(endswith(line, X'0D'), X'0D', X''), {line_feed})"
    return numbered_df.select(
        "file_name",
        "line_no",
        *aliased_exprs(raw_line=f"concat({bom}, {content})", line_end=line_end),
    )
