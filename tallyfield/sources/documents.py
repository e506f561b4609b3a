"""Read and write small JSON documents (manifests, reports, model parameters) on any file system Spark supports."""

import json
import os
import re
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyfield.session import concurrently

# The leading underscore makes readers skip the manifest when scanning the table directory.
MANIFEST = "_manifest.json"


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, location = get_hadoop_path(spark, path)
    return file_system.exists(location)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, including hidden ones."""
    file_system, location = get_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(location) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a pattern."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map file names to sizes in bytes for the files directly under ``folder``, including hidden ones."""
    file_system, location = get_hadoop_path(spark, folder)
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in file_system.listStatus(location)
        if entry.isFile()
    }


def require_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Check that ``path`` contains nothing but previous Spark output, and return it.

    Spark deletes a directory's contents on overwrite, so a mistyped target must be rejected before the write.
    """
    file_system, location = get_hadoop_path(spark, path)
    if file_system.exists(location):
        n_total, n_spark = (
            len(file_system.globStatus(location.suffix(glob)))
            for glob in ("/*", "/{_*,.*.crc,part-*}")
        )
        if n_total > n_spark or file_system.isFile(location):
            raise FileExistsError(
                f"{path} holds files that are no table and will not be replaced"
            )
    return path


def _write_temp_file(
    spark: SparkSession, file_system: Any, location: Any, content: Any
) -> Any:
    # Use the raw file system to avoid leaving an orphaned checksum file under the temporary name.
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        file_system = file_system.getRawFileSystem()
    temp_path = location.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content, ensure_ascii=False, default=str).encode())
    finally:
        stream.close()
    return temp_path


def _rename_file(
    spark: SparkSession, file_system: Any, draft: Any, location: Any, overwrite: bool
) -> None:
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        file_system, draft, location, options
    )


def write_document(spark: SparkSession, path: str, content: Any) -> None:
    """Write JSON to a temporary file and rename it, so an interrupted write never leaves a partial document."""
    file_system, location = get_hadoop_path(spark, path)
    _rename_file(
        spark,
        file_system,
        _write_temp_file(spark, file_system, location, content),
        location,
        overwrite=True,
    )


def _linked(file_system: Any, draft: Any, location: Any) -> bool:
    """Try to hard-link the temporary file ``draft`` to ``location`` and return whether it succeeded.

    On mounted file systems, Hadoop checks for the target and renames in two steps, whereas a hard link is atomic.
    """
    source, target = (
        file_system.makeQualified(path).toUri() for path in (draft, location)
    )
    if target.getScheme() != "file":
        return False
    try:
        os.link(source.getPath(), target.getPath())
    except OSError:
        return False
    return True


def create_document(spark: SparkSession, path: str, content: Any) -> bool:
    """Write a complete JSON document unless ``path`` already exists, and return whether it was written.

    Exactly one concurrent caller succeeds on HDFS and on mounted file systems that support hard links. Object stores
    that implement rename as a copy do not provide this guarantee.
    """
    file_system, location = get_hadoop_path(spark, path)
    temp_path = _write_temp_file(spark, file_system, location, content)
    try:
        if not _linked(file_system, temp_path, location):
            _rename_file(spark, file_system, temp_path, location, overwrite=False)
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            != "FileAlreadyExistsException"
        ):
            raise
        return False
    finally:
        file_system.delete(temp_path, False)
    return True


def read_document(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON document, raising ``FileNotFoundError`` if it does not exist."""
    file_system, location = get_hadoop_path(spark, path)
    if not file_system.exists(location):
        raise FileNotFoundError(path)
    stream = file_system.open(location)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def run_once(spark: SparkSession, path: str, work: Callable[[], Any]) -> Any:
    """Return the result cached at ``path``, first calling ``work`` and saving its result if there is none."""
    if not exists(spark, path):
        write_document(spark, path, work())
    return read_document(spark, path)


def write_manifest(table: DataFrame, path: str, **metadata: Any) -> None:
    """Write a manifest for the table at ``path`` with the write time, schema and any extra metadata."""
    content = {
        "written_at": datetime.now(UTC).isoformat(),
        "columns": dict(table.dtypes),
        **metadata,
    }
    write_document(table.sparkSession, f"{path}/{MANIFEST}", content)


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the manifest of the table at ``path``."""
    return read_document(spark, f"{path}/{MANIFEST}")


def records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as dicts for a JSON document. Its size must not grow with the data."""
    return [row.asDict(recursive=True) for row in summary.collect()]


def collect_summaries(
    summaries: Mapping[str, DataFrame],
) -> dict[str, list[dict[str, Any]]]:
    """Collect several summaries concurrently and return their :func:`records`, keyed by name."""
    spark = next(iter(summaries.values())).sparkSession
    return dict(
        zip(
            summaries,
            concurrently(spark, [partial(records, df) for df in summaries.values()]),
        )
    )


def utc_today() -> str:
    """Return the current UTC date in ISO format, the default tag for daily runs and reports."""
    return datetime.now(UTC).date().isoformat()
