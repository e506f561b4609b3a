"""Direct file access from Spark tasks, for data that Spark's readers and writers cannot handle."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem, copy_files
from pyspark.sql import SparkSession

from tallyfield.sources.documents import get_hadoop_path
from tallyfield.sources.tables import create_local_df

BYTES_PER_TASK = 2**30


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so that it resolves identically on every executor."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and location for a path from :func:`qualify_path`."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            (source_fs, source), (target_fs, target) = resolve_filesystem(
                row["source"]
            ), resolve_filesystem(row["target"])
            target_fs.create_dir(target.rpartition("/")[0])
            copy_files(source, target, source_fs, target_fs)
        yield batch


def copy_folders(spark: SparkSession, source_to_target: Mapping[str, str]) -> None:
    """Copy the files under each source folder to its target, byte for byte, on the executors. The copy is idempotent.

    Dot-prefixed files and folders hold Spark's internal metadata and are skipped.
    """
    path_pairs, n_bytes = [], 0
    for folder_pair in source_to_target.items():
        source, target = (qualify_path(spark, folder) for folder in folder_pair)
        file_system, root = resolve_filesystem(source)
        for file in file_system.get_file_info(FileSelector(root, recursive=True)):
            if file.is_file and "/." not in (
                relative_path := file.path.removeprefix(root)
            ):
                path_pairs.append((source + relative_path, target + relative_path))
                n_bytes += file.size
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK)
    files_df = create_local_df(
        spark, path_pairs, "source STRING, target STRING"
    ).repartition(n_tasks)
    files_df.mapInArrow(_copy_files, files_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()
