"""Readers for the tables in a corpus directory, and tokenizer path resolution."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def ensure_parallelism(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition ``df`` by ``key`` across all cores, but only if it is read from fewer files than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if 0 < len(df.inputFiles()) < n_cores else df


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return ensure_parallelism(spark.read.parquet(f"{source}/documents.parquet"))


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return ensure_parallelism(spark.read.parquet(f"{source}/pages.parquet"), "page_id")


def read_labels(
    spark: SparkSession, source: str, names: Sequence[str] = ("quality",)
) -> DataFrame:
    """Read ``doc_id`` and the named binary labels, ``quality`` (1 is good) or ``toxic``, for the labelled documents."""
    return spark.read.parquet(f"{source}/labels.parquet").select("doc_id", *names)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"give the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(folder, name)
