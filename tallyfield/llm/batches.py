"""Helpers for processing Arrow batches of text within a task, using bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyfield.session import new_scratch_path
from tallyfield.sources.parquet import write_table

SLICE_BYTES = 4 * 2**20

# Token ids are serialised as binary values of packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is the minimum number of groups needed for full parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared scratch directory."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``limit`` bytes of ``column``, plus one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        for start, end in iter_equal_runs(cumulative_bytes // limit):
            yield batch.slice(start, end - start)


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run of consecutive equal values."""
    return pairwise(
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if len(values)
        else []
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_python_list(texts: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each slice of ``parts`` between consecutive offsets into one binary value."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), pa.scalar(b""))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each slice of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
