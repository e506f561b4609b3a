"""Bin packing of tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Pieces are hash-partitioned into groups of bounded size, which share the corpus's length distribution and are packed
in parallel; the overhead is about one sequence per group.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
    stored,
    to_python_list,
)
from tallyfield.llm.bin_search import pack_lengths
from tallyfield.llm.encoders import TextEncoder
from tallyfield.session import repartition_across_tasks

PIECES_PER_GROUP = 20_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    encoder: type[TextEncoder] = TextEncoder,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the binary ``ids``. A null or empty text
    produces one piece that contains only the end id.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in slice_batches(batches):
            tokenizer = tokenizer or encoder(tokenizer_broadcast.value)
            encoded = tokenizer.encode(batch["text"])
            ids = np.frombuffer(
                end_bytes.join(to_python_list(encoded)) + end_bytes, TOKEN_ID_DTYPE
            )
            n_tokens = (
                pc.binary_length(encoded).to_numpy() // TOKEN_ID_DTYPE.itemsize + 1
            )
            n_pieces = -(-n_tokens // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(n_pieces)[row_idx]
            lengths = np.minimum(n_tokens[row_idx] - piece_idx * capacity, capacity)
            position_cols = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
            }
            yield pa.record_batch(
                position_cols
                | {
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``, ...) row a ``sequence_id`` and an ``offset`` in it, without gaps.

    Existing columns with those two names are replaced. Duplicate rows are separate pieces, and a length that is null
    or outside 1 to ``capacity`` is an error. The search uses only the lengths and runs until no swap improves the
    packing or no sequence can be eliminated. Pieces of equal length are placed in ``doc_id`` and ``piece`` order, and
    ties between equally full sequences go to the earliest.
    """
    input_df = pieces.drop("sequence_id", "offset")
    with_row_ids = stored(
        input_df.selectExpr("monotonically_increasing_id() AS row", "struct(*) AS own"),
        "pieces",
    )
    n_groups = max(math.ceil(with_row_ids.count() / group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "length", "row")]
        )
        lengths = group["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"piece lengths must be from 1 to {capacity}")
        bins = pack_lengths(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        starts = lengths_to_offsets(lengths[order])[:-1]
        sequence_id = bins * n_groups + group["group"][0].as_py()
        offset = starts - starts[np.searchsorted(bins, bins)]
        return pa.table(
            {
                "row": group["row"].take(order),
                "sequence_id": sequence_id,
                "offset": offset,
            }
        )

    group_sql = f"pmod(xxhash64(coalesce(own.doc_id, row), own.piece), {n_groups})"
    lengths_df = with_row_ids.select(
        "row",
        "own.doc_id",
        "own.piece",
        *aliased_exprs(length="bigint(own.length)", group=group_sql),
    )
    assignments = (
        repartition_across_tasks(lengths_df, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    return with_row_ids.join(assignments, "row").select(
        "own.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed :func:`tokenize_into_pieces` rows into one per sequence: binary ``ids``, ``doc_ids`` and ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        *aliased_exprs(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    ids_sql = "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))"
    return parts.select(
        "sequence_id",
        *aliased_exprs(ids=ids_sql, doc_ids="parts.doc_id", offsets="parts.offset"),
    )
