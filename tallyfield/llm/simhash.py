"""Near-duplicate grouping by SimHash fingerprints (Charikar, 2002), with no missed fingerprint matches.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance d agree on at least one of any d + 1
disjoint bit bands, so each is assigned to one cell (bucket) per band. Cells too large for one task are split again
on the bits that vary within them. Each cell is searched with a Gray-order index, and only a spanning forest of the
matching pairs is emitted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.llm.batches import (
    select_id_and_text,
    get_shuffle_partitions,
    slice_batches,
    to_python_list,
)
from tallyfield.llm.components import connected_components, union_edges
from tallyfield.llm.gray_index import GrayIndex
from tallyfield.operators.joins import lookup_join, salted_join
from tallyfield.session import materialize

HASH_SEED = 42
MAX_CELL_ROWS = 100_000
VOTE_BATCH_SIZE = 2**16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's unsigned SimHash: the bits set in more than half of the XXH64 hashes of its shingles."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` as a long.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` words is treated as a single shingle,
    and a text with no words gets fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in to_python_list(batch["text"].cast(pa.binary()))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _band_masks_sql(varying_mask: str, n_bands: int) -> str:
    """Return SQL for one bitmask per band, covering all constant bits and every ``n_bands``-th varying bit."""
    varying_bits = f"filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> (bit & {varying_mask}) != 0)"
    band_bits = f"filter({varying_bits}, (bit, i) -> i % {n_bands} = part)"
    return f"transform(sequence(0, {n_bands - 1}), part -> aggregate({band_bits}, ~{varying_mask}, (bits, bit) -> bits | bit))"


def _assign_cells(
    distinct_fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign fingerprints to cells of bounded size so that any two within ``max_distance`` share a ``cell``."""
    n_bands = max_distance + 1
    initial_masks = distinct_fingerprints.sparkSession.sql(
        f"SELECT {_band_masks_sql('bigint(-1)', n_bands)}"
    ).first()[0]
    pending = distinct_fingerprints.select(
        "fingerprint", F.lit(initial_masks).cast("array<long>").alias("masks")
    )
    finalized_dfs = []
    while True:
        assignments = pending.selectExpr(
            "fingerprint", "explode(masks) AS mask"
        ).selectExpr("*", "fingerprint & mask AS value")
        assignments = (
            materialize(assignments.distinct()) if finalized_dfs else assignments
        )
        cell_stats = assignments.groupBy("mask", "value").agg(
            *aliased_exprs(
                n_rows="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
            )
        )
        # With more than 2 ** n_bands members, every band gets a varying bit, so splitting yields smaller cells.
        oversized = cell_stats.where(F.col("n_rows") > max(cell_rows, 2**n_bands))
        oversized = materialize(
            oversized.select(
                "mask",
                "value",
                *aliased_exprs(masks=_band_masks_sql("varying", n_bands)),
            )
        )
        if not oversized.count():
            break
        assignments = lookup_join(assignments, oversized, ["mask", "value"], "left")
        finalized_dfs.append(assignments.where("masks IS NULL").drop("masks"))
        pending = assignments.where("masks IS NOT NULL")
    for finalized_df in finalized_dfs:
        assignments = assignments.unionByName(finalized_df)
    return assignments.selectExpr("xxhash64(mask, value) AS cell", "fingerprint")


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = 3,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return fingerprint edges that yield the same connected components as all pairs within ``max_distance``."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(
            shard["cell"].to_numpy(), shard["fingerprint"].to_numpy().view(np.uint64)
        )
        codes, node_ids = np.unique(index.codes.view(np.int64), return_inverse=True)
        roots = np.arange(len(codes))
        for left, right in index.close_pairs(max_distance):
            union_edges(roots, node_ids[left], node_ids[right])
        is_non_root = roots != np.arange(len(codes))
        return pa.table(
            {"fingerprint": codes[is_non_root], "other": codes[roots[is_non_root]]}
        )

    cells = _assign_cells(
        distinct_fingerprints.select("fingerprint"), max_distance, cell_rows
    )
    n_shards = max(
        get_shuffle_partitions(cells.sparkSession), cells.count() // MAX_CELL_ROWS
    )
    shards = cells.withColumn("shard", F.pmod("cell", F.lit(n_shards))).groupBy("shard")
    return shards.applyInArrow(find_shard_edges, "fingerprint long, other long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``; null and blank texts share
    fingerprint 0. Rows with a null id are included, but ``component_id`` is null only if the component has no
    other id. Every shingle is used, regardless of text length.
    """
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *aliased_exprs(first_id="min(doc_id)")
        )
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, cell_rows)
    )
    members = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
    component_ids = members.groupBy("root").agg(
        *aliased_exprs(component_id="min(first_id)")
    )
    components = salted_join(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(doc_fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )
