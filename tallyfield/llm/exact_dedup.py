"""Exact deduplication backed by a persistent index that supports inserts and deletes.

The index is hash-partitioned into buckets by digest. Each bucket has a cuckoo filter of its live digests and one entry
per distinct text. A filter miss means the text is definitely new; stored content is only read to verify a hit.

Each update writes a delta *layer*: the new filters of the affected buckets, the upserted entries, and a tombstone for
each deleted entry. An index version is a list of layers in which the latest row per key takes precedence, so the cost
of an update is proportional to what it changes and a failed job leaves the previous version intact. All layers are
compacted periodically.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import total
from tallyfield.llm.batches import (
    select_id_and_text,
    get_shuffle_partitions,
    slice_batches,
    to_python_list,
)
from tallyfield.llm.cuckoo import CuckooFilter
from tallyfield.operators.joins import lookup_join, salted_join
from tallyfield.operators.profiling import union_all
from tallyfield.operators.ranking import first_per_key
from tallyfield.session import materialize, new_scratch_path
from tallyfield.sources.documents import MANIFEST, exists, read_manifest, write_document
from tallyfield.sources.parquet import write_table
from tallyfield.sources.tables import create_empty_df
from tallyfield.sources.task_files import qualify_path

BUCKET_BYTES = 8 * 2**20
ENTRY_BYTES = 256
MAX_LAYERS = 16
PROBES_PER_TASK = 200_000
# Maximum number of bucket ids to push down as a predicate so that the scan can skip the other buckets.
NAMED_BUCKETS = 1_000
HELD_TEXTS = 16
OUTPUT_ROWS = 500

# A row is either a bucket's filter or one of its entries. An entry with a group_size of 0 is a tombstone.
_ROW = pa.schema(
    {
        "bucket": pa.int64(),
        "filter": pa.binary(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "n_bytes": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
# Row operations, in the order they are applied to a bucket.
_RESTORE, _INSERT, _DELETE = range(3)
# Sentinel for a bucket's overflowed filter, used until the filter is rebuilt from the stored keys.
_OVERFLOWED = b""


class DigestCollisionError(RuntimeError):
    """Two different texts share a SHA-256 digest. The job fails rather than treating them as duplicates."""


def _hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    content = pc.ascii_lower(batch["text"]).cast(pa.binary())
    digests = pa.array(
        [hashlib.sha256(text).digest() for text in to_python_list(content)], pa.binary()
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "digest": digests, "content": content}
    )


def compute_text_digests(docs_df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the SHA-256 ``digest`` and size ``n_bytes`` of its ASCII-lowercased text."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _hash_batch(batch).drop_columns("content").append_column(
                "n_bytes", pc.binary_length(batch["text"])
            )

    return select_id_and_text(docs_df).mapInArrow(
        hash_batches, "doc_id long, digest binary, n_bytes int"
    )


def collapse_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicate texts within each batch slice.

    The most frequent texts are carried over to the next slice, so a hot key produces only one row per task.
    """
    carryover = []
    for batch in slice_batches(batches):
        incoming = _hash_batch(batch).rename_columns({"doc_id": "keep_id"})
        incoming = pa.table(
            incoming.append_column("group_size", pa.repeat(1, len(batch)))
        )
        grouped = pa.concat_tables([*carryover, incoming]).group_by(
            ["digest", "content"], use_threads=False
        )
        aggregated = grouped.aggregate([("keep_id", "max"), ("group_size", "sum")])
        aggregated = aggregated.rename_columns(
            {"keep_id_max": "keep_id", "group_size_sum": "group_size"}
        )
        ranked = aggregated.select(incoming.column_names).sort_by(
            [("group_size", "descending")]
        )
        carryover = [ranked[:HELD_TEXTS]]
        yield from ranked[HELD_TEXTS:].to_batches()
    yield from (batch for table in carryover for batch in table.to_batches())


def _preaggregate_duplicates(docs_df: DataFrame) -> DataFrame:
    return select_id_and_text(docs_df).mapInArrow(
        collapse_copies, "keep_id long, digest binary, content binary, group_size long"
    )


class BucketState:
    """In-memory state of a bucket during an update: either its stored filter and matched entries, or all entries."""

    def __init__(self, rows: list[dict]):
        self.entries = {row["digest"]: row for row in rows if row["digest"] is not None}
        filters = [
            CuckooFilter.from_bytes(row["filter"])
            for row in rows
            if row["filter"] is not None
        ]
        self.filter = filters[0] if filters else CuckooFilter.holding(self.entries)
        self.has_all_keys = not filters
        self.lost_keys = False
        self.deleted = []

    def insert(self, row: dict) -> None:
        """Upsert a text: merge its duplicates into the existing entry, or create a new one."""
        digest = row["digest"]
        if digest in self.filter and (entry := self.entries.get(digest)):
            if entry["content"] != row["content"]:
                raise DigestCollisionError(digest.hex())
            entry["keep_id"] = max(
                {entry["keep_id"], row["keep_id"]} - {None}, default=None
            )
            entry["group_size"] += row["group_size"]
            return
        self.entries[digest] = row | {"n_bytes": len(row["content"])}
        if not self.filter.add(digest):
            self.filter = CuckooFilter.holding(self.entries, 2 * self.filter.n_nests)
            self.lost_keys = not self.has_all_keys

    def delete(self, row: dict) -> None:
        """Delete a text. Hits are verified first, as removing a false positive would drop another's fingerprint."""
        digest = row["digest"]
        if digest in self.filter and self.entries.pop(digest, None):
            self.filter.remove(digest)
            self.deleted.append(digest)

    def rows(self, number: int) -> list[dict]:
        """Return the filter, entry and tombstone rows to write to a layer for bucket ``number``."""
        tombstones = (
            {"bucket": number, "digest": digest, "group_size": 0}
            for digest in self.deleted
        )
        filter_bytes = _OVERFLOWED if self.lost_keys else bytes(self.filter)
        return [
            {"bucket": number, "filter": filter_bytes},
            *self.entries.values(),
            *tombstones,
        ]


def _update_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply rows sorted by bucket and step, keeping only one bucket's distinct texts in memory at a time."""
    rows = (
        row for batch in slice_batches(batches, "content") for row in batch.to_pylist()
    )
    for bucket_id, bucket_rows in groupby(rows, itemgetter("bucket")):
        state = BucketState([])
        for step, step_rows in groupby(bucket_rows, itemgetter("step")):
            if step == _RESTORE:
                state = BucketState(list(step_rows))
                continue
            apply_change = state.insert if step == _INSERT else state.delete
            for row in step_rows:
                apply_change(row)
        for output_rows in batched(state.rows(bucket_id), OUTPUT_ROWS):
            yield pa.RecordBatch.from_pylist(list(output_rows), _ROW)


def _with_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(n_buckets)))


def _probe_filters(filters: pa.Table, asked: pa.Table) -> pa.Table:
    cuckoo_filter = (
        CuckooFilter.from_bytes(filters["filter"][0].as_py())
        if len(filters)
        else CuckooFilter()
    )
    is_hit = pa.array(
        [digest in cuckoo_filter for digest in asked["digest"].to_pylist()], pa.bool_()
    )
    return asked.select(["bucket", "digest"]).filter(is_hit)


def _build_resized_filter(keys: pa.Table) -> pa.Table:
    """Rebuild a bucket's filter with capacity for twice its current number of keys."""
    resized_filter = CuckooFilter.holding(
        keys["digest"].to_pylist(), max(len(keys) // 2, 16)
    )
    return pa.Table.from_pylist(
        [{"bucket": keys["bucket"][0].as_py(), "filter": bytes(resized_filter)}], _ROW
    )


@dataclass(frozen=True)
class DigestIndex:
    """An immutable version of the index. Texts are duplicates if they are identical after ASCII lowercasing.

    A version reads the ``layers`` of earlier versions back to the last compaction, so their directories must be kept.
    ``footprint`` is the estimated in-memory size, in bytes, of all texts inserted so far.
    """

    spark: SparkSession
    n_buckets: int
    layers: tuple[str, ...] = ()
    footprint: int = 0

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Create an empty index."""
        return cls(spark, get_shuffle_partitions(spark))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the index version stored at ``path``."""
        manifest = read_manifest(spark, path)
        return cls(
            spark,
            manifest["n_buckets"],
            tuple(manifest["layers"]),
            manifest["footprint"],
        )

    @property
    def entries(self) -> DataFrame:
        """One row per live text, with its ``digest``, ``content``, max id ``keep_id`` and row count ``group_size``."""
        return self._live(self._rows()).drop("bucket")

    def insert(
        self,
        docs_df: DataFrame,
        target: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> Self:
        """Return a new version with ``docs_df`` inserted, doubling the bucket count as needed to fit ``bucket_bytes``."""
        return self._insert(
            docs_df, materialize(compute_text_digests(docs_df)), target, bucket_bytes
        )[0]

    def delete(self, digests_df: DataFrame, target: str | None = None) -> Self:
        """Return a new version without the given ``digest`` values. Unknown and null digests are ignored."""
        deletes_df = materialize(digests_df.select("digest").dropna().distinct())
        return self._changed(deletes_df, deletes_df, _DELETE, self.n_buckets, target)[0]

    def known(self, docs_df: DataFrame) -> DataFrame:
        """Return the entries whose text appears in ``docs_df``. Content is only compared for filter hits."""
        candidates_df = materialize(
            self._hit_entries(materialize(compute_text_digests(docs_df))).drop("bucket")
        )
        texts_df = lookup_join(
            _preaggregate_duplicates(docs_df),
            candidates_df.select("digest"),
            ["digest"],
            "left_semi",
        )
        return candidates_df.join(
            texts_df.select("digest", "content").distinct(),
            ["digest", "content"],
            "left_semi",
        )

    def _rows(self) -> DataFrame:
        schema = from_arrow_schema(_ROW)
        layer_dfs = [
            self.spark.read.schema(schema).parquet(layer) for layer in self.layers
        ]
        indexed_layers = enumerate(
            layer_dfs or [create_empty_df(self.spark, schema.toDDL())]
        )
        return union_all(
            [
                df.withColumn("layer", F.lit(layer_index))
                for layer_index, df in indexed_layers
            ]
        )

    def _newest(self, rows: DataFrame, key: str) -> DataFrame:
        return (
            first_per_key(rows, [key], "layer DESC") if len(self.layers) > 1 else rows
        ).drop("layer")

    def _live(self, rows: DataFrame) -> DataFrame:
        return self._newest(
            rows.where("digest IS NOT NULL").drop("filter"), "digest"
        ).where("group_size > 0")

    def _filters(self) -> DataFrame:
        """Return the latest filter for each bucket. Column pruning avoids reading any content."""
        return self._newest(
            self._rows().select("bucket", "filter", "layer").dropna(), "bucket"
        )

    def _hit_entries(self, digests_df: DataFrame) -> DataFrame:
        """Probe the filters and read the matching entries. Large inputs are salted across several tasks per filter."""
        n_slices = max(ceil(digests_df.count() / self.n_buckets / PROBES_PER_TASK), 1)
        filters_df = self._filters().selectExpr(
            "*", f"explode(sequence(0, {n_slices - 1})) AS slice"
        )
        probes = _with_bucket(digests_df.select("digest").distinct(), self.n_buckets)
        probes = probes.selectExpr(
            "*", f"pmod(hash(digest), {n_slices}) AS slice"
        ).groupBy("bucket", "slice")
        cogrouped = filters_df.groupBy("bucket", "slice").cogroup(probes)
        hits_df = materialize(
            cogrouped.applyInArrow(_probe_filters, "bucket long, digest binary")
        )
        bucket_ids = [
            row.bucket
            for row in hits_df.select("bucket").distinct().take(NAMED_BUCKETS + 1)
        ]
        rows_df = self._rows()
        if len(bucket_ids) <= NAMED_BUCKETS:
            rows_df = rows_df.where(F.col("bucket").isin(bucket_ids))
        return self._live(
            lookup_join(rows_df, hits_df.select("digest"), ["digest"], "left_semi")
        )

    def _insert(
        self,
        docs_df: DataFrame,
        digests_df: DataFrame,
        target: str | None,
        bucket_bytes: int,
    ) -> tuple[Self, DataFrame]:
        footprint = (
            self.footprint
            + digests_df.selectExpr(total(f"n_bytes + {ENTRY_BYTES}L")).first()[0]
        )
        n_buckets = self.n_buckets
        while n_buckets * bucket_bytes < footprint:
            n_buckets *= 2
        return replace(self, footprint=footprint)._changed(
            _preaggregate_duplicates(docs_df), digests_df, _INSERT, n_buckets, target
        )

    def _changed(
        self,
        changes_df: DataFrame,
        digests_df: DataFrame,
        step: int,
        n_buckets: int,
        target: str | None,
    ) -> tuple[Self, DataFrame]:
        """Apply the changes and return the new version and its layer, which has the entries for ``digests_df``."""
        path = qualify_path(
            self.spark, target or new_scratch_path(self.spark, "digest-index")
        )
        if exists(self.spark, f"{path}/{MANIFEST}"):
            raise FileExistsError(f"{path} already holds a version of the index")
        if n_buckets == self.n_buckets and 0 < len(self.layers) < MAX_LAYERS:
            affected_buckets_df = (
                _with_bucket(digests_df, n_buckets).select("bucket").distinct()
            )
            retained_layers, state_dfs = self.layers, [
                self._filters().join(affected_buckets_df, "bucket", "left_semi"),
                self._hit_entries(digests_df),
            ]
        else:
            # Compaction rewrites all live entries and rebuilds their filters.
            retained_layers, state_dfs = (), [_with_bucket(self.entries, n_buckets)]
        operations_df = self._rows().drop("layer").limit(0)
        for df, operation in (
            *((state_df, _RESTORE) for state_df in state_dfs),
            (_with_bucket(changes_df, n_buckets), step),
        ):
            operations_df = operations_df.unionByName(
                df.withColumn("step", F.lit(operation)), allowMissingColumns=True
            )
        sorted_df = operations_df.repartition("bucket").sortWithinPartitions(
            "bucket", "step"
        )
        layer_df = write_table(
            sorted_df.mapInArrow(_update_buckets, from_arrow_schema(_ROW)),
            f"{path}/changes",
        )
        index = replace(
            self, n_buckets=n_buckets, layers=(*retained_layers, f"{path}/changes")
        )

        overflowed_df = layer_df.where(F.col("filter") == _OVERFLOWED).select("bucket")
        if retained_layers and not overflowed_df.isEmpty():
            keys_df = index._live(
                lookup_join(index._rows(), overflowed_df, ["bucket"], "left_semi")
            ).select("bucket", "digest")
            write_table(
                keys_df.groupBy("bucket").applyInArrow(
                    _build_resized_filter, from_arrow_schema(_ROW)
                ),
                f"{path}/resized",
            )
            index = replace(index, layers=(*index.layers, f"{path}/resized"))
        manifest = {
            "n_buckets": n_buckets,
            "layers": index.layers,
            "footprint": index.footprint,
        }
        write_document(self.spark, f"{path}/{MANIFEST}", manifest)
        return index, layer_df

    def judge(self, docs_df: DataFrame, target: str | None = None) -> DataFrame:
        """Insert ``docs_df`` and return the per-row results described in :func:`find_exact_duplicates`."""
        digests_df = materialize(compute_text_digests(docs_df))
        _, layer_df = self._insert(docs_df, digests_df, target, BUCKET_BYTES)
        groups_df = layer_df.where("digest IS NOT NULL").select(
            "digest", "keep_id", "group_size"
        )
        joined_df = salted_join(digests_df, groups_df, ["digest"])
        return joined_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            *aliased_exprs(kept="doc_id <=> keep_id"),
            "digest",
        )


def find_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex | None = None, target: str | None = None
) -> DataFrame:
    """Insert ``docs_df`` into the index (empty by default) and flag the rows to keep.

    Returns each row's ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size``, ``kept`` and
    ``digest``. Null and empty texts form one group, and texts are compared in full regardless of length. Repeated rows
    are all counted and get the same result; a null id is kept only if its group has no non-null id. The new index
    version is written to ``target``.
    """
    return (index or DigestIndex.empty(docs_df.sparkSession)).judge(docs_df, target)
