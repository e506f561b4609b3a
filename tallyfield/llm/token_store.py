"""Grammar-compressed binary storage for token ids, with random access to any document or span.

Documents are range-partitioned and sorted by id. Each task streams through its partition, closes a shard once it has
enough tokens, compresses it (see :mod:`tallyfield.llm.pair_grammar`) and appends it to the task's own file::

    part-<range>-<attempt>.rpg   shards: magic, documents, CRC-32 | ids, token counts, null flags | grammar
    shards.parquet               manifest: each shard's file, byte range, id range and token stream offsets
    store.json                   metadata: the end-of-document token id and totals; written last

Only files in the manifest belong to the store, so orphan files left by failed tasks are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.functions.numbers import total
from tallyfield.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    iter_equal_runs,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
    stored,
    to_python_list,
)
from tallyfield.llm.encoders import TextEncoder
from tallyfield.llm.pair_grammar import Grammar
from tallyfield.operators.joins import salted_join
from tallyfield.operators.ordered import add_running_aggregates
from tallyfield.session import broadcast_code, materialize
from tallyfield.sources.documents import exists, read_document, records, write_document
from tallyfield.sources.parquet import write_table
from tallyfield.sources.task_files import resolve_filesystem, qualify_path

SHARD_TOKENS = 2**19
SHARDS_PER_TASK = 256
BATCH_TOKENS = 2**20

LISTING = "shards.parquet"
DESCRIPTION = "store.json"

_MAGIC, _HEADER = b"RPG1", "<4sQI"
_NUMBERS = "part offset n_bytes n_docs first_doc_id last_doc_id n_tokens n_rules n_symbols".split()


class Shard(NamedTuple):
    """A group of complete documents: their ids, their token counts, and the grammar of their concatenated tokens."""

    doc_ids: pa.Array
    n_tokens: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its on-disk format."""
        null_bitmap = np.packbits(self.doc_ids.is_null().to_numpy(zero_copy_only=False))
        ids_and_counts = np.concatenate(
            [self.doc_ids.fill_null(0), self.n_tokens]
        ).astype("<i8")
        body = b"".join([ids_and_counts, null_bitmap, self.grammar.to_bytes()])
        return struct.pack(_HEADER, _MAGIC, len(self.doc_ids), zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of :meth:`to_bytes`. Raises ``ValueError`` on a bad magic number or checksum."""
        magic, n_docs, checksum = struct.unpack_from(_HEADER, data)
        body = memoryview(data)[struct.calcsize(_HEADER) :]
        if magic != _MAGIC or checksum != zlib.crc32(body):
            raise ValueError("a shard of the token store is damaged")
        doc_ids, n_tokens = (
            np.frombuffer(body, "<i8", 2 * n_docs).reshape(2, n_docs).copy()
        )
        null_bitmap = np.frombuffer(body, np.uint8, -(-n_docs // 8), 16 * n_docs)
        is_null = np.unpackbits(null_bitmap, count=n_docs).astype(bool)
        return cls(
            pa.array(doc_ids, mask=is_null),
            n_tokens,
            Grammar.from_bytes(body[16 * n_docs + len(null_bitmap) :]),
        )


@dataclass
class _BroadcastTokenizer:
    """A lazily loaded tokenizer, broadcast so that each worker loads it once and reuses its cache across tasks."""

    kind: type[TextEncoder]
    definition: str

    @cached_property
    def encoder(self) -> TextEncoder:
        return self.kind(self.definition)


def _build_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, end_id: int, limit: int
) -> Iterator[Shard]:
    """Tokenize a task's documents in order into shards, each ending with the document that reaches ``limit`` tokens."""
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def compress_shard(docs: pa.Table) -> Shard:
        token_ids = np.frombuffer(
            end_token.join([*to_python_list(docs["ids"]), b""]), TOKEN_ID_DTYPE
        )
        return Shard(
            docs["doc_id"].combine_chunks(),
            docs["n_tokens"].to_numpy(),
            Grammar.of(token_ids),
        )

    pending = []
    for batch in slice_batches(batches):
        token_ids = vocabulary.value.encoder.encode(batch["text"])
        n_tokens = (
            pc.binary_length(token_ids).to_numpy().astype(np.int64)
            // TOKEN_ID_DTYPE.itemsize
            + 1
        )
        docs = pa.concat_tables(
            [
                *pending,
                pa.table(
                    {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": token_ids}
                ),
            ]
        )
        while (
            n_docs := np.searchsorted(docs["n_tokens"].to_numpy().cumsum(), limit) + 1
        ) <= len(docs):
            yield compress_shard(docs[:n_docs])
            docs = docs[n_docs:]
        pending = [docs] if len(docs) else []
    yield from map(compress_shard, pending)


def _write_shard_file(
    batches: Iterator[pa.RecordBatch],
    shards_of: Callable[..., Iterator[Shard]],
    folder: str,
) -> Iterator[pa.RecordBatch]:
    shards = shards_of(batches)
    partition_id = TaskContext.get().partitionId()
    if (first_shard := next(shards, None)) is None:
        return
    (file_system, root), file_name, manifest_rows = (
        resolve_filesystem(folder),
        f"part-{partition_id:06d}-{uuid.uuid4().hex}.rpg",
        [],
    )
    file_system.create_dir(root)
    with file_system.open_output_stream(f"{root}/{file_name}") as file:
        for shard in chain([first_shard], shards):
            offset, n_bytes, id_range = (
                file.tell(),
                file.write(shard.to_bytes()),
                pc.min_max(shard.doc_ids).as_py(),
            )
            sizes = (
                int(shard.n_tokens.sum()),
                len(shard.grammar.lengths),
                len(shard.grammar.sequence),
            )
            manifest_rows.append(
                (
                    partition_id,
                    offset,
                    n_bytes,
                    len(shard.doc_ids),
                    id_range["min"],
                    id_range["max"],
                    *sizes,
                )
            )
    numeric_columns = {
        column: pa.array(values, pa.int64())
        for column, values in zip(_NUMBERS, zip(*manifest_rows))
    }
    yield pa.record_batch({"file": [file_name] * len(manifest_rows)} | numeric_columns)


def _read_spans(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Decode spans. They must be sorted by start, so each shard is parsed once and evicted when no longer needed."""
    (file_system, root), grammar_cache = resolve_filesystem(folder), {}

    def decode_span(span: dict) -> bytes:
        for stale_key in [
            start for start in grammar_cache if start < span["shards"][0]["start"]
        ]:
            del grammar_cache[stale_key]
        parts = []
        for entry in span["shards"]:
            if (start := entry["start"]) not in grammar_cache:
                with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                    grammar_cache[start] = Shard.from_bytes(
                        file.read_at(entry["n_bytes"], entry["offset"])
                    ).grammar
            parts.append(
                grammar_cache[start].expand(
                    max(span["start"] - start, 0), span["stop"] - start
                )
            )
        return b"".join(parts)

    for batch in batches:
        for first, last in iter_equal_runs(
            np.cumsum(batch["n_tokens"].to_numpy()) // BATCH_TOKENS
        ):
            token_ids = pa.array(
                map(decode_span, batch[first:last].to_pylist()), pa.binary()
            )
            yield batch[first:last].select(["start", "stop"]).append_column(
                "ids", token_ids
            )


@dataclass(frozen=True)
class TokenStore:
    """A corpus token stream stored in ``folder``: all documents in ascending id order, each followed by ``end_id``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        folder: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
        encoder: type[TextEncoder] = TextEncoder,
    ) -> Self:
        """Tokenise, compress and write all documents. A folder that already holds a store is refused.

        A null or empty text is just the end id, and a text of any length lies whole in one shard. Null ids come
        first. Rows that share an id are all written, in the order of a hash of their texts. An empty table gives an
        empty store, and columns other than ``doc_id`` and ``text`` are ignored.
        """
        spark = docs.sparkSession
        if exists(spark, f"{folder}/{DESCRIPTION}"):
            raise FileExistsError(f"{folder} already holds a token store")
        tokenizer = broadcast_code(
            spark,
            _BroadcastTokenizer(
                encoder, Path(tokenizer_file).read_text(encoding="utf-8")
            ),
        )
        build_shards = partial(
            _build_shards, vocabulary=tokenizer, end_id=end_id, limit=shard_tokens
        )
        # The input partition id is the last range key, so that many identical rows still split across partitions.
        keyed_df = select_id_and_text(docs).selectExpr(
            "*", "xxhash64(text) AS tie", "spark_partition_id() AS origin"
        )
        sorted_df = keyed_df.repartitionByRange(
            "doc_id", "tie", "origin"
        ).sortWithinPartitions("doc_id", "tie")
        shards_df = sorted_df.mapInArrow(
            partial(
                _write_shard_file,
                shards_of=build_shards,
                folder=qualify_path(spark, folder),
            ),
            ", ".join(["file string", *(f"{name} long" for name in _NUMBERS)]),
        )
        running_aggs = {"stop": ("sum", "n_tokens"), "shard": ("sum", "1")}
        offsets_df = add_running_aggregates(
            stored(shards_df, "shards"), [], ["part", "offset"], running_aggs
        )
        manifest_df = write_table(
            offsets_df.selectExpr("*", "stop - n_tokens AS start"),
            f"{folder}/{LISTING}",
        )
        totals = aliased_exprs(
            n_shards="count(*)",
            **{name: total(name) for name in ("n_docs", "n_tokens", "n_bytes")},
        )
        metadata = {"tokenizer": Path(tokenizer_file).name, "end_id": end_id} | records(
            manifest_df.agg(*totals)
        )[0]
        write_document(spark, f"{folder}/{DESCRIPTION}", metadata)
        return cls(spark, folder)

    @cached_property
    def description(self) -> dict:
        """The store metadata: tokenizer name, ``end_id``, and shard, document, token and byte counts."""
        return read_document(self.spark, f"{self.folder}/{DESCRIPTION}")

    def shards(self) -> DataFrame:
        """Read the manifest: each shard's file, byte range, id range, rule count and ``start``/``stop`` in tokens."""
        return self.spark.read.parquet(f"{self.folder}/{LISTING}")

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and binary ``ids``.

        If ``between`` is given, only documents in that inclusive id range are decoded and other shards are pruned.
        """

        def decode(shard: Shard, start: int) -> dict:
            first, last = 0, len(shard.doc_ids)
            if between:
                non_null_ids = shard.doc_ids.drop_null().to_numpy()
                first = shard.doc_ids.null_count + non_null_ids.searchsorted(
                    between[0], "left"
                )
                last = shard.doc_ids.null_count + non_null_ids.searchsorted(
                    between[1], "right"
                )
            offsets = lengths_to_offsets(shard.n_tokens)[first : max(first, last) + 1]
            token_ids = to_binary_array(
                shard.grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            columns = {
                "doc_id": shard.doc_ids[first:last],
                "start": start + offsets[:-1],
            }
            return columns | {"n_tokens": np.diff(offsets), "ids": token_ids}

        shard_filter = (
            "last_doc_id >= {} AND first_doc_id <= {}".format(*between)
            if between
            else "true"
        )
        return self._decoded(
            shard_filter, decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in ``[start, stop)``, as one row of ``start`` and binary ``ids`` per overlapping shard."""

        def decode(shard: Shard, shard_start: int) -> dict:
            token_ids = shard.grammar.expand(start - shard_start, stop - shard_start)
            return {"start": [max(start, shard_start)], "ids": [token_ids.tobytes()]}

        return self._decoded(
            f"greatest(start, {start}) < least(stop, {stop})",
            decode,
            "start long, ids binary",
        )

    def spans(self, spans_df: DataFrame) -> DataFrame:
        """Read the binary ``ids`` for each (``start``, ``stop``) token range in a DataFrame of any size.

        Only offsets are shuffled: each task handles adjacent spans and opens just the shards they overlap. A span
        must fit in a single binary value and is clipped to the bounds of the stream. Duplicate spans produce one
        row; spans with a null bound or no tokens are dropped. Other columns are ignored.
        """
        n_tokens = self.description["n_tokens"]
        # Bin spans and shards into roughly shard-sized bins, which turns the range join into an equi-join.
        bin_width = n_tokens // max(self.description["n_shards"], 1) + 1
        bins_expr = f"explode(sequence(low DIV {bin_width}, (high - 1) DIV {bin_width})) AS cell"
        requested_df = (
            spans_df.select(*aliased_exprs(start="bigint(start)", stop="bigint(stop)"))
            .where("start < stop")
            .distinct()
        )
        clipped_df = requested_df.select(
            "*",
            *aliased_exprs(low="greatest(start, 0L)", high=f"least(stop, {n_tokens}L)"),
        )
        location_expr = "struct(start, stop, file, offset, n_bytes)"
        shards_df = self.shards().select(
            *aliased_exprs(low="start", high="stop", at=location_expr)
        )
        joined_df = salted_join(
            materialize(clipped_df.where("low < high").selectExpr("*", bins_expr)),
            shards_df.selectExpr("at", bins_expr),
            ["cell"],
        )
        span_shards_df = (
            joined_df.where("at.start < high AND low < at.stop")
            .groupBy("start", "stop")
            .agg(
                *aliased_exprs(
                    n_tokens="max(high - low)", shards="sort_array(collect_set(at))"
                )
            )
        )
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            self.description["n_shards"] // SHARDS_PER_TASK,
        )
        sorted_df = span_shards_df.repartitionByRange(
            n_tasks, "start", "stop"
        ).sortWithinPartitions("start")
        read_partition = partial(
            _read_spans, folder=qualify_path(self.spark, self.folder)
        )
        return sorted_df.mapInArrow(read_partition, "start long, stop long, ids binary")

    def sequences(self, length: int, stride: int | None = None) -> DataFrame:
        """Read the stream as training :meth:`spans` of ``length`` tokens every ``stride``; the last may be shorter."""
        stride = length if stride is None else stride
        if min(length, stride) < 1:
            raise ValueError("a sequence and its stride need at least one token")
        starts_df = self.spark.range(0, self.description["n_tokens"], stride)
        return self.spans(
            starts_df.select(*aliased_exprs(start="id", stop=f"id + {length}"))
        )

    def _decoded(
        self, shard_filter: str, decode: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        folder = qualify_path(self.spark, self.folder)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_filesystem(folder)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                    shard = Shard.from_bytes(
                        file.read_at(entry["n_bytes"], entry["offset"])
                    )
                yield pa.record_batch(decode(shard, entry["start"]))

        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            self.description["n_shards"] // SHARDS_PER_TASK,
        )
        shards_df = (
            self.shards()
            .where(shard_filter)
            .repartitionById(n_tasks, F.expr(f"int(shard % {n_tasks})"))
        )
        return shards_df.select("file", "offset", "n_bytes", "start").mapInArrow(
            read_partition, schema
        )
