"""Byte-level BPE encoding and decoding for texts of any length.

Texts are split into overlapping chunks, which are pre-tokenised in parallel. A chunk may start in the middle of a
pre-token, so its first boundaries can be wrong; but once it shares a boundary with the full-text tokenisation, all
its later boundaries are correct. Stitching switches to each chunk at such a boundary, and the resulting pre-tokens
are then encoded. A text that fits in a single chunk needs no stitching and is not shuffled.
"""

import base64
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import aliased_exprs_once
from tallyfield.llm.batches import (
    TOKEN_ID_DTYPE,
    concat_by_offsets,
    iter_equal_runs,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
    to_python_list,
)
from tallyfield.session import repartition_across_tasks

# GPT-2 pre-tokenisation pattern: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of characters after a match that can affect it. Matches closer to the end of a chunk are discarded.
LOOKAHEAD = 4
MAX_CACHED_PIECES = 300_000
MAX_CACHED_PIECE_CHARS = 64

_CHARACTER_CLASS = re.compile(r"(\[(?:\\.|[^\]])+\]|\\[pP]\{\w+\}|\\[dDsSwW])|\\.")
_BMP_MAX_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile(f"[^\\x00-{chr(_BMP_MAX_CODE_POINT)}]")


@cache
def _get_code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges that a character class matches in tiktoken's Unicode version."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class",
        pat_str=f"{character_class}+",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    codes = np.frombuffer(
        bytes(matcher.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )
    return [
        (int(codes[start]), int(codes[end - 1]))
        for start, end in iter_equal_runs(codes - np.arange(len(codes)))
    ]


def _expand_character_classes(pattern: str, max_code_point: int) -> re.Pattern:
    """Compile ``pattern`` with its character classes expanded to explicit ranges, valid up to ``max_code_point``."""

    def expand_class(match: re.Match) -> str:
        if not match[1]:
            return match[0]
        ranges = "".join(
            rf"\U{low:08x}-\U{high:08x}"
            for low, high in _get_code_point_ranges(match[1])
            if low <= max_code_point
        )
        return f"[{ranges}]" if ranges else r"[^\s\S]"

    return re.compile(_CHARACTER_CLASS.sub(expand_class, pattern))


def split_at_boundaries(text: str, boundaries: np.ndarray) -> list[str]:
    """Return the substrings of ``text`` between consecutive boundaries."""
    return [text[start:end] for start, end in pairwise(boundaries.tolist())]


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into pre-tokens with a regex.

    The pattern must match every character, use no lookbehind, and look ahead at most ``LOOKAHEAD`` characters.
    Within the Basic Multilingual Plane (BMP) a character class is a single table lookup, so most texts can use the
    faster ``basic`` pattern.
    """

    basic: re.Pattern
    full: re.Pattern

    def _pattern_for(self, text: str) -> re.Pattern:
        return (
            self.basic
            if text.isascii() or not _NON_BMP_PATTERN.search(text)
            else self.full
        )

    def pieces(self, text: str) -> list[str]:
        """Split a text or chunk into pre-tokens."""
        matches = self._pattern_for(text).findall(text)
        if len("".join(matches)) != len(text):
            raise ValueError("the split pattern must match every character")
        return matches

    def boundaries(self, chunk: str) -> np.ndarray:
        """Return offset 0 and the end offsets of the pre-tokens that text after the chunk cannot affect."""
        offsets = lengths_to_offsets(
            np.fromiter(map(len, self.pieces(chunk)), np.int64)
        )
        return offsets[offsets <= max(len(chunk) - LOOKAHEAD, 0)]

    def stitch(
        self, text: str, chunk_boundaries: Iterable[np.ndarray]
    ) -> Iterator[list[str]]:
        """Yield the pre-tokens of ``text`` in batches, using the boundaries found in its chunks.

        If a pre-token extends past the overlap, matching resumes from the last confirmed boundary until it
        reaches a boundary of a later chunk.
        """
        pattern, position = self._pattern_for(text), 0
        for boundaries in chunk_boundaries:
            while position < boundaries[-1]:
                next_boundaries = boundaries[np.searchsorted(boundaries, position) :]
                if next_boundaries[0] != position:
                    next_boundaries = np.array(pattern.match(text, position).span())
                yield split_at_boundaries(text, next_boundaries)
                position = int(next_boundaries[-1])
        yield self.pieces(text[position:])


def pre_tokenizer(pattern: str = SPLIT_PATTERN) -> PreTokenizer:
    """Build a pre-tokeniser that matches tiktoken's splits regardless of Python's Unicode version.

    This is not a method because methods are serialised to the executors with their class, and the cached function
    it relies on can only be pickled by reference.
    """
    return PreTokenizer(
        _expand_character_classes(pattern, _BMP_MAX_CODE_POINT),
        _expand_character_classes(pattern, sys.maxunicode),
    )


class _PieceIdCache(dict):
    """Cache of binary token ids by pre-token. BPE merges are applied on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merger = ranks, None

    def __missing__(self, piece: str) -> bytes:
        if self.merger is None:
            self.merger = tiktoken.Encoding(
                "piece", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
            )
        ids = np.array(self.merger.encode_ordinary(piece), TOKEN_ID_DTYPE).tobytes()
        if len(self) < MAX_CACHED_PIECES and len(piece) <= MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids

    def of(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return one row per ``chunk`` with its ``start`` offset; ``digest`` distinguishes texts that share an id."""
    if not 0 <= overlap <= chunk_chars:
        raise ValueError("the overlap must be from 0 to the length of a chunk")
    parts_expr = f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0)"
    parts_df = texts_df.select(
        "doc_id", aliased_exprs_once(digest="sha2(text, 256)", parts=parts_expr)
    )
    chunks_expr = f"transform(parts, (part, i) -> concat(part, coalesce(left(get(parts, i + 1), {overlap}), '')))"
    chunks_df = parts_df.selectExpr(
        "doc_id", "digest", f"posexplode({chunks_expr}) AS (number, chunk)"
    )
    return chunks_df.selectExpr(
        "doc_id", "digest", f"bigint(number) * {chunk_chars} AS start", "chunk"
    )


def _with_boundaries(chunks_df: DataFrame, splitter: PreTokenizer) -> DataFrame:
    """Pre-tokenise the chunks across all executors and add ``marks``, a bitmap of the boundary offsets."""

    def add_boundary_bitmaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "chunk"):
            chunk_boundaries = map(splitter.boundaries, to_python_list(batch["chunk"]))
            bitmaps = [
                np.packbits(np.bincount(boundaries)).tobytes()
                for boundaries in chunk_boundaries
            ]
            yield batch.append_column("marks", pa.array(bitmaps, pa.binary()))

    return repartition_across_tasks(chunks_df, "doc_id", "digest", "start").mapInArrow(
        add_boundary_bitmaps, f"{chunks_df.schema.toDDL()}, marks binary"
    )


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokeniser defined by merge ranks. Ids are packed as little-endian unsigned 32-bit integers."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(
        self, docs_df: DataFrame, chunk_chars: int = 16_384, overlap: int = 256
    ) -> DataFrame:
        """Encode each row's text and return its ``doc_id`` and token ``ids``.

        Null or empty texts produce empty ids, and special tokens are never emitted. The ids do not depend on the
        chunk size or overlap.
        """
        splitter = pre_tokenizer(self.pattern)
        broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(self.ranks)

        def encode_short_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            id_cache = _PieceIdCache(broadcast_ranks.value)
            for batch in slice_batches(batches):
                encoded = [
                    id_cache.of(splitter.pieces(text))
                    for text in to_python_list(batch["text"])
                ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": pa.array(encoded, pa.binary())}
                )

        def stitch_and_encode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            id_cache = _PieceIdCache(broadcast_ranks.value)
            rows = (
                row
                for batch in slice_batches(batches, "chunk")
                for row in batch.to_pylist()
            )
            for (doc_id, _), chunk_rows in groupby(
                rows, itemgetter("doc_id", "digest")
            ):
                parts, boundaries = [], []
                for start, copies in groupby(chunk_rows, itemgetter("start")):
                    row, n_copies = next(copies), 1 + sum(1 for _ in copies)
                    parts.append(row["chunk"][:chunk_chars])
                    boundaries.append(
                        start
                        + np.flatnonzero(
                            np.unpackbits(np.frombuffer(row["marks"], np.uint8))
                        )
                    )
                encoded = b"".join(
                    map(id_cache.of, splitter.stitch("".join(parts), boundaries))
                )
                yield from [
                    pa.record_batch(
                        {"doc_id": pa.array([doc_id], pa.int64()), "ids": [encoded]}
                    )
                ] * n_copies

        texts_df = select_id_and_text(docs_df)
        is_long = F.length("text") > chunk_chars + overlap
        chunks_df = _with_boundaries(
            _split_into_chunks(texts_df.where(is_long), chunk_chars, overlap), splitter
        )
        sorted_chunks_df = repartition_across_tasks(
            chunks_df, "doc_id", "digest"
        ).sortWithinPartitions("doc_id", "digest", "start")
        schema = "doc_id long, ids binary"
        return (
            texts_df.where(~is_long)
            .mapInArrow(encode_short_texts, schema)
            .union(sorted_chunks_df.mapInArrow(stitch_and_encode, schema))
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add or replace ``decoded``, the concatenated token bytes of ``ids``, which may not be valid UTF-8.

        Null ids decode to empty bytes, and an out-of-vocabulary id raises an error.
        """
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        vocab = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocab)

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "ids"):
                ids = batch["ids"].fill_null(b"")
                tokens = broadcast_vocab.value.take(
                    np.frombuffer(b"".join(to_python_list(ids)), TOKEN_ID_DTYPE)
                )
                if tokens.null_count:
                    raise ValueError("an id is not in the vocabulary")
                offsets = lengths_to_offsets(
                    pc.binary_length(ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
                )
                yield batch.append_column("decoded", concat_by_offsets(tokens, offsets))

        encoded_df = encoded_df.drop("decoded")
        return encoded_df.mapInArrow(
            decode_batches, f"{encoded_df.schema.toDDL()}, decoded binary"
        )
