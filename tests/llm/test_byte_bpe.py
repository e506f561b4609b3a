from collections import Counter
from hashlib import sha256
from itertools import chain

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallyfield.llm import queries, recipe
from tallyfield.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, pre_tokenizer
from tallyfield.llm.tables import resolve_tokenizer_path
from tallyfield.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, collect_row_counts

FRAGMENTS = [*"'''srelv1!é🙂\n", " ", "   ", "aaaaaaa"]
CODE_POINTS = [*range(0xD800), *range(0xE000, 0x110000)]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(resolve_tokenizer_path(recipe.BYTE_RANKS))


@pytest.fixture(scope="module")
def splitter():
    return pre_tokenizer()


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(
        reference_encoding.encode_ordinary(text or ""), "<u4"
    ).tobytes()


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=5),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_stitched_chunks_match_single_pass_split(
    splitter, fragments, chunk_size, overlap
):
    text = "".join(fragments)
    boundaries = [
        start + splitter.boundaries(text[start : start + chunk_size + overlap])
        for start in range(0, len(text), chunk_size)
    ]
    assert list(
        chain.from_iterable(splitter.stitch(text, boundaries))
    ) == splitter.pieces(text)


def test_resynchronised_chunks_are_not_rescanned(splitter):
    text = "we'll see what's here " * 50
    boundaries = [
        start + splitter.boundaries(text[start : start + 130])
        for start in range(0, len(text), 100)
    ]
    assert len(list(splitter.stitch(text, boundaries))) == len(boundaries) + 1


@pytest.mark.parametrize("plane", range(4))
def test_character_classes_match_tiktoken(splitter, plane):
    """The vocabulary holds only single bytes and the split pieces, so any other split would give different tokens."""
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!"
        for code_point in CODE_POINTS
        if code_point >> 16 == plane
    )
    pieces = [piece.encode() for piece in splitter.pieces(text)]
    ranks = {
        token: rank
        for rank, token in enumerate(
            {bytes([byte]) for byte in range(256)}.union(pieces)
        )
    }
    reference_encoding = tiktoken.Encoding(
        "pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert np.array_equal(
        reference_encoding.encode_ordinary(text), [ranks[piece] for piece in pieces]
    )


def test_custom_patterns_preserve_escapes_and_must_match_every_character():
    assert pre_tokenizer(r"\p{N}{1,3}|\\s|\[|\p{L}+").pieces(r"12345\s[né") == [
        "123",
        "45",
        r"\s",
        "[",
        "né",
    ]
    with pytest.raises(ValueError, match="every character"):
        pre_tokenizer(r"\p{L}+").pieces("a b")


@pytest.mark.parametrize("sizes", [(16_384, 256), (25, 8)])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, plain_ids, sizes
):
    all_scripts = "".join(f"{chr(code_point)}'s " for code_point in CODE_POINTS[::200])
    rows = [
        *EDGE_CASE_ROWS,
        (8, " " * 90 + "another text with the same id"),
        (20, all_scripts),
    ]
    actual = vocabulary.decode(vocabulary.encode(documents(spark, rows), *sizes))
    assert collect_row_counts(actual) == Counter(
        (doc_id, plain_ids(text), (text or "").encode()) for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary, no_docs):
    def decode_ids(ids):
        return (
            vocabulary.decode(
                create_local_df(spark, [(ids, "old")], "ids BINARY, decoded STRING")
            )
            .first()
            .decoded
        )

    assert decode_ids(vocabulary.ranks[b"\xc3"].to_bytes(4, "little")) == b"\xc3"
    assert decode_ids(None) == b""
    with pytest.raises(PythonException):
        decode_ids((10**6).to_bytes(4, "little"))
    assert vocabulary.decode(vocabulary.encode(no_docs)).isEmpty()


def test_corpus_round_trip_is_lossless(spark, source, corpus, plain_ids):
    encoded = [(doc_id, plain_ids(text), text.encode()) for doc_id, text in corpus]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(raw).hexdigest())
        for doc_id, ids, raw in encoded
    ]
    assert collect_row_counts(queries.byte_bpe_round_trip(spark, source)) == Counter(
        expected
    )
