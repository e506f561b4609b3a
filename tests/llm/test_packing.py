import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyfield.llm import queries, recipe
from tallyfield.llm.bin_search import (
    SwapSearch,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from tallyfield.llm.encoders import TextEncoder, WordEncoder
from tallyfield.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from tallyfield.llm.tables import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, collect_row_counts

TOKENIZER = resolve_tokenizer_path(recipe.WORD_TOKENIZER)
EDGE_CASE_CHARACTERS = (
    "aJsÉßÿ×Σİ'.,!<|>1 \n\x85\N{COMBINING CARON}\N{COMBINING LONG SOLIDUS OVERLAY}"
)


@pytest.fixture(scope="module")
def encoders():
    return [
        encoder_cls(Path(TOKENIZER).read_text())
        for encoder_cls in (WordEncoder, TextEncoder)
    ]


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for key, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield key, chunk_index, start, len(
                chunk := ids[start : start + capacity]
            ), chunk.tobytes()


def get_contiguous_fill_sizes(packed_df, capacity):
    fill_sizes = Counter()
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == fill_sizes[row.sequence_id]
        fill_sizes[row.sequence_id] += row.length
    assert max(fill_sizes.values()) <= capacity
    return fill_sizes


@pytest.mark.parametrize(
    "bins",
    [[[6], [4]], [[5, 4], [6, 3], [2]], [[12, 7], [9, 4, 4], [4]]],
    ids=["move", "one for one", "two for one"],
)
def test_each_swap_type_eliminates_a_bin(bins):
    lengths = np.concatenate(bins)
    initial_bins = np.repeat(range(len(bins)), list(map(len, bins)))
    capacity = lengths.sum() // (len(bins) - 1)
    fill_sizes = np.bincount(SwapSearch(lengths, initial_bins, capacity).run(), lengths)
    assert set(fill_sizes) - {0} == {capacity}


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.random.default_rng(5).integers(500, 900, 600)
    n_greedy = len(set(best_fit_decreasing(lengths, 2048)))
    n_search = len(set(pack_lengths(lengths, 2048)))
    assert (
        n_search - bin_count_lower_bound(lengths, 2048)
        < (n_greedy - bin_count_lower_bound(lengths, 2048)) / 2
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60).map(np.array))
def test_packing_respects_capacity_and_bin_count_bounds(lengths):
    bins = pack_lengths(lengths, 30)
    assert np.bincount(bins, lengths).max() <= 30
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(set(bins))
        <= len(set(best_fit_decreasing(lengths, 30)))
    )


def brute_force_min_bins(lengths, capacity):
    packings = {()}
    for length in lengths:
        with_empty_bin = [(*loads, 0) for loads in packings]
        candidates = (
            [*loads[:i], load + length, *loads[i + 1 :]]
            for loads in with_empty_bin
            for i, load in enumerate(loads)
        )
        packings = {
            tuple(sorted(filter(None, loads)))
            for loads in candidates
            if max(loads) <= capacity
        }
    return min(map(len, packings))


def test_small_packings_are_within_one_bin_of_optimal():
    cases = np.random.default_rng(9).integers(5, 17, (400, 10))
    n_optimal = np.array(
        [brute_force_min_bins(lengths.tolist(), 30) for lengths in cases]
    )
    n_greedy, n_search = (
        [len(set(pack_fn(case, 30))) for case in cases]
        for pack_fn in (best_fit_decreasing, pack_lengths)
    )
    assert (
        set(n_search - n_optimal) <= {0, 1}
        and sum(n_search - n_optimal) < sum(n_greedy - n_optimal) / 2
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS) | st.text(), min_size=1))
def test_word_encoder_matches_text_encoder(encoders, texts):
    by_word, by_text = (encoder.encode(pa.array(texts)) for encoder in encoders)
    assert by_word == by_text


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="TextEncoder"):
        WordEncoder(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())


def test_edge_case_rows_are_packed_in_groups_and_assembled(odd_docs, no_docs):
    packed_df = pack(
        tokenize_into_pieces(odd_docs, TOKENIZER, 501, encoder=WordEncoder),
        501,
        group_pieces=40,
    ).checkpoint()
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == Counter(
        reference_chunks(EDGE_CASE_ROWS, 501)
    )
    get_contiguous_fill_sizes(packed_df, 501)
    sequences = defaultdict(bytes)
    for row in packed_df.orderBy("offset").collect():
        sequences[row.sequence_id] += row.ids
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )
    assert pack(tokenize_into_pieces(no_docs, TOKENIZER)).isEmpty()
    with pytest.raises(PythonException, match="from 1 to 100"):
        pack(packed_df, capacity=100).collect()


def test_corpus_is_packed_with_minimal_padding(spark, source, corpus):
    packed_df = queries.packed_sequences(spark, source)
    expected = Counter(
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(corpus, 2048)
    )
    assert collect_row_counts(packed_df.drop("sequence_id", "offset")) == expected
    fill_sizes = get_contiguous_fill_sizes(packed_df, 2048)
    assert len(fill_sizes) <= fill_sizes.total() // 2048 + 2
