import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfield.llm import encoders, token_store
from tallyfield.llm.pair_grammar import MIN_PAIR_COUNT, Grammar, pack_bits, unpack_bits
from tallyfield.llm.queries import compressed_token_files
from tallyfield.llm.recipe import WORD_TOKENIZER
from tallyfield.llm.tables import resolve_tokenizer_path
from tallyfield.llm.token_store import TokenStore
from tallyfield.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text

END = 1


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture(scope="module")
def small(spark, ids_of, tmp_path_factory):
    """Return a multi-shard token store and the expected token IDs, keyed by document ID."""
    rows = [
        (3 * key, generate_text(key, 5 + 7 * (key % 9))) for key in reversed(range(120))
    ]
    folder = str(tmp_path_factory.mktemp("tokens"))
    store = TokenStore.write(
        documents(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER),
        folder,
        END,
        shard_tokens=500,
    )
    return store, {key: ids_of(text) for key, text in sorted(rows)}


def listed(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def expand_symbol(grammar: Grammar, symbol: int) -> list[int]:
    if symbol < grammar.n_terminals:
        return [symbol]
    return [
        token
        for child in grammar.rules[:, symbol - grammar.n_terminals]
        for token in expand_symbol(grammar, int(child))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 3), max_size=6).map(lambda part: part * 3), max_size=25
    ),
    st.data(),
)
def test_grammar_expands_any_slice_to_original_ids(parts, data):
    ids = sum(parts, [])
    grammar = Grammar.from_bytes(
        Grammar.of(np.array(ids, int), data.draw(st.integers(2, 4))).to_bytes()
    )
    assert [
        token
        for symbol in grammar.sequence.tolist()
        for token in expand_symbol(grammar, symbol)
    ] == ids
    nonterminals = range(
        grammar.n_terminals, grammar.n_terminals + len(grammar.lengths)
    )
    assert grammar.lengths.tolist() == [
        len(expand_symbol(grammar, symbol)) for symbol in nonterminals
    ]
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert (
        grammar.expand().tolist() == ids
        and grammar.expand(start, stop).tolist() == ids[start:stop]
    )


def test_grammar_replaces_more_frequent_overlapping_pair():
    separators = iter(range(10, 99))
    ids = [
        token
        for part in [[1, 2, 3]] * 4 + [[2, 3]] * 12
        for token in (*part, next(separators))
    ]
    grammar = Grammar.of(np.array(ids))
    assert grammar.rules.T.tolist() == [[2, 3], [1, grammar.n_terminals]]


@pytest.mark.parametrize(
    "ids",
    [
        np.zeros(100_000, int),
        np.tile(np.arange(5_000), 8),
        np.tile([2**31 - 1, 7], 5_000),
    ],
)
def test_repetitive_input_compresses_to_few_symbols(ids):
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    assert len(grammar.sequence) < 40 and np.array_equal(grammar.expand(), ids)


def reference_grammar_size(ids: list[int]) -> int:
    """Return the grammar size in symbols for classic Re-Pair, which recounts pairs after every rule."""
    text, n_rules = "".join(map(chr, ids)), 0
    while (top_pair := Counter(pairwise(text)).most_common(1)[0])[1] >= MIN_PAIR_COUNT:
        text = text.replace("".join(top_pair[0]), chr(0x10000 + n_rules))
        n_rules = n_rules + 1
    return len(text) + 3 * n_rules


def test_rules_save_space_and_grammar_size_is_close_to_reference(ids_of):
    ids = ids_of(generate_text(1, 2_500))
    grammar = Grammar.of(np.array(ids))
    assert len(grammar.sequence) + MIN_PAIR_COUNT * len(grammar.lengths) <= len(ids)
    assert (
        len(grammar.sequence) + 3 * len(grammar.lengths)
        < 1.03 * reference_grammar_size(ids)
        < 0.9 * len(ids)
    )


@pytest.mark.parametrize("width", [0, 1, 7, 8, 17, 24, 32])
def test_bit_packing_round_trips_at_exact_width(width):
    values = np.random.default_rng(width).integers(0, 2**width, 64, np.uint32)
    unpacked, rest = unpack_bits(
        memoryview(pack_bits(values, width) + b"next"), 64, width
    )
    assert (
        np.array_equal(unpacked, values)
        and rest == b"next"
        and len(pack_bits(values, width)) == 8 * width
    )


def test_cache_collisions_and_resets_do_not_change_token_ids(
    corpus, ids_of, monkeypatch
):
    monkeypatch.setattr(encoders, "CACHE_SLOT_BITS", 6)
    monkeypatch.setattr(encoders, "CACHE_BYTES", 100_000)
    encoder = encoders.WordEncoder(
        Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )
    for _, text in corpus[:150] + EDGE_CASE_ROWS:
        assert [
            *listed(encoder.encode(pa.array([text or ""]))[0].as_py()),
            END,
        ] == ids_of(text)


def test_stored_corpus_matches_tokenizer_output(
    spark, source, corpus, ids_of, tmp_path
):
    encoded = [(key, np.array(ids_of(text), "<u4")) for key, text in sorted(corpus)]
    starts = list(accumulate((len(ids) for _, ids in encoded), initial=0))
    expected = [
        (key, start, len(ids), zlib.crc32(ids))
        for (key, ids), start in zip(encoded, starts)
    ]
    assert (
        sorted(compressed_token_files(spark, source, str(tmp_path)).collect())
        == expected
    )
    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.rpg"))
    assert (
        n_bytes
        == TokenStore(spark, str(tmp_path)).description["n_bytes"]
        < 1.5 * starts[-1]
    )


def test_edge_case_and_very_long_rows_are_stored_in_order(
    spark, ids_of, tmp_path, as_if_large
):
    rows = [*EDGE_CASE_ROWS, (20, generate_text(20, 1_000) * 350), (21, "né" * 700_000)]
    write_args = (
        resolve_tokenizer_path(WORD_TOKENIZER),
        str(tmp_path),
        END,
        100,
        encoders.WordEncoder,
    )
    actual = (
        TokenStore.write(documents(spark, rows), *write_args)
        .documents()
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(key for key, _ in rows if key is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    expected = Counter((key, *ids_of(text)) for key, text in rows)
    assert Counter((row.doc_id, *listed(row.ids)) for row in actual) == expected


def test_empty_input_creates_empty_store_that_rejects_overwrite(no_docs, tmp_path):
    store = TokenStore.write(
        no_docs, resolve_tokenizer_path(WORD_TOKENIZER), str(tmp_path), END
    )
    assert (
        store.documents().isEmpty()
        and store.sequences(8).isEmpty()
        and store.description["n_tokens"] == 0
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(
            no_docs, resolve_tokenizer_path(WORD_TOKENIZER), str(tmp_path), END
        )


@pytest.mark.parametrize("between", [(30, 30), (31, 32), (100, 250), (-5, 0), (9, 3)])
def test_reads_documents_by_id_range(small, between):
    store, ids_by_doc = small
    actual = {row.doc_id: listed(row.ids) for row in store.documents(between).collect()}
    assert actual == {
        key: ids for key, ids in ids_by_doc.items() if between[0] <= key <= between[1]
    }


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (777, 2_825), (5_000, 10**9), (40, 40)]
)
def test_reads_span_across_documents_and_shards(small, start, stop):
    store, ids_by_doc = small
    actual = b"".join(
        row.ids for row in store.span(start, stop).orderBy("start").collect()
    )
    assert listed(actual) == sum(ids_by_doc.values(), [])[start:stop]


def test_batch_read_handles_edge_case_and_overlapping_spans(
    spark, small, any_size, monkeypatch
):
    monkeypatch.setattr(token_store, "BATCH_TOKENS", 700)
    store = small[0]
    stream = sum(small[1].values(), [])
    boundary_spans = [
        (row.start + shift, row.stop + shift)
        for row in store.shards().collect()
        for shift in (-1, 0, 1)
    ]
    overlapping_spans = [(600, 601 + length) for length in range(100)]
    non_empty = [
        *boundary_spans,
        *overlapping_spans,
        (-(2**63), 3),
        (5, 2**63 - 1),
        *[(7, 9)] * 50,
    ]
    empty = [
        (None, 5),
        (5, None),
        (9, 9),
        (9, 2),
        (-4, 0),
        (len(stream), len(stream) + 1),
    ]
    spans_df = create_local_df(
        spark, non_empty + empty, "start BIGINT, stop BIGINT"
    ).selectExpr("*", "0 AS cell", "0 AS ids")
    actual = sorted(
        (row.start, row.stop, listed(row.ids))
        for row in store.spans(spans_df).collect()
    )
    assert actual == [
        (start, stop, stream[max(start, 0) : stop])
        for start, stop in sorted(set(non_empty))
    ]


def test_training_sequences_cover_entire_token_stream(small):
    store = small[0]
    stream = sum(small[1].values(), [])
    actual = [
        listed(row.ids)
        for row in store.sequences(129, stride=128).orderBy("start").collect()
    ]
    assert actual == [
        stream[start : start + 129] for start in range(0, len(stream), 128)
    ]


def test_corrupt_shard_is_detected_and_other_shards_stay_readable(small):
    store, ids_by_doc = small
    last_shard = store.shards().orderBy("shard").tail(1)[0]
    file = Path(store.folder) / last_shard.file
    original_bytes = file.read_bytes()
    # Simulate a single flipped bit and an orphan file left by a lost task.
    file.write_bytes(original_bytes[:-1] + bytes([original_bytes[-1] ^ 1]))
    file.with_name("part-000000-lost.rpg").write_bytes(original_bytes[:100])
    try:
        assert (
            store.documents((0, last_shard.first_doc_id - 1)).count()
            == len(ids_by_doc) - last_shard.n_docs
        )
        with pytest.raises(Exception, match="damaged"):
            store.documents().collect()
    finally:
        file.write_bytes(original_bytes)
