import math
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tallyfield.llm import duckdb_sql, language_model, queries, recipe
from tallyfield.llm.batches import stored
from tallyfield.llm.language_model import UnigramModel, score_document_likelihood
from tallyfield.llm.lattice import Lattice, PieceTrie
from tallyfield.llm.tables import read_documents, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, documents, words
from tests.support import assert_tables_equal, collect_by_key, run_sql


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(recipe.PIECE_VOCABULARY)
    )


def enumerate_segmentations(word, pieces):
    if not word:
        yield ()
    for piece in pieces:
        if word.startswith(piece):
            yield from (
                (piece, *rest)
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def reference_score(text, model):
    """Compute the log10 likelihood by running the forward algorithm over the full text, byte by byte."""
    log_probs = dict(zip(model.pieces, model.log_probabilities.tolist()))
    alpha = [0.0]
    data = "".join(f" {word}" for word in words(ascii_lower(text))).encode()
    for end in range(1, len(data) + 1):
        paths = [
            alpha[i] + log_probs[data[i:end]]
            for i in range(max(end - 25, 0), end)
            if data[i:end] in log_probs
        ]
        alpha.append(
            max(paths) + math.log(sum(math.exp(path - max(paths)) for path in paths))
        )
    return (alpha[-1] + model.log_probabilities[-1]) / math.log(10)


def serialize_unigram_model(scores):
    """Serialize a SentencePiece model as protobuf. Each piece has a score and a type: unknown (2) or normal (1)."""

    def encode_first_field(data):
        return bytes([0x0A, len(data)]) + data

    pieces = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    return b"".join(
        encode_first_field(
            encode_first_field(piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        for piece, score, piece_type in pieces
    )


@pytest.mark.parametrize("long_word_bytes", [0, 3, 1024])
def test_lattice_marginalizes_over_all_segmentations(monkeypatch, long_word_bytes):
    monkeypatch.setattr("tallyfield.llm.lattice.LONG_WORD_BYTES", long_word_bytes)
    probs = {
        b" ": 0.1,
        b"a": 0.2,
        b"b": 0.15,
        b" a": 0.1,
        b"ab": 0.2,
        b"bab": 0.05,
        b" abab": 0.2,
    }
    word_bytes = [b"ababab", b"a", b"bba"]
    counts = np.array([2, 5, 1])
    lattice = Lattice(word_bytes, PieceTrie(list(probs)), np.log(list(probs.values())))
    marginals, piece_counts = [], Counter()
    for word, count in zip(word_bytes, counts):
        paths = {
            path: math.prod(map(probs.get, path))
            for path in enumerate_segmentations(b" " + word, probs)
        }
        marginals.append(sum(paths.values()))
        for path, prob in paths.items():
            piece_counts.update(
                {
                    piece: path.count(piece) * count * prob / marginals[-1]
                    for piece in path
                }
            )
    assert np.exp(lattice.log_marginals()) == pytest.approx(marginals)
    assert lattice.expected_uses(counts) == pytest.approx(
        [piece_counts[piece] for piece in probs]
    )


def test_piece_ranks_convert_to_probability_distribution(model):
    log_probs = dict(zip(model.pieces, model.log_probabilities))
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    assert log_probs[b" the"] > log_probs[b" house"] > log_probs[b"\xff"]


def test_unigram_score_matches_sum_over_sentencepiece_segmentations(spark, tmp_path):
    # Synthetic vocabulary. Its rarest piece sets the probability of the added byte pieces, making them negligible.
    probs = {
        "▁": 0.1,
        "a": 0.2,
        "b": 0.15,
        "▁a": 0.1,
        "ab": 0.2,
        "bab": 0.05,
        "▁abab": 0.2,
        "z": 1e-12,
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_unigram_model(
            {piece: math.log(prob) for piece, prob in probs.items()}
        )
    )
    nbest = sentencepiece.SentencePieceProcessor(
        model_file=str(path)
    ).nbest_encode_as_pieces("ababab bab", 500)
    marginal = 0.25 * sum(
        math.prod(0.75 * probs[piece] for piece in pieces) for pieces in nbest
    )
    unigram = UnigramModel.from_sentencepiece(str(path), end_probability=0.25)
    (row,) = score_document_likelihood(
        documents(spark, [(1, "ABabab\nbab")]), unigram, iterations=0
    ).collect()
    assert 1 < len(nbest) < 500 and row.score == pytest.approx(math.log10(marginal))


def test_frequent_long_word_is_excluded_from_join(spark, model, monkeypatch):
    tables = {}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    monkeypatch.setattr(
        language_model,
        "stored",
        lambda df, label: tables.setdefault(label, stored(df, label)),
    )
    rows = [(key, f"{'=é' * 40} {'x' * 63}{key}") for key in range(30)]
    actual = collect_by_key(
        score_document_likelihood(documents(spark, rows), model, iterations=0), "doc_id"
    )
    assert [actual[key].score for key, _ in rows] == pytest.approx(
        [reference_score(text, model) for _, text in rows]
    )
    join_key_counts = Counter(
        key for row in tables["scores"].collect() for key in row.rare
    )
    assert list(join_key_counts.values()) == [1] * 30


@pytest.mark.parametrize("n_frequent", [0, 50])
def test_edge_case_scores_match_reference(odd_docs, model, monkeypatch, n_frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", n_frequent)
    actual = (
        score_document_likelihood(odd_docs, model, "doc_id = 9", iterations=0)
        .orderBy("score")
        .collect()
    )
    tokens = [[*words(ascii_lower(text)), None] for _, text in EDGE_CASE_ROWS]
    counts = Counter(
        token
        for (key, _), doc in zip(EDGE_CASE_ROWS, tokens)
        if key != 9
        for token in doc
    )
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            reference_score(text, model),
            np.log10((freqs + 0.5) / normalizer).sum(),
            np.count_nonzero(freqs),
        )
        for (_, text), freqs in zip(
            EDGE_CASE_ROWS,
            (np.array([counts[token] for token in row]) for row in tokens),
        )
    )
    np.testing.assert_allclose(
        [(row.score, row.base_score, row.n_known) for row in actual],
        expected,
        rtol=1e-9,
    )
    assert Counter((row.doc_id, row.held_out) for row in actual) == Counter(
        (key, key == 9) for key, _ in EDGE_CASE_ROWS
    )


def test_trained_scores_match_two_brute_force_em_iterations(spark):
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"bab"]
    texts = ["abab a", "Bab ab abab", "", "bbab"]
    prior = np.array([0.1, 0.2, 0.15, 0.1, 0.2, 0.15, 0.1])
    probs = prior
    for _ in range(2):
        soft_counts = language_model.PRIOR_DRAWS * prior + [0, 0, 0, 0, 0, 0, 3]
        for word in words(ascii_lower(" ".join(texts[:3]))):
            paths = enumerate_segmentations(f" {word}".encode(), pieces)
            piece_counts = np.array([[*map(path.count, pieces), 0] for path in paths])
            soft_counts += np.average(
                piece_counts, axis=0, weights=(probs**piece_counts).prod(axis=1)
            )
        probs = soft_counts / soft_counts.sum()
    scored_df = score_document_likelihood(
        documents(spark, enumerate(texts)),
        UnigramModel(pieces, np.log(prior)),
        "doc_id = 3",
    )
    expected = [
        reference_score(text, UnigramModel(pieces, np.log(probs))) for text in texts
    ]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-12
    )


def test_empty_training_set_falls_back_to_initial_model(odd_docs, no_docs, model):
    (row,) = score_document_likelihood(
        odd_docs.where("doc_id = 4"), model, "true"
    ).collect()
    assert row[2:] == (2, 0, 0, 0, pytest.approx(reference_score("one", model)))
    assert score_document_likelihood(no_docs, model).isEmpty()


def test_training_improves_held_out_likelihood(spark, source, model):
    trained_df = queries.language_model_scores(spark, source).checkpoint()
    held_out_ids = [
        key
        for key in collect_by_key(trained_df, "doc_id")
        if zlib.crc32(b"%d" % key) % 5 == 1
    ]
    baseline = run_sql(duckdb_sql.WORD_FREQUENCY_SCORES.format(held_out_ids), source)
    assert_tables_equal(trained_df.drop("score").toArrow(), baseline)
    untrained_df = score_document_likelihood(
        read_documents(spark, source),
        model,
        recipe.LANGUAGE_MODEL_HOLDOUT,
        iterations=0,
    )
    after, before = (
        df.where("held_out").selectExpr("sum(score)").first()[0]
        for df in (trained_df, untrained_df)
    )
    assert 0.75 * before < after < 0
