"""Score document likelihood under a unigram subword model, marginalised over all segmentations.

The model samples pieces independently until it emits the end-of-sequence (EOS) token (Kudo, "Subword Regularization",
2018). Pieces never cross word boundaries, so a document's lattice is a chain of word lattices and the forward
algorithm runs once per distinct word in the corpus. A word-frequency model is also scored as a baseline.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.expressions import double, aliased_exprs
from tallyfield.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    slice_batches,
    split_words,
    stored,
    to_python_list,
)
from tallyfield.llm.lattice import WORD_START, Lattice, PieceTrie
from tallyfield.llm.text import WHITESPACE_CHARS
from tallyfield.session import repartition_across_tasks

LATTICE_BYTES = 2**17
BASE_SMOOTHING = 0.5
PRIOR_DRAWS = 1_000.0

# Broadcast at most this many frequent words. Words over KEY_BYTES are keyed by SHA-256, keeping the table under 20 MB.
FREQUENT_WORDS = 200_000
KEY_BYTES = 64

# The leading space prevents a digest from colliding with a real word.
_KEY = f"IF(octet_length(word) <= {KEY_BYTES}, word, concat(' ', sha2(word, 256)))"
_TERMS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class UnigramModel:
    """Subword pieces as UTF-8 bytes and their natural log probabilities, with a final entry for the EOS token."""

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str, end_probability: float = 0.001) -> Self:
        """Load pieces and scores from a SentencePiece model, adding byte fallback so any word can be segmented.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces, so they
        are converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(processor))
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = (
            1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
        )
        weight_by_piece = Counter(
            dict.fromkeys((bytes([byte]) for byte in range(256)), weights.min())
        )
        for i, weight in zip(ids, weights):
            weight_by_piece[
                processor.id_to_piece(i).replace("▁", " ").encode()
            ] += weight
        whitespace_bytes = set(WHITESPACE_CHARS.encode())
        pieces = [
            piece
            for piece in weight_by_piece
            if whitespace_bytes.isdisjoint(piece.removeprefix(WORD_START))
        ]
        piece_weights = np.array([weight_by_piece[piece] for piece in pieces])
        return cls(
            pieces,
            np.log(
                np.append(
                    piece_weights / piece_weights.sum() * (1 - end_probability),
                    end_probability,
                )
            ),
        )


def _split_lowercase_words(batch: pa.RecordBatch) -> EncodedWords:
    return split_words(pc.ascii_lower(batch["text"]))


def _count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch slice, count words in all texts and in training texts. The empty string represents EOS."""
    for batch in slice_batches(batches):
        words = _split_lowercase_words(batch)
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        total_counts = np.bincount(words.codes, minlength=len(words.distinct))
        train_counts = np.bincount(
            words.codes[is_train[words.rows()]], minlength=len(words.distinct)
        )
        tokens = pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)])
        columns = [
            tokens,
            np.append(total_counts, len(is_train)),
            np.append(train_counts, is_train.sum()),
        ]
        yield pa.record_batch(columns, ["word", "uses", "count"])


def count_words(texts_df: DataFrame) -> DataFrame:
    """Count each distinct word in (``text``, ``held_out``) rows, overall (``uses``) and in training rows (``count``)."""
    partial_counts_df = texts_df.mapInArrow(
        _count_batch_words, "word string, uses long, count long"
    )
    return partial_counts_df.groupBy("word").agg(
        *aliased_exprs(uses="sum(uses)", count="sum(count)")
    )


def _build_lattices(
    batches: Iterator[pa.RecordBatch], trie: PieceTrie, log_probabilities: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in slice_batches(batches, "word", LATTICE_BYTES):
        yield batch, Lattice(
            to_python_list(batch["word"].cast(pa.binary())),
            trie,
            log_probabilities[:-1],
        )


def refit_model(
    model: UnigramModel, vocabulary: DataFrame, n_eos: int, iterations: int
) -> UnigramModel:
    """Fit the probabilities to the training counts by expectation maximisation, keeping the set of pieces fixed.

    ``model`` provides both the initial probabilities and a prior with ``PRIOR_DRAWS`` total pseudo-counts.
    """
    trie = PieceTrie(model.pieces)
    prior = PRIOR_DRAWS * np.exp(model.log_probabilities)
    train_words_df = vocabulary.where("word != '' AND count > 0").select(
        "word", "count"
    )
    current_log_probs = model.log_probabilities

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(trie.no_piece)
        for batch, lattice in _build_lattices(batches, trie, current_log_probs):
            expected_counts += lattice.expected_uses(batch["count"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    for _ in range(iterations):
        totals = (
            train_words_df.mapInArrow(
                compute_expected_counts, "piece long, uses double"
            )
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        smoothed_counts = prior.copy()
        smoothed_counts[totals["piece"].to_numpy()] += totals["sum(uses)"].to_numpy()
        smoothed_counts[-1] += n_eos
        current_log_probs = np.log(smoothed_counts / smoothed_counts.sum())
    return replace(model, log_probabilities=current_log_probs)


def score_words(vocabulary: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``score``, the log10 probability of each non-empty ``word`` summed over its segmentations."""
    trie = PieceTrie(model.pieces)
    log_probabilities = model.log_probabilities

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lattice in _build_lattices(batches, trie, log_probabilities):
            yield batch.append_column(
                "score", pa.array(lattice.log_marginals() / math.log(10))
            )

    return vocabulary.where("word != ''").mapInArrow(
        score_batches, f"{vocabulary.schema.toDDL()}, score double"
    )


def _keys(words: pa.Array) -> pa.Array:
    """Return each word's lookup key; the Arrow equivalent of the ``_KEY`` SQL expression."""
    is_long = pc.greater(pc.binary_length(words), KEY_BYTES)
    digests = [
        f" {hashlib.sha256(word).hexdigest()}"
        for word in to_python_list(words.filter(is_long).cast(pa.binary()))
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _select_frequent_words(words: DataFrame) -> pa.Table:
    """Collect the words in the highest frequency buckets, taking as many whole buckets as fit in ``FREQUENT_WORDS``."""
    bucketed_df = words.withColumn("band", F.floor(8 * F.log2("uses")))
    bucket_sizes = sorted(bucketed_df.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    cutoff_bucket = next(
        (
            bucket
            for (bucket, _), n in zip(bucket_sizes, cumulative_sizes)
            if n > FREQUENT_WORDS
        ),
        -1,
    )
    return (
        bucketed_df.where(F.col("band") > cutoff_bucket)
        .select("key", *_TERMS)
        .toArrow()
        .combine_chunks()
    )


def _sum_word_scores(texts_df: DataFrame, words: DataFrame) -> DataFrame:
    """Sum the per-word ``_TERMS`` columns for each document.

    Frequent words are looked up in a broadcast table. The rest are joined, and are too rare to skew the join.
    """
    frequent_words_bc = texts_df.sparkSession.sparkContext.broadcast(
        _select_frequent_words(words)
    )

    def sum_frequent_word_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup_table = frequent_words_bc.value
        terms = {name: np.append(lookup_table[name].to_numpy(), 0.0) for name in _TERMS}
        for batch in slice_batches(batches):
            encoded = _split_lowercase_words(batch)
            keys = _keys(encoded.distinct)
            lookup_idx = (
                pc.index_in(keys, lookup_table["key"])
                .fill_null(len(lookup_table))
                .to_numpy()[encoded.codes]
            )
            row_idx, is_rare = encoded.rows(), lookup_idx == len(lookup_table)
            sums = {
                name: np.bincount(row_idx, term[lookup_idx], len(batch)).astype(float)
                for name, term in terms.items()
            }
            rare_keys = pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[encoded.offsets],
                keys.take(encoded.codes[is_rare]),
            )
            doc_cols = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": np.diff(encoded.offsets),
            }
            yield pa.record_batch(doc_cols | sums | {"rare": rare_keys})

    schema = f"doc_id long, held_out boolean, n_words long, {' double, '.join(_TERMS)} double, rare array<string>"
    partial_sums_df = stored(
        texts_df.mapInArrow(sum_frequent_word_scores, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "scores",
    )
    rare_sums_df = (
        partial_sums_df.selectExpr("row", "explode(rare) AS key")
        .join(words, "key")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _TERMS))
    )
    total_exprs = (f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in _TERMS)
    return partial_sums_df.join(rare_sums_df, "row", "left").selectExpr(
        "doc_id", "held_out", "n_words", *total_exprs
    )


def score_document_likelihood(
    docs_df: DataFrame,
    model: UnigramModel,
    held_out: str = "false",
    iterations: int = 2,
) -> DataFrame:
    """Score every document after running :func:`refit_model` for ``iterations`` on the training documents.

    Training documents are those where the SQL condition ``held_out`` is not true. Tokens are the ASCII-lowercased words
    plus one EOS token; a null or empty text has only the EOS token. ``score`` is the text's log10 marginal probability.
    ``base_score`` is its log10 probability from token frequencies with add-0.5 smoothing, and ``n_known`` counts its
    tokens seen in training. With no training documents, ``model`` is used unchanged. Texts and words are never truncated.
    """
    texts_df = docs_df.select(
        *aliased_exprs(
            doc_id="bigint(doc_id)",
            text="coalesce(text, '')",
            held_out=f"({held_out}) <=> true",
        )
    )
    vocabulary = stored(
        repartition_across_tasks(count_words(texts_df), "word"), "vocabulary"
    )
    n_tokens, n_distinct, n_eos = vocabulary.selectExpr(
        "coalesce(sum(count), 0)",
        "count_if(count > 0)",
        "coalesce(sum(count) FILTER (WHERE word = ''), 0)",
    ).first()
    model = refit_model(model, vocabulary, n_eos, iterations)

    def base_score_sql(count_expr: str) -> str:
        return f"log10(({count_expr} + {double(BASE_SMOOTHING)}) / {double(n_tokens + BASE_SMOOTHING * (n_distinct + 1))})"

    word_scores_df = score_words(vocabulary, model).select(
        "uses",
        "score",
        *aliased_exprs(
            key=_KEY, n_known="double(count > 0)", base_score=base_score_sql("count")
        ),
    )
    return _sum_word_scores(texts_df, stored(word_scores_df, "word-scores")).select(
        "doc_id",
        "held_out",
        *aliased_exprs(
            n_tokens="n_words + 1",
            n_known=f"bigint(n_known) + {int(n_eos > 0)}",
            train_tokens=f"{n_tokens}L",
            base_score=f"base_score + {base_score_sql(str(n_eos))}",
            score=f"score + {double(model.log_probabilities[-1] / math.log(10))}",
        ),
    )
