"""Production settings shared by the standalone jobs and the corpus pipeline: vocabularies and holdout folds."""

from pyspark.sql import DataFrame

from tallyfield.llm.encoders import WordEncoder
from tallyfield.llm.packing import tokenize_into_pieces
from tallyfield.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tallyfield.llm.tables import read_labels, resolve_tokenizer_path
from tallyfield.llm.text import in_fold

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

CLASSIFIER_HOLDOUT = in_fold("doc_id", 0)
LANGUAGE_MODEL_HOLDOUT = in_fold("doc_id", 1)


def fit_quality_model(docs: DataFrame, source: str) -> RuleEnsemble:
    """Fit the rule ensemble on the labels in a corpus directory, excluding the holdout fold."""
    return fit_rule_ensemble(
        docs, read_labels(docs.sparkSession, source).where(f"NOT {CLASSIFIER_HOLDOUT}")
    )


def build_checksummed_pieces(
    docs: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most 2,048 tokens, each with a CRC-32 checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizers), encoder=WordEncoder
    )
    return pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32", "ids"
    )
