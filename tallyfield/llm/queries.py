"""Jobs that each run one operator with production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.expressions import aliased_exprs
from tallyfield.llm.batches import TOKEN_ID_DTYPE
from tallyfield.llm.byte_bpe import ByteBpe
from tallyfield.llm.capture_index import merge_capture_index
from tallyfield.llm.encoders import WordEncoder
from tallyfield.llm.exact_dedup import find_exact_duplicates
from tallyfield.llm.filter_audit import audit_documents
from tallyfield.llm.html_extraction import extract_main_text
from tallyfield.llm.language_model import UnigramModel, score_document_likelihood
from tallyfield.llm.merkle import MerkleManifest, summarize_verification
from tallyfield.llm.packing import pack
from tallyfield.llm.quality_rules import risk_controlled_filter
from tallyfield.llm.recipe import (
    BYTE_RANKS,
    CLASSIFIER_HOLDOUT,
    LANGUAGE_MODEL_HOLDOUT,
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    build_checksummed_pieces,
    fit_quality_model,
)
from tallyfield.llm.simhash import find_near_duplicate_groups
from tallyfield.llm.substring_dedup import remove_repeated_passages
from tallyfield.llm.tables import (
    read_documents,
    read_labels,
    read_pages,
    resolve_tokenizer_path,
)
from tallyfield.llm.text import normalize_whitespace
from tallyfield.llm.token_store import TokenStore
from tallyfield.llm.warc import read_archive, write_archive
from tallyfield.session import new_scratch_path
from tallyfield.sources.parquet import write_table


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Apply quality rules calibrated to a false rejection rate of at most 5% per language, with 95% confidence."""
    return risk_controlled_filter(
        read_documents(spark, source), read_labels(spark, source)
    )


def language_model_scores(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, training on 80% of documents."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizers)
    )
    return score_document_likelihood(
        read_documents(spark, source), model, LANGUAGE_MODEL_HOLDOUT
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates by SimHash of three-word shingles, linking fingerprints within Hamming distance 3."""
    groups = find_near_duplicate_groups(read_documents(spark, source))
    return groups.select(
        "doc_id",
        *aliased_exprs(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Bin-pack document pieces into 2,048-token sequences, using as few sequences as the search can find."""
    return pack(
        build_checksummed_pieces(read_documents(spark, source), tokenizers).drop("ids")
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS, tokenizers))
    return tokenizer.decode(tokenizer.encode(read_documents(spark, source))).select(
        "doc_id",
        *aliased_exprs(n_tokens=f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}"),
        *aliased_exprs(
            ids_sha256="sha2(ids, 256)", decoded_sha256="sha2(decoded, 256)"
        ),
    )


def exact_duplicate_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Index document texts at ``target`` and mark the largest id in each group of exact duplicates as kept."""
    groups = find_exact_duplicates(read_documents(spark, source), target=target)
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text using the consensus container paths for its host."""
    articles = extract_main_text(read_pages(spark, source))
    return articles.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def warc_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write pages to a WARC archive at ``target``, read it back, then write and return its sorted capture index."""
    output_dir = target or new_scratch_path(spark, "warc")
    write_archive(read_pages(spark, source), output_dir)
    index = write_table(
        merge_capture_index(read_archive(spark, output_dir)),
        f"{output_dir}/index.parquet",
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "date", "key_range", "position")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and return a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, source).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_exprs(kept_sha256=f"sha2({normalize_whitespace('text')}, 256)"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a sparse rule ensemble trained on 80% of the labels."""
    docs = read_documents(spark, source)
    scored = fit_quality_model(docs, source).score(docs)
    return scored.select(
        "doc_id", *aliased_exprs(held_out=CLASSIFIER_HOLDOUT), "score", "predicted"
    )


def compressed_token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids to ``target`` as grammar-compressed files, then read them back and summarize each document."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    output_dir = target or new_scratch_path(spark, "tokens")
    store = TokenStore.write(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers),
        output_dir,
        end_id=1,
        encoder=WordEncoder,
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Count documents kept, removed and lost per source at each step of all 120 orderings of the five filters."""
    return audit_documents(
        read_documents(spark, source), read_labels(spark, source, ("quality", "toxic"))
    )


def verified_manifest(
    spark: SparkSession, source: str, target: str | None = None, copy: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest to ``target`` and verify each document in the ``copy`` corpus against it."""
    manifest = MerkleManifest.build(
        read_documents(spark, source), target or new_scratch_path(spark, "manifest")
    )
    return summarize_verification(
        manifest.verify(read_documents(spark, copy or source))
    )
