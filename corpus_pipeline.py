"""Turn raw documents into packed training sequences: quality filtering, three deduplication passes, and packing.

Every stage takes (session, documents, corpus folder). All but the last preserve the input schema. Document IDs
should be unique: rows that share an ID are kept or dropped together, and identical rows collapse into one during
deduplication. Null text is treated as empty, long text is never truncated, and empty input produces empty output.
Extra columns pass through unchanged up to the last stage, regardless of their names.

Run it with ``python corpus_pipeline.py <corpus folder> <target folder>``.
"""

import argparse
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfield import __version__
from tallyfield.llm.exact_dedup import find_exact_duplicates
from tallyfield.llm.packing import pack
from tallyfield.llm.recipe import (
    WORD_TOKENIZER,
    build_checksummed_pieces,
    fit_quality_model,
)
from tallyfield.llm.simhash import find_near_duplicate_groups
from tallyfield.llm.substring_dedup import remove_repeated_passages
from tallyfield.llm.tables import ensure_parallelism, resolve_tokenizer_path
from tallyfield.session import build_session, new_scratch_path
from tallyfield.sources.documents import exists, run_once
from tallyfield.sources.parquet import write_table


def _deduplicate_surviving_docs(
    docs: DataFrame, retained_ids_df: DataFrame
) -> DataFrame:
    """Return one row per distinct text for each retained ID. The join and the window share one shuffle."""
    join_key_expr = "coalesce(string(doc_id), '') AS id"
    retained_df = docs.selectExpr(join_key_expr, "struct(*) AS document").join(
        retained_ids_df.selectExpr(join_key_expr), "id", "left_semi"
    )
    is_duplicate = "lag(struct(document.text)) OVER (PARTITION BY id ORDER BY document.text) <=> struct(document.text)"
    return (
        retained_df.selectExpr("document", f"{is_duplicate} AS is_repeat")
        .where("NOT is_repeat")
        .select("document.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble. If no document is labelled, all are kept."""
    docs = ensure_parallelism(docs)
    return fit_quality_model(docs, source).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the document with the largest ID."""
    return _deduplicate_surviving_docs(
        docs, find_exact_duplicates(ensure_parallelism(docs)).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of SimHash near-duplicates."""
    return _deduplicate_surviving_docs(
        docs,
        find_near_duplicate_groups(ensure_parallelism(docs)).where(
            "doc_id <=> component_id"
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that lose every word."""
    deduplicated_df = remove_repeated_passages(docs).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenise the documents and pack the chunks, with their token IDs, into 2,048-token sequences."""
    return pack(build_checksummed_pieces(ensure_parallelism(docs))).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def _build_run_fingerprint(spark: SparkSession, source: str) -> dict:
    """Fingerprint a run by its input files (path, size, modification time), stages, tokenizer and package version."""
    table_paths = [f"{source}/{name}.parquet" for name in ("documents", "labels")]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_paths)
    )
    return {
        "files": files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0],
        "stages": [name for name, _ in STAGES],
        "tokenizer": sha256(
            Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_bytes()
        ).hexdigest(),
        "version": __version__,
    }


def run(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``source`` and return the packed chunks.

    Each stage is checkpointed as Parquet under ``target`` and read back by the next. Reusing the target of an
    interrupted run resumes after its last completed stage. Raises ``ValueError`` if the target was created with
    different input or settings.
    """
    target = target or new_scratch_path(spark, "corpus")
    fingerprint = _build_run_fingerprint(spark, source)
    if run_once(spark, f"{target}/input.json", lambda: fingerprint) != fingerprint:
        raise ValueError(
            f"{target} holds the stages of other input or settings; name a new target"
        )
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        path = f"{target}/{name}"
        is_done = exists(spark, f"{path}/_SUCCESS")
        docs = (
            spark.read.parquet(path)
            if is_done
            else write_table(stage(spark, docs, source), path)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.target)
