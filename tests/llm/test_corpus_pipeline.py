import shutil
from collections import Counter

import pytest

import corpus_pipeline
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    reference_components,
    reference_fingerprint,
    reference_substring_dedup,
    collect_row_counts,
    read_table_rows,
    words,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def read_stage_results(spark, source, target):
    corpus_pipeline.run(spark, source, str(target))
    *filtered_dfs, packed_df = (
        spark.read.parquet(f"{target}/{name}") for name in STAGE_NAMES
    )
    assert all(
        docs.dtypes == spark.read.parquet(f"{source}/documents.parquet").dtypes
        for docs in filtered_dfs
    )
    return filtered_dfs, packed_df


def test_each_stage_consumes_previous_stage_output(
    spark, source, tmp_path, monkeypatch
):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    # Synthetic near-duplicates: the longest documents with one word appended.
    near_duplicate_exprs = (
        "doc_id + 10000",
        "text || ' more'",
        "lang",
        "source",
        "n_chars + 5",
    )
    docs.union(
        docs.where("n_chars > 10000").selectExpr(*near_duplicate_exprs)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{source}/labels.parquet", tmp_path)
    filtered_dfs, packed_df = read_stage_results(spark, str(tmp_path), tmp_path)
    high_quality, exact_deduped, near_deduped, substring_deduped = (
        dict(docs.select("doc_id", "text").collect()) for docs in filtered_dfs
    )
    labels = read_table_rows(source, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels
    ) > 0.97 * len(labels)
    assert exact_deduped == {
        doc_id: high_quality[doc_id]
        for doc_id in {
            ascii_lower(high_quality[doc_id]): doc_id for doc_id in sorted(high_quality)
        }.values()
    }

    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in exact_deduped.items()
    }
    components = reference_components(fingerprints.values())
    assert near_deduped == {
        doc_id: exact_deduped[doc_id]
        for doc_id in {
            components[fingerprints[doc_id]]: doc_id
            for doc_id in sorted(exact_deduped)[::-1]
        }.values()
    }
    expected_words = {
        doc_id: remaining
        for doc_id, _, remaining in reference_substring_dedup(
            list(near_deduped.items())
        )
        if remaining
    }
    assert {
        doc_id: words(text) for doc_id, text in substring_deduped.items()
    } == expected_words
    assert filtered_dfs[-1].where("n_chars != length(text)").isEmpty()
    assert (
        len(high_quality) > len(exact_deduped) > len(near_deduped)
        and substring_deduped != near_deduped
    )
    assert collect_row_counts(packed_df.where("piece = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id in substring_deduped
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in STAGE_NAMES]
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).count()
        == packed_df.count()
    )
    docs.limit(1).write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    for changed_source in (source, str(tmp_path)):
        with pytest.raises(ValueError, match="other input"):
            corpus_pipeline.run(spark, changed_source, str(tmp_path))


@pytest.mark.parametrize(
    ("table", "survivors"),
    [("odd_docs", [-13, 2, 5, 6, 7, 8, 9, 10, 11, 12]), ("no_docs", [])],
)
def test_edge_case_and_empty_corpora_without_labels(
    spark, request, tmp_path, table, survivors
):
    request.getfixturevalue(table).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [], "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    _, packed_df = read_stage_results(spark, str(tmp_path), tmp_path / "stages")
    assert (
        sorted(row.doc_id for row in packed_df.where("piece = 0").collect())
        == survivors
    )


def test_quality_filter_trains_on_edge_case_rows_and_preserves_columns(
    spark, odd_docs, tmp_path
):
    # Synthetic labels: prose documents are high quality.
    labels = [(doc_id, int(doc_id in (8, 9, 12, -13))) for doc_id, _ in EDGE_CASE_ROWS]
    create_local_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    filtered_df = corpus_pipeline.drop_low_quality(spark, odd_docs, str(tmp_path))
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "score") == Counter(
        (doc_id, "clash") for doc_id in (8, 8, 9, 12, -13, None)
    )
