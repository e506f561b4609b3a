import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyfield.llm import queries, recipe
from tallyfield.llm.rule_ensemble import (
    STATISTICS,
    TreeSplit,
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
    iter_tree_paths,
)
from tallyfield.llm.statistics import compute_text_statistics
from tallyfield.llm.tables import read_documents, read_labels
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    reference_statistics,
    collect_row_counts,
    read_table_rows,
    words,
)
from tests.support import collect_by_key, reference_roc_auc

TREE = {
    0: TreeSplit(0, 50.5, 1, 4),
    1: TreeSplit(0, 9.5, 2, 3),
    4: TreeSplit(2, 1e-4, 5, 6),
}


@pytest.fixture(scope="module")
def scores(spark, source):
    return collect_by_key(queries.quality_scores(spark, source), "doc_id")


def reference_probability(model, text):
    stats = reference_statistics(text)
    active_weights = (
        weight
        for rule, weight in model.rules
        if all((stats[name] > cutoff) == (op == ">") for name, op, cutoff in rule)
    )
    return 1 / (1 + math.exp(-model.intercept - sum(active_weights)))


def test_text_statistics_match_reference(odd_docs):
    expected = Counter(
        tuple(map(reference_statistics(text).get, STATISTICS))
        for _, text in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(compute_text_statistics(odd_docs.select("text"), STATISTICS))
        == expected
    )


def test_each_non_root_tree_node_yields_a_rule():
    assert list(iter_tree_paths(TREE)) == [
        (("n_words", "<=", 50.5),),
        (("n_words", "<=", 9.5),),
        (("n_words", "<=", 50.5), ("n_words", ">", 9.5)),
        (("n_words", ">", 50.5),),
        (("n_words", ">", 50.5), ("symbols_per_word", "<=", 1e-4)),
        (("n_words", ">", 50.5), ("symbols_per_word", ">", 1e-4)),
    ]


def test_lasso_is_optimal_and_selects_only_informative_rules():
    rng = np.random.default_rng(6)
    features = rng.random((2_000, 20)) < 0.3
    features = np.column_stack(
        [features, features[:, 0], ~features[:, 1], np.ones(2_000, bool)]
    )
    n_rows = rng.integers(1, 9, 2_000)
    n_positive = rng.binomial(
        n_rows, 1 / (1 + np.exp(2 * features[:, 1] - 3 * features[:, 0]))
    )
    intercept, weights, converged = fit_lasso_logistic(
        features, n_rows, n_positive, penalty=0.02
    )
    assert converged and np.sign(weights).tolist() == [1, -1] + [0] * 21
    residuals = (
        n_positive - n_rows / (1 + np.exp(-intercept - features @ weights))
    ) / n_rows.sum()
    support = np.average(features[:, :2], axis=0, weights=n_rows)
    assert residuals.sum() == pytest.approx(0, abs=1e-6)
    assert residuals @ features[:, :2] == pytest.approx(
        [0.02, -0.02] * np.sqrt(support * (1 - support)), abs=1e-6
    )


def test_saved_model_scores_and_filters_edge_case_rows(spark, odd_docs, tmp_path):
    rule = (Condition("n_words", ">", 0.5), Condition("n_words", "<=", 100))
    RuleEnsemble(-2.0, ((rule, 3.0),)).save(spark, f"{tmp_path}/model.json")
    model = RuleEnsemble.load(spark, f"{tmp_path}/model.json")
    cases = [(key, text, 0 < len(words(text)) <= 100) for key, text in EDGE_CASE_ROWS]
    expected = Counter(
        (key, round(1 / (1 + math.exp(2 - 3 * matched)), 9), matched)
        for key, _, matched in cases
    )
    assert (
        collect_row_counts(
            model.score(odd_docs).selectExpr("doc_id", "round(score, 9)", "predicted")
        )
        == expected
    )
    filtered_df = model.keep(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "text", "n_words") == Counter(
        (*row, "clash") for *row, matched in cases if matched
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(8, 1), (8, 1), (9, 1), (4, None), (None, 0)], 0.75)],
)
def test_empty_or_single_class_labels_yield_constant_score(
    spark, odd_docs, no_docs, labels, score
):
    model = fit_rule_ensemble(
        odd_docs if labels else no_docs,
        create_local_df(spark, labels, "doc_id BIGINT, quality INT"),
    )
    assert [row.score for row in model.score(odd_docs).collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )
    assert model.score(no_docs).isEmpty()


def test_held_out_accuracy_and_auc_meet_thresholds(source, corpus, scores):
    assert {key: row.held_out for key, row in scores.items()} == {
        k: zlib.crc32(b"%d" % k) % 5 == 0 for k, _ in corpus
    }
    labels = read_table_rows(source, "labels", "doc_id", "quality")
    held_out = [(scores[key], label) for key, label in labels if scores[key].held_out]
    assert sum(row.predicted == label for row, label in held_out) >= 0.95 * len(
        held_out
    )
    assert (
        reference_roc_auc(
            [row.score for row, _ in held_out], [label == 1 for _, label in held_out]
        )
        > 0.95
    )


def test_model_is_sparse_and_independent_of_held_out_labels_metadata_and_partitioning(
    spark, source, scores, tmp_path
):
    flipped_label_expr = (
        f"IF({recipe.CLASSIFIER_HOLDOUT}, 1 - quality, quality) AS quality"
    )
    read_labels(spark, source).selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_documents(spark, source).select("doc_id", "text").repartition(3)
    model = recipe.fit_quality_model(docs_df, str(tmp_path))
    assert 0 < len(model.rules) < 60 and model.converged
    actual = dict(model.score(docs_df).select("doc_id", "score").collect())
    assert actual == pytest.approx(
        {key: row.score for key, row in scores.items()}, abs=1e-6
    )
    assert actual == pytest.approx(
        {key: reference_probability(model, text) for key, text in docs_df.collect()}
    )
