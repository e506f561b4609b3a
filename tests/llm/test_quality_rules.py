import math
from collections import Counter

import pytest

from tallyfield.llm import queries
from tallyfield.llm.binomial import clopper_pearson_upper_bound
from tallyfield.llm.quality_rules import (
    BASE_COUNTS,
    N_LEVELS,
    RULES,
    calibrate_thresholds,
    risk_controlled_filter,
)
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    reference_statistics,
    collect_row_counts,
    read_table_rows,
    windows,
    words,
)
from tests.support import collect_by_key, get_physical_plan


def reference_counts(text):
    tokens, ngrams = words(text), windows(text, 8)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def binomial_tail(k, n, p):
    log_coeffs = (
        math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
        for j in range(k + 1)
    )
    return sum(
        math.exp(log_coeff + j * math.log(p) + (n - j) * math.log1p(-p))
        for j, log_coeff in enumerate(log_coeffs)
    )


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


def run_calibration(spark, strata):
    """Calibrate thresholds on documents specified as {stratum: {(label, strictest level passed): count}}."""
    rows = [
        (name, *outcome)
        for name, counts in strata.items()
        for outcome, n in counts.items()
        for _ in range(n)
    ]
    metric_rows = [
        (key, name, False, [max_level]) for key, (name, _, max_level) in enumerate(rows)
    ]
    df = create_local_df(
        spark,
        metric_rows * 2,
        "doc_id BIGINT, stratum STRING, base_failed BOOLEAN, passed ARRAY<INT>",
    )
    return collect_by_key(
        calibrate_thresholds(
            df, make_labels_df(spark, [(key, row[1]) for key, row in enumerate(rows)])
        ),
        "stratum",
    )


def test_clopper_pearson_bound_inverts_binomial_tail(spark):
    cases = [
        (0, 1),
        (0, 59),
        (3, 10),
        (20, 21),
        (21, 400),
        (5_000, 200_000),
        (7, 7),
        (0, 0),
    ]
    actual = (
        create_local_df(spark, cases, "k BIGINT, n BIGINT")
        .selectExpr("*", clopper_pearson_upper_bound("k", "n", "0.01D"))
        .collect()
    )
    for k, n, bound in actual:
        assert (
            bound == 1
            if k == n
            else binomial_tail(k, n, bound) == pytest.approx(0.01, rel=1e-6)
        )


def test_calibration_selects_best_certified_level_per_stratum(spark):
    actual = run_calibration(
        spark,
        {
            "clean": {(1, N_LEVELS): 300, (0, 9): 20},
            "risky": {(1, N_LEVELS): 288, (1, 10): 12, (0, 4): 5, (0, 20): 100},
            "too few labels": {(1, N_LEVELS): 50, (0, 2): 50},
        },
    )
    assert {name: row.level for name, row in actual.items()} == {
        "clean": 10,
        "risky": 5,
        "too few labels": 0,
    }
    assert actual["clean"].risk_bound == pytest.approx(1 - (0.05 / 3) ** (1 / 300))
    assert actual["clean"].cutoffs.symbols == RULES[0].cutoffs()[9]
    assert actual["too few labels"].cutoffs.symbols is None


def test_calibration_applies_bonferroni_correction_across_strata(spark):
    borderline_counts = {(1, N_LEVELS): 60, (0, 3): 9}
    assert run_calibration(spark, {"a": borderline_counts})["a"].level == 4
    assert (
        run_calibration(spark, {"a": borderline_counts, "b": borderline_counts})[
            "a"
        ].level
        == 0
    )


def test_filter_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels_df = make_labels_df(
        spark, [(8, 1), (8, 1), (9, None), (None, 0), (12, 1), (12, 0), (99, 7)]
    )
    result_df = risk_controlled_filter(odd_docs, labels_df)
    expected = Counter(
        (key, *reference_counts(text), not reference_counts(text)[-1])
        for key, text in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(result_df, "doc_id", *BASE_COUNTS, "base_failed", "kept")
        == expected
    )
    assert risk_controlled_filter(no_docs, labels_df.limit(0)).isEmpty()


def reference_retained_ids(docs, labels):
    """Return the retained document IDs, calibrating each language's level with sequential exact binomial tests."""

    def passes_level(stats, level):
        margins = (
            (stats[rule.statistic] - rule.cutoffs()[level - 1])
            * (rule.strictest - rule.loosest)
            for rule in RULES
        )
        return level == 0 or min(margins) >= 0

    eligible = [
        (key, lang, reference_statistics(text))
        for key, lang, text in docs
        if not reference_counts(text)[-1]
    ]
    strata = {lang for key, lang, _ in eligible if key in labels}
    levels = Counter()
    for stratum in strata:
        bad, good = (
            [
                stats
                for key, lang, stats in eligible
                if (lang, labels.get(key)) == (stratum, n)
            ]
            for n in (0, 1)
        )
        error_counts = [len(bad)]
        for level in range(1, N_LEVELS + 1):
            false_rejects, n = sum(
                not passes_level(stats, level) for stats in good
            ), len(good)
            if sum(
                math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                for k in range(false_rejects + 1)
            ) > 0.05 / len(strata):
                break
            error_counts.append(
                false_rejects + sum(passes_level(stats, level) for stats in bad)
            )
        levels[stratum] = error_counts.index(min(error_counts))
    return {key for key, lang, stats in eligible if passes_level(stats, levels[lang])}


def test_corpus_filter_avoids_python_udfs_and_meets_risk_bound(
    spark, source, corpus, monkeypatch
):
    df_cls, plans = type(spark.range(0)), []
    checkpoint = df_cls.checkpoint
    monkeypatch.setattr(
        df_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    actual = collect_by_key(result_df := queries.quality_rules(spark, source), "doc_id")
    assert not any(
        node in plan
        for plan in [*plans, get_physical_plan(result_df)]
        for node in ("Python", "Arrow", "Pandas")
    )
    assert {key: row[1:7] for key, row in actual.items()} == {
        key: reference_counts(text) for key, text in corpus
    }

    labeled = [
        (actual[key], label)
        for key, label in read_table_rows(source, "labels", "doc_id", "quality")
    ]
    kept_by_label = {
        n: [
            row.kept
            for row, label in labeled
            if label == n and row.level and not row.base_failed
        ]
        for n in (0, 1)
    }
    assert sum(kept_by_label[1]) >= 0.95 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.1 * len(kept_by_label[0])
    docs = read_table_rows(source, "documents", "doc_id", "lang", "text")
    labels = {row.doc_id: n for row, n in labeled}
    assert {key for key, row in actual.items() if row.kept} == reference_retained_ids(
        docs, labels
    )
