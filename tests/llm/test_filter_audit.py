import re
from collections import Counter
from itertools import permutations

import pytest

from tallyfield.llm.duckdb_sql import FILTER_INTERACTIONS
from tallyfield.llm.filter_audit import PackedCounters, audit_documents, audit_filters
from tallyfield.llm.queries import filter_interactions
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_tables_equal, collect_by_key, run_sql

DOCS = "doc_id BIGINT, text STRING, source STRING"
LABELS = "doc_id BIGINT, quality INT, toxic INT"
COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)


def get_failed_filters(doc_id, text, rows):
    text, tokens = text or "", words(text)
    failures = {
        "A": len(tokens) < 50,
        "B": 100 * len(set(tokens)) < 65 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {name for name, failed in failures.items() if failed}


def reference_audit(rows, labels):
    """Compute the expected audit by applying the filters to a list of documents in every possible order."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [
        (part or "", doc_id, get_failed_filters(doc_id, text, rows))
        for doc_id, text, part in rows
    ]
    step_counts = {}
    shapley_totals = Counter()
    for part in {part for part, _, _ in evaluated}:
        docs = [
            (doc_id, failed)
            for doc_part, doc_id, failed in evaluated
            if doc_part == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                failing = [failed for _, failed in docs if name in failed]
                removed_per_label = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                unique_fails = failing.count({name})
                step_counts[part, order, step] = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    unique_fails,
                    *removed_per_label,
                )
                shapley_totals[part, name] += len(removed)
    return {
        (part, order, step): (*counts, shapley_totals[part, order[step - 1]])
        for (part, order, step), counts in step_counts.items()
    }


def test_corpus_audit_matches_reference_sql(spark, source):
    assert_tables_equal(
        filter_interactions(spark, source).toArrow(),
        run_sql(FILTER_INTERACTIONS, source),
    )


def test_edge_case_rows_match_reference_audit(spark, any_size):
    boundary_cases = [
        (30, " ".join(f"w{i}" for i in range(49))),
        (31, " ".join(f"w{i % 65}" for i in range(100))),
        (32, " ".join(f"w{i % 64}" for i in range(100))),
        (33, "É" * 19 + "A"),
        (34, "🙂" * 18 + "A"),
    ]
    texts = [
        *EDGE_CASE_ROWS,
        *boundary_cases,
        (40, generate_text(8, 60)),
        (41, generate_text(1, 900) * 400),
        (42, "x" * 3_000_000 + "|"),
    ]
    rows = [
        (doc_id, text, (None, "", "web", "Web")[i % 4])
        for i, (doc_id, text) in enumerate(texts)
    ]
    labels = [
        (4, 1, 0),
        (4, 0, 1),
        (8, 1, None),
        (11, None, 1),
        (40, 1, 1),
        (40, 1, 1),
        (99, 1, 1),
        (None, 1, 1),
    ]
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCS)).selectExpr(
        "*", "0 AS part", "0 AS failed"
    )
    audit = audit_documents(
        docs,
        create_local_df(spark, labels, LABELS).selectExpr(
            "*", "'x' AS text", "9 AS marks"
        ),
    )
    actual = collect_by_key(audit, "part", "filter_order", "step")
    assert {
        key: tuple(row[name] for name in COUNT_COLUMNS) for key, row in actual.items()
    } == reference_audit(rows, labels)


def test_empty_input_returns_empty_audit(spark):
    assert audit_documents(
        create_local_df(spark, [], DOCS), create_local_df(spark, [], LABELS)
    ).isEmpty()


def test_packed_counters_do_not_overflow_at_max_row_count():
    counters = PackedCounters(5, 2)
    counts = {0b11_00001: 2**62, 0b01_00011: 2**62 - 6, 0b00_00000: 5}
    expected = sum(
        counters.unpack(counters.of(mask)).astype(object) * n_rows
        for mask, n_rows in counts.items()
    )
    assert counters.unpack(counters.total(counts.items())).tolist() == expected.tolist()
    assert expected.max() == 2**63 - 1 and expected.shape == (6, 120, 5)


def test_audit_filters_accepts_arbitrary_conditions(spark):
    failures = {"even": "id % 2 = 0", "low": "nullif(id, 1) < 4"}
    actual = (
        audit_filters(spark.range(10), failures, "NULL", {"threes": "id % 3 = 0"})
        .drop("part")
        .collect()
    )
    assert sorted(actual) == [
        ("evenlow", 1, 5, 5, 0, 3, 2, 8, "even"),
        ("evenlow", 2, 4, 1, 2, 1, 1, 4, "low"),
        ("loweven", 1, 7, 3, 0, 1, 2, 4, "low"),
        ("loweven", 2, 4, 3, 2, 3, 1, 8, "even"),
    ]
    with pytest.raises(ValueError, match="filters"):
        audit_filters(spark.range(10), {}, "NULL")
