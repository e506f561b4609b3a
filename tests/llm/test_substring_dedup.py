import random
from collections import Counter
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from tallyfield.llm import queries, substring_dedup
from tallyfield.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_substring_dedup,
    collect_row_counts,
    words,
)
from tests.support import collect_by_key, get_physical_plan


def assert_matches_reference(df, rows, window=13):
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, *words(row.text))
        for row in df.collect()
    )
    assert actual == Counter(
        (key, n, n - len(retained), *retained)
        for key, n, retained in reference_substring_dedup(rows, window)
    )


def test_removes_passages_only_from_later_documents_and_preserves_whitespace(spark):
    rows = [
        (1, " a b c  a b c "),
        (2, "x\n\ny a\tb c z\nw"),
        (3, "b c z"),
        (4, "A b c"),
    ]
    actual = collect_by_key(
        remove_repeated_passages(documents(spark, rows), window=3), "doc_id"
    )
    assert [actual[key].text for key in (1, 2, 3, 4)] == [
        " a b c  a b c ",
        "x\n\ny z\nw",
        "",
        "A b c",
    ]
    assert [actual[key].removed for key in (1, 2, 3)] == [[], [(2, 5)], [(0, 3)]]
    assert actual[2].others.block == "clash"


@pytest.mark.parametrize("cells_per_byte", [1e-9, 0.05, 3])
def test_result_is_independent_of_sketch_width(spark, cells_per_byte):
    rng = random.Random(4)
    rows = [
        (key, " ".join(rng.choices("abcdef", k=rng.randrange(40))))
        for key in range(200)
    ]
    assert_matches_reference(
        remove_repeated_passages(documents(spark, rows), 5, 500, cells_per_byte),
        rows,
        5,
    )


@pytest.mark.parametrize("max_fanout", [3, 6])
def test_multi_hop_shuffle_matches_reference(spark, max_fanout):
    rng = random.Random(6)
    rows = [
        (key, " ".join(rng.choices(["a", "b", "ñ", "dd", "語"], k=rng.randrange(40))))
        for key in range(200)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), 5, 1000, max_fanout=max_fanout
    )
    assert_matches_reference(result_df, rows, 5)
    assert get_physical_plan(result_df).count("FlatMapGroupsInArrow") >= 8


@pytest.mark.parametrize(
    ("n_rows", "note_bytes"), [(2_000, 0), (40_000, 0), (2_000, 2_000)]
)
def test_block_size_is_stable_across_row_counts_and_widths(
    spark, monkeypatch, n_rows, note_bytes
):
    block_counts = []
    make_router = substring_dedup.Post.among
    monkeypatch.setattr(
        substring_dedup,
        "Post",
        SimpleNamespace(among=lambda n, _: block_counts.append(n) or make_router(n)),
    )
    docs_df = spark.range(n_rows).selectExpr(
        "id AS doc_id", "repeat('w ', 100) AS text", f"space({note_bytes}) AS note"
    )
    remove_repeated_passages(docs_df, block_bytes=20_000)
    assert 16_000 < n_rows * (200 + note_bytes) / block_counts[0] <= 20_000


@pytest.mark.parametrize(("window", "seed"), [(1, 0), (3, 1), (8, 2)])
def test_handles_duplicate_null_and_extreme_ids(spark, window, seed):
    rng = random.Random(seed)
    keys = [None, -(2**63), -1, 0, 7, 2**63 - 2]
    rows = [
        (rng.choice(keys), " ".join(rng.choices("abc", k=rng.randrange(30))))
        for _ in range(150)
    ]
    assert_matches_reference(
        remove_repeated_passages(documents(spark, rows), window, 300, seed=seed),
        rows,
        window,
    )


@pytest.mark.parametrize(
    ("texts", "place"),
    [(["a b c d"], "within block"), (["a b c", "a b d"], "between blocks")],
)
def test_fingerprint_collision_fails_the_job(spark, monkeypatch, texts, place):
    monkeypatch.setattr(
        substring_dedup, "xxh3_128_digest", lambda word, seed: bytes(16)
    )
    with pytest.raises(PythonException, match=f"FingerprintCollisionError: {place}"):
        remove_repeated_passages(
            documents(spark, enumerate(texts)), window=3, block_bytes=1
        ).collect()


def test_fingerprints_differing_only_in_low_bits_are_grouped_separately():
    rng = np.random.default_rng(5)
    high, low = rng.choice(
        np.array([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1], np.uint64), (2, 300)
    )
    for second_half in (high, low):
        pairs = list(zip(high.tolist(), second_half.tolist()))
        order, _, groups = substring_dedup._group_fingerprints(high, second_half)
        assert order.tolist() == sorted(range(300), key=pairs.__getitem__)
        assert groups.tolist() == [sorted(set(pairs)).index(pair) for pair in pairs]


def test_edge_case_rows_match_reference(odd_docs, no_docs):
    assert_matches_reference(remove_repeated_passages(odd_docs), EDGE_CASE_ROWS)
    assert_matches_reference(
        remove_repeated_passages(odd_docs.where("doc_id BETWEEN 1 AND 4")),
        EDGE_CASE_ROWS[:4],
    )
    assert remove_repeated_passages(no_docs).isEmpty()


def test_corpus_matches_reference_and_reuses_shuffle_exchange(spark, source, corpus):
    result_df = queries.repeated_passages(spark, source)
    assert collect_row_counts(result_df) == Counter(
        (key, n, n - len(retained), sha256(" ".join(retained).encode()).hexdigest())
        for key, n, retained in reference_substring_dedup(corpus)
    )
    assert get_physical_plan(result_df).count("ReusedExchange") >= 3
