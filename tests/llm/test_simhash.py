import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyfield.llm import gray_index, queries
from tallyfield.llm.components import connected_components
from tallyfield.llm.gray_index import GrayIndex, gray_rank
from tallyfield.llm.simhash import find_near_duplicate_groups, find_spanning_edges
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    reference_components,
    reference_fingerprint,
    collect_row_counts,
)


def make_clustered_codes(seed, n_codes):
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(codes) < n_codes:
        codes.append(
            rng.choice(codes)
            ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list(dict.fromkeys(codes))


def reference_groups(rows):
    fingerprints = [(key, reference_fingerprint(text)) for key, text in rows]
    components = reference_components(code for _, code in fingerprints)
    doc_ids = defaultdict(set)
    for key, code in fingerprints:
        doc_ids[components[code]] |= {key} - {None}
    return Counter(
        (key, code, min(doc_ids[components[code]], default=None))
        for key, code in fingerprints
    )


def test_adjacent_gray_codes_differ_by_one_bit():
    sorted_codes = np.argsort(gray_rank(np.arange(256, dtype=np.uint64))).tolist()
    assert all((a ^ b).bit_count() == 1 for a, b in pairwise(sorted_codes))


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_index_finds_exactly_the_pairs_within_hamming_distance_per_bucket(
    max_distance, monkeypatch
):
    monkeypatch.setattr(gray_index, "SEARCH_BATCH", 100)
    codes = make_clustered_codes(1, 500)
    index = GrayIndex(
        np.array([code & 1 for code in codes]), np.array(codes, np.uint64)
    )
    actual = (
        pair
        for batch in index.close_pairs(max_distance)
        for pair in index.codes[np.stack(batch, 1)].tolist()
    )
    expected = (
        (a, b)
        for a, b in combinations(codes, 2)
        if (a ^ b).bit_count() <= max_distance and a & 1 == b & 1
    )
    assert Counter(map(frozenset, actual)) == Counter(map(frozenset, expected))


def test_common_bits_are_stored_once_at_root():
    index = GrayIndex(np.zeros(16), np.arange(0xA0, 0xB0, dtype=np.uint64))
    assert [set(level.mask.tolist()) for level in index.levels] == [
        {2**64 - 16},
        {0b1100},
        {0b0011},
    ]


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    codes = make_clustered_codes(2, 400)
    signed_df = create_local_df(
        spark, [(code - 2**64 * (code >> 63),) for code in codes], "fingerprint BIGINT"
    )
    groups = defaultdict(set)
    for node, root in connected_components(
        find_spanning_edges(signed_df, cell_rows=16)
    ).collect():
        groups[root] |= {node % 2**64, root % 2**64}
    expected = {
        group for group in reference_components(codes).values() if len(group) > 1
    }
    assert set(map(frozenset, groups.values())) == expected


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges_df = create_local_df(
        spark,
        [*pairwise(chain), (200, 201), (201, 200), (300, 300), (None, 1)],
        "a INT, b INT",
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | {201: 200}


def test_edge_case_rows_match_reference(odd_docs, no_docs, any_size):
    actual = find_near_duplicate_groups(odd_docs).collect()
    assert Counter(
        (key, code % 2**64, component) for key, code, component in actual
    ) == reference_groups(EDGE_CASE_ROWS)
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_corpus_groups_match_all_pairs_reference(spark, source, corpus):
    expected = Counter(
        (key, f"{code:016x}", component)
        for key, code, component in reference_groups(corpus)
    )
    assert collect_row_counts(queries.simhash_groups(spark, source)) == expected
