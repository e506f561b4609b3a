from collections import Counter

import pytest

from tallyfield.llm.merkle import MerkleManifest, TreeLayout
from tallyfield.llm.queries import verified_manifest
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    hex_digest,
    reference_root_from_proof,
    plain_leaf,
    reference_manifest,
    collect_row_counts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"

# Covers full trees, full trees plus one leaf, and single leaves. The last two names sort differently in UTF-16.
SOURCE_SIZES = {
    None: 4,
    "": 1,
    "-": 3,
    "a": 9,
    "B": 10,
    "hot": 31,
    "z": 2,
    "é": 1,
    "￮": 27,
    "🙂": 1,
}
ROWS = [
    (
        7 * row_index - 50 + 1000 * source_index,
        source,
        "en",
        row_index,
        f"text {row_index}",
    )
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for row_index in reversed(range(size))
]


def table(spark, rows):
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMA)).selectExpr(
        "*", "0 AS leaf", "0 AS tree"
    )


def collect_proofs(df):
    rows = df.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return Counter((*row[:4], tuple(map(tuple, row.proof))) for row in rows)


@pytest.fixture(scope="module")
def deep(spark, tmp_path_factory):
    """Build a manifest in three rounds within the largest source and three across sources.

    Each round has an incomplete last subtree.
    """
    layout = TreeLayout(fanout=3, partition_levels=1)
    return MerkleManifest.build(
        table(spark, ROWS), str(tmp_path_factory.mktemp("manifest")), layout
    )


def test_distributed_proofs_match_reference_tree(spark, deep):
    expected = reference_manifest(ROWS, fanout=3)
    reopened = MerkleManifest(spark, deep.folder)
    assert (
        collect_proofs(reopened.proofs()) == Counter(expected)
        and reopened.root == expected[0][3]
    )
    assert collect_proofs(reopened.proofs([-50, 5160, 1])) == Counter(
        row for row in expected if row[0] in (-50, 5160)
    )


def test_detects_changed_missing_and_added_rows(spark, deep):
    changed = [
        (*ROWS[0][:4], "TEXT"),
        (*ROWS[1][:2], None, *ROWS[1][3:]),
        (ROWS[2][0], "a", *ROWS[2][2:]),
    ]
    added = (123_456, "a", "en", 0, "")
    modified_df = table(spark, [*changed, *ROWS[4:], added, ROWS[9]])
    actual = collect_by_key(deep.verify(modified_df), "doc_id")
    assert {key for key, row in actual.items() if not row.verified} == {
        row[0] for row in ROWS[:4]
    }
    for row in changed:
        assert (
            actual[row[0]].folded_root
            == reference_root_from_proof(plain_leaf(row), actual[row[0]].proof)
            != deep.root
        )
    assert (
        actual[ROWS[3][0]].folded_root is None
        and actual[ROWS[4][0]].folded_root == deep.root
    )
    assert collect_row_counts(deep.unlisted(modified_df), "leaf") == Counter(
        (plain_leaf(row),) for row in [*changed, added]
    )


def test_manifest_diff_reports_changed_removed_and_added_rows(spark, deep, tmp_path):
    edited = (*ROWS[0][:4], None)
    moved = (ROWS[1][0], "new", *ROWS[1][2:])
    rows = [edited, moved, *ROWS[3:], ROWS[3], *[(None, "a", None, None, "")] * 2]
    updated = MerkleManifest.build(table(spark, rows), f"{tmp_path}/newer")
    keys = [*(row[0] for row in ROWS[:4]), None]
    expected = [
        ("changed", 1, 1),
        ("changed", 1, 1),
        ("removed", 1, 0),
        ("added", 0, 1),
        ("added", 0, 2),
    ]
    assert collect_row_counts(deep.changes(updated)) == Counter(
        (key, *change) for key, change in zip(keys, expected)
    )
    assert deep.changes(deep).isEmpty()

    # Both manifests use the same layout, so the diff skips all but two sources.
    truncated = MerkleManifest.build(table(spark, rows[2:]), f"{tmp_path}/shorter")
    assert collect_row_counts(updated.changes(truncated)) == Counter(
        (key, "removed", 1, 0) for key in keys[:2]
    )
    incompatible = MerkleManifest.build(
        table(spark, []), f"{tmp_path}/other", TreeLayout(fields=("doc_id", "text"))
    )
    with pytest.raises(ValueError, match="same fields"):
        deep.changes(incompatible)


def test_every_edge_case_row_has_a_verified_leaf(spark, tmp_path, as_if_large):
    texts = [
        *EDGE_CASE_ROWS,
        (8, "the same id"),
        (20, "x" * 3_000_000),
        (21, "é " * 1_000_000),
        *[(22, "flood")] * 50,
    ]
    rows = [
        (key, None if key in (4, 5) else "web", None, key, text) for key, text in texts
    ]
    manifest = MerkleManifest.build(
        table(spark, rows), str(tmp_path), TreeLayout(fanout=4, partition_levels=2)
    )
    result_df = manifest.verify(table(spark, rows[::-1]))
    assert collect_proofs(result_df.where("verified")) == Counter(
        reference_manifest(rows, fanout=4)
    )


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_empty_table_has_no_root_and_single_leaf_is_root(spark, tmp_path, rows):
    manifest = MerkleManifest.build(table(spark, rows), str(tmp_path))
    assert manifest.root == next(map(plain_leaf, rows), None)
    assert manifest.verify(table(spark, rows)).select(
        "proof", "verified"
    ).collect() == [([], True)] * len(rows)
    with pytest.raises(FileExistsError):
        MerkleManifest.build(table(spark, rows), str(tmp_path))


def test_corpus_verifies_against_its_own_manifest(spark, source):
    expected = reference_manifest(
        read_table_rows(source, "documents", *TreeLayout.fields)
    )
    assert collect_row_counts(verified_manifest(spark, source)) == Counter(
        (*fields, root, hex_digest(*map("".join, proof)), root, True)
        for *fields, root, proof in expected
    )
