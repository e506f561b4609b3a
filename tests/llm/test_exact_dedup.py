from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from tallyfield.llm import cuckoo, duckdb_sql, exact_dedup, queries
from tallyfield.llm.cuckoo import CuckooFilter
from tallyfield.llm.exact_dedup import (
    BucketState,
    DigestCollisionError,
    DigestIndex,
    collapse_copies,
    find_exact_duplicates,
    compute_text_digests,
)
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, documents, collect_row_counts
from tests.support import assert_tables_equal, get_physical_plan, run_sql

DIGESTS = [sha256(b"%d" % number).digest() for number in range(20_000)]


def make_digest_record(doc_id, content=b""):
    return {
        "digest": DIGESTS[doc_id],
        "content": content or b"%d" % doc_id,
        "keep_id": doc_id,
        "group_size": 1,
    }


def test_cuckoo_filter_has_no_false_negatives_few_false_positives_and_supports_removal():
    members = DIGESTS[:3_600]
    non_members = DIGESTS[3_600:]
    cuckoo_filter = CuckooFilter.from_bytes(bytes(CuckooFilter.holding(members)))
    assert len(cuckoo_filter.slots) == 4_096
    assert (
        all(digest in cuckoo_filter for digest in members)
        and sum(digest in cuckoo_filter for digest in non_members) < 10
    )
    for digest in members[::2]:
        cuckoo_filter.remove(digest)
    assert (
        all(digest in cuckoo_filter for digest in members[1::2])
        and sum(digest in cuckoo_filter for digest in members[::2]) < 3
    )


def test_false_positives_and_overflow_do_not_merge_or_drop_entries(monkeypatch):
    monkeypatch.setattr(cuckoo, "MAX_TAG", 15)
    bucket = BucketState([])
    for doc_id in [*range(500), *range(500)]:
        bucket.insert(make_digest_record(doc_id))
    assert sum(digest in bucket.filter for digest in DIGESTS[500:1_000]) > 20
    for doc_id in range(500, 1_000):
        bucket.delete(make_digest_record(doc_id))
    assert [entry["group_size"] for entry in bucket.entries.values()] == [2] * 500
    assert all(digest in bucket.filter for digest in bucket.entries)


def test_same_digest_with_different_content_raises_collision_error():
    bucket = BucketState([])
    bucket.insert(make_digest_record(1))
    with pytest.raises(DigestCollisionError):
        bucket.insert(make_digest_record(1, b"a collision made up for the test"))


def test_duplicates_within_partition_collapse_to_one_row():
    texts = pa.table(
        {
            "doc_id": range(900),
            "text": [str(doc_id) if doc_id % 3 else "Flood" for doc_id in range(900)],
        }
    )
    rows = pa.Table.from_batches(collapse_copies(texts.to_batches(100))).to_pylist()
    assert len(rows) == 601
    assert [
        (row["keep_id"], row["group_size"])
        for row in rows
        if row["content"] == b"flood"
    ] == [(897, 300)]


def test_persisted_index_supports_insert_and_delete(spark, tmp_path):
    def make_batch(numbers, id_offset=0):
        return documents(
            spark, [(number + id_offset, f"Text {number}") for number in numbers]
        )

    initial_index = DigestIndex.empty(spark).insert(
        make_batch(range(900)), f"{tmp_path}/1"
    )
    after_delete = DigestIndex.load(spark, f"{tmp_path}/1").delete(
        compute_text_digests(make_batch([0, 1, 5_000]))
    )
    assert collect_row_counts(
        after_delete.known(make_batch([0, 2, 2, 3, 5_000])), "keep_id"
    ) == Counter([(2,), (3,)])
    duplicates_df = find_exact_duplicates(
        make_batch([0, 2], id_offset=-10), after_delete
    )
    assert collect_row_counts(duplicates_df.drop("digest")) == Counter(
        [(-10, -10, 1, True), (-8, 2, 2, False)]
    )

    after_insert = after_delete.insert(
        make_batch(range(800, 1_000), id_offset=1_000), bucket_bytes=10_000
    )
    assert after_insert.n_buckets > initial_index.n_buckets
    assert collect_row_counts(after_insert.entries, "group_size") == {
        (1,): 898,
        (2,): 100,
    }
    assert initial_index.entries.count() == 900
    with pytest.raises(FileExistsError):
        initial_index.insert(make_batch([1]), f"{tmp_path}/1")


def test_updates_write_only_deltas_and_overflow_and_compaction_preserve_entries(
    spark, monkeypatch
):
    def make_batch(numbers):
        return documents(spark, [(number, f"Text {number}") for number in numbers])

    def get_last_layer_counts(index):
        layer = spark.read.parquet(index.layers[-1])
        return layer.selectExpr(
            "count(filter)", "count(digest)", "count(content)"
        ).first()

    monkeypatch.setattr(exact_dedup, "MAX_LAYERS", 4)
    monkeypatch.setattr(exact_dedup, "PROBES_PER_TASK", 50)
    after_delete = (
        DigestIndex(spark, 2)
        .insert(make_batch(range(40)))
        .delete(compute_text_digests(make_batch([7])))
    )
    assert get_last_layer_counts(after_delete) == (1, 1, 0)
    assert "Scan parquet" not in get_physical_plan(
        after_delete._hit_entries(compute_text_digests(make_batch([7, 999])))
    )
    resized = after_delete.insert(make_batch(range(38, 400)))
    assert get_last_layer_counts(resized) == (2, 0, 0)
    assert collect_row_counts(resized.known(make_batch(range(500))), "group_size") == {
        (1,): 397,
        (2,): 2,
    }
    compacted = resized.insert(make_batch([7, 8]))
    assert len(compacted.layers) == 1 and get_last_layer_counts(compacted) == (
        2,
        400,
        400,
    )


def test_edge_case_rows(odd_docs, no_docs, any_size):
    ids_by_text = defaultdict(list)
    for doc_id, text in EDGE_CASE_ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    max_ids = {
        text: max(set(doc_ids) - {None}) for text, doc_ids in ids_by_text.items()
    }
    assert collect_row_counts(find_exact_duplicates(odd_docs)) == Counter(
        (
            doc_id,
            max_ids[text],
            len(doc_ids),
            doc_id == max_ids[text],
            sha256(text.encode()).digest(),
        )
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    )
    assert find_exact_duplicates(no_docs).isEmpty()


def test_corpus_duplicate_groups_match_reference_sql(spark, source):
    actual = queries.exact_duplicate_groups(spark, source).toArrow()
    assert_tables_equal(actual, run_sql(duckdb_sql.EXACT_DUPLICATE_GROUPS, source))
