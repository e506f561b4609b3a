import pytest

from tallyfield.operators import repeats
from tallyfield.sources import segments
from tallyfield.sources.segments import SegmentStore, TableLayout
from tallyfield.sources.tables import create_local_df

SCHEMA = "block BIGINT, item INT, note STRING"


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS])
def test_duplicate_and_existing_keys_are_candidates_for_any_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    duplicates = [
        (block, item, note)
        for block, item in [(1, 0), (None, 0), (2, None)]
        for note in "ab"
    ]
    rows = [*duplicates, *((block, 1, "c") for block in range(300))]
    existing_keys_df = create_local_df(
        spark, [(block, 1) for block in range(20)], "block BIGINT, item INT"
    )
    split_dfs = repeats.split_duplicate_candidates(
        create_local_df(spark, rows, SCHEMA), existing_keys_df
    )
    unique, candidates = (list(map(tuple, df.collect())) for df in split_dfs)
    assert sorted(unique + candidates, key=repr) == sorted(rows, key=repr)
    assert set(candidates) >= set(rows[:26]) and (len(candidates) > 26) == (words == 1)


def test_incremental_append_shuffles_only_duplicate_candidates(
    spark, tmp_path, monkeypatch
):
    deduplicate = segments.first_per_key
    shuffled_counts = []
    monkeypatch.setattr(
        segments,
        "first_per_key",
        lambda *args: shuffled_counts.append(args[0].count()) or deduplicate(*args),
    )
    store = SegmentStore(
        spark,
        str(tmp_path),
        {"log": TableLayout(SCHEMA, ("block", "item"), "block")},
        10,
    )
    for blocks in ([*range(50), 3, 3], range(48, 90)):
        store.append(
            [
                (
                    "log",
                    create_local_df(
                        spark, [(block, 0, "a") for block in blocks], SCHEMA
                    ),
                )
            ],
            only_new=True,
        )
    assert shuffled_counts == [3, 2]
    assert sorted(row.block for row in store.read("log").collect()) == list(range(90))
