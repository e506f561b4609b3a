from pyspark.sql import DataFrameWriter

from tallyfield.functions.text import pack_hex
from tallyfield.sources.segments import SegmentStore
from tallyfield.sources.tables import create_local_df
from tests.support import get_physical_plan
from tests.test_segments import LOG_LAYOUT, add, collect_block_numbers


def test_compaction_shuffles_new_loads_once_and_skips_shuffle_for_segments(
    spark, tmp_path, monkeypatch
):
    store = SegmentStore(spark, str(tmp_path), {"log": LOG_LAYOUT}, 10)
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path, **options):
        if "/segments-" in path:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    add(store, [1, 2, 2, 11], [2, 12])
    store.compact()
    add(store, [2, 3, 3, 21])
    store.compact()
    assert collect_block_numbers(store.read("log")) == [1, 2, 3, 11, 12, 21]
    assert plans[0].count("Exchange") == 1
    assert plans[1].index("Union") < plans[1].index("Exchange")


def test_pack_hex_halves_hash_size_without_collisions(spark):
    texts = [
        "0x" + "ab" * 32,
        "0xab",
        "0xAB",
        "0Xab",
        "0x0a",
        "0xa",
        "0x",
        "0xab\n",
        "ab",
        "",
        "\x00",
        "é",
    ]
    df = create_local_df(spark, [(text,) for text in [*texts, None]], "text STRING")
    packed = dict(df.selectExpr("text", pack_hex("text")).collect())
    assert packed.pop(None) is None and len(packed[texts[0]]) == 33
    assert len(set(map(bytes, packed.values()))) == len(texts)
