from tallyfield.operators.profiling import profile_columns
from tallyfield.sources.tables import create_local_df
from tests.support import collect_by_key, get_physical_plan


def test_hex_hashes_are_aggregated_as_binary_and_reported_as_strings(spark):
    rows = [
        ("0xab", "0xab"),
        ("0xAB", "0xab"),
        ("0x0a", "0x0a"),
        ("0xa", "z"),
        ("", "z"),
        (None, "0xAB"),
    ]
    profile_df = profile_columns(
        create_local_df(spark, rows, "single STRING, tied STRING")
    )
    assert (
        "hashpartitioning(position" in (plan := get_physical_plan(profile_df))
        and "unhex" in plan
    )
    actual = collect_by_key(
        profile_df.select(
            "column_name", "n_null", "n_distinct", "top_value", "top_count"
        ),
        "column_name",
    )
    assert (actual["single"][1:], actual["tied"][1:]) == (
        (1, 5, "", 1),
        (0, 4, "0xab", 2),
    )
