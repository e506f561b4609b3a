import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfield.operators.association import (
    variance_inflation_factors,
    linear_correlations,
    rank_correlations,
)
from tallyfield.operators.distribution import (
    value_distribution,
    histogram,
    medians,
    quantile,
)
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.matrices import compute_moments
from tallyfield.operators.ordered import (
    RANGE_ID_COLUMN,
    assign_range_ids,
    forward_asof_join,
    add_running_aggregates,
)
from tallyfield.operators.profiling import (
    profile_columns,
    describe_features,
    fingerprint,
)
from tallyfield.operators.ranking import first_per_key, paginate, top_k_rows
from tallyfield.operators.sampling import (
    sample_distinct,
    sample_with_replacement,
    stratified_split,
)
from tallyfield.operators.series import compute_max_drawdowns, fill_missing_months
from tallyfield.sources.tables import create_local_df
from tests.support import collect_by_key, get_physical_plan


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows with a hot key, a null key, a few rare keys and some null values."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, "a", "b", "c"], weights=[10, 4, 1, 1, 1], k=600)
    return [
        (key, position, rng.choice([None, *range(-9, 9)]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def skewed_frame(spark, skewed):
    return create_local_df(spark, skewed, "key STRING, position INT, value INT")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_reference_loop(skewed, skewed_frame, any_size, keys):
    aggregates = {
        "sum": ("sum", "value"),
        "top": ("max", "value"),
        "low": ("min", "value"),
    }
    actual = collect_by_key(
        add_running_aggregates(
            skewed_frame, keys, ["position"], aggregates, totals={"n": "1"}
        ),
        "position",
    )
    for key, position, _ in skewed:
        group_rows = [row for row in skewed if not keys or row[0] == key]
        window_values = [
            value
            for _, row_position, value in group_rows
            if row_position <= position and value is not None
        ]
        expected = (
            (sum(window_values), max(window_values), min(window_values))
            if window_values
            else (None, None, None)
        )
        assert actual[position][3:] == (*expected, len(group_rows))


def test_hot_key_is_split_across_balanced_ranges(skewed_frame, as_if_large):
    rows = assign_range_ids(skewed_frame, ["key", "position"]).collect()
    assert len({row[RANGE_ID_COLUMN] for row in rows if row.key == "hot"}) >= 4
    assert max(Counter(row[RANGE_ID_COLUMN] for row in rows).values()) < len(rows) / 5


def test_forward_asof_join_matches_next_strictly_greater_value(spark, any_size):
    left_df = create_local_df(
        spark,
        [("a", at) for at in range(12)] + [("a", 5), ("b", 1)],
        "key STRING, at INT",
    )
    right_df = create_local_df(
        spark, [("a", 5), ("a", 5), ("a", 9), ("c", 3)], "key STRING, mark INT"
    )
    matches = collect_by_key(
        forward_asof_join(left_df, right_df, ["key"], "at", "mark"), "key", "at"
    )
    actual = {key: row.mark for key, row in matches.items()}
    assert actual == {
        ("a", at): 5 if at < 5 else 9 if at < 9 else None for at in range(12)
    } | {("b", 1): None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, skewed_frame, any_size, how):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key STRING, code INT"
    )
    assert Counter(
        lookup_join(skewed_frame, lookup_df, ["key"], how).collect()
    ) == Counter(skewed_frame.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_with_duplicate_rows(spark, as_if_large):
    duplicates_df = spark.range(0, 960, numPartitions=24).selectExpr(
        "IF(id >= 0, 'hot', 'cold') AS key"
    )
    joined_df = lookup_join(
        duplicates_df,
        create_local_df(spark, [("hot", 1)], "key STRING, code INT"),
        ["key"],
    )
    rows_per_partition = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert len(rows_per_partition) >= 4 and max(rows_per_partition.values()) < 960 / 3


def test_top_k_limit_is_applied_before_shuffle(skewed_frame):
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_k_rows(skewed_frame, 3, ["position"])
    )
    assert "row_number(), 1, Partial" in get_physical_plan(
        first_per_key(skewed_frame, ["key"], "position")
    )


def test_out_of_range_page_returns_last_page(spark, any_size):
    last_page = sorted(
        paginate(spark.range(23), ["id DESC"], page=9, page_rows=10).collect()
    )
    assert last_page == [(21, 2, 23, 2), (22, 2, 23, 1), (23, 2, 23, 0)]
    assert paginate(spark.range(0), ["id"], page=0, page_rows=10).isEmpty()


def test_quantiles_match_numpy(skewed, skewed_frame, any_size):
    probabilities = [0, 0.05, 0.5, 0.999, 1]
    quantiles = F.expr(f"array({', '.join(map(quantile, probabilities))})")
    for key, actual in (
        value_distribution(skewed_frame, ["key"])
        .groupBy("key")
        .agg(quantiles)
        .collect()
    ):
        values = [
            value
            for row_key, _, value in skewed
            if row_key == key and value is not None
        ]
        assert actual == pytest.approx(np.quantile(values, probabilities))


def test_medians_interpolate_and_respect_weights(spark):
    df = create_local_df(
        spark,
        [(1, None, 1), (2, None, 1), (3, None, 1), (4, None, 9)],
        "a INT, empty INT, n INT",
    )
    assert medians(df, ["a", "empty"]) == {"a": 2.5, "empty": 0}
    assert medians(df, ["a"], weight="n") == {"a": 4}


def test_histograms_match_numpy(spark):
    series = {"on_edges": [step / 10 for step in range(31)], "constant": [2.0, 2.0]}
    rows = [(name, x) for name, values in series.items() for x in values]
    df = create_local_df(spark, rows, "key STRING, value DOUBLE")
    actual = collect_by_key(histogram(df, ["key"], 30), "key", "bin")
    for name, values in series.items():
        counts, edges = np.histogram(values, 30)
        assert [actual[name, index].n_rows for index in range(30)] == counts.tolist()
        assert [actual[name, index].lower_edge for index in range(30)] == edges[
            :-1
        ].tolist()


@pytest.fixture(scope="module")
def measurements():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 300))
    tiny = 1e-20 * (a + rng.exponential(size=300))
    return pd.DataFrame(
        {"a": a, "far": 1e9 + b, "flag": (a + b > 0) * 1.0, "flat": 0.1, "tiny": tiny}
    )


def test_moments_are_numerically_stable_with_large_offsets(spark, measurements):
    moments = compute_moments(
        spark.createDataFrame(measurements).repartition(7), list(measurements)
    )
    assert moments.varies.tolist() == [True, True, True, False, True]
    np.testing.assert_allclose(
        moments.scale[moments.varies],
        measurements.std(ddof=0)[moments.varies],
        rtol=1e-6,
    )


@pytest.mark.parametrize(
    ("method", "operator"),
    [("pearson", linear_correlations), ("spearman", rank_correlations)],
)
def test_correlations_match_pandas(spark, measurements, as_if_large, method, operator):
    expected = measurements.corr(method)
    for a, b, n_rows, actual in operator(
        spark.createDataFrame(measurements), list(measurements)
    ).collect():
        assert n_rows == 300
        assert actual == (
            None if "flat" in (a, b) else pytest.approx(expected[a][b], abs=1e-6)
        )


def test_vif_matches_least_squares_with_collinear_columns(spark, measurements):
    pdf = measurements.assign(twice=2 * measurements.a + 1)
    actual = collect_by_key(
        variance_inflation_factors(spark.createDataFrame(pdf), list(pdf)), "feature"
    )
    assert actual["a"][1:] == actual["twice"][1:] == (None, "infinite")
    assert actual["flat"][1:] == (1, "low")
    design = np.column_stack([np.ones(300), pdf.a, pdf.far - 1e9, pdf.tiny * 1e20])
    residuals = pdf.flag - design @ np.linalg.lstsq(design, pdf.flag)[0]
    assert actual["flag"].vif == pytest.approx(
        pdf.flag.var() / residuals.var(), rel=1e-6
    )


def test_describe_features_handles_constant_and_null_columns(spark):
    df = create_local_df(
        spark,
        [(1, 7, None, 4), (2, 7, None, None), (9, 7, None, None)],
        "a INT, b INT, c INT, d INT",
    )
    actual = collect_by_key(describe_features(df, list("abcd")), "feature")
    assert actual["a"].skew == round(pd.Series([1, 2, 9]).skew(), 3)
    assert (actual["b"].skew, actual["b"].deviation) == (0, 0)
    assert actual["c"][1:] == (0, 0, 100, *[None] * 8, False)
    assert (actual["d"].p95, actual["d"].deviation, actual["d"].skew) == (4, None, None)


def test_sample_distinct_ignores_row_order_and_duplicates(spark):
    df = spark.range(4000)
    sample = sorted(sample_distinct(df, ["id"], 400).collect())
    duplicates_df = df.selectExpr("explode(array_repeat(id, 9)) AS id").repartition(5)
    assert sorted(sample_distinct(duplicates_df, ["id"], 400).collect()) == sample
    assert len(set(sample)) == 400
    assert all(
        70 < count < 130 for count in Counter(row.id // 1000 for row in sample).values()
    )
    assert sample_distinct(duplicates_df, ["id"], 5000).count() == 4000


def test_sample_with_replacement(spark):
    sample = sample_with_replacement(spark.range(4), ["id"], "id", 400)
    assert sample == sample_with_replacement(
        spark.range(4).repartition(3), ["id"], "id", 400
    )
    assert all(70 < sample.count(value) < 130 for value in range(4))
    assert sample_with_replacement(spark.range(0), ["id"], "id", 5) == []


def test_stratified_split_preserves_proportions_regardless_of_partitioning(
    spark, any_size
):
    df = spark.range(206).selectExpr("id", "int(id % 9 = 0) AS label")
    split_rows = sorted(stratified_split(df, ["id"], "label").collect())
    assert split_rows == sorted(
        stratified_split(df.repartition(3), ["id"], "label").collect()
    )
    for label in (0, 1):
        fold_sizes = Counter(row.fold for row in split_rows if row.label == label)
        assert abs(fold_sizes[None] - 0.2 * fold_sizes.total()) < 1
        assert np.ptp([fold_sizes[fold] for fold in range(5)]) <= 1
    assert all((row.split == "test") == (row.fold is None) for row in split_rows)


def test_fingerprint_distinguishes_tables_and_ignores_row_order(spark):
    def compute_digest(*rows):
        return (
            fingerprint(create_local_df(spark, rows, "a STRING, b STRING"))
            .first()
            .digest
        )

    row1, row2 = ("ab", "c"), ("x", None)
    tables = [
        [],
        [row1],
        [row1, row1],
        [row1, row2],
        [row2],
        [("a", "bc")],
        [("x", "")],
        [(None, "x")],
        [("X", None)],
    ]
    assert len({compute_digest(*table) for table in tables}) == len(tables)
    assert compute_digest(row1, row2) == compute_digest(row2, row1)


def test_column_profile(spark):
    rows = [
        ("b", 0.0, None),
        ("a", -0.0, None),
        ("", math.nan, None),
        ("b", math.nan, None),
        ("a", None, None),
    ]
    df = create_local_df(spark, rows, "text STRING, number DOUBLE, nothing STRING")
    actual = collect_by_key(profile_columns(df), "column_name")
    assert actual["text"][2:] == (5, 0, 3, 0, 60, "a", 2)
    assert actual["number"][2:] == (5, 1, 2, 20, 40, None, 2)
    assert actual["nothing"][2:] == (5, 5, 0, 100, 0, None, 0)
    assert profile_columns(df.limit(0)).first()[2:] == (0, 0, 0, 0, 0, None, 0)


def test_max_drawdown_selects_earliest_largest_absolute_decline(spark, any_size):
    series = {"mixed": [10, 2, 100, 60, 80], "rising": [1, 2, 3], "twice": [5, 1, 5, 1]}
    rows = [
        (name, at, float(x))
        for name, values in series.items()
        for at, x in enumerate(values)
    ]
    df = create_local_df(spark, rows, "name STRING, at INT, x DOUBLE")
    actual = collect_by_key(compute_max_drawdowns(df, ["name"], ["at"], ["x"]), "name")
    assert actual["mixed"].x == (3, 100, 60, 80, -0.4, 0.5)
    assert actual["rising"].x == (0, 1, 1, 3, 0, 0)
    assert actual["twice"].x.valley_position == 1


def test_missing_months_are_zero_filled(spark):
    monthly_df = create_local_df(
        spark, [(2020 * 12 + 10, 4), (2021 * 12, 1)], "month INT, n INT"
    )
    assert sorted(fill_missing_months(monthly_df, ["n"]).collect()) == [
        ("2020-11", 4),
        ("2020-12", 0),
        ("2021-01", 1),
    ]
    assert fill_missing_months(monthly_df.limit(0), ["n"]).isEmpty()
