import json
import math
import os
import random
from collections import Counter
from datetime import UTC, datetime
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tallyfield.ledger import duckdb_sql, queries
from tallyfield.ledger.collapse_models import NO_FOLD
from tallyfield.ledger.dataset import labelled_pools
from tallyfield.ledger.first_day import compute_early_token_state
from tallyfield.ledger.tables import BASE_COIN, DEAD_ADDRESS, ZERO_ADDRESS, Ledger
from tallyfield.sources.csv_files import write_csv
from tallyfield.sources.tables import create_local_df
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    get_data_folder,
    make_raw_table,
    reference_roc_auc,
    run_sql,
)


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    """Write a synthetic ledger with duplicate rows and many pools sharing one token, and return its path."""
    rng = random.Random(10)
    ledger_dir = tmp_path_factory.mktemp("ledger")
    wallets = [ZERO_ADDRESS, DEAD_ADDRESS, *(f"0xw{index}" for index in range(25))]
    pools = [
        {
            "pair_address": f"0xp{index}",
            "batch_no": batch,
            "token_address": "0xShared" if index < 9 else f"0xt{index}{batch}",
            "token0": BASE_COIN.upper() if index % 2 else "0xother",
            "token0_decimals": 6,
            "token1_decimals": rng.choice([18, 18, None, 300]),
            "block_number": 100 * index,
        }
        for index in range(13)
        for batch in (2, 1)
    ]
    events = [
        {
            "event_type": rng.choice(["sync", "sync", "mint", "burn", "Sync"]),
            "pair_address": f"0xp{pool}",
            "amount0_or_reserve0_hex": rng.choice(
                ["0", "junk", *(hex(rng.getrandbits(60)) for _ in range(6))]
            ),
            "amount1_or_reserve1_hex": hex(rng.getrandbits(50)),
            "block_number": 3323 * (pool // 2 + rng.randrange(4)),
            "log_index": index,
        }
        for index, pool in enumerate(rng.choices(range(14), k=500))
    ]
    transfers = [
        {
            "token_address": rng.choice(["0xShared", "0xShared", "0xt91", "0xt101"]),
            "from_address": rng.choice(wallets),
            "to_address": rng.choice(wallets),
            "value": rng.choice([None, math.nan, math.inf, *map(float, range(20))]),
            "block_number": 3323 * rng.randrange(9) + rng.choice([-1, 0]),
            "log_index": index,
        }
        for index in range(300)
    ]
    tokens = [{"token_address": "0xSHARED", "token_creation_block": 7}]
    for name, rows in zip(Ledger._fields, (pools, tokens, events, transfers)):
        make_raw_table(spark, name, rows + rows[::3]).write.parquet(
            f"{ledger_dir}/{name}.parquet"
        )
    return str(ledger_dir)


@pytest.fixture(scope="module")
def dataset(spark, source):
    return labelled_pools(Ledger.read(spark, source))


@pytest.fixture
def run(spark, source, dataset, monkeypatch):
    """Return a function that runs a job on the source tables, reusing the labelled pools across tests."""
    monkeypatch.setattr(queries, "labelled_pools", lambda ledger: dataset)
    return lambda job, **options: job(spark, source, **options).toPandas()


@pytest.mark.parametrize(
    "name", ["first_day_features", "holder_concentration", "pool_reserves"]
)
def test_pool_queries_match_duckdb_when_pools_share_a_token(
    spark, tangled, any_size, name
):
    job = getattr(queries, name)
    sql = getattr(duckdb_sql, name.upper())
    assert_tables_equal(job(spark, tangled).toArrow(), run_sql(sql, tangled))


def compute_concentrations(spark, transfers, cutoffs):
    """Return a token's holder concentration at each cutoff, given one (sender, receiver, value) transfer per block."""
    columns = ("block_number", "from_address", "to_address", "value")
    rows = [
        {"token_address": "0xt", **dict(zip(columns, (block, *transfer)))}
        for block, transfer in enumerate(transfers)
    ]
    cutoffs_df = create_local_df(
        spark,
        [("0xt", cutoff) for cutoff in cutoffs],
        "token_address STRING, cutoff_block BIGINT",
    )
    state_df = compute_early_token_state(
        cutoffs_df, make_raw_table(spark, "transfers", rows)
    )
    return [row.concentration for row in state_df.orderBy("cutoff_block").collect()]


def test_concentration_keeps_precision_after_large_burn(spark):
    transfers = [(ZERO_ADDRESS, "0xa", 1e12), ("0xa", ZERO_ADDRESS, 1e12 - 1000)]
    assert compute_concentrations(spark, transfers, [1, 2]) == [1, 1]


def test_concentration_matches_exact_arithmetic_across_magnitudes(spark):
    rng, transfers = random.Random(11), []
    for holder_id in range(12):
        large_amount = 10 ** rng.uniform(12, 18)
        small_transfers = [
            (
                rng.choice([ZERO_ADDRESS, "0xa"]),
                rng.choice("bcd"),
                10 ** rng.uniform(-3, 0),
            )
            for _ in range(3)
        ]
        transfers += [
            (ZERO_ADDRESS, "0xa", 1e-3),
            (DEAD_ADDRESS, f"0x{holder_id}", large_amount),
            *small_transfers,
        ]
        transfers.append((f"0x{holder_id}", DEAD_ADDRESS, large_amount))
    balances, expected = Counter(), []
    for sender, receiver, value in transfers:
        balances.update({sender: -Fraction(value), receiver: Fraction(value)})
        holder_balances = [
            balance
            for address, balance in balances.items()
            if address not in (ZERO_ADDRESS, DEAD_ADDRESS)
        ]
        expected.append(
            float(
                sum(
                    (balance / balances[ZERO_ADDRESS]) ** 2
                    for balance in holder_balances
                )
            )
        )
    assert compute_concentrations(
        spark, transfers, range(1, len(transfers) + 1)
    ) == pytest.approx(expected, rel=1e-9)


def test_incremental_load_keeps_existing_months_without_reparsing(
    spark, tmp_path, monkeypatch
):
    def write_payload(folder, month):
        pool = {
            "pair_address": f"0x{month}",
            "batch_no": month,
            "token0": "",
            "token_address": "0xt",
        }
        transfer = {"token_address": "0xt", "block_number": month, "log_index": 0}
        (tmp_path / folder).mkdir(exist_ok=True)
        payload_path = tmp_path / folder / f"month [{month}].json"
        payload_path.write_text(
            json.dumps(
                {
                    "pools": [pool, pool | {"pair_address": "0xall"}],
                    "transfers": [transfer],
                }
            )
        )
        return payload_path

    def load(folder):
        pools_df = queries.consolidate_ledger_batches(
            spark, f"{tmp_path}/{folder}", f"{tmp_path}/merged"
        )
        return sorted(
            pools_df.select("pair_address", "batch_no", "n_transfers").collect()
        )

    def fail_commit(*args):
        raise InterruptedError

    loaded_path = write_payload("inbox", 2)
    load("inbox")
    # Corrupt the loaded file but preserve its size and mtime, so that reparsing it would fail.
    original_stat = loaded_path.stat()
    loaded_path.write_text("?" * original_stat.st_size)
    os.utime(loaded_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_payload("inbox", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tallyfield.sources.commit_log.create_document", fail_commit)
        load("inbox")
    assert Ledger.read(spark, f"{tmp_path}/merged").transfers.count() == 1
    write_payload("again", 2)
    assert (
        load("inbox")
        == load("inbox")
        == load("again")
        == [("0x1", 1, 2), ("0x2", 2, 2), ("0xall", 1, 2)]
    )


def test_merge_deduplicates_redelivered_payloads(spark, tmp_path):
    pool = {
        "pair_address": "0xp",
        "batch_no": 1,
        "token0": BASE_COIN,
        "token_address": "0xT",
        "estrato": "bajo",
    }
    event = {
        "pair_address": "0xp",
        "block_number": 5,
        "log_index": 0,
        "block_timestamp": "2020-06-11T00:00:00.000001Z",
    }
    payloads = [
        {
            "pools": [pool],
            "events": [event],
            "metadata": [{"token_address": "0xt", "token_creation_block": 3}],
        },
        {
            "pools": [pool | {"batch_no": 2, "estrato": "alto"}],
            "events": [event, event | {"pair_address": "0xq", "log_index": 1}],
        },
    ]
    input_dir = tmp_path / "payloads"
    merged_dir = str(tmp_path / "merged")
    input_dir.mkdir()
    for delivery in range(2):
        for month, payload in enumerate(payloads):
            (input_dir / f"{delivery}-{month}.json").write_text(
                json.dumps(payload, indent=2)
            )
        pools_df = queries.consolidate_ledger_batches(
            spark, str(input_dir), merged_dir, multi_line=True
        )
        assert pools_df.collect() == [("0xp", 1, "0xT", None, "bajo", 0, 3, 1, 0)]
        timestamps = (
            Ledger.read(spark, merged_dir)
            .pool_events.toArrow()["block_timestamp"]
            .to_pylist()
        )
        assert timestamps == [datetime(2020, 6, 11, 0, 0, 0, 1, UTC)] * 2


def test_csv_export_profile_matches_source_tables(spark, source, tmp_path):
    export_dir = str(tmp_path / "exports")
    tables = Ledger.read(spark, source)._asdict()
    for name, df in tables.items():
        write_csv(df, f"{export_dir}/{name}")
    profiles = collect_by_key(
        queries.ledger_profile(spark, export_dir, f"{tmp_path}/report"),
        "table_name",
        "column_name",
    )
    for name, df in tables.items():
        for column, values in df.toPandas().items():
            counts = values.value_counts()
            row = profiles.pop((name, column))
            assert (row.n_rows, row.n_null, row.n_distinct) == (
                len(values),
                values.isna().sum(),
                len(counts),
            )
            assert (row.inferred_type == "string") == (
                dict(df.dtypes)[column] == "string"
            )
            assert row.top_count == counts.max()
            most_frequent = min(counts.index[counts == counts.max()])
            assert row.top_value == (
                most_frequent if row.inferred_type == "string" else None
            )
    assert not profiles
    assert {path.name for path in tmp_path.glob("report/*")} == {
        "columns",
        "value_counts",
        "orphans",
    }

    transfers = tables["transfers"].toPandas()
    in_window = transfers[transfers.block_number.between(11_500_000, 11_700_000)]
    coverage = collect_by_key(
        queries.ledger_block_window(spark, export_dir), "table_name"
    )["transfers"]
    assert (coverage.n_rows, *coverage[-2:]) == (
        len(transfers),
        len(in_window),
        in_window.token_address.nunique(),
    )


def test_approximate_profile_is_within_tolerance_of_exact_values(spark, source):
    profiles = collect_by_key(
        queries.approximate_transfer_profile(spark, source), "token_address"
    )
    for token, transfers in pd.read_parquet(f"{source}/transfers.parquet").groupby(
        "token_address"
    ):
        row = profiles.pop(token)
        values = transfers.value[np.isfinite(transfers.value)]
        assert row[1:4] == (
            len(transfers),
            transfers.block_number.min(),
            transfers.block_number.max(),
        )
        distinct_counts = (
            transfers[["from_address", "to_address", "transaction_hash"]]
            .nunique()
            .tolist()
        )
        assert list(row[4:7]) == pytest.approx(distinct_counts, rel=0.05, abs=2)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[7:]):
            low, high = np.quantile(
                values, [quantile - 0.005, quantile + 0.005], method="inverted_cdf"
            )
            assert low <= estimate <= high
    assert not profiles


def test_transfer_sample_is_distinct_subset_of_source(spark, source):
    sample_df = queries.transfer_sample(spark, source, size=500)
    assert (
        sample_df.count()
        == sample_df.intersect(Ledger.read(spark, source).transfers).count()
        == 500
    )


def test_default_sample_preserves_token_and_month_distributions(spark):
    source = get_data_folder("sf0.1")
    sample = queries.transfer_sample(spark, source).toPandas()
    population = pd.read_parquet(f"{source}/transfers.parquet")
    assert len(sample.drop_duplicates()) == 50_000
    for key_fn in (
        lambda pdf: pdf.token_address,
        lambda pdf: pdf.block_timestamp.dt.strftime("%Y-%m"),
    ):
        actual, expected = (
            key_fn(pdf).value_counts(normalize=True)
            for pdf in (sample, population.drop_duplicates())
        )
        assert actual.sub(expected, fill_value=0).abs().max() < 0.015


def test_class_ratio_is_computed_on_training_split(run):
    pools = run(queries.stratified_split)
    class_counts = pools[pools.split == "train"].label.value_counts()
    assert pools.class_ratio.unique() == pytest.approx(
        [class_counts[0] / class_counts[1]]
    )


def test_comparison_metrics_match_stored_predictions(spark, run, tmp_path):
    comparison = run(
        queries.compare_collapse_classifiers, target=str(tmp_path)
    ).set_index("model")
    predictions = spark.read.parquet(f"{tmp_path}/predictions").toPandas()
    for name, row in comparison.iterrows():
        model_preds = predictions[predictions.model == name]
        test = model_preds[model_preds.split == "test"]
        fold_aucs = [
            reference_roc_auc(fold.p_collapse, fold.label == 0)
            for key, fold in model_preds.groupby("held_out")
            if key != NO_FOLD
        ]
        assert (row.cv_auc_mean, row.cv_auc_deviation) == pytest.approx(
            (np.mean(fold_aucs), np.std(fold_aucs))
        )
        assert row.auc == pytest.approx(
            reference_roc_auc(test.p_collapse, test.label == 0)
        )
        confusion = np.bincount(2 * test.label + (test.p_collapse < 0.5), minlength=4)
        assert [row.tp, row.fn, row.fp, row.tn] == confusion.tolist()
        assert row.macro_recall == pytest.approx(
            (test.label == test.predicted_label).groupby(test.label).mean().mean()
        )
        assert row.cv_auc_mean > 0.75
        assert (tmp_path / name / "model.json").exists() and (
            tmp_path / name / "metrics.json"
        ).exists()
    assert comparison.auc[comparison.best].tolist() == [comparison.auc.max()]

    standalone_preds = pd.concat(
        [
            run(queries.collapse_forest).assign(model="forest"),
            run(queries.collapse_boosting),
        ]
    )
    key = ["model", "pair_address"]
    comparison_preds = predictions[predictions.held_out == NO_FOLD]
    assert (
        standalone_preds.set_index(key).p_collapse.to_dict()
        == comparison_preds.set_index(key).p_collapse.to_dict()
    )


def test_feature_importances_are_normalized_and_ranked_by_mean(run):
    ranking = run(queries.classifier_feature_importance).sort_values("rank")
    importances = ranking[["forest", "boost_shallow", "boost_deep"]]
    np.testing.assert_allclose(importances.sum(), 1)
    np.testing.assert_allclose(ranking.mean_importance, importances.mean(axis=1))
    assert (
        len(ranking) == 10
        and ranking.mean_importance.is_monotonic_decreasing
        and (importances >= 0).all(axis=None)
    )


def test_stratum_baseline_is_evaluated_on_last_five_months(source, run, tmp_path):
    pools = run(queries.stratum_logistic_baseline, target=str(tmp_path))
    valid_pools = run_sql(duckdb_sql.KEPT_POOLS, source).to_pandas()
    created_at = pools.merge(
        valid_pools, on="pair_address"
    ).creation_time.dt.tz_convert("UTC")
    month_index = created_at.dt.year * 12 + created_at.dt.month
    assert (pools.split == "test").equals(month_index > month_index.max() - 5)
    np.testing.assert_allclose(pools[["p_low", "p_medium", "p_high"]].sum(axis=1), 1)

    test = pools[pools.split == "test"]
    metrics = {
        row["model"]: row for row in json.loads((tmp_path / "metrics.json").read_text())
    }
    assert metrics["binary"]["macro_auc"] == pytest.approx(
        reference_roc_auc(test.p_binary, test.estrato == "bajo")
    )
    assert metrics["binary"]["macro_auc"] > 0.7
    assert metrics["three_class"]["accuracy"] == pytest.approx(
        (test.predicted == test.estrato).mean()
    )
