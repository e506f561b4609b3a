from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from tallyfield.ledger import queries, value_history
from tallyfield.ledger.tables import get_ledger_store, read_ledger_table
from tallyfield.ledger.value_history import IncrementalValueHistory, ValueHistory
from tests.support import collect_by_key, make_raw_table, run_sql


@pytest.fixture(scope="module")
def transfers(source):
    pdf = run_sql(
        "SELECT DISTINCT * FROM transfers WHERE isfinite(value)", source
    ).to_pandas()
    return pdf.assign(
        month=pd.to_datetime(pdf.block_timestamp, utc=True).dt.strftime("%Y-%m")
    )


def assert_within_bounds(
    report: pd.DataFrame, values: pd.DataFrame, rank_error: float
) -> None:
    """Assert that bin edges, counts and the KS statistic respect ``rank_error``, and that PSI matches the counts."""
    assert sorted(set(report.month)) == sorted(set(values.month))[1:]
    for month, bins in report.sort_values("bin").groupby("month"):
        samples = [
            np.sort(values.value[mask])
            for mask in (values.month < month, values.month == month)
        ]
        edges, levels = bins.lower_edge.to_numpy()[1:], np.arange(1, 10) / 10
        low, high = (
            np.quantile(samples[0], levels + shift, method="inverted_cdf")
            for shift in (-rank_error, rank_error)
        )
        assert bins.bin.tolist() == list(range(10)) and np.isnan(
            bins.lower_edge.iloc[0]
        )
        assert all(low <= edges) and all(edges <= high) and all(np.diff(edges) >= 0)

        has_width = np.diff([-np.inf, *edges, np.inf]) > 0
        proportions = []
        for sample, name in zip(samples, ("baseline", "current")):
            counts = bins[f"{name}_count"].to_numpy()
            assert {counts.sum(), len(sample)} == set(bins[f"n_{name}"]) and not counts[
                ~has_width
            ].any()
            assert np.abs(
                counts - np.diff([0, *sample.searchsorted(edges), len(sample)])
            ).max() <= 2 * rank_error * len(sample)
            proportions.append(
                (counts[has_width] + 1) / (len(sample) + has_width.sum())
            )
        np.testing.assert_allclose(
            bins.psi,
            (proportions[1] - proportions[0]) @ np.log(proportions[1] / proportions[0]),
        )
        cdfs = [
            sample.searchsorted(np.concatenate(samples), "right") / len(sample)
            for sample in samples
        ]
        np.testing.assert_allclose(
            bins.ks, np.abs(cdfs[0] - cdfs[1]).max(), atol=2 * rank_error
        )
        assert all(bins.drifted == (bins.psi >= 0.25))


def test_approximate_ledger_drift_is_within_error_bounds(spark, source, transfers):
    assert_within_bounds(
        queries.drift_from_summaries(spark, source).toPandas(), transfers, 0.002
    )


def test_merged_summaries_match_cumulative_statistics(spark, source, transfers):
    for month, row in collect_by_key(
        queries.transfer_history_profile(spark, source), "month"
    ).items():
        values = transfers.value[transfers.month <= month]
        assert row[1:7] == pytest.approx(
            values.agg(["size", "min", "max", "mean", "std", "skew"]).tolist(), rel=1e-9
        )
        for level, estimate in zip((0.05, 0.5, 0.95), row[7:], strict=True):
            low, high = np.quantile(
                values, [level - 0.002, level + 0.002], method="inverted_cdf"
            )
            assert low <= estimate <= high


def test_adding_month_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    def add_months(months, *rows):
        records = [
            {"block_number": block, "block_timestamp": timestamp, "value": value}
            for block, timestamp, value in rows
        ]
        history.add(make_raw_table(spark, "transfers", records), months)
        return {row.month: (row.n, row.high) for row in history.summaries().collect()}

    history = ValueHistory(spark, str(tmp_path))
    december = datetime(2020, 12, 31, 23, 59, 59, 999_999, UTC)
    january = datetime(2021, 1, 1, tzinfo=UTC)
    initial_rows = (
        (1, december, 5.0),
        (1, december, 5.0),
        (2, december, float("nan")),
        (3, january, 7.0),
    )
    assert (
        add_months(["2020-12"], *initial_rows) == {"2020-12": (1, 5)}
        and history.drift().isEmpty()
    )
    december_files = set(tmp_path.glob("month=2020-12/*"))
    for _ in range(2):
        assert add_months(["2021-01"], *initial_rows, (4, december, 99.0)) == {
            "2020-12": (1, 5),
            "2021-01": (1, 7),
        }
    assert set(tmp_path.glob("month=2020-12/*")) == december_files
    assert history.drift().select("ks").distinct().collect() == [(1,)]


def test_incremental_history_counts_late_and_duplicate_transfers_once(
    spark, source, transfers, tmp_path, monkeypatch
):
    transfers_df = read_ledger_table(spark, source, "transfers")
    by_month = transfers.groupby("month")
    store = get_ledger_store(spark, f"{tmp_path}/ledger")
    history = IncrementalValueHistory(spark, f"{tmp_path}/history")
    first_month, cutoff_block = min(by_month.block_number.max().items())
    store.append(
        [
            (
                "transfers",
                transfers_df.where(
                    f"block_number % 3 != 0 OR block_number <= {cutoff_block}"
                ),
            )
        ]
    )
    assert history.catch_up(store) == 1
    initial_summaries = collect_by_key(history.summaries(), "month")

    store.append([("transfers", transfers_df.where("block_number % 3 != 1"))])
    store.compact()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(value_history, "write_document", None)
        history.catch_up(store)
    assert collect_by_key(history.summaries(), "month") == initial_summaries

    report_df = queries.follow_transfer_drift(spark, store.folder, history.folder)
    assert_within_bounds(report_df.toPandas(), transfers, 0.002)
    assert history.catch_up(store) == 3
    final_summaries = collect_by_key(history.summaries(), "month")
    assert (
        final_summaries[first_month] == initial_summaries[first_month]
        and final_summaries != initial_summaries
    )
    for month, values in by_month.value:
        expected = (
            len(values),
            values.min(),
            values.max(),
            values.mean(),
            values.var(ddof=0),
        )
        assert final_summaries[month][1:6] == pytest.approx(expected, rel=1e-9)
    with pytest.raises(ValueError, match="follows"):
        history.catch_up(get_ledger_store(spark, f"{tmp_path}/another"))
